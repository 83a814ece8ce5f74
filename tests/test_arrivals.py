"""Late lines and retry bursts against plain definitions. All rows are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest

from tidemark.plans import platform, requests


@pytest.mark.parametrize("chunk_lines", [3, 1000])
def test_late_lines_match_a_scan_in_id_order(spark, chunk_lines):
    rng = random.Random(3)
    start = datetime(2026, 5, 4, 12, 30)
    rows = [(k, start + timedelta(minutes=5 * k, microseconds=7) - timedelta(seconds=rng.choice([0, 0, 300, 2000]))) for k in range(40)]
    expected, latest = {}, None
    for _, at in rows:
        lines, late, most = expected.get(f"{at:%Y-%m-%d %H}:00", (0, 0, None))
        if latest and at < latest:
            late, most = late + 1, max(most or 0, (latest - at).total_seconds())
        expected[f"{at:%Y-%m-%d %H}:00"] = (lines + 1, late, most)
        latest = max(latest or at, at)
    rng.shuffle(rows)
    found = platform.late_lines(spark.createDataFrame(rows, "line_id long, received_at timestamp_ntz"), chunk_lines)
    assert any(late for _, late, _ in expected.values())
    assert {r["hour"]: (r["lines"], r["late_lines"], r["max_delay_seconds"]) for r in found.collect()} == expected


def test_retry_bursts_count_repeats_within_a_slot(spark):
    rows = [("r1", "a", "cart/add", "s1"), ("r1", "a", "cart/add", "s1"), ("r2", "a", "Cart/Add", "s1"),
            ("r3", "a", "cart/add", "s2"), ("r4", "b", "cart/add", "s1")]
    found = requests.client_retry_bursts(spark.createDataFrame(rows, "request_id string, client_id string, endpoint string, slot string"))
    assert [tuple(r) for r in found.collect()] == [("a", "s1", 3, 2, 2, 2)]
