"""Streams and merges over whole tables give what the batch queries give."""

import os

import pytest

from sql_compare import rows_of_spark
from tidemark.plans import platform as plan
from tidemark.queries import medals, platform, stores, streams

SAME = {"stream_route_lines": platform.route_platform_lines, "stream_leaderboard": platform.competition_leaderboard,
        "leaderboard_upsert": platform.competition_leaderboard, "stream_city_profit_counts": stores.city_profit_counts,
        "city_profit_upsert": stores.city_profit_counts, "athlete_tally_upsert": medals.athlete_tally}


@pytest.mark.parametrize("name", SAME)
def test_stream_equals_batch(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    expected = SAME[name](spark, folder)
    found = getattr(streams, name)(spark, folder)
    assert rows_of_spark(found.select(expected.columns)) == rows_of_spark(expected)


def test_user_stats_equal_the_batch_totals(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = {r.user_id: r for r in streams.stream_user_stats(spark, folder).collect()}
    assert {u: r.upvotes for u, r in found.items() if r.upvotes is not None} == {r.user_id: r.upvotes for r in platform.user_upvotes(spark, folder).collect()}
    assert {u: r.rating for u, r in found.items() if r.rating is not None} == {r.user_id: r.rating for r in platform.user_ratings(spark, folder).collect()}
    assert {u for u, r in found.items() if r.best} == {r.user_id for r in platform.best_contributors(spark, folder).collect()}


def test_ranks_over_score_ranges(spark):
    board = [("a", f"u{k}", k % 7 * 1500 - 900) for k in range(40)] + [("a", "far", 10 ** 18), ("b", "u1", 0), ("b", "u2", None)]
    rows = plan.competition_ranks(spark.createDataFrame(board, "competition_id string, user_id string, points long"), width=1000).collect()
    assert len(rows) == len(board)
    for r in rows:
        larger = {p for c, _, p in board if c == r.competition_id and p is not None and r.points is not None and p > r.points}
        assert r.rank == (None if r.points is None else 1 + len(larger))
