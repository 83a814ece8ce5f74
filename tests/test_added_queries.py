"""Consistency of the per-minute, duplicate, margin and per-year queries with the base queries."""

import os

import pytest

from tidemark.queries import medals, requests, stores


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_refusal_timeline_adds_up_to_slot_load(spark, sf):
    timeline = requests.slot_refusal_timeline(spark, sf).collect()
    load = requests.endpoint_slot_load(spark, sf).collect()
    assert sum(r.served for r in timeline) == sum(r.served for r in load)
    assert sum(r.refused for r in timeline) == sum(r.refused for r in load)
    assert all(len(r.minute) == 16 or r.minute is None or len(r.minute) < 16 for r in timeline)


def test_duplicate_share(spark, sf):
    rows = requests.duplicate_request_share(spark, sf).collect()
    kept = requests.first_request_per_slot(spark, sf).count()
    assert sum(r.kept for r in rows) == kept
    assert sum(r.request_lines for r in rows) == requests.request_records(spark, sf).count()
    assert all(0.0 <= r.displaced_share <= 1.0 for r in rows)


def test_category_margin_matches_city_totals(spark, sf):
    margin = {r.category: (r.entries, r.net_total) for r in stores.category_margin(spark, sf).collect()}
    by_city = {}
    for r in stores.category_net_by_city(spark, sf).collect():
        e, n = by_city.get(r.category, (0, 0.0))
        by_city[r.category] = (e + r.entries, n + r.net_total)
    assert margin.keys() == by_city.keys()
    for k, (e, n) in margin.items():
        assert e == by_city[k][0] and abs(n - by_city[k][1]) < 1e-6 * max(1.0, abs(n))


def test_coach_year_tally_sums_to_coach_tally(spark, sf):
    per_year = {}
    for r in medals.coach_year_tally(spark, sf).collect():
        key = (r.country, r.coach_name, r.coach_id)
        per_year[key] = per_year.get(key, 0) + r.total_points
    assert per_year == {(r.country, r.coach_name, r.coach_id): r.total_points
                        for r in medals.coach_tally(spark, sf).collect()}
