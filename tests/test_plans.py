"""Plan checks: no Python in the hot path, pruning and pushdown reach the scan, and no
window ranks raw rows in a single partition."""

import os

import pytest

from tidemark.queries import medals, platform, requests, stores


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


QUERIES = [stores.city_profit_counts, requests.client_billing, medals.top_coaches, medals.best_athlete_per_sport,
           platform.competition_leaderboard, platform.user_ratings, platform.hardest_categories,
           platform.user_rating_history, requests.endpoint_slot_load]


def single_partition_inputs(plan):
    """The operator under each 'Exchange SinglePartition' of a physical plan."""
    lines = plan.split("\n")
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_only_global_aggregates_gathered(spark, sf, query):
    plan = physical(query(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for below in single_partition_inputs(plan):
        # Only partial results of a global (key-less) aggregate may go to one partition.
        assert "Aggregate(keys=[]" in below, below


def test_year_filter_reaches_the_medal_scan(spark, sf):
    plan = physical(medals.scored_medals(spark, sf))
    assert "PushedFilters: [In(year" in plan or "PushedFilters: [IsNotNull(year), In(year" in plan


def test_only_needed_columns_are_read(spark, sf):
    plan = physical(medals.athlete_tally(spark, sf))
    for dropped in ("dob", "height", "weight", "num_followers", "personal_best"):
        assert dropped not in plan


def test_windows_are_partitioned(spark, sf):
    for query in (medals.top_coaches, platform.competition_ranks, platform.user_rating_history,
                  requests.admit_requests):
        plan = physical(query(spark, sf))
        for line in plan.split("\n"):
            if line.strip().startswith("+- Window") or line.strip().startswith("Window"):
                # A Window prints [expressions], [partition keys], [order]; the keys must not be empty.
                assert "], [], [" not in line, line
