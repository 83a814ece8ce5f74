"""Approximate, sampled and learned queries checked against exact answers on real tables."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidemark.operators.estimates import hash_sample
from tidemark.queries import platform, requests


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_clients_within_five_percent(spark, sf):
    exact = {r.endpoint: (r.n, r.d) for r in requests.request_records(spark, sf).groupBy("endpoint")
             .agg(F.count("*").alias("n"), F.countDistinct("client_id").alias("d")).collect()}
    for r in requests.approx_distinct_clients_per_endpoint(spark, sf).collect():
        n, d = exact[r.endpoint]
        assert r.requests == n and abs(r.clients_estimate - d) <= 0.05 * d


def test_distinct_users_per_competition_within_five_percent(spark, sf):
    comp = platform.parse_platform_records(spark, sf).where("kind = 'competition'")
    exact = {r.competition_id: r.d for r in comp.groupBy("competition_id").agg(F.countDistinct("user_id").alias("d")).collect()}
    for r in platform.approx_distinct_users_per_competition(spark, sf).collect():
        assert abs(r.users_estimate - exact[r.competition_id]) <= 0.05 * exact[r.competition_id]


def test_top_clients_thresholds(spark, sf):
    counts = {r.client_id: r["count"] for r in requests.request_records(spark, sf).groupBy("client_id").count().collect()}
    n = sum(counts.values())
    got = {r.client_id: r.requests_estimate for r in requests.approx_top_clients(spark, sf).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(v - counts[c]) <= 0.001 * n for c, v in got.items())


def test_frequent_languages_thresholds(spark, sf):
    counts = {r.language: r.problems for r in platform.language_counts(spark, sf).collect()}
    n = sum(counts.values())
    got = {r.language: r.problems_estimate for r in platform.approx_language_counts(spark, sf).collect()}
    assert {c for c, k in counts.items() if k >= 0.02 * n} <= set(got)
    assert all(counts[c] >= 0.015 * n and abs(v - counts[c]) <= 0.005 * n for c, v in got.items())


def test_runtime_quantile_ranks(spark, sf):
    rows = platform.parse_platform_records(spark, sf).where("kind = 'problem' AND runtime > 0")
    values = {}
    for r in rows.select("category", "runtime").collect():
        values.setdefault(r.category, []).append(r.runtime)
    for r in platform.approx_runtime_quantiles(spark, sf).collect():
        ordered = sorted(values[r.category])
        n = len(ordered)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_seeded_and_partition_independent(spark, sf):
    problems = platform.parse_platform_records(spark, sf).where("kind = 'problem'")
    a = {r.line_id for r in hash_sample(problems.coalesce(1), "line_id", 0.1, 42).collect()}
    b = {r.line_id for r in hash_sample(problems.repartition(7), "line_id", 0.1, 42).collect()}
    c = {r.line_id for r in hash_sample(problems, "line_id", 0.1, 43).collect()}
    total = problems.count()
    assert a == b and a != c and 0.07 * total < len(a) < 0.13 * total


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(df)


def test_submission_model_quality(spark, sf):
    out = platform.submission_pass_model(spark, sf)
    truth = platform.parse_platform_records(spark, sf).select(
        "line_id", (F.col("status") == "Passed").cast("double").alias("y"))
    scored = out.join(truth, "line_id")
    rows = scored.collect()
    assert rows and all(0.0 <= r.p_pass <= 1.0 and r.line_id % 5 == 0 for r in rows)
    accuracy = sum((r.predicted and r.y == 1.0) or (not r.predicted and r.y == 0.0) for r in rows) / len(rows)
    share = sum(r.y for r in rows) / len(rows)
    assert accuracy >= max(share, 1 - share)
    assert _auc(scored, "p_pass", "y") >= 0.60


def test_request_model_quality(spark, sf):
    out = requests.request_status_model(spark, sf)
    truth = requests.admit_requests(spark, sf).select(
        "request_id", "predicted_status", "actual_status",
        (F.col("actual_status") == "500").cast("double").alias("y"))
    scored = out.withColumnRenamed("predicted_status", "model").join(truth, "request_id")
    rows = scored.collect()
    assert rows and all(r.request_id[-1] in "05" for r in rows)
    accuracy = sum(r.model == r.actual_status for r in rows) / len(rows)
    logged = sum(r.predicted_status == r.actual_status for r in rows) / len(rows)
    share = sum(r.y for r in rows) / len(rows)
    assert accuracy >= max(share, 1 - share, logged)
    assert _auc(scored, "p_refused", "y") >= 0.70
