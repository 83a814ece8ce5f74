"""Results do not depend on line order, file layout or partition count."""

import os

import pytest
from pyspark.sql import functions as F

from sql_compare import rows_of_spark
from tidemark.plans import jobs
from tidemark.plans import platform as platform_plan
from tidemark.plans import requests as request_plan
from tidemark.plans import stores as store_plan
from tidemark.plans.requests import admitted_from_lines
from tidemark.sources import platform_lines, store_docs
from tidemark.sources.tables import load


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def reshuffled(df, tmp_path, name, files=5):
    """The same rows written in a random order as several files, read back."""
    path = str(tmp_path / name)
    df.orderBy(F.rand(11)).repartition(files).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def test_billing_report_ignores_order_and_files(spark, sf, tmp_path):
    lines = load(spark, sf, "request_log")
    base = jobs.billing_report_job(lines, str(tmp_path / "a"))
    moved = jobs.billing_report_job(reshuffled(lines, tmp_path, "log"), str(tmp_path / "b"))
    assert rows_of_spark(base) == rows_of_spark(moved)


def test_admission_ignores_partitioning(spark, sf):
    lines = load(spark, sf, "request_log")
    one = admitted_from_lines(lines.coalesce(1))
    many = admitted_from_lines(lines.repartition(13))
    assert rows_of_spark(request_plan.client_billing(request_plan.price_requests(one))) == \
        rows_of_spark(request_plan.client_billing(request_plan.price_requests(many)))


def test_store_counts_ignore_order(spark, sf, tmp_path):
    lines = load(spark, sf, "store_docs")

    def counts(df):
        return store_plan.city_profit_counts(store_plan.store_profit(store_docs.parse_store_docs(df, keep_exact=True)))
    assert rows_of_spark(counts(lines)) == rows_of_spark(counts(reshuffled(lines, tmp_path, "stores")))


def test_ratings_ignore_order_and_partitioning(spark, sf, tmp_path):
    lines = load(spark, sf, "platform_lines")

    def ratings(df):
        return platform_plan.user_ratings(platform_plan.rating_deltas(platform_lines.parse_platform_records(df)))
    assert rows_of_spark(ratings(lines)) == rows_of_spark(ratings(reshuffled(lines, tmp_path, "platform", 9)))
