"""Incremental entry points: each reads a table as a stream, or merges its files, and returns what is kept current.

Every stream has its own checkpoint under the session's work folder and stops when its input is drained. To go on where a stream
stopped, call the functions of :mod:`tidemark.streaming` with the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.medals import GAMES_YEARS
from tidemark.queries.reports import stream_source
from tidemark.session import work_dir
from tidemark.sources.sinks import read_latest
from tidemark.sources.tables import load
from tidemark.streaming import medals, platform, stores


def _platform_lines(spark: SparkSession, data_dir: str, schema: str = platform.LINE_SCHEMA) -> DataFrame:
    return platform.read_lines_stream(spark, stream_source(data_dir, "platform_lines"), schema=schema)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions, passes and solutions per hour of arrival, late lines included."""
    folder = work_dir(spark, "stream_hourly_activity")
    platform.hourly_activity_stream(_platform_lines(spark, data_dir, platform.ARRIVAL_SCHEMA), folder).awaitTermination()
    return platform.read_hourly_activity(spark, folder)


def stream_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line routed to its topics, as published."""
    work = work_dir(spark, "stream_route_lines")
    platform.route_stream(_platform_lines(spark, data_dir), f"{work}/topics", f"{work}/checkpoint").awaitTermination()
    return platform.read_published_topic(spark, f"{work}/topics")


def stream_problem_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most used languages and hardest categories."""
    work = work_dir(spark, "stream_problem_stats")
    platform.problem_stats_stream(_platform_lines(spark, data_dir), f"{work}/reports", f"{work}/checkpoint", text_col="line").awaitTermination()
    return read_latest(spark, f"{work}/reports", "json", platform.PROBLEM_REPORT_SCHEMA).drop("document")


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points per competition and user, from totals kept as state."""
    work = work_dir(spark, "stream_leaderboard")
    platform.leaderboard_stream(_platform_lines(spark, data_dir), f"{work}/rows", f"{work}/checkpoint", text_col="line").awaitTermination()
    return platform.read_leaderboard(spark, f"{work}/rows")


def leaderboard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points per competition and user, from the points that each batch added."""
    work = work_dir(spark, "leaderboard_upsert")
    platform.leaderboard_upsert_stream(_platform_lines(spark, data_dir), f"{work}/rows", f"{work}/checkpoint", text_col="line").awaitTermination()
    return platform.read_summed_leaderboard(spark, f"{work}/rows")


def stream_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upvotes, rating and best contributors."""
    work = work_dir(spark, "stream_user_stats")
    platform.user_stats_stream(_platform_lines(spark, data_dir), f"{work}/rows", f"{work}/checkpoint", text_col="line").awaitTermination()
    return platform.read_user_stats(spark, f"{work}/rows")


def drain_platform_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing and the three consumers, run to the end of the input; their reports."""
    return platform.drain_platform(spark, _platform_lines(spark, data_dir), work_dir(spark, "drain_platform_streams"))


def stream_city_profit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss store counts per city."""
    work = work_dir(spark, "stream_city_profit_counts")
    lines = stores.read_store_lines_stream(spark, stream_source(data_dir, "store_docs"))
    for query in stores.city_counts_stream(lines, f"{work}/cities", f"{work}/rejects", f"{work}/checkpoints"):
        query.awaitTermination()
    return stores.read_city_counts(spark, f"{work}/cities")


def city_profit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """City counts with the number of export files behind them, merged from all files."""
    path = work_dir(spark, "city_profit_upsert")
    stores.merge_export_files(load(spark, data_dir, "store_docs"), path)
    return stores.read_merged_cities(spark, path)


def athlete_tally_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete tallies, merged from one games' file after the other."""
    path = work_dir(spark, "athlete_tally_upsert")
    for year in GAMES_YEARS:
        medals.merge_games_year(path, load(spark, data_dir, f"athletes_{year}"), year, load(spark, data_dir, "medals"))
    return medals.read_tally(spark, path)
