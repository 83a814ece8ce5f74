"""Whole-job entry points that write reports under the session's checkpoint folder."""

from __future__ import annotations

import glob as _glob
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import jobs, platform, reports
from tidemark.plans.medals import GAMES_YEARS
from tidemark.queries.medals import athlete_frames
from tidemark.session import work_dir
from tidemark.sources import platform_lines
from tidemark.sources.store_docs import read_store_lines
from tidemark.sources.tables import load, load_text_table, read_table, read_text_lines, table_path
from tidemark.streaming import platform as streams

# Columns of the CSV tables, in file order.
ATHLETE_SCHEMA = ("id bigint, name string, dob date, height double, weight double, sport string, event string, country string, "
                  "coach_id bigint, num_followers bigint, num_articles int, personal_best string")
MEDAL_SCHEMA = "id bigint, sport string, event string, year int, medal string"
COACH_SCHEMA = ("id bigint, name string, age int, years_of_experience int, sport string, country string, contract_id string, "
                "certification_committee string")


def stream_source(data_dir: str, name: str) -> str:
    """A path a file stream can read for table ``name``.

    A file stream source needs a folder or a glob; a one-character class around the last
    letter turns the table path into a glob matching exactly that table, file or folder.
    """
    path = table_path(data_dir, name)
    return path if _glob.has_magic(path) else path[:-1] + "[" + path[-1] + "]"


def store_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store job: JSON lines of profit and loss store counts per city, read back."""
    return jobs.store_report_job(load_text_table(spark, data_dir, "store_docs"), work_dir(spark, "store_profit_report"))


def request_billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request job: 'client correct/total cost' report lines, read back as rows."""
    return jobs.billing_report_job(load_text_table(spark, data_dir, "request_log"), work_dir(spark, "request_billing_report"))


def medal_rankings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The medal job: the two name lists, written to one file and read back."""
    return jobs.medal_report_job(athlete_frames(spark, data_dir), load(spark, data_dir, "medals"),
                                 load(spark, data_dir, "coaches"), work_dir(spark, "medal_rankings_report"))


def platform_stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The platform job: route lines to topics and drain the three consumers."""
    lines = load_text_table(spark, data_dir, "platform_lines")
    return jobs.platform_report_job(streams.read_lines_stream(spark, stream_source(data_dir, "platform_lines")), lines,
                                    work_dir(spark, "platform_stream_reports"))


def _topic_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    routed = platform_lines.route_lines(load_text_table(spark, data_dir, "platform_lines")).where(F.col("topic") == topic)
    return platform_lines.parse_platform_records(routed, "message")


def problem_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The problem consumer's report over the problem topic."""
    return reports.problem_report(_topic_records(spark, data_dir, "problem"))


def competition_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The competition consumer's report over the competition topic."""
    records = _topic_records(spark, data_dir, "competition")
    return reports.competition_report(platform.competition_leaderboard(platform.competition_points(records)))


def solution_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The solution consumer's report over the solution topic (every record kind)."""
    records = _topic_records(spark, data_dir, "solution")
    return reports.solution_report(platform.user_upvotes(records), platform.user_ratings(platform.rating_deltas(records)))


def inputs_from_tables(spark: SparkSession, data_dir: str) -> jobs.Inputs:
    """The jobs' inputs, stored as Parquet tables."""
    return jobs.Inputs(*[load_text_table(spark, data_dir, name) for name in ("store_docs", "request_log")],
                       athlete_frames(spark, data_dir), load(spark, data_dir, "medals"), load(spark, data_dir, "coaches"),
                       load_text_table(spark, data_dir, "platform_lines"),
                       streams.read_lines_stream(spark, stream_source(data_dir, "platform_lines")))


@dataclass(frozen=True)
class RawFiles:
    """Where the files lie that users have: JSON exports, log and event text, and CSV tables with a header.

    Each is a file or a folder of files (the event text a folder, as it is read as a stream).
    """

    store_docs: str
    request_log: str
    athletes: Mapping[int, str]
    medals: str
    coaches: str
    platform_lines: str

    @classmethod
    def in_folder(cls, folder: str) -> RawFiles:
        """Files named after their tables: ``store_docs``, ``request_log`` and ``platform_lines`` hold text, the rest end in .csv."""
        at = lambda name: f"{folder.rstrip('/')}/{name}"
        return cls(at("store_docs"), at("request_log"), {y: at(f"athletes_{y}.csv") for y in GAMES_YEARS}, at("medals.csv"),
                   at("coaches.csv"), at("platform_lines"))


def inputs_from_files(spark: SparkSession, files: RawFiles) -> jobs.Inputs:
    """The jobs' inputs, read from raw files alone."""
    return jobs.Inputs(read_store_lines(spark, files.store_docs, "text"), read_text_lines(spark, files.request_log),
                       {year: read_table(spark, path, ATHLETE_SCHEMA) for year, path in files.athletes.items()},
                       read_table(spark, files.medals, MEDAL_SCHEMA), read_table(spark, files.coaches, COACH_SCHEMA),
                       read_text_lines(spark, files.platform_lines),
                       streams.read_event_stream(spark, "text", {"path": files.platform_lines}))


def run_all_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the store, request, medal and platform jobs; one row per written output."""
    return _written(spark, inputs_from_tables(spark, data_dir), out_dir or work_dir(spark, "run_all_reports"))


def run_reports_from_files(spark: SparkSession, files: RawFiles, out_dir: str) -> DataFrame:
    """As :func:`run_all_reports`, on raw files."""
    return _written(spark, inputs_from_files(spark, files), out_dir)


def _written(spark: SparkSession, inputs: jobs.Inputs, out_dir: str) -> DataFrame:
    counts = [(name, df.count()) for name, df in jobs.run_jobs(inputs, out_dir).items()]
    return spark.createDataFrame(counts, "output string, rows bigint")
