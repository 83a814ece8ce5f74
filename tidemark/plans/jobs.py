"""The four jobs end to end: read raw inputs, write reports and quarantines, read them back.

Each job takes its inputs as DataFrames and an output folder. Outputs are published as new
versioned runs (see :mod:`tidemark.sources.sinks`), so a rerun supersedes the previous
report without deleting anything, and identical input gives an identical report.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import medals, platform, requests, stores
from tidemark.session import checkpointed
from tidemark.sources import platform_lines, request_log, store_docs
from tidemark.sources.sinks import new_run_id, publish, read_latest
from tidemark.streaming import platform as platform_streams

@dataclass(frozen=True)
class Inputs:
    """What the four jobs read: lines with a ``line_id``, and the athlete, medal and coach tables."""

    store_lines: DataFrame
    request_lines: DataFrame
    athletes: Mapping[int, DataFrame]
    medals: DataFrame
    coaches: DataFrame
    platform_lines: DataFrame
    platform_stream: DataFrame


CITY_REPORT_SCHEMA = "city string, profit_stores bigint, loss_stores bigint"


def store_report_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Classify every store and write one JSON line per city; quarantine rejected lines."""
    spark = lines.sparkSession
    judged = checkpointed(stores.judged_lines(store_docs.classify_store_lines(lines)))
    counts = stores.city_profit_counts(judged.where(F.col("reason").isNull()))
    publish(counts.select("city", "profit_stores", "loss_stores"), f"{out_dir}/report", "json")
    publish(judged.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason"), f"{out_dir}/rejects")
    return read_latest(spark, f"{out_dir}/report", "json", CITY_REPORT_SCHEMA)


def billing_report_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Bill every client and write 'client correct/total cost' lines; quarantine bad lines."""
    spark = lines.sparkSession
    winners = checkpointed(requests.slot_winners_and_predictions(request_log.log_records(lines)))
    billing = requests.client_billing(requests.price_requests(requests.admitted_from_winners(winners)))
    publish(requests.billing_lines(billing), f"{out_dir}/report", "text")
    publish(request_log.request_log_rejects(lines), f"{out_dir}/rejects")
    return parse_billing_lines(read_latest(spark, f"{out_dir}/report", "text", "value string"))


def parse_billing_lines(text: DataFrame) -> DataFrame:
    """Rows of a billing report: ``client_id, correct, total, cost``."""
    pattern = r"^(\S+) ([0-9]+)/([0-9]+) ([0-9]+)$"
    return text.select(F.regexp_extract("value", pattern, 1).alias("client_id"),
                       *[F.regexp_extract("value", pattern, i).cast("bigint").alias(name)
                         for i, name in ((2, "correct"), (3, "total"), (4, "cost"))])


def medal_report_job(athletes_by_year: Mapping[int, DataFrame], medal_rows: DataFrame, coaches: DataFrame,
                     out_dir: str) -> DataFrame:
    """Rank athletes and coaches; write both rankings, and the two-list report as one file."""
    spark = medal_rows.sparkSession
    athletes = medals.athletes_all_years(athletes_by_year)
    scored = medals.scored_medals(medal_rows)
    publish(medals.best_athlete_per_sport(medals.athlete_tally(medals.athlete_medals(athletes, scored))), f"{out_dir}/athletes")
    publish(medals.top_coaches(medals.coach_tally(medals.coach_medals(athletes, coaches, scored))), f"{out_dir}/coaches")
    best, top = read_latest(spark, f"{out_dir}/athletes"), read_latest(spark, f"{out_dir}/coaches")
    publish(medals.medal_report(best, top).select(F.col("line").alias("value")), f"{out_dir}/report", "text",
            single_file=True)
    return parse_medal_report(read_latest(spark, f"{out_dir}/report", "text", "value string"))


def parse_medal_report(text: DataFrame) -> DataFrame:
    """``athletes`` and ``coaches`` lists from a '(["A"], ["B"])' report line."""
    inner = F.expr("substring(value, 2, length(value) - 2)")
    lists = F.from_json(F.concat(F.lit("["), inner, F.lit("]")), "array<array<string>>")
    return text.select(lists[0].alias("athletes"), lists[1].alias("coaches"))


def platform_report_job(stream: DataFrame, lines: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Route platform lines and drain the three consumers; quarantine unparsable records.

    ``stream`` and ``lines`` are the same input, as a stream and as a table. Each run reads all of it anew. To continue where a
    stream stopped, call ``drain_platform`` with its folder, ``streams/<run_id>``.
    """
    spark = lines.sparkSession
    reports = platform_streams.drain_platform(spark, stream, f"{out_dir}/streams/{run_id or new_run_id()}")
    publish(platform_lines.platform_line_rejects(lines), f"{out_dir}/rejects")
    publish(reports, f"{out_dir}/report", "json")
    return read_latest(spark, f"{out_dir}/report", "json", "report string, document string")


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest quarantine a job wrote under ``out_dir``."""
    return read_latest(spark, f"{out_dir}/rejects")


def run_jobs(inputs: Inputs, out_dir: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """Run the store, request, medal and platform jobs; return each written report and quarantine by name.

    ``run_id`` names the folder of the platform job's streams.
    """
    spark = inputs.medals.sparkSession
    return {
        "store_profit_report": store_report_job(inputs.store_lines, f"{out_dir}/stores"),
        "request_billing_report": billing_report_job(inputs.request_lines, f"{out_dir}/requests"),
        "medal_rankings_report": medal_report_job(inputs.athletes, inputs.medals, inputs.coaches, f"{out_dir}/medals"),
        "platform_stream_reports": platform_report_job(inputs.platform_stream, inputs.platform_lines, f"{out_dir}/platform", run_id),
        "store_doc_rejects": quarantine(spark, f"{out_dir}/stores"),
        "request_log_rejects": quarantine(spark, f"{out_dir}/requests"),
        "platform_line_rejects": quarantine(spark, f"{out_dir}/platform"),
    }


def _figures(report: str, table: DataFrame, names: list[str], numbers: list[str]) -> DataFrame:
    return table.select(F.lit(report).alias("report"), F.array(*[F.col(c).cast("string") for c in names]).alias("names"),
                        F.array(*[F.col(c).cast("bigint") for c in numbers]).alias("numbers"))


def _all_figures(cities: DataFrame, bills: DataFrame, best: DataFrame, top: DataFrame, languages: DataFrame, categories: DataFrame,
                 board: DataFrame, contributors: DataFrame, ratings: DataFrame) -> DataFrame:
    figures = [
        _figures("store", cities, ["city"], ["profit_stores", "loss_stores"]),
        _figures("request", bills, ["client_id"], ["correct", "total", "cost"]),
        _figures("athlete", best, ["sport"], ["id", "total_points"]),
        _figures("coach", top, ["country", "rank"], ["coach_id", "total_points"]),
        _figures("language", languages, ["language"], ["problems"]),
        _figures("category", categories, ["category"], ["passed", "total"]),
        _figures("competition", board, ["competition_id", "user_id"], ["points"]),
        _figures("contributor", contributors, ["user_id"], ["upvotes"]),
        _figures("rating", ratings, ["user_id"], ["rating"]),
    ]
    return reduce(DataFrame.unionByName, figures)


def key_figures(inputs: Inputs) -> DataFrame:
    """What the four jobs report, as rows of one shape: ``report``, what it is about (``names``) and its ``numbers``.

    They are computed from the inputs; :func:`run_jobs_for_figures` reads them from the jobs' outputs.
    """
    athletes, scored = medals.athletes_all_years(inputs.athletes), medals.scored_medals(inputs.medals)
    records = platform_lines.parse_platform_records(inputs.platform_lines)
    return _all_figures(
        stores.city_profit_counts(stores.store_profit(store_docs.parse_store_docs(inputs.store_lines, keep_exact=True))),
        requests.client_billing(requests.price_requests(requests.admitted_from_lines(inputs.request_lines))),
        medals.best_athlete_per_sport(medals.athlete_tally(medals.athlete_medals(athletes, scored))),
        medals.top_coaches(medals.coach_tally(medals.coach_medals(athletes, inputs.coaches, scored))),
        platform.most_used_languages(records), platform.hardest_categories(records),
        platform.competition_leaderboard(platform.competition_points(records)),
        platform.best_contributors(platform.user_upvotes(records)), platform.user_ratings(platform.rating_deltas(records)))


def run_jobs_for_figures(inputs: Inputs, out_dir: str) -> DataFrame:
    """Run the four jobs and return the rows of :func:`key_figures`, read from what the jobs wrote."""
    spark, run_id = inputs.medals.sparkSession, new_run_id()
    written = run_jobs(inputs, out_dir, run_id)
    streams = f"{out_dir}/platform/streams/{run_id}"
    problems = platform_lines.parse_platform_records(platform_streams.read_published_topic(spark, f"{streams}/topics", "problem"), "message")
    users = checkpointed(platform_streams.read_user_stats(spark, f"{streams}/users"))
    return _all_figures(
        written["store_profit_report"], written["request_billing_report"],
        read_latest(spark, f"{out_dir}/medals/athletes"), read_latest(spark, f"{out_dir}/medals/coaches"),
        platform.most_used_languages(problems), platform.hardest_categories(problems),
        platform_streams.read_leaderboard(spark, f"{streams}/leaderboard"),
        users.where("best"), users.where(F.col("rating").isNotNull()))
