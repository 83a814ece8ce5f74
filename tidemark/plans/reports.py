"""Single-document reports of the platform consumers and the text reports of the jobs.

A consumer report is one JSON document, so it is built in one final aggregate. Its inputs
are already aggregated (one row per language, category, competition and user, or per user),
so the document's size follows the number of keys, not the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import ties_at_extreme
from tidemark.plans import platform as plan


def _sorted_names(tag: int) -> Column:
    return F.array_sort(F.collect_list(F.when(F.col("_list") == tag, F.col("_name"))))


def problem_report(records: DataFrame) -> DataFrame:
    """most_used_language and most_difficult_category as sorted arrays, plus the JSON text."""
    return problem_report_from(plan.language_counts(records), plan.category_pass_rates(records))


def problem_report_from(language_counts: DataFrame, category_rates: DataFrame) -> DataFrame:
    """The problem report from per-language counts and per-category pass rates."""
    names = (ties_at_extreme(language_counts, "problems").select(F.lit(0).alias("_list"),
                                                                 F.col("language").alias("_name"))
             .unionByName(plan.lowest_pass_rates(category_rates)
                          .select(F.lit(1).alias("_list"), F.col("category").alias("_name"))))
    lists = names.agg(_sorted_names(0).alias("most_used_language"), _sorted_names(1).alias("most_difficult_category"))
    return lists.select("most_used_language", "most_difficult_category",
                        F.to_json(F.struct("most_used_language", "most_difficult_category")).alias("document"))


def _by_key(entries: Column) -> Column:
    """Sort an array of (k, v) structs by k only (v may be a map, which has no order)."""
    return F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))


def competition_report(board: DataFrame) -> DataFrame:
    """The leaderboard as competition -> user -> points, keys sorted, plus the JSON text."""
    per_competition = (board.groupBy("competition_id")
                       .agg(F.map_from_entries(_by_key(F.collect_list(
                           F.struct(F.col("user_id").alias("k"), F.col("points").alias("v"))))).alias("users")))
    whole = per_competition.agg(F.map_from_entries(_by_key(F.collect_list(
        F.struct(F.col("competition_id").alias("k"), F.col("users").alias("v"))))).alias("leaderboard"))
    return whole.select(
        F.coalesce("leaderboard", F.create_map().cast("map<string,map<string,bigint>>")).alias("leaderboard"),
        F.to_json(F.coalesce("leaderboard", F.create_map().cast("map<string,map<string,bigint>>"))).alias("document"))


def solution_report(upvotes: DataFrame, ratings: DataFrame) -> DataFrame:
    """best_contributor (sorted) and user_elo_rating (user -> rating, sorted), plus the JSON text."""
    rows = (plan.best_contributors(upvotes)
            .select(F.lit(0).alias("_list"), F.col("user_id").alias("_name"), F.lit(None).cast("bigint").alias("_r"))
            .unionByName(ratings.select(F.lit(1).alias("_list"), F.col("user_id").alias("_name"),
                                        F.col("rating").alias("_r"))))
    rated = F.collect_list(F.when(F.col("_list") == 1, F.struct(F.col("_name").alias("k"), F.col("_r").alias("v"))))
    lists = rows.agg(_sorted_names(0).alias("best_contributor"),
                     F.map_from_entries(_by_key(rated)).alias("user_elo_rating"))
    return lists.select("best_contributor", "user_elo_rating",
                        F.to_json(F.struct("best_contributor", "user_elo_rating")).alias("document"))
