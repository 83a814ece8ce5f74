"""Coding-platform entry points: each takes a session and the folder holding ``platform_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import models
from tidemark.operators.estimates import distinct_estimate, frequent_keys, hash_sample, quantiles
from tidemark.plans import platform as plan
from tidemark.sources import platform_lines as src
from tidemark.sources.tables import load, load_text_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_text_table(spark, data_dir, "platform_lines")


def _records(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return src.parse_platform_records(_lines(spark, data_dir), more=more)


def route_platform_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line routed to its topics."""
    return src.route_lines(_lines(spark, data_dir))


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published per topic."""
    return src.route_lines(_lines(spark, data_dir)).groupBy("topic").agg(F.count("*").alias("messages"))


def parse_platform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed platform records."""
    return _records(spark, data_dir)


def platform_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines that cannot be parsed."""
    return src.platform_line_rejects(_lines(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem submissions per language."""
    return plan.language_counts(_records(spark, data_dir))


def category_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per category."""
    return plan.category_pass_rates(_records(spark, data_dir))


def language_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per language."""
    return plan.language_pass_rates(_records(spark, data_dir))


def most_used_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages tied at the top count."""
    return plan.most_used_languages(_records(spark, data_dir))


def hardest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories tied at the lowest pass rate."""
    return plan.hardest_categories(_records(spark, data_dir))


def difficulty_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, passes and runtime per category and difficulty."""
    return plan.difficulty_stats(_records(spark, data_dir))


def competition_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per competition submission."""
    return plan.competition_points(_records(spark, data_dir))


def competition_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points per competition and user."""
    return plan.competition_leaderboard(plan.competition_points(_records(spark, data_dir)))


def competition_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ranks within each competition."""
    return plan.competition_ranks(plan.competition_leaderboard(plan.competition_points(_records(spark, data_dir))))


def rating_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating change per scorable submission."""
    return plan.rating_deltas(_records(spark, data_dir))


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating per user."""
    return plan.user_ratings(plan.rating_deltas(_records(spark, data_dir)))


def user_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solutions and upvotes per user."""
    return plan.user_upvotes(_records(spark, data_dir))


def best_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tied at the top non-negative upvote total."""
    return plan.best_contributors(plan.user_upvotes(_records(spark, data_dir)))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per user."""
    return plan.user_activity_summary(_records(spark, data_dir))


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rating after each scorable submission."""
    return plan.user_rating_history(plan.rating_deltas(_records(spark, data_dir)))


def ordered_rating_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings folded in line order with floating-point additions."""
    return plan.ordered_rating_fold(plan.rating_deltas(_records(spark, data_dir)))


def approx_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages with at least 2% of problem submissions, with their counts."""
    problems = _records(spark, data_dir).where(F.col("kind") == "problem")
    return frequent_keys(problems, "language", 0.02, "problems_estimate")


def approx_distinct_users_per_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions and estimated distinct users per competition."""
    rows = _records(spark, data_dir).where(F.col("kind") == "competition")
    return (rows.groupBy("competition_id")
            .agg(F.count("*").alias("submissions"), distinct_estimate("user_id").alias("users_estimate")))


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate runtime median, 90th and 99th percentile per category."""
    rows = _records(spark, data_dir).where((F.col("kind") == "problem") & (F.col("runtime") > 0))
    q = (rows.groupBy("category")
         .agg(F.count("*").alias("n"), quantiles("runtime", [0.5, 0.9, 0.99]).alias("_q")))
    return q.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def sampled_category_pass_rates(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Pass rate per category estimated from a seeded 10% sample of problem submissions."""
    problems = _records(spark, data_dir).where(F.col("kind") == "problem")
    sample = hash_sample(problems, "line_id", 0.1, seed)
    return (sample.groupBy("category")
            .agg(F.count("*").alias("sampled"), F.count_if(F.col("status") == "Passed").alias("_passed"))
            .select("category", "sampled", (F.col("_passed") / F.col("sampled")).alias("pass_rate_estimate")))


def submission_pass_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted pass probability for held-out problem submissions (line_id divisible by 5).

    Features: target encodings of category, difficulty, language and user over the training
    rows, and the user's training-row count; never the row's own status or runtime.
    """
    labelled = (_records(spark, data_dir)
                .where((F.col("kind") == "problem") & F.col("status").isin("Passed", "Failed", "TLE"))
                .select("line_id", "user_id", "category", "difficulty", "language",
                        (F.col("status") == "Passed").cast("double").alias("y"),
                        (F.pmod(F.col("line_id"), F.lit(5)) != 0).alias("is_train")))
    labelled = models.materialize(labelled)
    prior = models.training_rate(labelled, "y", "is_train")
    encoded = labelled
    for key in ("category", "difficulty", "language", "user_id"):
        encoded = models.target_encode(encoded, key, "y", "is_train", prior)
    features = ["category_enc", "difficulty_enc", "language_enc", "user_id_enc", "user_id_n"]
    scored = models.fit_and_score(encoded, features, "y", "is_train", "p_pass")
    return scored.select("line_id", "p_pass", (F.col("p_pass") >= 0.5).alias("predicted"))


def late_platform_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late lines per hour and their largest delay, to size a stream's watermark."""
    return plan.late_lines(load(spark, data_dir, "platform_lines"))


def skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and problems rated against each other, so that a user's rating allows for how hard the problems were."""
    return plan.skill_ratings(_records(spark, data_dir, "problem_id"))


def problem_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, pass rate, users, solvers and published solutions per problem."""
    return plan.problem_profiles(_records(spark, data_dir, "problem_id"))


def retry_effect_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried lines and real resubmissions per user, and the points, upvotes and rating that the retries add."""
    return plan.retry_effect_by_user(_records(spark, data_dir, "problem_id", "message"))
