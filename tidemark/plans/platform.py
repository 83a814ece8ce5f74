"""The coding-platform job: problem statistics, competition leaderboards and user ratings.

Every statistic is a grouped aggregate that combines map-side, so a user or competition
holding a large share of the records costs one partial row per task. Reports that must be a
single document (the consumer outputs) are built from already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import scoring
from tidemark.operators.joint_ratings import joint_ratings
from tidemark.operators.ranking import exact_ratio, ties_at_extreme
from tidemark.sources.platform_lines import parse_platform_records

PASSED = "Passed"


def _of_kind(records: DataFrame, *kinds: str) -> DataFrame:
    return records.where(F.col("kind").isin(*kinds))


def _passed() -> Column:
    return F.col("status") == PASSED


def whole_sum(name: str) -> Column:
    """Aggregate: the sum of a column of whole numbers; null if it is beyond a bigint, so that no line stops the other rows."""
    return F.sum(F.col(name).cast("decimal(19,0)")).try_cast("bigint")


def language_counts(records: DataFrame) -> DataFrame:
    """Problem submissions per language (exact text)."""
    return _of_kind(records, "problem").groupBy("language").agg(F.count("*").alias("problems"))


def _pass_rates(records: DataFrame, key: str) -> DataFrame:
    return (_of_kind(records, "problem").groupBy(key)
            .agg(F.count_if(_passed()).alias("passed"), F.count("*").alias("total"))
            .withColumn("pass_rate", F.col("passed") / F.col("total")))


def category_pass_rates(records: DataFrame) -> DataFrame:
    """Passed share of problem submissions per category."""
    return _pass_rates(records, "category")


def language_pass_rates(records: DataFrame) -> DataFrame:
    """Passed share of problem submissions per language."""
    return _pass_rates(records, "language")


def most_used_languages(records: DataFrame) -> DataFrame:
    """Languages tied at the largest problem count."""
    return ties_at_extreme(language_counts(records), "problems", largest=True)


def hardest_categories(records: DataFrame) -> DataFrame:
    """Categories tied at the lowest pass rate.

    Rates are compared as exact fractions, so 1/3 ties with 2/6 and with nothing else.
    """
    return lowest_pass_rates(category_pass_rates(records))


def lowest_pass_rates(rates: DataFrame) -> DataFrame:
    exact = rates.withColumn("_exact", exact_ratio(F.col("passed"), F.col("total")))
    return ties_at_extreme(exact, "_exact", largest=False).drop("_exact")


def difficulty_stats(records: DataFrame) -> DataFrame:
    """Attempts, passes and runtime statistics per (category, difficulty)."""
    positive = F.when(F.col("runtime") > 0, F.col("runtime"))
    return (_of_kind(records, "problem", "competition").groupBy("category", "difficulty")
            .agg(F.count("*").alias("attempts"), F.count_if(_passed()).alias("passed"),
                 F.avg(positive).alias("mean_runtime"), F.max(positive).alias("max_runtime"))
            .select("category", "difficulty", "attempts", "passed",
                    (F.col("passed") / F.col("attempts")).alias("pass_rate"), "mean_runtime", "max_runtime"))


def competition_points(records: DataFrame) -> DataFrame:
    """Points of each scorable competition submission, truncated per row; null if a tiny runtime takes them beyond a bigint."""
    fields = [F.col(c) for c in ("status", "difficulty", "runtime", "time_taken")]
    return (_of_kind(records, "competition").where(scoring.is_scorable(*fields))
            .select("line_id", "competition_id", "user_id", scoring.competition_points(*fields).alias("points")))


def competition_leaderboard(points: DataFrame) -> DataFrame:
    """Total points per (competition, user); zero totals stay. A total beyond a bigint, or with such points in it, is null."""
    total = F.when(F.count("points") == F.count("*"), whole_sum("points"))
    return points.groupBy("competition_id", "user_id").agg(total.alias("points"))


def competition_ranks(board: DataFrame, width: int = 1 << 10) -> DataFrame:
    """Dense rank of users within each competition by points; a total beyond a bigint (null) has no rank.

    Only distinct totals are ranked. They are cut into ranges of ``width`` points, each ranked on its own, after as many
    places as the ranges above it hold. So the users of one large competition are spread over many tasks.
    """
    totals = board.where("points is not null").select("competition_id", "points", F.floor(F.col("points") / width).alias("_range")).distinct()
    within = Window.partitionBy("competition_id", "_range").orderBy(F.col("points").desc())
    higher = Window.partitionBy("competition_id").orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = totals.groupBy("competition_id", "_range").agg(F.count("*").alias("_n")).select(
        "competition_id", "_range", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    ranks = totals.withColumn("_rank", F.row_number().over(within)).join(above, ["competition_id", "_range"])
    return (board.join(ranks, ["competition_id", "points"], "left")
            .select("competition_id", "user_id", "points", (F.col("_above") + F.col("_rank")).cast("int").alias("rank")))


def rating_deltas(records: DataFrame) -> DataFrame:
    """Rating change of each scorable problem or competition submission."""
    delta = scoring.rating_delta(F.col("status"), F.col("difficulty"), F.col("runtime"))
    return (_of_kind(records, "problem", "competition")
            .select("line_id", "kind", "user_id", delta.alias("delta"))
            .where(F.col("delta").isNotNull()))


def user_ratings(deltas: DataFrame) -> DataFrame:
    """1200 plus the exact sum of a user's changes, truncated once."""
    return (deltas.groupBy("user_id")
            .agg(scoring.rating_of(scoring.exact_sum(F.col("delta"))).alias("rating")))


def user_upvotes(records: DataFrame) -> DataFrame:
    """Solution count and upvote total per user (null if beyond a bigint)."""
    return (_of_kind(records, "solution").groupBy("user_id")
            .agg(F.count("*").alias("solutions"), whole_sum("upvotes").alias("upvotes")))


def best_contributors(upvotes: DataFrame) -> DataFrame:
    """Users tied at the largest upvote total; a negative total never wins."""
    return ties_at_extreme(upvotes.where(F.col("upvotes") >= 0).select("user_id", "upvotes"), "upvotes")


def user_activity_summary(records: DataFrame) -> DataFrame:
    """One profile row per user from a single grouped pass over all records."""
    kind = F.col("kind")
    delta = scoring.rating_delta(F.col("status"), F.col("difficulty"), F.col("runtime"))
    scored = F.when(kind.isin("problem", "competition"), delta)
    return (records.select("user_id", "kind", "status", "upvotes", scored.alias("_delta"))
            .groupBy("user_id")
            .agg(F.count_if(kind == "problem").alias("problems"),
                 F.count_if(kind == "competition").alias("competitions"),
                 F.count_if(kind == "solution").alias("solutions"),
                 F.count_if(kind.isin("problem", "competition") & _passed()).alias("passed"),
                 whole_sum("upvotes").alias("upvotes"),
                 F.count("_delta").alias("_scored"),
                 scoring.exact_sum(F.col("_delta")).alias("_sum"))
            .select("user_id", "problems", "competitions", "solutions", "passed", "upvotes",
                    F.when(F.col("_scored") > 0, scoring.rating_of(F.col("_sum"))).alias("rating")))


def user_rating_history(deltas: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Each user's running rating after every scorable line, in line order.

    The running sum is exact (decimal) and therefore associative, so it is computed as a
    parallel prefix sum: lines are cut into ``chunk_lines``-wide id ranges and each
    (user, range) is summed in order on its own; the totals of the ranges are summed before
    their shuffle, and a small window over them gives each range its offset. No user's full
    history is sorted in one task. The totals read the deltas a second time, without a sort.
    """
    exact = deltas.select("line_id", "user_id", "delta",
                          scoring.exact_delta(F.col("delta")).alias("_d"),
                          F.floor(F.col("line_id") / chunk_lines).alias("_chunk"))
    within = Window.partitionBy("user_id", "_chunk").orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)
    running = exact.withColumn("_run", F.sum("_d").over(within))
    totals = exact.groupBy("user_id", "_chunk").agg(F.sum("_d").alias("_chunk_sum"))
    before = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("user_id", "_chunk",
                            F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0)).alias("_offset"))
    return (running.join(offsets, ["user_id", "_chunk"])
            .select("line_id", "user_id", "delta",
                    scoring.rating_of(F.col("_offset") + F.col("_run")).alias("rating_after")))


def ordered_rating_fold(deltas: DataFrame) -> DataFrame:
    """Ratings as a left fold in line order with IEEE double additions, starting at 1200.0.

    Floating-point addition is not associative, so this fold is sequential per user: a
    running window sum (frame from the partition start) adds one row at a time in order. The
    first row of each user carries 1200.0 + its delta, so the running sum is exactly
    (((1200.0 + d1) + d2) + ...). The exact decimal rating is summed in the same pass. The
    window spills to disk; a user with a very long history is still one sorted task.
    """
    w = Window.partitionBy("user_id").orderBy("line_id")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    first = deltas.select("user_id", "line_id", "delta", (F.row_number().over(w) == 1).alias("_first"))
    start = F.when(F.col("_first"), F.lit(float(scoring.BASE_RATING)) + F.col("delta")).otherwise(F.col("delta"))
    folded = first.withColumn("_acc", F.sum(start).over(running))
    per_user = (folded.groupBy("user_id")
                .agg(F.max_by("_acc", "line_id").alias("_acc"),
                     scoring.rating_of(scoring.exact_sum(F.col("delta"))).alias("_exact")))
    rating = F.col("_acc").try_cast("bigint")
    return per_user.select("user_id", rating.alias("rating"), (rating != F.col("_exact")).alias("differs"))


def late_lines(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Lines, late lines and the largest delay in seconds per hour of arrival.

    A line is late when one with a smaller ``line_id`` arrived after it; its delay is measured from
    the latest such arrival. The latest arrival so far is a running maximum, so each range of
    ``chunk_lines`` ids has its own, and only one row per range is ordered in one task. A line without an id is never late.
    """
    at = lines.select("line_id", F.col("received_at").cast("timestamp_ntz").alias("at"),
                      F.floor(F.col("line_id") / chunk_lines).alias("chunk"))
    earlier = lambda w: w.rangeBetween(Window.unboundedPreceding, -1)
    ranges = at.groupBy("chunk").agg(F.max("at").alias("latest"))
    ranges = ranges.select("chunk", F.max("latest").over(earlier(Window.orderBy("chunk"))).alias("before"))
    within = F.max("at").over(earlier(Window.partitionBy("chunk").orderBy("line_id")))
    delayed = at.withColumn("within", within).join(ranges, "chunk", "left").withColumn("latest", F.greatest("before", "within"))
    late = F.col("line_id").isNotNull() & (F.col("latest") > F.col("at"))
    delay = (F.col("latest") - F.col("at")).cast("interval second").cast("decimal(18,6)").cast("double")
    hour = F.concat(F.substring(F.col("at").cast("string"), 1, 13), F.lit(":00"))
    return delayed.groupBy(hour.alias("hour")).agg(F.count("*").alias("lines"), F.count_if(late).alias("late_lines"),
                                                   F.max(F.when(late, delay)).alias("max_delay_seconds"))


def skill_ratings(records: DataFrame) -> DataFrame:
    """Ratings of users and problems against each other, from judged submissions (records with ``problem_id``)."""
    judged = _of_kind(records, "problem", "competition").where(F.col("status").isin(*scoring.RATING_STATUS_WEIGHTS))
    pairs = (judged.groupBy(F.col("user_id").alias("user"), F.col("problem_id").alias("problem"))
             .agg(F.count("*").alias("tries"), F.count_if(_passed()).alias("wins")))
    return joint_ratings(pairs).select("side", "id", F.col("tries").alias("attempts"), F.col("wins").alias("passed"), "rating")


def problem_profiles(records: DataFrame) -> DataFrame:
    """Attempts, users, solvers and published solutions of each problem (records with ``problem_id``).

    Rows are first summed for each problem and user, so distinct users are counted exactly, and a very common problem is
    spread over all tasks.
    """
    attempt, solution = F.col("kind").isin("problem", "competition"), F.col("kind") == "solution"
    by_user = (records.where("problem_id is not null").groupBy("problem_id", "user_id")
               .agg(F.count_if(attempt).alias("attempts"), F.count_if(attempt & _passed()).alias("passed"),
                    F.count_if(solution).alias("solutions"), F.sum(F.col("upvotes").cast("decimal(19,0)")).alias("upvotes")))
    return (by_user.groupBy("problem_id")
            .agg(F.sum("attempts").alias("attempts"), F.sum("passed").alias("passed"), F.count_if(F.col("attempts") > 0).alias("users"),
                 F.count_if(F.col("passed") > 0).alias("solvers"), F.sum("solutions").alias("solutions"), F.sum("upvotes").alias("upvotes"))
            .select("problem_id", "attempts", "passed", F.try_divide("passed", "attempts").alias("pass_rate"), "users", "solvers",
                    "solutions", F.coalesce("upvotes", F.lit(0)).try_cast("bigint").alias("upvotes")))


def retry_effect_by_user(records: DataFrame) -> DataFrame:
    """Retried lines and real resubmissions of each user, and what the retries add (records with ``message``).

    Messages carry a submission id, so equal ones are one submission, sent again. All but the first of them are retries, and of the
    different messages of one user on one problem, all but the first are resubmissions. So counts are enough, and no history is sorted.
    A message holds all fields of its record. So only messages are shuffled to find equal ones, and each is parsed again after that.
    """
    messages = records.groupBy("message").agg((F.count("*") - 1).alias("retries"), F.min("line_id").alias("line_id"))
    different = parse_platform_records(messages, "message", ["problem_id", "retries"])
    points = scoring.competition_points(F.col("status"), F.col("difficulty"), F.col("runtime"), F.col("time_taken"))
    delta = scoring.rating_delta(F.col("status"), F.col("difficulty"), F.col("runtime"))
    attempt = F.col("kind") != "solution"
    times = F.col("retries").cast("decimal(18,0)")
    # Solutions are never resubmissions, so they need no sums of their own for each problem.
    extra = different.select("kind", "competition_id", "user_id", F.when(attempt, F.col("problem_id")).alias("problem_id"), "retries",
                             F.when(F.col("kind") == "competition", points.cast("decimal(19,0)") * times).alias("points"),
                             (F.col("upvotes").cast("decimal(19,0)") * times).alias("upvotes"),
                             F.when(attempt, delta * F.col("retries")).alias("rating"))
    sums = ["retries", "points", "upvotes"]
    by_problem = (extra.groupBy("kind", "competition_id", "user_id", "problem_id")
                  .agg(*[F.sum(c).alias(c) for c in sums], scoring.steady_sum("rating").alias("rating"),
                       F.when(F.first("kind") != "solution", F.count("*") - 1).otherwise(0).alias("resubmissions")))
    by_user = by_problem.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in [*sums, "resubmissions"]],
                                                scoring.steady_sum("rating").alias("rating"))
    none = F.lit(0)
    return (by_user.where("retries > 0 or resubmissions > 0")
            .select("user_id", "retries", "resubmissions", F.coalesce("points", none).try_cast("bigint").alias("extra_points"),
                    F.coalesce("upvotes", none).try_cast("bigint").alias("extra_upvotes"),
                    F.coalesce("rating", F.lit(0.0)).alias("extra_rating")))
