"""Scoring formulas of the coding platform as column expressions (double precision)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Competition points: weight of each submission status and each difficulty.
COMPETITION_STATUS_WEIGHTS = {"Passed": 100, "TLE": 20, "Failed": 0}
COMPETITION_DIFFICULTY_WEIGHTS = {"Hard": 3, "Medium": 2, "Easy": 1}
# Rating change: weight of each status and difficulty, the factor K and the starting rating.
RATING_STATUS_WEIGHTS = {"Passed": 1.0, "TLE": 0.2, "Failed": -0.3}
RATING_DIFFICULTY_WEIGHTS = {"Hard": 1.0, "Medium": 0.7, "Easy": 0.3}
RATING_K = 32
BASE_RATING = 1200
# Runtime bonus numerator and time-taken penalty per minute.
RUNTIME_BONUS = 10000.0
TIME_PENALTY = 0.25
# Exact type used to add rating changes independently of order and partitioning.
RATING_SUM_TYPE = "decimal(38,15)"


def lookup(table: Mapping[str, float], key: Column) -> Column:
    """``table[key]`` as a map literal lookup; null for keys not in the table."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), key)


def is_scorable(status: Column, difficulty: Column, runtime: Column, time_taken: Column) -> Column:
    """Whether a competition submission earns points: known status and difficulty, a runtime other than 0, and a time taken."""
    return (status.isin(*COMPETITION_STATUS_WEIGHTS) & difficulty.isin(*COMPETITION_DIFFICULTY_WEIGHTS) & runtime.isNotNull()
            & (runtime != 0) & time_taken.isNotNull())


def competition_points(status: Column, difficulty: Column, runtime: Column, time_taken: Column) -> Column:
    """trunc(status weight x difficulty weight x max(1, 1 + 10000/runtime - 0.25 x time_taken)).

    Null when the row is not scorable: unknown status or difficulty, runtime null or 0, or
    time taken null.
    """
    sw = lookup(COMPETITION_STATUS_WEIGHTS, status)
    dw = lookup(COMPETITION_DIFFICULTY_WEIGHTS, difficulty)
    bonus = F.greatest(F.lit(1.0), F.lit(1.0) + F.lit(RUNTIME_BONUS) / runtime - F.lit(TIME_PENALTY) * time_taken)
    # A value beyond the bigint range (an absurdly small positive runtime) gives null instead of
    # failing the job.
    points = ((sw * dw).cast("double") * bonus).try_cast("bigint")
    return F.when(is_scorable(status, difficulty, runtime, time_taken), points)


def rating_delta(status: Column, difficulty: Column, runtime: Column, k: int = RATING_K) -> Column:
    """k x (status weight x difficulty weight) + bonus, bonus = 10000/runtime when runtime > 0.

    Null when the status or difficulty is unknown or the runtime is null. Failures earn the
    runtime bonus too.
    """
    sw = lookup(RATING_STATUS_WEIGHTS, status).cast("double")
    dw = lookup(RATING_DIFFICULTY_WEIGHTS, difficulty).cast("double")
    bonus = F.when(runtime > 0, F.lit(RUNTIME_BONUS) / runtime).otherwise(F.lit(0.0))
    delta = F.lit(float(k)) * (sw * dw) + bonus
    return F.when(sw.isNotNull() & dw.isNotNull() & runtime.isNotNull(), delta)


def rating_of(delta_sum: Column) -> Column:
    """Base rating plus an exact sum of changes, truncated toward zero once."""
    return (F.lit(BASE_RATING).cast(RATING_SUM_TYPE) + delta_sum).try_cast("bigint")


def exact_delta(delta: Column) -> Column:
    """A rating change in the exact type used for order-independent sums (null if it cannot fit)."""
    return delta.try_cast(RATING_SUM_TYPE)


def exact_sum(delta: Column) -> Column:
    """Aggregate: the exact sum of rating changes, or null if any change cannot be held exactly
    (a sum that skipped it would look plausible but be wrong)."""
    exact = exact_delta(delta)
    return F.when(F.count(delta) == F.count(exact), F.sum(exact))


def steady_sum(name: str) -> Column:
    """Aggregate: the sum of a column of doubles, exact and so independent of row order unless a value is too large for that."""
    return F.coalesce(exact_sum(F.col(name)).cast("double"), F.sum(name))
