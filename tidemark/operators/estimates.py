"""Estimates for very large inputs: frequent keys, distinct counts, quantiles and samples.

All of them aggregate map-side or per row: nothing gathers raw rows of a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def frequent_keys(df: DataFrame, key: str, share: float, count_col: str = "count") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts are exact: a grouped count combines map-side, so its cost is one partial row per
    key and task, and the output is the bounded set of keys above the threshold (at most
    1/share keys). The total is a scalar subquery compared against each key's count.
    """
    counts = df.groupBy(key).agg(F.count("*").alias(count_col))
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) >= total * F.lit(share)).select(
        key, F.col(count_col).cast("double").alias(count_col))


def distinct_estimate(col: str, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of distinct values of ``col`` (mergeable, order independent)."""
    return F.approx_count_distinct(col, rsd).cast("double")


def quantiles(col: str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Approximate quantiles of ``col``: each is a value of the column within n/accuracy ranks."""
    return F.percentile_approx(col, list(probabilities), accuracy)


def hash_sample(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its id.

    The decision depends only on the id and the seed, so the same seed gives the same sample
    whatever the partitioning, file layout or retry.
    """
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(scale))
    return df.where(bucket < F.lit(int(fraction * scale)))
