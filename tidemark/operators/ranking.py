"""Ranking operators: best row per group, top-n per group, and ties at an extreme.

None of them sends a whole group, or a whole table, to one task: the best row per group is a
``min`` over an ordering struct (combined map-side), top-n uses a window whose rank filter
Spark turns into a per-partition limit before the shuffle, and extremes are a scalar
subquery compared with each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Key:
    """One sort key: a column name, its direction and where nulls go."""

    def __init__(self, name: str, descending: bool = False, nulls_last: bool = False):
        self.name, self.descending, self.nulls_last = name, descending, nulls_last

    def order(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()

    def struct_fields(self, i: int) -> list[Column]:
        """Fields whose ascending struct order equals this key's order (numeric when descending)."""
        c = F.col(self.name)
        value = -c if self.descending else c
        null_flag = c.isNull() if self.nulls_last else c.isNotNull()
        return [null_flag.alias(f"_n{i}"), value.alias(f"_k{i}")]


def first_per_group(df: DataFrame, group_cols: Sequence[str], keys: Sequence[Key]) -> DataFrame:
    """The first row of each group in ``keys`` order, via a partial-aggregating ``min``."""
    fields = [f for i, k in enumerate(keys) for f in k.struct_fields(i)]
    rest = [c for c in df.columns if c not in group_cols]
    best = df.groupBy(*group_cols).agg(F.min(F.struct(*fields, F.struct(*rest).alias("_row"))).alias("_b"))
    return best.select(*group_cols, *[F.col(f"_b._row.{c}").alias(c) for c in rest])


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], keys: Sequence[Key], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n in ``keys`` order."""
    w = Window.partitionBy(*group_cols).orderBy(*[k.order() for k in keys])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def exact_ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` (counts below 10**18, part not above whole) as an ordered value without rounding.

    Its 36 decimal places tell any two different fractions of such counts apart.
    """
    step = F.lit(10 ** 18).cast("decimal(19,0)")
    part, whole = part.cast("decimal(19,0)"), whole.cast("decimal(19,0)")
    rest = ((part * step) % whole).cast("decimal(19,0)")
    high, low = F.call_function("div", part * step, whole), F.call_function("div", rest * step, whole)
    return (high.cast("decimal(19,0)") * step + low).cast("decimal(38,0)")


def ties_at_extreme(df: DataFrame, value_col: str, largest: bool = True) -> DataFrame:
    """Rows whose ``value_col`` equals the column's maximum (or minimum), keeping all ties."""
    extreme = df.agg((F.max if largest else F.min)(value_col)).scalar()
    return df.where(F.col(value_col) == extreme)
