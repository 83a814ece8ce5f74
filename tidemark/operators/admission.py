"""Capacity admission: serve the first ``capacity`` requests of each group in id order.

Within a group (for example a slot and endpoint), an outage row is refused and neither sets
nor uses capacity. The first other row fixes ``capacity = servers - trunc(servers_down)``; the
n-th non-outage row is served exactly when n <= capacity.

Plan, built to survive one group holding a large share of all rows:

1. Rows are ranked inside (group, outage, salt) sub-groups, so a hot group is spread over
   ``salt_buckets`` tasks (by default as many as the job's shuffle partitions).
2. A row's rank in its group is at least its rank in its sub-group, and no capacity exceeds
   ``bound = servers - trunc(min servers_down)``. Only non-outage rows whose sub-group rank is
   within the bound can be served; call them survivors.
3. A second window puts a group's survivors (at most ``bound x salt_buckets`` rows) in one
   partition and leaves every other row spread by its salt. Among survivors the row number
   is the rank in the group, and the group's first non-outage row is always a survivor, so
   its ``servers_down`` fixes the capacity there.

Both windows run in one flow: no branch recomputes the input and no row is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def capacity_of(first_servers_down: Column, servers: int) -> Column:
    """``servers`` minus the servers down, truncated toward zero, as a double of any size.

    Doubles of 2**53 and beyond have no fraction, so they are taken as they are.
    """
    down = first_servers_down.cast("double")
    whole = F.when(F.abs(down) < 2.0 ** 53, down.try_cast("bigint").cast("double")).otherwise(down)
    return F.lit(float(servers)) - whole


def capacity_bound_of(rows: DataFrame, down_col: str = "servers_down", servers: int = 3) -> Column:
    """The largest capacity any group of ``rows`` (non-outage rows) can have.

    A scalar subquery: Spark evaluates it once, inside the same query, before the filter
    that uses it.
    """
    lowest = rows.agg(F.min(down_col).alias("m")).scalar()
    return F.coalesce(capacity_of(lowest, servers), F.lit(float(servers)))


def admit(rows: DataFrame, group_cols: Sequence[str], order_col: str = "request_id",
          down_col: str = "servers_down", outage_col: str = "outage", servers: int = 3,
          salt_buckets: int | None = None, status_col: str = "actual_status",
          capacity_bound: Column | None = None) -> DataFrame:
    """Add ``status_col`` ('200' served, '500' refused) to every row of ``rows``.

    ``order_col`` must be unique within a group; ties would make "first" ambiguous.
    ``capacity_bound`` (a column, usually a scalar subquery) must be at least every group's
    capacity; by default it comes from ``rows`` themselves. Callers that can bound it from a
    cheaper input (such as all parsed requests) should pass that instead.
    ``salt_buckets`` defaults to the session's shuffle partition count (at least 32), which is
    sized to the data, so a hot group is split as finely as the rest of the job.
    """
    group = list(group_cols)
    if salt_buckets is None:
        salt_buckets = max(32, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bound = capacity_bound if capacity_bound is not None else capacity_bound_of(
        rows.where(~F.col(outage_col)), down_col, servers)
    salt = F.pmod(F.xxhash64(order_col), F.lit(salt_buckets))
    by_sub_group = Window.partitionBy(*group, outage_col, "_salt").orderBy(order_col)
    ranked = (rows.withColumn("_salt", salt)
              .withColumn("_sub_rank", F.row_number().over(by_sub_group)))
    survivor = ~F.col(outage_col) & (F.col("_sub_rank") <= bound)
    leaders = Window.partitionBy(*group, "_bucket").orderBy(order_col)
    staged = ranked.withColumn("_bucket", F.when(survivor, F.lit(-1)).otherwise(F.col("_salt")))
    decided = (staged.withColumn("_rank", F.row_number().over(leaders))
               .withColumn("_first_down", F.first(down_col).over(leaders)))
    served = (F.col("_bucket") == -1) & (F.col("_rank") <= capacity_of(F.col("_first_down"), servers))
    return decided.select(*rows.columns, F.when(served, "200").otherwise("500").alias(status_col))
