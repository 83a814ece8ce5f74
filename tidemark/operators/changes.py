"""A table kept current by the changed rows of each micro-batch.

Every micro-batch appends the rows it changed as plain Parquet in a partition of its own, ``batch=<id>``, and readers take
each key's row of the highest batch. So a batch costs what it changed, not what the table holds, and a batch that is run
again after a failure only repeats equal rows. A folder belongs to one stream and its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def start_changes(spark: SparkSession, path: str, schema: str) -> None:
    """Make sure that ``path`` can be read, also before the first batch."""
    spark.createDataFrame([], f"{schema}, {BATCH} bigint").write.mode("append").partitionBy(BATCH).parquet(path)


def append_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the changed ``rows`` of a micro-batch."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(BATCH).parquet(path)


def newest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row of each key."""
    rows = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return newest.select(*keys, "_row.*").select(*[c for c in rows.columns if c != BATCH])


def summed_batches(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Totals of rows that each batch appended with its own sums; a batch that was written twice counts once.

    A total is null if it is beyond a bigint or one of its parts is null.
    """
    rows = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    once = rows.groupBy(BATCH, *keys).agg(*[F.any_value(v).alias(v) for v in values])
    total = lambda v: F.when(F.count(v) == F.count("*"), F.sum(F.col(v).cast("decimal(19,0)")).try_cast("bigint")).alias(v)
    return once.groupBy(*keys).agg(*map(total, values))
