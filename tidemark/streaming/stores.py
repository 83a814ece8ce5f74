"""Incremental store counts: a stream of export lines, and merges of delivered export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import append_changes, newest_rows, start_changes
from tidemark.plans import stores as plan
from tidemark.sources import store_docs as src

STORE_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
CITY_SCHEMA = "city string, profit_stores bigint, loss_stores bigint"


def read_store_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STORE_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def city_counts_stream(lines: DataFrame, path: str, rejects_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Keep profit/loss counts per city as state and quarantine rejected lines.

    Two queries share the source: the counts (each batch writes the changed cities to ``path``; read them with
    :func:`read_city_counts`) and the rejects (an exactly-once Parquet file sink).
    """
    stores = src.parse_store_docs(lines, keep_exact=True)
    counts = plan.city_profit_counts(plan.store_profit(stores))
    start_changes(lines.sparkSession, path, CITY_SCHEMA)

    def start(writer, name):
        writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    keep = counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: append_changes(batch, path, batch_id))
    return [start(keep, "counts"),
            start(src.store_doc_rejects(lines).writeStream.format("parquet").option("path", rejects_dir), "rejects")]


def read_city_counts(spark: SparkSession, path: str) -> DataFrame:
    return newest_rows(spark, path, ["city"], CITY_SCHEMA)


def _delivered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{CITY_SCHEMA}, file_name string").parquet(path)


def merge_export_files(lines: DataFrame, path: str) -> None:
    """Add the counts of newly delivered export files, however many, in one job; files merged before are skipped.

    Counts are kept for each file and city, so the rows themselves tell which files were merged. One writer at a time is assumed.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], f"{CITY_SCHEMA}, file_name string").write.mode("append").parquet(path)
    new = lines.join(_delivered(spark, path).select("file_name").distinct(), "file_name", "left_anti")
    profits = plan.store_profit(src.parse_store_docs(new, keep_exact=True), "file_name")
    plan.city_profit_counts(profits, "file_name").write.mode("append").parquet(path)


def read_merged_cities(spark: SparkSession, path: str) -> DataFrame:
    """Counts per city over all merged files; ``files`` is how many of them had a counted store there."""
    return _delivered(spark, path).groupBy("city").agg(
        F.sum("profit_stores").alias("profit_stores"), F.sum("loss_stores").alias("loss_stores"), F.count("*").alias("files"))
