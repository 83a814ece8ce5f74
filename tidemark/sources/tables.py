"""Table loaders. Every loader takes the folder holding the tables as an argument."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# What a missing CSV value is called while it is read; anything that no value equals, so that empty text stays text.
CSV_NULL = "\0missing\0"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (stored as ``<name>.parquet``) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_text_table(spark: SparkSession, data_dir: str, name: str, tasks: int | None = None) -> DataFrame:
    """Read a table of raw text lines, as stored or spread over ``tasks`` tasks.

    Parsing text is CPU-heavy, so a small table stored as one row group gains from being spread;
    a large one has enough splits, and spreading it would only add a shuffle.
    """
    df = load(spark, data_dir, name)
    return df.repartition(tasks) if tasks else df


def read_table(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "csv") -> DataFrame:
    """Read a CSV table with a header row (or another format).

    With a schema the types are taken as given and the files are read once; without one, CSV types are inferred, which
    costs an extra pass over the files. CSV values may hold quotes (doubled), commas, blanks and line breaks; nothing
    between two commas is null, and "" is empty text. A file with line breaks in values can't be split, so large tables should
    come as several files.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"', nullValue=CSV_NULL)
        reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    elif schema:
        reader = reader.schema(schema)
    return reader.load(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``line_id, file_name, line``.

    ``line_id`` is unique within one read (not dense and not stable across reads); jobs that
    need a stable order should keep an id in the data, as the stored tables do.
    """
    raw = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"))
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "line")
