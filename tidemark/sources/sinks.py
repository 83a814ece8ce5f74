"""Versioned, append-only outputs.

A job never deletes or overwrites an output folder. Each run writes a new sub-folder
``run=<sortable id>`` under the output location, and readers take the newest one. A rerun
therefore replaces the visible result (same content for the same input) while earlier runs
stay readable, and an interrupted run is never seen because only runs with Spark's mark of a
finished write count.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RUN = "run"


def new_run_id(sequence: int | None = None) -> str:
    """A run id that sorts after earlier ones: a sequence number, or the current time."""
    prefix = f"v{sequence:016d}" if sequence is not None else f"t{time.time_ns():020d}"
    return f"{prefix}-{uuid.uuid4().hex[:8]}"


def run_path(out_dir: str, run_id: str) -> str:
    return f"{out_dir.rstrip('/')}/{RUN}={run_id}"


def publish(df: DataFrame, out_dir: str, fmt: str = "parquet", run_id: str | None = None,
            single_file: bool = False) -> str:
    """Write ``df`` as a new run under ``out_dir``; return the run's folder."""
    path = run_path(out_dir, run_id or new_run_id())
    data = df.coalesce(1) if single_file else df
    data.write.mode("errorifexists").format(fmt).save(path)
    return path


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The newest run folder whose write was committed, or None. A run without rows counts too."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{RUN}=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def read_latest(spark: SparkSession, out_dir: str, fmt: str = "parquet",
                schema: StructType | str | None = None) -> DataFrame:
    """The newest run under ``out_dir``; without one, an empty table if there is a schema."""
    newest = latest_run(spark, out_dir)
    if newest is None:
        if schema is None:
            raise FileNotFoundError(f"no committed run under {out_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(newest)
