"""Hourly activity kept by a stream: late lines, a stop and restart, and a batch run twice."""

import datetime
import os

from sql_compare import rows_of_spark
from tidemark.operators.changes import append_changes
from tidemark.queries import streams as queries
from tidemark.sources.platform_lines import parse_platform_records
from tidemark.streaming import platform as streams

ANSWER = "solution u p s Java 1"


def deliver(spark, folder, rows):
    table = spark.createDataFrame([(k, datetime.datetime(2026, 5, 4, hour, 59), line) for k, (hour, line) in rows], "line_id long, received_at timestamp_ntz, line string")
    table.coalesce(1).write.mode("append").parquet(folder)


def test_late_lines_correct_written_hours(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # must not shift hours
    try:
        def run():
            lines = streams.read_lines_stream(spark, landing, max_files_per_trigger=1, schema=streams.ARRIVAL_SCHEMA)
            streams.hourly_activity_stream(lines, work).awaitTermination()
            return {(r.hour[-5:], r.kind): (r.records, r.passed) for r in streams.read_hourly_activity(spark, work).collect()}

        passed, failed = "problem u p c Easy s Passed Java 5", "competition k u p c Easy s Failed Java 5 6"
        deliver(spark, landing, [*enumerate([(9, ANSWER), (9, passed), (10, ANSWER), (10, "EOF")])])
        assert run() == {("09:00", "solution"): (1, 0), ("09:00", "problem"): (1, 1), ("10:00", "solution"): (1, 0)}
        assert run() == run()
        deliver(spark, landing, [*enumerate([(23, failed), (9, ANSWER), (9, ANSWER)], 10)])
        after = run()
        assert after == {("09:00", "solution"): (3, 0), ("09:00", "problem"): (1, 1), ("10:00", "solution"): (1, 0), ("23:00", "competition"): (1, 0)}
        again = spark.read.parquet(f"{work}/rows").where("batch = 1").drop("batch")
        append_changes(spark.createDataFrame(again.collect(), again.schema), f"{work}/rows", 1)
        assert run() == after
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stream_equals_the_batch_counts(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        lines = spark.read.parquet(f"{folder}/platform_lines.parquet")
        batch = streams.hourly_activity(parse_platform_records(lines, more=["received_at"]))
        assert rows_of_spark(queries.stream_hourly_activity(spark, folder)) == rows_of_spark(batch)


def test_no_lines_give_no_hours(spark, tmp_path):
    deliver(spark, f"{tmp_path}/landing", [])
    lines = streams.read_lines_stream(spark, f"{tmp_path}/landing", schema=streams.ARRIVAL_SCHEMA)
    streams.hourly_activity_stream(lines, f"{tmp_path}/work").awaitTermination()
    assert streams.read_hourly_activity(spark, f"{tmp_path}/work").collect() == []
