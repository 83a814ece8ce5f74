"""Structured Streaming for the coding platform: routing to topics and the three consumers.

Topics are folders of a Parquet file sink partitioned by ``topic``: the sink's commit log
makes publishing exactly-once across restarts, and a consumer reading the folder as a
stream sees only committed files. (With a Kafka connector on the classpath, the routed
``topic``/``value`` columns can be written to Kafka instead; see :func:`kafka_frame`.)

Consumers keep their totals in checkpointed streaming state. Each micro-batch appends the rows it changed (see
:mod:`tidemark.operators.changes`), and readers take the newest, so its cost does not grow with the number of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import scoring
from tidemark.operators.changes import append_changes, newest_rows, start_changes, summed_batches
from tidemark.plans import platform as plan
from tidemark.plans import reports
from tidemark.session import checkpointed
from tidemark.sources.platform_lines import parse_platform_records, route_lines
from tidemark.sources.sinks import new_run_id, publish, read_latest

LINE_SCHEMA = "line_id bigint, received_at timestamp, line string"
ARRIVAL_SCHEMA = "line_id bigint, received_at timestamp_ntz, line string"  # arrival times have no zone
HOURLY_SCHEMA = "hour string, kind string, records bigint, passed bigint"
TOPIC_SCHEMA = "line_id bigint, message string, topic string"
BOARD_KEYS = ["competition_id", "user_id"]
BOARD_SCHEMA = "competition_id string, user_id string, points bigint"
USER_SCHEMA = "user_id string, solutions bigint, upvotes bigint, scored bigint, delta_sum decimal(38,15)"
PROBLEM_REPORT_SCHEMA = "most_used_language array<string>, most_difficult_category array<string>, document string"


def read_lines_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                      schema: str = LINE_SCHEMA) -> DataFrame:
    """Platform lines arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_event_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """Lines from a message source as a stream: ``line_id`` and the UTF-8 ``line``.

    For Kafka (``fmt='kafka'``, with the connector on the classpath) the id is built from the
    partition and offset. File sources carry no line offsets, so the id is a hash of the file
    path and the line: stable across restarts, and unique unless a file repeats a line.
    """
    stream = spark.readStream.format(fmt).options(**options).load()
    if fmt == "kafka":
        line_id = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")
        return stream.select(line_id.alias("line_id"), F.col("value").cast("string").alias("line"))
    line_id = F.xxhash64(F.col("_metadata.file_path"), F.col("value"))
    return stream.select(line_id.alias("line_id"), F.col("value").cast("string").alias("line"))


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def route_stream(lines: DataFrame, topics_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Publish every line to its topics as ``topic=<name>`` folders under ``topics_dir``."""
    routed = route_lines(lines)
    writer = routed.writeStream.format("parquet").partitionBy("topic").option("path", topics_dir)
    return _start(writer, checkpoint_dir, available_now)


def kafka_frame(routed: DataFrame) -> DataFrame:
    """Routed rows shaped for a Kafka sink: unkeyed UTF-8 values with a topic column."""
    return routed.select("topic", F.col("message").alias("value"))


def publish_topics(lines: DataFrame, fmt: str, options: dict[str, str], checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Route a stream of lines and publish it: ``fmt='kafka'`` writes each message to the topic
    named in its row (options such as ``kafka.bootstrap.servers`` pass through); any file format
    writes ``topic=<name>`` folders under ``options['path']``."""
    routed = route_lines(lines)
    if fmt == "kafka":
        writer = kafka_frame(routed).writeStream.format("kafka").options(**options)
    else:
        writer = routed.writeStream.format(fmt).partitionBy("topic").options(**options)
    return _start(writer, checkpoint_dir, available_now)


def read_topic(spark: SparkSession, topics_dir: str, topic: str) -> DataFrame:
    """One topic's messages as a stream (``line_id``, ``message``).

    The consumers below take any stream with a line id and a text column, so a Kafka topic read
    with :func:`read_event_stream` works too (pass ``text_col="line"``).
    """
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(topics_dir)
    return stream.where(F.col("topic") == topic).select("line_id", "message")


def read_published_topic(spark: SparkSession, topics_dir: str, topic: str | None = None) -> DataFrame:
    """What the topics hold, read as a table (``line_id, topic, message``)."""
    published = spark.read.schema(TOPIC_SCHEMA).parquet(topics_dir)
    if topic is not None:
        published = published.where(F.col("topic") == topic)
    return published.select("line_id", "topic", "message")


def problem_stats_stream(messages: DataFrame, snapshot_dir: str, checkpoint_dir: str,
                         available_now: bool = True, text_col: str = "message") -> StreamingQuery:
    """Keep per-(language, category) counts as state; after each batch write the report."""
    problems = parse_platform_records(messages, text_col).where(F.col("kind") == "problem")
    state = (problems.groupBy("language", "category")
             .agg(F.count("*").alias("n"), F.count_if(F.col("status") == plan.PASSED).alias("passed")))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        # The report reads the counts several times, and each read of the batch itself loads and saves the whole state again. So they
        # are written first, as one file: there is a row per language and category.
        counted = checkpointed(batch.repartition(1))
        counts = counted.groupBy("language").agg(F.sum("n").alias("problems"))
        rates = (counted.groupBy("category").agg(F.sum("passed").alias("passed"), F.sum("n").alias("total"))
                 .withColumn("pass_rate", F.col("passed") / F.col("total")))
        publish(reports.problem_report_from(counts, rates), snapshot_dir, "json",
                run_id=new_run_id(batch_id), single_file=True)

    writer = state.writeStream.outputMode("complete").foreachBatch(snapshot)
    return _start(writer, checkpoint_dir, available_now)


def _keep(rows: DataFrame, mode: str, path: str, schema: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Append what each micro-batch emits to the folder of changes at ``path``."""
    start_changes(rows.sparkSession, path, schema)
    writer = rows.writeStream.outputMode(mode).foreachBatch(lambda batch, batch_id: append_changes(batch, path, batch_id))
    return _start(writer, checkpoint_dir, available_now)


def leaderboard_stream(messages: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True,
                       text_col: str = "message") -> StreamingQuery:
    """Keep (competition, user) totals as state; each batch writes the changed ones. Read them with :func:`read_leaderboard`."""
    totals = plan.competition_leaderboard(plan.competition_points(parse_platform_records(messages, text_col)))
    return _keep(totals, "update", path, BOARD_SCHEMA, checkpoint_dir, available_now)


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    return newest_rows(spark, path, BOARD_KEYS, BOARD_SCHEMA)


def leaderboard_upsert_stream(messages: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True,
                              text_col: str = "message") -> StreamingQuery:
    """Add each batch's points to the leaderboard without state; a batch that runs again counts once.

    Read the leaderboard with :func:`read_summed_leaderboard`.
    """
    start_changes(messages.sparkSession, path, BOARD_SCHEMA)
    points = plan.competition_points(parse_platform_records(messages, text_col))
    writer = points.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: append_changes(plan.competition_leaderboard(batch), path, batch_id))
    return _start(writer, checkpoint_dir, available_now)


def read_summed_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    return summed_batches(spark, path, BOARD_KEYS, BOARD_SCHEMA)


def user_state(records: DataFrame) -> DataFrame:
    """Per-user sums from which upvotes and ratings follow; nulls where no record applies."""
    kind = F.col("kind")
    delta = F.when(kind.isin("problem", "competition"),
                   scoring.rating_delta(F.col("status"), F.col("difficulty"), F.col("runtime")))
    return (records.select("user_id", "kind", "upvotes", delta.alias("_delta"))
            .groupBy("user_id")
            .agg(F.count_if(kind == "solution").alias("solutions"),
                 plan.whole_sum("upvotes").alias("upvotes"),
                 F.count("_delta").alias("scored"),
                 scoring.exact_sum(F.col("_delta")).cast("decimal(38,15)").alias("delta_sum")))


def user_stats(state: DataFrame) -> DataFrame:
    """``user_id, upvotes, rating, best`` from per-user sums."""
    with_upvotes = state.where(F.col("solutions") > 0).select("user_id", "upvotes")
    best = plan.best_contributors(with_upvotes).select("user_id", F.lit(True).alias("best"))
    profile = state.where((F.col("solutions") > 0) | (F.col("scored") > 0)).select(
        "user_id",
        F.when(F.col("solutions") > 0, F.col("upvotes")).alias("upvotes"),
        F.when(F.col("scored") > 0, scoring.rating_of(F.col("delta_sum"))).alias("rating"))
    return (profile.join(best, "user_id", "left")
            .select("user_id", "upvotes", "rating", F.coalesce("best", F.lit(False)).alias("best")))


def user_stats_stream(messages: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True,
                      text_col: str = "message") -> StreamingQuery:
    """Keep per-user sums from the mixed solution topic; each batch writes the changed users. Read them with :func:`read_user_stats`."""
    return _keep(user_state(parse_platform_records(messages, text_col)), "update", path, USER_SCHEMA, checkpoint_dir, available_now)


def read_user_stats(spark: SparkSession, path: str) -> DataFrame:
    """Upvotes, ratings and best contributors from the latest sums."""
    return user_stats(newest_rows(spark, path, ["user_id"], USER_SCHEMA))


def solution_report_from_users(users: DataFrame) -> DataFrame:
    """The solution consumer's report from the user stats table."""
    upvotes = users.where(F.col("upvotes").isNotNull()).select("user_id", "upvotes")
    ratings = users.where(F.col("rating").isNotNull()).select("user_id", "rating")
    return reports.solution_report(upvotes, ratings)


def drain_platform(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Route ``lines`` (a stream) and run the three consumers until the input is drained.

    Every stream keeps its own checkpoint under ``work``, so calling this again after more
    input arrives (or after a stop) continues where the previous run ended. Returns the
    three reports: ``report`` ('problem', 'competition', 'solution') and ``document``.
    """
    topics, checkpoints = f"{work}/topics", f"{work}/checkpoints"
    route_stream(lines, topics, f"{checkpoints}/route").awaitTermination()
    consumers = [
        problem_stats_stream(read_topic(spark, topics, "problem"), f"{work}/problem_report",
                             f"{checkpoints}/problem"),
        leaderboard_stream(read_topic(spark, topics, "competition"), f"{work}/leaderboard",
                           f"{checkpoints}/competition"),
        user_stats_stream(read_topic(spark, topics, "solution"), f"{work}/users", f"{checkpoints}/solution"),
    ]
    for query in consumers:
        query.awaitTermination()
    return platform_reports(spark, work)


def platform_reports(spark: SparkSession, work: str) -> DataFrame:
    """The three consumer reports from the outputs the streams left under ``work``."""
    problem = read_latest(spark, f"{work}/problem_report", "json", PROBLEM_REPORT_SCHEMA)
    board, users = read_leaderboard(spark, f"{work}/leaderboard"), read_user_stats(spark, f"{work}/users")
    empty_problem = reports.problem_report_from(
        spark.createDataFrame([], "language string, problems bigint"),
        spark.createDataFrame([], "category string, passed bigint, total bigint, pass_rate double"))
    # Before any problem batch has run there is no snapshot; the report of no records stands in.
    problem_doc = (problem.select("document", F.lit(1).alias("_have"))
                   .unionByName(empty_problem.select("document", F.lit(0).alias("_have")))
                   .agg(F.max_by("document", "_have").alias("document")))
    return (problem_doc.select(F.lit("problem").alias("report"), "document")
            .unionByName(reports.competition_report(board).select(F.lit("competition").alias("report"), "document"))
            .unionByName(solution_report_from_users(users).select(F.lit("solution").alias("report"), "document")))


def hourly_activity(records: DataFrame) -> DataFrame:
    """Records and passes per hour of arrival and kind (records with ``received_at``)."""
    at = F.col("received_at").cast("timestamp_ntz").cast("string")
    hour = F.concat(F.substring(at, 1, 13), F.lit(":00"))
    return (records.groupBy(hour.alias("hour"), "kind")
            .agg(F.count("*").alias("records"), F.count_if(F.col("status") == plan.PASSED).alias("passed")))


def hourly_activity_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep the counts of :func:`hourly_activity` current in ``folder``; read them with :func:`read_hourly_activity`.

    A line counts in the hour in which it arrived, however late it comes, so no hour is ever closed: the state is one row per
    hour and kind. Each micro-batch writes only the hours that it changed. Late lines so correct hours written before.
    """
    counts = hourly_activity(parse_platform_records(lines, more=["received_at"]))
    return _keep(counts, "update", f"{folder}/rows", HOURLY_SCHEMA, f"{folder}/checkpoint", available_now)


def read_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The newest counts that :func:`hourly_activity_stream` wrote."""
    return newest_rows(spark, f"{folder}/rows", ["hour", "kind"], HOURLY_SCHEMA)
