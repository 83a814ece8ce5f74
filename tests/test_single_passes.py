"""Jobs read their lines no more often than they must, and figures come from what the jobs wrote."""

from conftest import lines_frame
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws
from tidemark.plans import jobs, requests
from tidemark.sources.sinks import read_latest
from tidemark.streaming import platform as streams

# Made-up lines.
STORES = ["[", '{"city": "Rome", "categories": ["a"], "sales_data": {"a": {"revenue": 5, "cogs": 2}}},', '{"city": 3}', "broken", "]"]
LOG = ["r1 c1 cart/add t 0", "r1 200", "r2 c2 cart/add t 1.5", "r2 500", "r3"]


def counted(lines, column="line"):
    """``lines`` and a counter of how many of them were read."""
    seen = lines.sparkSession.sparkContext.accumulator(0)

    def see(text):
        seen.add(1)
        return text

    return lines.withColumn(column, F.udf(see, "string").asNondeterministic()(column)), seen


def test_the_store_job_reads_each_line_once(spark, tmp_path):
    lines = lines_frame(spark, STORES).select("line_id", F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), "line")
    lines, seen = counted(lines)
    report = jobs.store_report_job(lines, str(tmp_path))
    assert seen.value == len(STORES)
    assert [tuple(r) for r in report.collect()] == [("Rome", 1, 0)]
    rejects = jobs.quarantine(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [tuple(r) for r in rejects] == [(2, "f", 1, '{"city": 3}', "bad_field"), (3, "f", 1, "broken", "malformed")]


def test_the_request_job_reads_each_line_for_the_bills_and_for_the_rejects(spark, tmp_path):
    lines, seen = counted(lines_frame(spark, LOG))
    report = jobs.billing_report_job(lines, str(tmp_path))
    assert seen.value == 2 * len(LOG)
    assert sorted(tuple(r) for r in report.collect()) == [("c1", 1, 1, 700), ("c2", 0, 1, 700)]


def test_admission_reads_each_line_once(spark):
    """The bound of all capacities and the admission share one pass, also with repeated, empty and missing lines."""
    texts = [*LOG, *LOG, "", None, "r4 c1 cart/add t -1.0", "r4 200", "r5 c3 cart/add t 3", "r5 500", "r6 c4 cart/add t x"]
    lines, seen = counted(lines_frame(spark, texts))
    admitted = requests.admitted_from_lines(lines).select("request_id", "client_id", "predicted_status", "actual_status").collect()
    assert seen.value == len(texts)
    assert sorted(map(tuple, admitted)) == [("r1", "c1", "200", "200"), ("r2", "c2", "500", "200"), ("r5", "c3", "500", "500")]
    assert requests.admitted_from_lines(lines_frame(spark, ["ping"])).count() == 0


def test_problem_counts_update_their_state_once(spark, tmp_path):
    """Each micro-batch loads and saves the counts once, however often its report reads them; lines without a problem give an empty report."""
    for name, texts, expected in (
            ("some", ["problem a p math Easy s Passed Java 1", "problem a p math Easy s Failed C 1", "problem a p x Easy s Passed C 1", "ping", ""],
             (["C"], ["math"])), ("none", ["ping"], ([], []))):
        spark.createDataFrame([*enumerate(texts)], "line_id long, message string").withColumn("topic", F.lit("problem")).write.parquet(f"{tmp_path}/{name}/topics")
        messages = streams.read_topic(spark, f"{tmp_path}/{name}/topics", "problem")
        query = streams.problem_stats_stream(messages, f"{tmp_path}/{name}/report", f"{tmp_path}/{name}/checkpoint")
        query.awaitTermination()
        assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress) == (3 if name == "some" else 0)
        report = read_latest(spark, f"{tmp_path}/{name}/report", "json", streams.PROBLEM_REPORT_SCHEMA).first()
        assert (report.most_used_language, report.most_difficult_category) == expected


def test_only_white_space_at_the_ends_is_stripped(spark):
    texts = {"\t a  b \r\n\f\v": "a  b", " \n": "", "a \u2028": "a \u2028", "\u00a0a ": "\u00a0a"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws(F.col("t")).alias("s")).collect()
    assert {r.t: r.s for r in rows} == texts
