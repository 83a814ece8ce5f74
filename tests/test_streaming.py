import json

from test_platform import EVENTS
from tidemark.operators.changes import append_changes, newest_rows, start_changes, summed_batches
from tidemark.plans import platform as plan
from tidemark.plans import reports
from tidemark.sources import platform_lines as src
from tidemark.streaming import platform as st

# A few extra invented records so several micro-batches carry work.
MORE = ["problem u5 p9 Heaps Hard s20 Passed Rust 50", "competition k2 u5 p9 Heaps Hard s21 Passed Rust 50 3",
        "solution u5 p9 s20 9", "ping ok", "EOF", "problem u2 p2 Graphs Hard s22 Passed Java 40"]


def deliver(spark, landing, texts, start):
    rows = [(start + i, None, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, st.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def batch_reports(spark, texts):
    recs = src.parse_platform_records(spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string"))
    return {
        "problem": json.loads(reports.problem_report(recs).first().document),
        "competition": json.loads(reports.competition_report(
            plan.competition_leaderboard(plan.competition_points(recs))).first().document),
        "solution": json.loads(reports.solution_report(
            plan.user_upvotes(recs), plan.user_ratings(plan.rating_deltas(recs))).first().document),
    }


def test_drained_streams_equal_batch_across_restart(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    texts = EVENTS + MORE
    deliver(spark, landing, texts[:5], 0)
    deliver(spark, landing, texts[5:9], 5)
    first = st.drain_platform(spark, st.read_lines_stream(spark, landing, max_files_per_trigger=1), work)
    assert {r.report for r in first.collect()} == {"problem", "competition", "solution"}
    deliver(spark, landing, texts[9:], 9)
    final = st.drain_platform(spark, st.read_lines_stream(spark, landing, max_files_per_trigger=1), work)
    got = {r.report: json.loads(r.document) for r in final.collect()}
    assert got == batch_reports(spark, texts)
    routed = st.read_published_topic(spark, f"{work}/topics")
    expected = src.route_lines(spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string"))
    assert sorted(map(tuple, routed.collect())) == sorted(map(tuple, expected.collect()))


def test_leaderboard_upsert_skips_retried_batches(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    deliver(spark, landing, EVENTS, 0)
    lines = st.read_lines_stream(spark, landing)
    st.route_stream(lines, f"{work}/topics", f"{work}/ck/route").awaitTermination()
    topic = st.read_topic(spark, f"{work}/topics", "competition")
    st.leaderboard_upsert_stream(topic, f"{work}/board", f"{work}/ck/board").awaitTermination()
    st.leaderboard_upsert_stream(topic, f"{work}/board", f"{work}/ck/board").awaitTermination()
    read = lambda: {(r.competition_id, r.user_id): r.points for r in st.read_summed_leaderboard(spark, f"{work}/board").collect()}
    assert read() == {("k1", "u1"): 4406, ("k1", "u2"): 100, ("k2", "u3"): 0}
    again = spark.createDataFrame([("k1", "u2", 100)], st.BOARD_SCHEMA)  # the first batch, run again after a failure
    append_changes(again, f"{work}/board", 0)
    assert read()["k1", "u2"] == 100


def test_repeated_batches_count_once(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k string, v bigint"
    batches = [(0, [("x", 1), ("y", 2)]), (1, [("x", 10), ("z", 3)]), (0, [("x", 1), ("y", 2)]), (2, [("y", None)]), (10, [("y", 7)])]
    start_changes(spark, path, schema)
    assert newest_rows(spark, path, ["k"], schema).count() == summed_batches(spark, path, ["k"], schema).count() == 0
    for batch_id, rows in batches:
        append_changes(spark.createDataFrame(rows, schema), path, batch_id)
    start_changes(spark, path, schema)
    assert dict(map(tuple, summed_batches(spark, path, ["k"], schema).collect())) == {"x": 11, "y": None, "z": 3}
    assert dict(map(tuple, newest_rows(spark, path, ["k"], schema).collect())) == {"x": 10, "y": 7, "z": 3}


def test_publish_topics_as_files(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "topics")
    deliver(spark, landing, EVENTS, 0)
    st.publish_topics(st.read_lines_stream(spark, landing), "parquet", {"path": out},
                      str(tmp_path / "ck")).awaitTermination()
    counts = {r.topic: r["count"] for r in st.read_published_topic(spark, out).groupBy("topic").count().collect()}
    assert counts == {"problem": 4, "competition": 4, "solution": 11}
