"""Store counts kept by a restarted stream and by file deliveries; athlete tallies by games year."""

from pyspark.sql import functions as F

from test_medals import frames
from test_platform import EVENTS
from test_stores import EXPORT
from tidemark.plans import medals as medal_plan
from tidemark.plans import stores as store_plan
from tidemark.sources import store_docs
from tidemark.sources.sinks import read_latest
from tidemark.streaming import medals as medal_merges
from tidemark.streaming import platform as platform_streams
from tidemark.streaming import stores as store_streams

# A second invented export, with one broken line.
EXPORT_B = ['{"city": "Avon", "categories": ["a"], "sales_data": {"a": {"revenue": 5, "cogs": 1}}}',
            '{"city": "Cove", "categories": ["a"], "sales_data": {"a": {"revenue": "5", "cogs": 1}}}',
            '{"city": "Cove", "categories": ["a"], "sales_data": {"a": {"revenue": 1, "cogs": 5}}}']


def store_rows(spark, texts, file_name, start):
    rows = [(start + i, file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, store_streams.STORE_LINE_SCHEMA)


def batch_counts(df):
    parsed = store_docs.parse_store_docs(df, keep_exact=True)
    return sorted(map(tuple, store_plan.city_profit_counts(store_plan.store_profit(parsed)).collect()))


def test_city_counts_stream_survives_a_restart(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    a, b = store_rows(spark, EXPORT, "a.json", 0), store_rows(spark, EXPORT_B, "b.json", 100)

    def run():
        stream = store_streams.read_store_lines_stream(spark, landing, max_files_per_trigger=1)
        for query in store_streams.city_counts_stream(stream, f"{work}/cities", f"{work}/rejects", f"{work}/ck"):
            query.awaitTermination()

    a.coalesce(1).write.mode("append").parquet(landing)
    run()
    b.coalesce(1).write.mode("append").parquet(landing)
    run()
    got = sorted(map(tuple, store_streams.read_city_counts(spark, f"{work}/cities").collect()))
    assert got == batch_counts(a.unionByName(b))
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert [(r.line_id, r.reason) for r in rejects] == [(101, "bad_field")]


def test_file_deliveries_merge_once(spark, tmp_path):
    table = str(tmp_path / "cities")
    a, b = store_rows(spark, EXPORT, "a.json", 0), store_rows(spark, EXPORT_B, "b.json", 100)
    for delivery in (b, a, b, a.unionByName(b)):
        store_streams.merge_export_files(delivery, table)
    got = {r.city: (r.profit_stores, r.loss_stores, r.files)
           for r in store_streams.read_merged_cities(spark, table).collect()}
    expected = {c: (p, q) for c, p, q in batch_counts(a.unionByName(b))}
    assert {c: v[:2] for c, v in got.items()} == expected
    assert got["Avon"][2] == 2 and got["Cove"][2] == 1


def test_games_year_merges(spark, tmp_path):
    by_year, medals, _ = frames(spark)
    table = str(tmp_path / "tally")
    for year in (2020, 2012, 2016, 2020):
        medal_merges.merge_games_year(table, by_year[year], year, medals)
    got = {(r.id, r.sport): (r.total_points, r.years) for r in medal_merges.read_tally(spark, table).collect()}
    athletes = medal_plan.athletes_all_years(by_year)
    expected = medal_plan.athlete_tally(medal_plan.athlete_medals(athletes, medal_plan.scored_medals(medals)))
    assert {k: v[0] for k, v in got.items()} == {(r.id, r.sport): r.total_points for r in expected.collect()}
    assert all(v[1] == 1 for v in got.values())


def test_text_event_stream(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part-0.txt").write_text("problem u1 p1 Arrays Easy s1 Passed Python 100\nEOF\n")
    stream = platform_streams.read_event_stream(spark, "text", {"path": str(tmp_path / "in")})
    query = (stream.writeStream.format("memory").queryName("text_events")
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.line for r in spark.table("text_events").collect()) == [
        "EOF", "problem u1 p1 Arrays Easy s1 Passed Python 100"]
    assert spark.table("text_events").where(F.col("line_id").isNull()).count() == 0


def test_consumer_reads_a_text_event_stream(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part-0.txt").write_text("\n".join(EVENTS) + "\n")
    stream = platform_streams.read_event_stream(spark, "text", {"path": str(tmp_path / "in")})
    platform_streams.problem_stats_stream(stream, str(tmp_path / "snap"), str(tmp_path / "ck"),
                                          text_col="line").awaitTermination()
    snap = read_latest(spark, str(tmp_path / "snap"), "json",
                       "most_used_language array<string>, most_difficult_category array<string>, document string").first()
    assert snap.most_used_language == ["Java", "Python"] and snap.most_difficult_category == ["Graphs", "Trees"]
