"""Round trips: rows written as CSV, text and JSON read back equal."""

import json

from tidemark.plans import medals as plan
from tidemark.sources import request_log
from tidemark.sources.sinks import publish, read_latest
from tidemark.sources.store_docs import parse_store_docs, read_store_lines
from tidemark.sources.tables import read_table, read_text_lines

# A made-up athlete file.
ATHLETE_CSV = "id,name,dob,sport,event,country,coach_id\n1,Ann,2000-01-02,swim,100m,usa,10\n2,Bo,,swim,200m,China,11\n"


def test_csv_athletes_with_and_without_schema(spark, tmp_path):
    path = tmp_path / "athletes_2012.csv"
    path.write_text(ATHLETE_CSV)
    inferred = read_table(spark, str(path))
    typed = read_table(spark, str(path), "id bigint, name string, dob date, sport string, event string, "
                                         "country string, coach_id bigint")
    assert dict(inferred.dtypes)["id"] in ("int", "bigint") and dict(typed.dtypes)["dob"] == "date"
    stacked = plan.athletes_all_years({2012: typed})
    assert sorted(map(tuple, stacked.collect())) == [(1, "ANN", "SWIM", "100M", "USA", 10, 2012),
                                                     (2, "BO", "SWIM", "200M", "CHINA", 11, 2012)]


def test_raw_log_text_round_trip(spark, tmp_path):
    lines = ["r1 c1 a/b s1 1.0", "r1 200", "junk"]
    (tmp_path / "log.txt").write_text("\n".join(lines) + "\n")
    raw = read_text_lines(spark, str(tmp_path / "log.txt"))
    assert sorted(r.line for r in raw.collect()) == sorted(lines)
    assert [r.request_id for r in request_log.request_records(raw).collect()] == ["r1"]


def test_raw_store_export_files(spark, tmp_path):
    docs = ["[", '{"city": "A", "categories": ["x"], "sales_data": {"x": {"revenue": 2, "cogs": 1}}},',
            '{"city": "B", "categories": ["x"], "sales_data": {"x": {"revenue": 1, "cogs": 2}}}', "]"]
    (tmp_path / "export.json").write_text("\n".join(docs) + "\n")
    stores = parse_store_docs(read_store_lines(spark, str(tmp_path / "export.json"), fmt="text"))
    assert sorted(r.city for r in stores.collect()) == ["A", "B"]


def test_published_runs_supersede_without_deleting(spark, tmp_path):
    out = str(tmp_path / "report")
    first = spark.createDataFrame([("Avon", 1, 2)], "city string, profit_stores bigint, loss_stores bigint")
    second = spark.createDataFrame([("Bree", 3, 0)], "city string, profit_stores bigint, loss_stores bigint")
    publish(first, out, "json")
    publish(second, out, "json")
    latest = read_latest(spark, out, "json", "city string, profit_stores bigint, loss_stores bigint")
    assert [tuple(r) for r in latest.collect()] == [("Bree", 3, 0)]
    runs = [p.name for p in (tmp_path / "report").iterdir() if p.name.startswith("run=")]
    assert len(runs) == 2
    files = [p for p in (tmp_path / "report").rglob("part-*.json")]
    assert all(set(json.loads(line)) == {"city", "profit_stores", "loss_stores"}
               for f in files for line in f.read_text().splitlines())
