"""Results that must not depend on how large or how fine a value is."""

from tidemark.operators.admission import admit
from tidemark.operators.ranking import exact_ratio, ties_at_extreme
from tidemark.plans import stores as plan
from tidemark.sources import store_docs


def test_close_fractions_do_not_tie(spark):
    rows = [("a", 299999999, 300000000), ("b", 299999998, 299999999), ("c", 599999996, 599999998)]
    rates = spark.createDataFrame(rows, "name string, passed long, total long")
    lowest = ties_at_extreme(rates.withColumn("r", exact_ratio(rates.passed, rates.total)), "r", largest=False)
    assert sorted(r.name for r in lowest.collect()) == ["b", "c"]


def test_extreme_capacity_stays_in_its_group(spark):
    # Made-up requests; one group reports an absurd number of servers down.
    rows = [("s1", f"r{k:03d}", -400.0 if k == 0 else 0.0, False) for k in range(200)]
    odd = [("s2", "r900", -1e300, False), ("s3", "r901", float(-2 ** 63), False), ("s4", "r902", 1e300, False)]
    table = spark.createDataFrame(rows + odd, "slot string, request_id string, servers_down double, outage boolean")
    served = {r.request_id for r in admit(table, ["slot"]).where("actual_status = '200'").collect()}
    assert served == {r[1] for r in rows} | {"r900", "r901"}


def test_large_and_fine_amounts_count(spark):
    # Made-up store lines.
    amounts = {1: ("1e30", "5"), 2: ("0.00000000001", "0"), 3: ("5", "1e30"), 4: ("0.3", "0.3")}
    lines = [(k, "f", k, f'{{"city": "A", "categories": ["c"], "sales_data": {{"c": {{"revenue": {r}, "cogs": {c}}}}}}}')
             for k, (r, c) in amounts.items()]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    profits = plan.store_profit(store_docs.parse_store_docs(table, keep_exact=True)).collect()
    assert {r.line_id: r["class"] for r in profits} == {1: "profit", 2: "profit", 3: "loss", 4: "loss"}


def test_text_after_a_store_object_is_malformed(spark):
    # Made-up store lines with trailing text.
    tails = ["", ",", "]", "] junk", "], [", " {}", ", 1"]
    lines = [(k, "f", k, '{"city": "A"}' + tail) for k, tail in enumerate(tails)]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    assert {r.line_id for r in store_docs.store_doc_rejects(table).collect()} == {2, 3, 4, 5, 6}
