

from tidemark.plans import stores as plan
from tidemark.sources import store_docs as src

# A small invented export (a JSON array laid out one store per line).
EXPORT = [
    "[",
    '{"city": "Avon", "categories": ["a", "b"], "sales_data": {"a": {"revenue": 100, "cogs": 40}, "b": {"revenue": 10, "cogs": 30}}},',
    '{"city": "Avon", "categories": ["a"], "sales_data": {"a": {"revenue": 50, "cogs": 50}}},',
    '{"city": "Avon", "categories": ["a"], "sales_data": {"a": {"revenue": 90}, "z": {"revenue": 99, "cogs": 1}}},',
    '{"city": "Bree", "categories": ["a", "a", "b"], "sales_data": {"a": {"revenue": 30, "cogs": 10}, "b": {"revenue": 0, "cogs": 30}}},',
    '{"categories": ["a", "q"], "sales_data": {"a": {"revenue": 1, "cogs": 2}}},',
    '{"city": "Bree", "categories": ["a"], "sales_data": {"a": {"revenue": 9, "cogs": 1}}}',
    "]",
]


def store_lines(spark, texts, file_name="export.json"):
    rows = [(i, file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def counts(spark, texts):
    stores = src.parse_store_docs(store_lines(spark, texts), keep_exact=True)
    return {r.city: (r.profit_stores, r.loss_stores)
            for r in plan.city_profit_counts(plan.store_profit(stores)).collect()}


def test_city_counts_read_every_store_including_the_last(spark):
    assert counts(spark, EXPORT) == {"Avon": (1, 2), "Bree": (2, 0), "Unknown": (0, 1)}


def test_empty_sales_is_no_data_and_not_counted(spark):
    texts = ['{"city": "Cove", "categories": ["a"], "sales_data": {}}',
             '{"city": "Cove", "categories": ["a"]}',
             '{"city": "Dell", "categories": ["a"], "sales_data": {"a": {"revenue": 2, "cogs": 1}}}']
    stores = src.parse_store_docs(store_lines(spark, texts), keep_exact=True)
    classes = {r.line_id: r["class"] for r in plan.store_profit(stores).collect()}
    assert classes == {0: "no_data", 1: "no_data", 2: "profit"}
    assert counts(spark, texts) == {"Dell": (1, 0)}


def test_null_city_defaults_and_city_text_is_exact(spark):
    texts = ['{"city": null, "categories": ["a"], "sales_data": {"a": {"revenue": 2, "cogs": 1}}}',
             '{"city": " Avon", "categories": ["a"], "sales_data": {"a": {"revenue": 2, "cogs": 1}}}',
             '{"city": "avon", "categories": ["a"], "sales_data": {"a": {"revenue": 2, "cogs": 1}}}']
    assert counts(spark, texts) == {"Unknown": (1, 0), " Avon": (1, 0), "avon": (1, 0)}


def test_break_even_uses_exact_decimals(spark):
    # 0.1 + 0.2 - 0.3 is 5.5e-17 in floating point but exactly 0: a loss.
    texts = ['{"city": "E", "categories": ["a", "b", "c"], "sales_data": {"a": {"revenue": 0.1, "cogs": 0},'
             ' "b": {"revenue": 0.2, "cogs": 0}, "c": {"revenue": 0, "cogs": 0.3}}}']
    stores = src.parse_store_docs(store_lines(spark, texts), keep_exact=True)
    row = plan.store_profit(stores).first()
    assert row["class"] == "loss" and row["net"] == 0.0 and row["usable_entries"] == 3


def test_rejects_and_skips(spark):
    # Made-up export lines, several deliberately broken.
    texts = ["", "  [", "]", "  ,",
             '{"city": "A", "categories": ["a"], "sales_data": {"a": {"revenue": "12", "cogs": 1}}},',
             '{"city": "A", "categories": ["a"], "sales_data": {"a": {"revenue": 1',
             '{"city": 12, "categories": ["a"]}',
             '{"city": "A", "categories": "a"}',
             '{"city": "A", "categories": [1]}',
             '{"city": "A", "sales_data": {"a": 5}}',
             '[{"city": "A"}]', '{"city": "A"} {"city": "B"}', '{"city": "A"}, {"city": "B"},', '{"city": "A"} x',
             '  {"city": "Ok", "categories": ["a"], "sales_data": {"a": {"revenue": 3, "cogs": null}}},  ']
    lines = store_lines(spark, texts)
    rejects = {r.line_id: r.reason for r in src.store_doc_rejects(lines).collect()}
    assert rejects == {4: "bad_field", 5: "malformed", 6: "bad_field", 7: "bad_field", 8: "bad_field",
                       9: "bad_field", 10: "malformed", 11: "malformed", 12: "malformed", 13: "malformed"}
    accepted = src.parse_store_docs(lines).collect()
    assert [r.line_id for r in accepted] == [14]
    assert accepted[0].sales_data["a"].revenue == 3.0 and accepted[0].sales_data["a"].cogs is None
    # accepted + rejected + skipped = all lines
    assert len(accepted) + len(rejects) + 4 == len(texts)


def test_json_lines_and_key_order(spark):
    texts = ['{"sales_data": {"a": {"cogs": 1, "revenue": 5}}, "categories": ["a"], "city": "J"}',
             '{"city": "J", "categories": ["a"], "sales_data": {"a": {"revenue": 1, "cogs": 5}}}']
    assert counts(spark, texts) == {"J": (1, 1)}


def test_usable_sales_positions_and_net(spark):
    stores = src.parse_store_docs(store_lines(spark, EXPORT), keep_exact=True)
    rows = {(r.line_id, r.position): (r.category, r.net) for r in plan.usable_store_sales(stores).collect()}
    assert rows[(4, 1)] == ("a", 20.0) and rows[(4, 2)] == ("a", 20.0) and rows[(4, 3)] == ("b", -30.0)
    assert (3, 1) not in rows  # revenue without cogs
    assert (5, 2) not in rows  # listed category without a sales entry


def test_category_net_by_city_matches_brute_force(spark):
    stores = src.parse_store_docs(store_lines(spark, EXPORT), keep_exact=True)
    got = {(r.city, r.category): (r.entries, r.stores, r.net_total)
           for r in plan.category_net_by_city(stores).collect()}
    expected = {}
    cities = {r.line_id: r.city for r in stores.collect()}
    for r in plan.usable_store_sales(stores).collect():
        key = (cities[r.line_id], r.category)
        entries, ids, net = expected.get(key, (0, set(), 0.0))
        expected[key] = (entries + 1, ids | {r.line_id}, net + r.net)
    assert got == {k: (e, len(ids), n) for k, (e, ids, n) in expected.items()}


def test_counts_do_not_depend_on_partitioning(spark):
    lines = store_lines(spark, EXPORT)
    one = plan.city_profit_counts(plan.store_profit(src.parse_store_docs(lines.coalesce(1), keep_exact=True)))
    many = plan.city_profit_counts(plan.store_profit(src.parse_store_docs(lines.repartition(7), keep_exact=True)))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
