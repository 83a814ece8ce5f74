"""Exact store sums and the causes of losses against Python's decimals."""

import json
import os
from collections import defaultdict
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tidemark.functions.exact import as_double, exact_number
from tidemark.plans import stores as plan
from tidemark.queries import stores
from tidemark.sources.store_docs import parse_store_docs

NUMBERS = ["0", "-0.5", "1000000.00000000001", "-12345678901234567890.00000000000000001", "1.5E0", "-2.5E-3", "1.0E30", "7", "-0",
           "9" * 38, "0." + "0" * 27 + "1", "123.4500"]


def test_numbers_split_exactly(spark):
    rows = spark.createDataFrame([(n,) for n in [*NUMBERS, "1" * 39, "0." + "0" * 28 + "1", "1.0E-40", None]], "n string").select(
        "n", exact_number(F.col("n")).alias("e")).collect()
    with localcontext() as context:
        context.prec = 80
        assert {r.n: r.e and r.e.whole + r.e.rest for r in rows[:len(NUMBERS)]} == {n: Decimal(n) for n in NUMBERS}
    assert [r.e for r in rows[len(NUMBERS):]] == [None] * 4


def test_doubles_keep_the_sign(spark):
    parts = [(Decimal(5), Decimal("-0.25")), (Decimal(-1), Decimal("0." + "9" * 28)), (Decimal(0), Decimal("-2.5")), (Decimal(1), Decimal(-1)), (Decimal(-3), Decimal("-0.5"))]
    table = spark.createDataFrame(parts, "w decimal(38,0), r decimal(37,28)")
    assert [r[0] for r in table.select(as_double(F.col("w"), F.col("r"))).collect()] == [4.75, -1e-28, -2.5, 0.0, -3.5]


def expected(lines):
    """Loss stores of (line_id, line) rows that hold one valid store object each."""
    for line_id, line in lines:
        doc = json.loads(line.strip().rstrip(","), parse_float=Decimal, parse_int=Decimal)
        sales, sums = doc.get("sales_data") or {}, defaultdict(Decimal)
        for category in doc.get("categories") or []:
            entry = sales.get(category) or {}
            if entry.get("revenue") is not None and entry.get("cogs") is not None:
                sums[category] += entry["revenue"] - entry["cogs"]
        net = sum(sums.values(), Decimal(0))
        if sales and not (sums and net > 0):
            worst = min(((n, c) for c, n in sums.items()), default=None)
            yield line_id, (doc.get("city") or "Unknown", float(net), *((worst[1], float(worst[0]), net - worst[0] > 0) if worst else (None, None, False)))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_causes_match_decimal_sums(spark, data_root, name):
    folder = os.path.join(data_root, name)
    ok = {r.line_id for r in stores.parse_store_docs(spark, folder).select("line_id").collect()}
    lines = [(r.line_id, r.line) for r in spark.read.parquet(f"{folder}/store_docs.parquet").select("line_id", "line").collect() if r.line_id in ok]
    with localcontext() as context:
        context.prec = 80
        wanted = dict(expected(lines))
    found = {r.line_id: tuple(r)[1:] for r in stores.loss_store_causes(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for line_id, row in wanted.items():
        assert found[line_id] == pytest.approx(row) if row[3] is None else (found[line_id][0], found[line_id][2], found[line_id][4]) == (row[0], row[2], row[4])
        assert found[line_id][1] == pytest.approx(row[1]) and found[line_id][3] == pytest.approx(row[3])
    losses = stores.store_profit(spark, folder).where("class = 'loss'")
    assert {r.line_id: r.net for r in losses.collect()} == pytest.approx({k: v[1] for k, v in found.items()})


def test_fine_differences_decide(spark):
    """Made-up stores whose nets differ far behind the decimal point."""
    amounts = {1: {"a": ("1000000.00000000001", "1000000")}, 2: {"a": ("1", "1.00000000000000000000000001"), "b": ("0.00000000000000000000000002", "0")},
               3: {"b": ("2", "5"), "a": ("1", "4"), "c": ("5", "0.5")}, 4: {"a": ("3", "3")}, 5: {"b": ("1", "1.00000000000000000001"), "a": ("1", "1.00000000000000000002")}}
    lines = []
    for line_id, sales in amounts.items():
        entries = ", ".join(f'"{c}": {{"revenue": {r}, "cogs": {g}}}' for c, (r, g) in sales.items())
        lines.append((line_id, "f", 1, f'{{"city": "x", "categories": {json.dumps([*sales])}, "sales_data": {{{entries}}}}}'))
    docs = parse_store_docs(spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string"), keep_exact=True)
    assert {r.line_id for r in plan.store_profit(docs).where("class = 'profit'").collect()} == {1, 2}
    found = {r.line_id: (r.worst_category, r.recovers) for r in plan.loss_store_causes(docs).collect()}
    assert found == {3: ("a", True), 4: ("a", False), 5: ("a", False)}
