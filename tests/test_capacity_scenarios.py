"""Capacity scenarios against the admission rule in plain Python, and against the billing job."""

import math
import os
from collections import defaultdict

import pytest

from tidemark.plans import requests as plan
from tidemark.queries import requests
from tidemark.sources.request_log import log_records


def expected(paired):
    groups = defaultdict(list)
    for r in sorted(paired, key=lambda r: r.request_id.encode()):
        groups[r.slot, r.endpoint].append(r.servers_down)
    for n in range(1, 11):
        served = outages = revenue = 0
        for (_, endpoint), down in groups.items():
            up = [d for d in down if d < n]
            here = min(len(up), max(0, n - math.trunc(up[0]))) if up else 0
            served, outages, revenue = served + here, outages + len(down) - len(up), revenue + here * plan.PRICES.get(endpoint, 0)
        yield n, served, len(paired) - served - outages, outages, revenue


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_scenarios_follow_the_admission_rule(spark, data_root, name):
    folder = os.path.join(data_root, name)
    found = [tuple(r) for r in requests.server_capacity_scenarios(spark, folder).orderBy("servers").collect()]
    assert found == [*expected(requests.attach_predictions(spark, folder).collect())]
    billed = requests.client_billing(spark, folder).agg({"cost": "sum"}).first()[0]
    assert found[2][1] == requests.admit_requests(spark, folder).where("actual_status = '200'").count() and found[2][4] == billed


def test_an_empty_log_has_ten_scenarios(spark):
    records = log_records(spark.createDataFrame([], "line_id long, line string"))
    rows = plan.capacity_scenarios(plan.paired_from_winners(plan.slot_winners_and_predictions(records))).collect()
    assert [tuple(r) for r in rows] == [(n, 0, 0, 0, 0) for n in range(1, 11)]


def test_extreme_outage_levels_do_not_stop_a_query(spark):
    """Made-up log lines; a hugely negative level means that more servers are up than there are."""
    lines = ["r1 c1 cart/add t1 -9223372036854775808", "r1 200", "r2 c2 cart/add t2 -1e300", "r2 200", "r3 c3 cart/add t3 0", "r3 200"]
    table = spark.createDataFrame([*enumerate(lines)], "line_id long, line string")
    load = plan.endpoint_slot_load(plan.admitted_from_lines(table))
    assert {(r.slot, r.capacity) for r in load.collect()} == {("t1", 2 ** 63 - 1), ("t2", 2 ** 63 - 1), ("t3", 3)}
    paired = plan.paired_from_winners(plan.slot_winners_and_predictions(log_records(table)))
    assert [r.served for r in plan.capacity_scenarios(paired).collect()] == [3] * 10
