import random

from pyspark.sql import functions as F

from conftest import lines_frame
from tidemark.operators.admission import admit
from tidemark.plans import requests as plan
from tidemark.plans.requests import admitted_from_lines
from tidemark.sources import request_log as src

# An invented gateway log mixing requests and predictions.
LOG = """r01 c1 cart/add 10:00:00 3.0
r02 c2 cart/add 10:00:00 1.0
r03 c3 cart/add 10:00:00 2.0
r04 c4 cart/add 10:00:00
r05 c2 user/profile 10:00:00 0.0
r06 c1 user/profile 10:00:01 0.0
r07 c1 cart/add 10:00:01 0.0
r9 c3 user/profile 10:00:02 0.0
r10 c3 support/ticket 10:00:02
r01 500
r02 200
r03 500
r04 200
r05 200
r07 200
r9 200
r10 200
r99 200
three token line""".split("\n")


def billing_lines(spark, texts):
    admitted = admitted_from_lines(lines_frame(spark, texts))
    return sorted(r.line for r in plan.billing_lines(plan.client_billing(plan.price_requests(admitted))).collect())


def test_billing_report(spark):
    assert billing_lines(spark, LOG) == ["c1 1/1 0", "c2 1/1 700", "c3 1/2 1700", "c4 0/1 0"]


def test_statuses(spark):
    admitted = {r.request_id: r.actual_status for r in admitted_from_lines(lines_frame(spark, LOG)).collect()}
    assert admitted == {"r01": "500", "r02": "200", "r03": "200", "r04": "500", "r10": "200"}


def test_parsing_and_rejects(spark):
    # Made-up log lines, several deliberately malformed.
    texts = ["r1 c1 a/b s1 3", "r2 c1 a/b s1 NaN", "r3\tc1\ta/b\ts1", "  r4 200  ", "", "   ",
             "x", "a b c", "a b c d e f", "r5 c1 a/b s1 two", "r6 c1 a/b s1 -1.0", "r7 c1 a/b s1 2.5",
             "r8 c1 a/b s1 3d", "r9 c1 a/b s1 inf"]
    lines = lines_frame(spark, texts)
    reqs = {r.line_id: (r.request_id, r.servers_down_text, r.servers_down, r.outage)
            for r in src.request_records(lines).collect()}
    assert reqs == {0: ("r1", "3", 3.0, True), 2: ("r3", "0.0", 0.0, False),
                    10: ("r6", "-1.0", -1.0, False), 11: ("r7", "2.5", 2.5, False)}
    preds = {r.line_id: (r.request_id, r.predicted_status) for r in src.prediction_records(lines).collect()}
    assert preds == {3: ("r4", "200")}
    rejects = {r.line_id: (r.tokens, r.reason) for r in src.request_log_rejects(lines).collect()}
    assert rejects == {1: (5, "servers_down"), 4: (0, "shape"), 5: (0, "shape"), 6: (1, "shape"),
                       7: (3, "shape"), 8: (6, "shape"), 9: (5, "servers_down"), 12: (5, "servers_down"),
                       13: (5, "servers_down")}
    assert len(reqs) + len(preds) + len(rejects) == len(texts)


def test_repeated_ids_and_predictions(spark):
    texts = ["r1 c1 a/b s1 0.0", "r1 c1 a/b s1 0.0", "r1 c2 a/b s2 0.0", "r2 c1 a/b s1 0.0",
             "r1 500", "r1 200", "r1 404"]
    first = {r.request_id: (r.client_id, r.slot) for r in
             plan.first_request_per_slot(src.request_records(lines_frame(spark, texts))).collect()}
    assert first == {"r1": ("c1", "s1")}  # r2 is displaced; r1 keeps its smallest (client, slot)
    winners = plan.slot_winners_and_predictions(src.log_records(lines_frame(spark, texts)))
    paired = plan.paired_from_winners(winners).collect()
    assert [(r.request_id, r.predicted_status) for r in paired] == [("r1", "200")]


def test_outage_spellings_and_unpriced_endpoints(spark):
    texts = ["r1 c1 Cart/Add s 3", "r2 c4 Cart/Add s 4.0", "r3 c2 Cart/Add s 2.5", "r4 c3 Cart/Add s 0",
             "r1 500", "r2 500", "r3 200", "r4 200"]
    priced = {r.request_id: (r.actual_status, r.correct, r.price)
              for r in plan.price_requests(admitted_from_lines(lines_frame(spark, texts))).collect()}
    assert priced == {"r1": ("500", True, 0), "r2": ("500", True, 0), "r3": ("200", True, None),
                      "r4": ("500", False, 0)}
    assert billing_lines(spark, texts) == ["c1 1/1 0", "c2 1/1 0", "c3 0/1 0", "c4 1/1 0"]


def sequential_admission(rows, servers=3):
    """Reference model: walk each group in id order with a counter."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault((r["slot"], r["endpoint"]), []).append(r)
    for members in groups.values():
        capacity, used = None, 0
        for r in sorted(members, key=lambda x: x["request_id"]):
            if r["servers_down"] >= servers:
                out[r["request_id"]] = "500"
                continue
            if capacity is None:
                capacity = servers - int(r["servers_down"])
            used += 1
            out[r["request_id"]] = "200" if used <= capacity else "500"
    return out


def test_admission_matches_sequential_model(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group takes a third of the rows.
        slot, endpoint = ("s0", "e0") if i % 3 == 0 else (f"s{rng.randrange(40)}", f"e{rng.randrange(3)}")
        rows.append({"request_id": f"r{i}", "slot": slot, "endpoint": endpoint,
                     "servers_down": rng.choice([0.0, 1.0, 2.0, 2.5, 3.0, 4.0, -1.0, -0.5])})
    df = spark.createDataFrame(rows, "request_id string, slot string, endpoint string, servers_down double")
    df = df.withColumn("outage", F.col("servers_down") >= 3)
    expected = sequential_admission(rows)
    for buckets in (1, 4, 64):
        got = {r.request_id: r.actual_status for r in admit(df.repartition(5), ["slot", "endpoint"],
                                                             salt_buckets=buckets).collect()}
        assert got == expected
    served = admit(df, ["slot", "endpoint"]).where("actual_status = '200'").groupBy("slot", "endpoint").count()
    assert all(r["count"] <= 4 for r in served.collect())


def test_slot_load_laws(spark):
    admitted = admitted_from_lines(lines_frame(spark, LOG))
    for r in plan.endpoint_slot_load(admitted).collect():
        assert r.served + r.refused == r.requests
        if r.capacity is not None:
            assert r.served == min(r.requests - r.outage_requests, r.capacity)
