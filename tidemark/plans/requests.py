"""The request job: deduplicate, pair predictions, admit under capacity, price and bill.

Order matters: deduplication runs before pairing (a request without a prediction still
displaces its duplicates) and pairing before admission (an unpaired request uses no
capacity). Request ids compare as text, so 'r10' precedes 'r9'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.admission import admit, capacity_bound_of, capacity_of
from tidemark.sources import request_log
from tidemark.sources.request_log import SERVERS

# List price of a served request per endpoint (exact, case-sensitive endpoint text).
PRICES = {
    "user/profile": 100,
    "user/settings": 200,
    "order/history": 300,
    "order/checkout": 400,
    "product/details": 500,
    "product/search": 600,
    "cart/add": 700,
    "cart/remove": 800,
    "payment/submit": 900,
    "support/ticket": 1000,
}

KEPT = ["request_id", "client_id", "slot", "endpoint", "servers_down", "outage"]


def _slot_winners(requests: DataFrame) -> DataFrame:
    """Per (client, slot): the request with the smallest id as text, then endpoint and servers."""
    return (requests.groupBy("client_id", "slot")
            .agg(F.min(F.struct("request_id", "endpoint", "servers_down_text",
                                "servers_down", "outage")).alias("w"))
            .select("client_id", "slot", "w.request_id", "w.endpoint", "w.servers_down", "w.outage"))


def first_request_per_slot(requests: DataFrame) -> DataFrame:
    """One request per (client, slot): the smallest request id as text, then one row per id.

    Both steps are ``min`` over a struct, which aggregates partially before each shuffle, so a
    client sending a large share of all requests is combined map-side.
    """
    per_id = (_slot_winners(requests).groupBy("request_id")
              .agg(F.min(F.struct("client_id", "slot", "endpoint", "servers_down", "outage")).alias("w")))
    return per_id.select("request_id", "w.client_id", "w.slot", "w.endpoint", "w.servers_down", "w.outage")


def admit_requests(paired: DataFrame, capacity_bound: Column | None = None,
                   servers: int = SERVERS) -> DataFrame:
    """Status 200 or 500 per paired request from its (slot, endpoint) capacity."""
    admitted = admit(paired, ["slot", "endpoint"], servers=servers, capacity_bound=capacity_bound)
    return admitted.select("request_id", "client_id", "slot", "endpoint", "servers_down",
                           "predicted_status", "actual_status", "outage")


def price_requests(admitted: DataFrame, prices: dict[str, int] | None = None) -> DataFrame:
    """List price for served requests (null when the endpoint is unlisted), 0 for refused ones."""
    table = prices or PRICES
    price_map = F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])
    price = (F.when(F.col("actual_status") == "200", F.try_element_at(price_map, F.col("endpoint")).cast("bigint"))
             .otherwise(F.lit(0).cast("bigint")))
    return admitted.select("request_id", "client_id", "endpoint", "actual_status",
                           (F.col("predicted_status") == F.col("actual_status")).alias("correct"),
                           price.alias("price"))


def client_billing(priced: DataFrame) -> DataFrame:
    """Correct predictions, admitted requests and total bill per client."""
    return (priced.groupBy("client_id")
            .agg(F.count_if("correct").alias("correct"), F.count("*").alias("total"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("cost")))


def billing_lines(billing: DataFrame) -> DataFrame:
    """'client correct/total cost' text lines; the fraction is never reduced."""
    return billing.select(F.format_string("%s %d/%d %d", "client_id", "correct", "total", "cost").alias("line"))


def whole_capacity(first_down: Column, servers: int) -> Column:
    """A group's capacity as a bigint; the largest one stands for all beyond it."""
    capacity = capacity_of(first_down, servers)
    return F.when(capacity < 2.0 ** 63, capacity.try_cast("bigint")).when(capacity.isNotNull(), F.lit(2 ** 63 - 1))


def endpoint_slot_load(admitted: DataFrame, servers: int = SERVERS) -> DataFrame:
    """Requests, outages, capacity and served/refused counts per (slot, endpoint)."""
    first_down = F.min_by(F.when(~F.col("outage"), F.col("servers_down")),
                          F.when(~F.col("outage"), F.col("request_id")))
    return (admitted.groupBy("slot", "endpoint")
            .agg(F.count("*").alias("requests"),
                 F.count_if("outage").alias("outage_requests"),
                 whole_capacity(first_down, servers).alias("capacity"),
                 F.count_if(F.col("actual_status") == "200").alias("served"),
                 F.count_if(F.col("actual_status") == "500").alias("refused")))


def prediction_accuracy_by_endpoint(priced: DataFrame) -> DataFrame:
    """How often the logged prediction matched the admitted status, per endpoint."""
    return (priced.groupBy("endpoint")
            .agg(F.count("*").alias("requests"), F.count_if("correct").alias("correct"),
                 F.count_if(F.col("actual_status") == "200").alias("served"))
            .select("endpoint", "requests", "correct",
                    (F.col("correct") / F.col("requests")).alias("accuracy"), "served"))


def prediction_confusion(admitted: DataFrame) -> DataFrame:
    """Counts of (logged prediction, admitted status) pairs."""
    return admitted.groupBy("predicted_status", "actual_status").agg(F.count("*").alias("requests"))


def client_revenue_by_endpoint(priced: DataFrame) -> DataFrame:
    """Each client's bill broken down by endpoint."""
    return (priced.groupBy("client_id", "endpoint")
            .agg(F.count("*").alias("requests"),
                 F.count_if(F.col("actual_status") == "200").alias("served"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue")))


def slot_refusal_timeline(admitted: DataFrame, minute_chars: int = 16) -> DataFrame:
    """Served, refused and outage requests per minute and endpoint.

    The minute is the slot text cut to ``minute_chars`` characters ('2026-05-04T12:00'), so
    flash-sale minutes and their refusals stand out.
    """
    minute = F.substring("slot", 1, minute_chars)
    return (admitted.groupBy(minute.alias("minute"), "endpoint")
            .agg(F.count("*").alias("requests"),
                 F.count_if(F.col("actual_status") == "200").alias("served"),
                 F.count_if(F.col("actual_status") == "500").alias("refused"),
                 F.count_if("outage").alias("outage_requests")))


def duplicate_request_share(requests: DataFrame, first: DataFrame) -> DataFrame:
    """Per client: parsed request lines, requests kept by deduplication, and the displaced share."""
    logged = requests.groupBy("client_id").agg(F.count("*").alias("request_lines"))
    kept = first.groupBy("client_id").agg(F.count("*").alias("kept"))
    joined = logged.join(kept, "client_id", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    return joined.select("client_id", "request_lines", "kept",
                         ((F.col("request_lines") - F.col("kept")) / F.col("request_lines")).alias("displaced_share"))


def admitted_from_lines(lines: DataFrame) -> DataFrame:
    """Parse, deduplicate, pair and admit the requests of a gateway log (``line_id, line``)."""
    return admitted_from_winners(slot_winners_and_predictions(request_log.log_records(lines)))


def admitted_from_winners(winners: DataFrame) -> DataFrame:
    """Pair and admit requests. The winners are read twice: for a bound of all capacities, and to be admitted."""
    return admit_requests(paired_from_winners(winners), capacity_bound=winners_capacity_bound(winners))


def slot_winners_and_predictions(records: DataFrame) -> DataFrame:
    """First stage of pairing, from one pass over the tagged log records.

    One grouping handles both kinds: requests by (client, slot), keeping the smallest
    (request id, endpoint, servers) struct; predictions by request id, keeping the smallest
    status. Both combine map-side before the shuffle. Each kind leaves the other's fields null, so
    one struct serves both, and all that reads the winners can share one shuffle.
    """
    is_request = F.col("kind") == "request"
    first = F.struct(F.when(is_request, F.col("request_id")).alias("request_id"), "endpoint", "servers_down_text", "servers_down",
                     "outage", "predicted_status")
    grouped = (records.groupBy(is_request.alias("_is_request"),
                               F.when(is_request, F.col("client_id")).otherwise(F.col("request_id")).alias("_a"),
                               F.when(is_request, F.col("slot")).alias("_b"))
               .agg(F.min(first).alias("_first")))
    return grouped.select(
        F.when(F.col("_is_request"), F.col("_first.request_id")).otherwise(F.col("_a")).alias("request_id"),
        F.when(F.col("_is_request"), F.struct(F.col("_a").alias("client_id"), F.col("_b").alias("slot"),
                                              "_first.endpoint", "_first.servers_down", "_first.outage")).alias("w"),
        F.col("_first.predicted_status").alias("p"))


def paired_from_winners(winners: DataFrame) -> DataFrame:
    """Second stage: per request id, the smallest (client, slot) winner and the smallest
    predicted status, from one grouping; ids missing either are dropped."""
    grouped = winners.groupBy("request_id").agg(F.min("w").alias("w"), F.min("p").alias("predicted_status"))
    return (grouped.where(F.col("w").isNotNull() & F.col("predicted_status").isNotNull())
            .select("request_id", "w.client_id", "w.slot", "w.endpoint", "w.servers_down", "w.outage",
                    "predicted_status"))


def winners_capacity_bound(winners: DataFrame, servers: int = SERVERS) -> Column:
    """A capacity bound from the per-slot winners (every paired request is one of them).

    Predictions have no ``w.outage``, so the filter drops them too. A test of ``w`` itself would be moved below the grouping, and
    then Spark would parse and shuffle the log a second time instead of reading the winners' shuffle again.
    """
    return capacity_bound_of(winners.where(~F.col("w.outage")).select(F.col("w.servers_down").alias("servers_down")),
                             "servers_down", servers)


def client_retry_bursts(records: DataFrame) -> DataFrame:
    """Clients that sent several request lines in one slot: how many, and how many ids and endpoints they name."""
    return (records.groupBy("client_id", "slot")
            .agg(F.count("*").alias("requests"), (F.count("*") - 1).alias("retries"),
                 F.count_distinct("request_id").alias("request_ids"), F.count_distinct("endpoint").alias("endpoints"))
            .where("requests > 1"))


def capacity_scenarios(paired: DataFrame, most: int = 10, prices: dict[str, int] | None = None) -> DataFrame:
    """Served, refused and outage requests and the revenue for each number of servers from 1 to ``most``.

    With n servers, a request is an outage when n or more are down, and a (slot, endpoint) serves as many of its other requests as
    the first of them leaves servers. All requests of a group have one price, so counting them is enough: one grouping,
    combined before its shuffle, answers every scenario, and no slot is ranked or sorted.
    """
    counts = range(1, most + 1)
    up = {n: F.col("servers_down") < n for n in counts}
    groups = paired.groupBy("slot", "endpoint").agg(
        F.count("*").alias("requests"), *[F.count_if(up[n]).alias(f"up{n}") for n in counts],
        *[F.min(F.when(up[n], F.struct("request_id", "servers_down"))).alias(f"first{n}") for n in counts])
    price = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in sorted((prices or PRICES).items()) for x in kv]),
                                        F.col("endpoint")), F.lit(0))

    def served(n: int) -> Column:
        room = F.greatest(F.lit(0.0), capacity_of(F.col(f"first{n}.servers_down"), n))
        return F.coalesce(F.least(room, F.col(f"up{n}").cast("double")).cast("bigint"), F.lit(0))

    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    sums = groups.agg(*[F.struct(F.lit(n).alias("servers"), total(served(n)).alias("served"), total(F.col(f"up{n}") - served(n)).alias("refused"),
                                 total(F.col("requests") - F.col(f"up{n}")).alias("outages"), total(served(n) * price).alias("revenue"))
                        .alias(f"s{n}") for n in counts])
    return sums.select(F.inline(F.array(*[f"s{n}" for n in counts])))
