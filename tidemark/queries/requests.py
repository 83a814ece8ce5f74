"""Request job entry points: each takes a session and the folder holding ``request_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import models
from tidemark.operators.admission import capacity_of
from tidemark.operators.estimates import distinct_estimate, frequent_keys
from tidemark.plans import requests as plan
from tidemark.sources import request_log as src
from tidemark.sources.tables import load_text_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_text_table(spark, data_dir, "request_log")


def _admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.admitted_from_lines(_lines(spark, data_dir))


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.price_requests(_admitted(spark, data_dir))


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows of the gateway log."""
    return src.request_records(_lines(spark, data_dir))


def prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-status rows of the gateway log."""
    return src.prediction_records(_lines(spark, data_dir))


def request_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that are neither a valid request nor a prediction."""
    return src.request_log_rejects(_lines(spark, data_dir))


def first_request_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per client and slot, first in text order."""
    return plan.first_request_per_slot(src.request_records(_lines(spark, data_dir)))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated requests paired with their predicted status."""
    lines = _lines(spark, data_dir)
    return plan.paired_from_winners(plan.slot_winners_and_predictions(src.log_records(lines)))


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired requests with their admitted status."""
    return _admitted(spark, data_dir).drop("outage")


def price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted requests with correctness and price."""
    return _priced(spark, data_dir)


def client_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, total and cost per client."""
    return plan.client_billing(_priced(spark, data_dir))


def billing_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing report as text lines."""
    return plan.billing_lines(plan.client_billing(_priced(spark, data_dir)))


def endpoint_slot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, capacity and outcome per slot and endpoint."""
    return plan.endpoint_slot_load(_admitted(spark, data_dir))


def prediction_accuracy_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction accuracy per endpoint."""
    return plan.prediction_accuracy_by_endpoint(_priced(spark, data_dir))


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions against admitted statuses."""
    return plan.prediction_confusion(_admitted(spark, data_dir))


def client_revenue_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's revenue per endpoint."""
    return plan.client_revenue_by_endpoint(_priced(spark, data_dir))


def approx_distinct_clients_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct callers per endpoint by HyperLogLog++ (1% standard error)."""
    requests = src.request_records(_lines(spark, data_dir))
    return (requests.groupBy("endpoint")
            .agg(F.count("*").alias("requests"),
                 distinct_estimate("client_id").alias("clients_estimate")))


def approx_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients sending at least 1% of all parsed requests, with their request counts."""
    requests = src.request_records(_lines(spark, data_dir))
    return frequent_keys(requests, "client_id", 0.01, "requests_estimate")


def request_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted refusal probability for held-out admitted requests (id ending in 0 or 5).

    Features come from the request rows only, never from admission: whether the servers are
    out, the capacity they imply, the number of logged requests for the same slot and
    endpoint (load), capacity per unit of load, and the endpoint.
    """
    lines = _lines(spark, data_dir)
    requests = src.request_records(lines)
    slot_load = requests.groupBy("slot", "endpoint").agg(F.count("*").cast("double").alias("load"))
    admitted = plan.admitted_from_lines(lines)
    capacity = F.greatest(capacity_of(F.col("servers_down"), src.SERVERS), F.lit(0.0))
    rows = (admitted.join(slot_load, ["slot", "endpoint"], "left")
            .select("request_id", "endpoint",
                    (F.col("actual_status") == "500").cast("double").alias("y"),
                    (~F.col("request_id").rlike("[05]$")).alias("is_train"),
                    F.col("outage").cast("double").alias("outage"),
                    capacity.alias("capacity"),
                    F.log1p(F.col("load")).alias("log_load"),
                    (capacity / F.col("load")).alias("capacity_per_load")))
    rows = models.materialize(rows)
    encoded = models.one_hot(rows, "endpoint")
    features = ["outage", "capacity", "log_load", "capacity_per_load", "endpoint_is"]
    scored = models.fit_and_score(encoded, features, "y", "is_train", "p_refused")
    return scored.select("request_id", "p_refused",
                         F.when(F.col("p_refused") >= 0.5, "500").otherwise("200").alias("predicted_status"))


def slot_refusal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served and refused requests per minute and endpoint."""
    return plan.slot_refusal_timeline(_admitted(spark, data_dir))


def duplicate_request_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each client's request lines displaced by deduplication."""
    requests = src.request_records(_lines(spark, data_dir))
    return plan.duplicate_request_share(requests, plan.first_request_per_slot(requests))


def client_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that sent several request lines in one slot."""
    return plan.client_retry_bursts(src.request_records(_lines(spark, data_dir)))


def server_capacity_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one to ten servers would serve, refuse and earn."""
    return plan.capacity_scenarios(attach_predictions(spark, data_dir))
