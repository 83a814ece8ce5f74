"""Reader for the API gateway log: one text file mixing requests and predicted statuses.

A line's kind comes from its token count: 4 or 5 tokens is a request, 2 a prediction, and
anything else is quarantined. Every function is a projection, so the scan splits freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import evaluate_once, finite_number, token, ws_tokens

# Capacity of every (slot, endpoint): a request is an outage when this many servers are down.
SERVERS = 3


def _tokenised(lines: DataFrame) -> DataFrame:
    staged = evaluate_once(lines.select("line_id", "line"), ws_tokens(F.col("line")).alias("_t"))
    n = F.size("_t")
    sd_text = F.when(n == 5, token(F.col("_t"), 4)).otherwise(F.lit("0.0"))
    return staged.select("line_id", "line", "_t", n.alias("_n"), sd_text.alias("_sd_text"))


def request_records(lines: DataFrame, servers: int = SERVERS) -> DataFrame:
    """Valid request lines: four text tokens plus the numeric ``servers_down`` and ``outage``."""
    t = _tokenised(lines)
    sd = finite_number(F.col("_sd_text"))
    return (evaluate_once(t.where(F.col("_n").isin(4, 5)), sd.alias("_sd"))
            .select("line_id",
                    token(F.col("_t"), 0).alias("request_id"),
                    token(F.col("_t"), 1).alias("client_id"),
                    token(F.col("_t"), 2).alias("endpoint"),
                    token(F.col("_t"), 3).alias("slot"),
                    F.col("_sd_text").alias("servers_down_text"),
                    F.col("_sd").alias("servers_down"))
            .where(F.col("servers_down").isNotNull())
            .withColumn("outage", F.col("servers_down") >= servers))


def prediction_records(lines: DataFrame) -> DataFrame:
    """Two-token lines: a request id and its predicted status, both verbatim."""
    t = _tokenised(lines)
    return (t.where(F.col("_n") == 2)
            .select("line_id", token(F.col("_t"), 0).alias("request_id"),
                    token(F.col("_t"), 1).alias("predicted_status")))


def request_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither a valid request nor a prediction: reason ``shape`` or ``servers_down``."""
    t = _tokenised(lines)
    reason = (F.when(~F.col("_n").isin(2, 4, 5), "shape")
              .when(F.col("_n").isin(4, 5) & finite_number(F.col("_sd_text")).isNull(), "servers_down"))
    return (t.select("line_id", "line", F.col("_n").cast("int").alias("tokens"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def log_records(lines: DataFrame, servers: int = SERVERS) -> DataFrame:
    """Requests and predictions from one pass over the log, tagged by ``kind``.

    Columns: ``line_id, kind`` ('request' or 'prediction'), ``request_id``, then the request
    fields (``client_id, endpoint, slot, servers_down_text, servers_down, outage``) or
    ``predicted_status``; fields of the other kind are null. Rejected lines are left out.
    """
    t = _tokenised(lines)
    t = evaluate_once(t, finite_number(F.col("_sd_text")).alias("_sd"))
    is_request = F.col("_n").isin(4, 5) & F.col("_sd").isNotNull()
    kind = F.when(is_request, "request").when(F.col("_n") == 2, "prediction")

    def request_field(c):
        return F.when(is_request, c)

    return (t.select("line_id", kind.alias("kind"),
                     token(F.col("_t"), 0).alias("request_id"),
                     request_field(token(F.col("_t"), 1)).alias("client_id"),
                     request_field(token(F.col("_t"), 2)).alias("endpoint"),
                     request_field(token(F.col("_t"), 3)).alias("slot"),
                     request_field(F.col("_sd_text")).alias("servers_down_text"),
                     request_field(F.col("_sd")).alias("servers_down"),
                     request_field(F.col("_sd") >= servers).alias("outage"),
                     F.when(F.col("_n") == 2, token(F.col("_t"), 1)).alias("predicted_status"))
            .where(F.col("kind").isNotNull()))
