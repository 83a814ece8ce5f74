r"""Reference SQL (DuckDB) for the request job, over the ``request_log`` table.

Each constant states one query's result in plain SQL with a sequential reading of the
rules (a window per slot and endpoint, no salting); tests compare the Spark plans with it.
"""

_STEPS = r"""
WITH lines AS (
    SELECT line_id, line, regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS body
    FROM request_log
), shaped AS (
    SELECT line_id, line, t, len(t) AS n, CASE WHEN len(t) = 5 THEN t[5] ELSE '0.0' END AS sd_text
    FROM (SELECT line_id, line,
                 CASE WHEN body = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\r\f\v]+') END AS t
          FROM lines)
), checked AS (
    SELECT *, coalesce(regexp_full_match(sd_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       AND isfinite(TRY_CAST(sd_text AS DOUBLE)), false) AS sd_ok
    FROM shaped
), requests AS (
    SELECT line_id, t[1] AS request_id, t[2] AS client_id, t[3] AS endpoint, t[4] AS slot,
           sd_text AS servers_down_text, TRY_CAST(sd_text AS DOUBLE) AS servers_down,
           TRY_CAST(sd_text AS DOUBLE) >= 3 AS outage
    FROM checked WHERE n IN (4, 5) AND sd_ok
), predictions AS (
    SELECT line_id, t[1] AS request_id, t[2] AS predicted_status FROM checked WHERE n = 2
), per_slot AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY client_id, slot
                                       ORDER BY request_id, endpoint, servers_down_text) AS rn
        FROM requests r) WHERE rn = 1
), first_req AS (
    SELECT request_id, client_id, slot, endpoint, servers_down, outage FROM (
        SELECT p.*, row_number() OVER (PARTITION BY request_id ORDER BY client_id, slot) AS rn2
        FROM per_slot p) WHERE rn2 = 1
), paired AS (
    SELECT f.request_id, f.client_id, f.slot, f.endpoint, f.servers_down, f.outage, p.predicted_status
    FROM first_req f
    JOIN (SELECT request_id, min(predicted_status) AS predicted_status FROM predictions GROUP BY request_id) p
      ON f.request_id = p.request_id
), admitted AS (
    SELECT request_id, client_id, slot, endpoint, servers_down, predicted_status, outage,
           CASE WHEN outage THEN '500'
                WHEN row_number() OVER w <= 3 - trunc(first_value(servers_down) OVER w) THEN '200'
                ELSE '500' END AS actual_status
    FROM paired
    WINDOW w AS (PARTITION BY slot, endpoint, outage ORDER BY request_id)
), priced AS (
    SELECT request_id, client_id, endpoint, actual_status, predicted_status = actual_status AS correct,
           CAST(CASE WHEN actual_status = '200' THEN
                    CASE endpoint WHEN 'user/profile' THEN 100 WHEN 'user/settings' THEN 200
                                  WHEN 'order/history' THEN 300 WHEN 'order/checkout' THEN 400
                                  WHEN 'product/details' THEN 500 WHEN 'product/search' THEN 600
                                  WHEN 'cart/add' THEN 700 WHEN 'cart/remove' THEN 800
                                  WHEN 'payment/submit' THEN 900 WHEN 'support/ticket' THEN 1000 END
                ELSE 0 END AS BIGINT) AS price
    FROM admitted
), billing AS (
    SELECT client_id, CAST(count(*) FILTER (WHERE correct) AS BIGINT) AS correct, CAST(count(*) AS BIGINT) AS total,
           CAST(coalesce(sum(price), 0) AS BIGINT) AS cost
    FROM priced GROUP BY client_id
)
"""

REQUEST_RECORDS = _STEPS + "SELECT * FROM requests"
PREDICTION_RECORDS = _STEPS + "SELECT * FROM predictions"
REQUEST_LOG_REJECTS = _STEPS + """
SELECT line_id, line, CAST(n AS INTEGER) AS tokens,
       CASE WHEN n NOT IN (2, 4, 5) THEN 'shape' ELSE 'servers_down' END AS reason
FROM checked WHERE n NOT IN (2, 4, 5) OR (n IN (4, 5) AND NOT sd_ok)"""
FIRST_REQUEST_PER_SLOT = _STEPS + "SELECT * FROM first_req"
ATTACH_PREDICTIONS = _STEPS + "SELECT * FROM paired"
ADMIT_REQUESTS = _STEPS + """
SELECT request_id, client_id, slot, endpoint, servers_down, predicted_status, actual_status FROM admitted"""
PRICE_REQUESTS = _STEPS + "SELECT * FROM priced"
CLIENT_BILLING = _STEPS + "SELECT * FROM billing"
BILLING_REPORT_LINES = _STEPS + "SELECT format('{} {}/{} {}', client_id, correct, total, cost) AS line FROM billing"
REQUEST_BILLING_REPORT = CLIENT_BILLING
ENDPOINT_SLOT_LOAD = _STEPS + """
SELECT slot, endpoint, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE outage) AS BIGINT) AS outage_requests,
       CAST(3 - trunc(arg_min(servers_down, request_id) FILTER (WHERE NOT outage)) AS BIGINT) AS capacity,
       CAST(count(*) FILTER (WHERE actual_status = '200') AS BIGINT) AS served,
       CAST(count(*) FILTER (WHERE actual_status = '500') AS BIGINT) AS refused
FROM admitted GROUP BY slot, endpoint"""
PREDICTION_ACCURACY_BY_ENDPOINT = _STEPS + """
SELECT endpoint, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE correct) AS BIGINT) AS correct,
       count(*) FILTER (WHERE correct) / count(*) AS accuracy, CAST(count(*) FILTER (WHERE actual_status = '200') AS BIGINT) AS served
FROM priced GROUP BY endpoint"""
PREDICTION_CONFUSION = _STEPS + """
SELECT predicted_status, actual_status, CAST(count(*) AS BIGINT) AS requests
FROM admitted GROUP BY predicted_status, actual_status"""
CLIENT_REVENUE_BY_ENDPOINT = _STEPS + """
SELECT client_id, endpoint, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE actual_status = '200') AS BIGINT) AS served, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue
FROM priced GROUP BY client_id, endpoint"""

ORACLES = {
    "request_records": REQUEST_RECORDS,
    "prediction_records": PREDICTION_RECORDS,
    "request_log_rejects": REQUEST_LOG_REJECTS,
    "first_request_per_slot": FIRST_REQUEST_PER_SLOT,
    "attach_predictions": ATTACH_PREDICTIONS,
    "admit_requests": ADMIT_REQUESTS,
    "price_requests": PRICE_REQUESTS,
    "client_billing": CLIENT_BILLING,
    "billing_report_lines": BILLING_REPORT_LINES,
    "request_billing_report": REQUEST_BILLING_REPORT,
    "endpoint_slot_load": ENDPOINT_SLOT_LOAD,
    "prediction_accuracy_by_endpoint": PREDICTION_ACCURACY_BY_ENDPOINT,
    "prediction_confusion": PREDICTION_CONFUSION,
    "client_revenue_by_endpoint": CLIENT_REVENUE_BY_ENDPOINT,
}
