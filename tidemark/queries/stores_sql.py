r"""Reference SQL (DuckDB) for the store job, over the ``store_docs`` table.

JSON types are checked with DuckDB's JSON functions; numbers are read back as text and cast
to exact decimals, so break-even tests do not depend on floating point.
"""

_NUMBER_TYPES = "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"

_STEPS = r"""
WITH lines AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ',$', '') AS body
    FROM store_docs
), typed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM lines WHERE body NOT IN ('', '[', ']')
), fields AS (
    SELECT *,
           coalesce(json_type(body, '$.city'), 'NULL') AS city_t,
           coalesce(json_type(body, '$.categories'), 'NULL') AS cats_t,
           coalesce(json_type(body, '$.sales_data'), 'NULL') AS sales_t
    FROM typed WHERE is_obj
), maps AS (
    SELECT *, CASE WHEN sales_t = 'OBJECT' THEN CAST(json_extract(body, '$.sales_data') AS MAP(VARCHAR, JSON)) END AS sm
    FROM fields
), checked AS (
    SELECT *,
           CASE WHEN city_t IN ('NULL', 'VARCHAR')
                 AND (cats_t = 'NULL' OR (cats_t = 'ARRAY' AND coalesce(list_bool_and(list_transform(
                          json_extract(body, '$.categories[*]'), lambda x: json_type(x) = 'VARCHAR')), true)))
                 AND (sales_t = 'NULL' OR (sales_t = 'OBJECT' AND coalesce(list_bool_and(list_transform(
                          map_values(sm), lambda v: json_type(v) = 'OBJECT'
                              AND coalesce(json_type(v, '$.revenue'), 'NULL') IN @NUM@
                              AND coalesce(json_type(v, '$.cogs'), 'NULL') IN @NUM@)), true)))
                THEN 'ok' ELSE 'bad_field' END AS status
    FROM maps
), judged AS (
    SELECT line_id, file_name, line_no, line, body, status, cats_t, sm FROM checked
    UNION ALL
    SELECT line_id, file_name, line_no, line, body, 'malformed', NULL, NULL FROM typed WHERE NOT is_obj
), stores AS (
    SELECT line_id, coalesce(json_extract_string(body, '$.city'), 'Unknown') AS city,
           CASE WHEN cats_t = 'ARRAY' THEN json_extract_string(body, '$.categories[*]') ELSE []::VARCHAR[] END AS cats,
           coalesce(cardinality(sm), 0) AS n_sales, sm
    FROM judged WHERE status = 'ok'
), listed AS (
    SELECT line_id, city, sm, unnest(cats) AS category, unnest(generate_series(1, len(cats))) AS position
    FROM stores
), usable AS (
    SELECT line_id, city, CAST(position AS INTEGER) AS position, category,
           CAST(json_extract_string(v, '$.revenue') AS DECIMAL(38, 10)) AS revenue,
           CAST(json_extract_string(v, '$.cogs') AS DECIMAL(38, 10)) AS cogs
    FROM (SELECT *, sm[category] AS v FROM listed)
    WHERE v IS NOT NULL AND json_extract_string(v, '$.revenue') IS NOT NULL
      AND json_extract_string(v, '$.cogs') IS NOT NULL
), profits AS (
    SELECT s.line_id, s.city, CAST(count(u.line_id) AS BIGINT) AS usable_entries,
           CAST(coalesce(sum(u.revenue - u.cogs), 0) AS DOUBLE) AS net,
           CASE WHEN s.n_sales = 0 THEN 'no_data'
                WHEN count(u.line_id) > 0 AND coalesce(sum(u.revenue - u.cogs), 0) > 0 THEN 'profit'
                ELSE 'loss' END AS class
    FROM stores s LEFT JOIN usable u ON s.line_id = u.line_id
    GROUP BY s.line_id, s.city, s.n_sales
), city_counts AS (
    SELECT city, CAST(count(*) FILTER (WHERE class = 'profit') AS BIGINT) AS profit_stores,
           CAST(count(*) FILTER (WHERE class = 'loss') AS BIGINT) AS loss_stores
    FROM profits WHERE class <> 'no_data' GROUP BY city
)
""".replace("@NUM@", _NUMBER_TYPES)

STORE_DOC_REJECTS = _STEPS + """
SELECT line_id, file_name, line_no, line, status AS reason FROM judged WHERE status <> 'ok'"""
USABLE_STORE_SALES = _STEPS + """
SELECT line_id, position, category, CAST(revenue AS DOUBLE) AS revenue, CAST(cogs AS DOUBLE) AS cogs,
       CAST(revenue - cogs AS DOUBLE) AS net
FROM usable"""
STORE_PROFIT = _STEPS + "SELECT * FROM profits"
CITY_PROFIT_COUNTS = _STEPS + "SELECT * FROM city_counts"
STORE_PROFIT_REPORT = CITY_PROFIT_COUNTS
CATEGORY_NET_BY_CITY = _STEPS + """
SELECT city, category, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT line_id) AS BIGINT) AS stores,
       CAST(sum(revenue - cogs) AS DOUBLE) AS net_total, CAST(sum(revenue) AS DOUBLE) AS revenue_total,
       CAST(sum(cogs) AS DOUBLE) AS cogs_total
FROM usable GROUP BY city, category"""

ORACLES = {
    "store_doc_rejects": STORE_DOC_REJECTS,
    "usable_store_sales": USABLE_STORE_SALES,
    "store_profit": STORE_PROFIT,
    "city_profit_counts": CITY_PROFIT_COUNTS,
    "store_profit_report": STORE_PROFIT_REPORT,
    "category_net_by_city": CATEGORY_NET_BY_CITY,
}
