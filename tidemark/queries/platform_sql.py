r"""Reference SQL (DuckDB) for the coding-platform queries, over the ``platform_lines`` table.

Literals are written as doubles (``2e-1``, not ``0.2``, which SQL reads as a decimal) and
the scoring formulas keep the library's order of operations.
"""

_NUM = r"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') " \
       r"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"

_STEPS = r"""
WITH msgs AS (
    SELECT line_id, line, regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS message
    FROM platform_lines
), shaped AS (
    SELECT line_id, line, t, t[1] AS kind, len(t) AS n
    FROM (SELECT line_id, line, string_split(message, ' ') AS t FROM msgs)
    WHERE t[1] IN ('problem', 'competition', 'solution')
), judged AS (
    SELECT *, CASE WHEN NOT (CASE kind WHEN 'problem' THEN n = 9 WHEN 'competition' THEN n = 11 ELSE n >= 3 END)
                   THEN 'token_count'
                   WHEN list_contains(t, '') THEN 'empty_token'
                   WHEN kind = 'solution' AND NOT coalesce(regexp_full_match(t[n], '[+-]?[0-9]+')
                                                          AND TRY_CAST(t[n] AS BIGINT) IS NOT NULL, false)
                   THEN 'upvotes' END AS reason
    FROM shaped
), raw AS (
    SELECT line_id, kind,
           CASE kind WHEN 'competition' THEN t[3] ELSE t[2] END AS user_id,
           CASE WHEN kind = 'competition' THEN t[2] END AS competition_id,
           CASE kind WHEN 'problem' THEN t[4] WHEN 'competition' THEN t[5] END AS category,
           CASE kind WHEN 'problem' THEN t[5] WHEN 'competition' THEN t[6] END AS difficulty,
           CASE kind WHEN 'problem' THEN t[7] WHEN 'competition' THEN t[8] END AS status,
           CASE kind WHEN 'problem' THEN t[8] WHEN 'competition' THEN t[9] END AS language,
           CASE kind WHEN 'problem' THEN t[9] WHEN 'competition' THEN t[10] END AS runtime_text,
           CASE WHEN kind = 'competition' THEN t[11] END AS time_text,
           CASE WHEN kind = 'solution' THEN TRY_CAST(t[n] AS BIGINT) END AS upvotes
    FROM judged WHERE reason IS NULL
), records AS (
    SELECT line_id, kind, user_id, competition_id, category, difficulty, status, language,
           """ + _NUM.format(x="runtime_text") + r""" AS runtime,
           """ + _NUM.format(x="time_text") + r""" AS time_taken,
           upvotes
    FROM raw
), problems AS (
    SELECT * FROM records WHERE kind = 'problem'
), points AS (
    SELECT line_id, competition_id, user_id,
           CAST(trunc(CAST(sw * dw AS DOUBLE) * greatest(1e0, 1e0 + 1e4 / runtime - 25e-2 * time_taken)) AS BIGINT)
               AS points
    FROM (SELECT *, CASE status WHEN 'Passed' THEN 100 WHEN 'TLE' THEN 20 WHEN 'Failed' THEN 0 END AS sw,
                    CASE difficulty WHEN 'Hard' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Easy' THEN 1 END AS dw
          FROM records WHERE kind = 'competition')
    WHERE sw IS NOT NULL AND dw IS NOT NULL AND runtime IS NOT NULL AND runtime <> 0 AND time_taken IS NOT NULL
), board AS (
    SELECT competition_id, user_id, CAST(sum(points) AS BIGINT) AS points FROM points GROUP BY competition_id, user_id
), deltas AS (
    SELECT line_id, kind, user_id,
           32e0 * (sw * dw) + CASE WHEN runtime > 0 THEN 1e4 / runtime ELSE 0e0 END AS delta
    FROM (SELECT *, CASE status WHEN 'Passed' THEN 1e0 WHEN 'TLE' THEN 2e-1 WHEN 'Failed' THEN -3e-1 END AS sw,
                    CASE difficulty WHEN 'Hard' THEN 1e0 WHEN 'Medium' THEN 7e-1 WHEN 'Easy' THEN 3e-1 END AS dw
          FROM records WHERE kind IN ('problem', 'competition'))
    WHERE sw IS NOT NULL AND dw IS NOT NULL AND runtime IS NOT NULL
), ratings AS (
    SELECT user_id, CAST(trunc(1200 + sum(CAST(delta AS DECIMAL(38, 15)))) AS BIGINT) AS rating
    FROM deltas GROUP BY user_id
), upvotes AS (
    SELECT user_id, CAST(count(*) AS BIGINT) AS solutions, CAST(sum(upvotes) AS BIGINT) AS upvotes
    FROM records WHERE kind = 'solution' GROUP BY user_id
), languages AS (
    SELECT language, CAST(count(*) AS BIGINT) AS problems FROM problems GROUP BY language
), categories AS (
    SELECT category, CAST(count(*) FILTER (WHERE status = 'Passed') AS BIGINT) AS passed, CAST(count(*) AS BIGINT) AS total,
           count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate
    FROM problems GROUP BY category
)
"""

ROUTE_PLATFORM_LINES = _STEPS + """
SELECT line_id,
       unnest(CASE WHEN starts_with(message, 'problem') THEN ['problem', 'solution']
                   WHEN starts_with(message, 'competition') THEN ['competition', 'solution']
                   ELSE ['solution'] END) AS topic,
       message
FROM msgs WHERE message <> 'EOF'"""
TOPIC_MESSAGE_COUNTS = "SELECT topic, CAST(count(*) AS BIGINT) AS messages FROM (" + ROUTE_PLATFORM_LINES + ") GROUP BY topic"
PARSE_PLATFORM_RECORDS = _STEPS + "SELECT * FROM records"
PLATFORM_LINE_REJECTS = _STEPS + "SELECT line_id, line, kind, reason FROM judged WHERE reason IS NOT NULL"
LANGUAGE_COUNTS = _STEPS + "SELECT * FROM languages"
CATEGORY_PASS_RATES = _STEPS + "SELECT * FROM categories"
LANGUAGE_PASS_RATES = _STEPS + """
SELECT language, CAST(count(*) FILTER (WHERE status = 'Passed') AS BIGINT) AS passed, CAST(count(*) AS BIGINT) AS total,
       count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate
FROM problems GROUP BY language"""
MOST_USED_LANGUAGES = _STEPS + "SELECT * FROM languages WHERE problems = (SELECT max(problems) FROM languages)"
HARDEST_CATEGORIES = _STEPS + """
SELECT c.* FROM categories c
WHERE NOT EXISTS (SELECT 1 FROM categories o WHERE o.passed * c.total < c.passed * o.total)"""
DIFFICULTY_STATS = _STEPS + """
SELECT category, difficulty, CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE status = 'Passed') AS BIGINT) AS passed,
       count(*) FILTER (WHERE status = 'Passed') / count(*) AS pass_rate,
       avg(runtime) FILTER (WHERE runtime > 0) AS mean_runtime, max(runtime) FILTER (WHERE runtime > 0) AS max_runtime
FROM records WHERE kind IN ('problem', 'competition') GROUP BY category, difficulty"""
COMPETITION_POINTS = _STEPS + "SELECT * FROM points"
COMPETITION_LEADERBOARD = _STEPS + "SELECT * FROM board"
COMPETITION_RANKS = _STEPS + """
SELECT competition_id, user_id, points,
       CAST(dense_rank() OVER (PARTITION BY competition_id ORDER BY points DESC) AS INTEGER) AS rank
FROM board"""
RATING_DELTAS = _STEPS + "SELECT * FROM deltas"
USER_RATINGS = _STEPS + "SELECT * FROM ratings"
USER_UPVOTES = _STEPS + "SELECT * FROM upvotes"
BEST_CONTRIBUTORS = _STEPS + """
SELECT user_id, upvotes FROM upvotes
WHERE upvotes >= 0 AND upvotes = (SELECT max(upvotes) FROM upvotes)"""
USER_ACTIVITY_SUMMARY = _STEPS + """
SELECT r.user_id, CAST(count(*) FILTER (WHERE kind = 'problem') AS BIGINT) AS problems,
       CAST(count(*) FILTER (WHERE kind = 'competition') AS BIGINT) AS competitions,
       CAST(count(*) FILTER (WHERE kind = 'solution') AS BIGINT) AS solutions,
       CAST(count(*) FILTER (WHERE kind IN ('problem', 'competition') AND status = 'Passed') AS BIGINT) AS passed,
       any_value(u.upvotes) AS upvotes, any_value(g.rating) AS rating
FROM records r LEFT JOIN upvotes u ON r.user_id = u.user_id LEFT JOIN ratings g ON r.user_id = g.user_id
GROUP BY r.user_id"""
ORDERED_RATING_FOLD = _STEPS + """
SELECT f.user_id, CAST(trunc(f.total) AS BIGINT) AS rating, CAST(trunc(f.total) AS BIGINT) <> r.rating AS differs
FROM (SELECT user_id, list_reduce(list_prepend(1200e0, list(delta ORDER BY line_id)), lambda a, b: a + b) AS total
      FROM deltas GROUP BY user_id) f
JOIN ratings r ON f.user_id = r.user_id"""

ORACLES = {
    "route_platform_lines": ROUTE_PLATFORM_LINES,
    "topic_message_counts": TOPIC_MESSAGE_COUNTS,
    "parse_platform_records": PARSE_PLATFORM_RECORDS,
    "platform_line_rejects": PLATFORM_LINE_REJECTS,
    "language_counts": LANGUAGE_COUNTS,
    "category_pass_rates": CATEGORY_PASS_RATES,
    "language_pass_rates": LANGUAGE_PASS_RATES,
    "most_used_languages": MOST_USED_LANGUAGES,
    "hardest_categories": HARDEST_CATEGORIES,
    "difficulty_stats": DIFFICULTY_STATS,
    "competition_points": COMPETITION_POINTS,
    "competition_leaderboard": COMPETITION_LEADERBOARD,
    "competition_ranks": COMPETITION_RANKS,
    "rating_deltas": RATING_DELTAS,
    "user_ratings": USER_RATINGS,
    "user_upvotes": USER_UPVOTES,
    "best_contributors": BEST_CONTRIBUTORS,
    "user_activity_summary": USER_ACTIVITY_SUMMARY,
    "ordered_rating_fold": ORDERED_RATING_FOLD,
}
