"""Reference SQL (DuckDB) for the medal queries, over the three yearly athlete tables,
``medals`` and ``coaches``."""

_STEPS = """
WITH athletes AS (
    SELECT id, upper(name) AS name, upper(sport) AS sport, upper(event) AS event, upper(country) AS country,
           coach_id, year
    FROM (SELECT *, 2012 AS year FROM athletes_2012
          UNION ALL BY NAME SELECT *, 2016 AS year FROM athletes_2016
          UNION ALL BY NAME SELECT *, 2020 AS year FROM athletes_2020)
), scored AS (
    SELECT id, upper(sport) AS sport, upper(event) AS event, year, upper(medal) AS medal,
           CAST(CASE year
                WHEN 2012 THEN CASE upper(medal) WHEN 'GOLD' THEN 20 WHEN 'SILVER' THEN 15 WHEN 'BRONZE' THEN 10 ELSE 0 END
                WHEN 2016 THEN CASE upper(medal) WHEN 'GOLD' THEN 12 WHEN 'SILVER' THEN 8 WHEN 'BRONZE' THEN 6 ELSE 0 END
                WHEN 2020 THEN CASE upper(medal) WHEN 'GOLD' THEN 15 WHEN 'SILVER' THEN 12 WHEN 'BRONZE' THEN 7 ELSE 0 END
                END AS INTEGER) AS points
    FROM medals WHERE year IN (2012, 2016, 2020)
), matched AS (
    SELECT a.id, a.name, a.sport, a.event, a.country, a.coach_id, a.year, s.medal, s.points
    FROM athletes a JOIN scored s ON a.id = s.id AND a.sport = s.sport AND a.year = s.year AND a.event = s.event
), tally AS (
    SELECT id, name, sport, CAST(sum(points) AS BIGINT) AS total_points,
           CAST(count(*) FILTER (WHERE medal = 'GOLD') AS BIGINT) AS gold, CAST(count(*) FILTER (WHERE medal = 'SILVER') AS BIGINT) AS silver,
           CAST(count(*) FILTER (WHERE medal = 'BRONZE') AS BIGINT) AS bronze
    FROM matched GROUP BY id, name, sport
), credited AS (
    SELECT a.country, a.coach_id, c.coach_name, a.id AS athlete_id, a.sport, a.event, a.year, s.medal, s.points
    FROM athletes a
    JOIN (SELECT id AS coach_id, upper(name) AS coach_name, upper(sport) AS sport FROM coaches) c
      ON a.coach_id = c.coach_id AND a.sport = c.sport
    JOIN scored s ON a.id = s.id AND a.sport = s.sport AND a.year = s.year AND a.event = s.event
    WHERE a.country IN ('CHINA', 'INDIA', 'USA')
), coach_tally AS (
    SELECT country, coach_name, coach_id, CAST(sum(points) AS BIGINT) AS total_points,
           CAST(count(*) FILTER (WHERE medal = 'GOLD') AS BIGINT) AS gold, CAST(count(*) FILTER (WHERE medal = 'SILVER') AS BIGINT) AS silver,
           CAST(count(*) FILTER (WHERE medal = 'BRONZE') AS BIGINT) AS bronze
    FROM credited GROUP BY country, coach_name, coach_id
), athlete_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY sport ORDER BY total_points DESC, gold DESC, silver DESC, bronze DESC,
                                                           name ASC NULLS LAST, id) AS rank
    FROM tally
), coach_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_points DESC, gold DESC, silver DESC,
                                                             bronze DESC, coach_name ASC NULLS LAST, coach_id) AS rank
    FROM coach_tally
)
"""

ATHLETES_ALL_YEARS = _STEPS + "SELECT * FROM athletes"
SCORED_MEDALS = _STEPS + "SELECT * FROM scored"
ATHLETE_MEDALS = _STEPS + "SELECT * FROM matched"
ATHLETE_TALLY = _STEPS + "SELECT * FROM tally"
ATHLETE_YEAR_TALLY = _STEPS + """
SELECT id, name, sport, year, CAST(sum(points) AS BIGINT) AS total_points,
       CAST(count(*) FILTER (WHERE medal = 'GOLD') AS BIGINT) AS gold, CAST(count(*) FILTER (WHERE medal = 'SILVER') AS BIGINT) AS silver,
       CAST(count(*) FILTER (WHERE medal = 'BRONZE') AS BIGINT) AS bronze
FROM matched GROUP BY id, name, sport, year"""
BEST_ATHLETE_PER_SPORT = _STEPS + """
SELECT sport, id, name, total_points, gold, silver, bronze FROM athlete_ranks WHERE rank = 1"""
TOP_ATHLETES_PER_SPORT = _STEPS + """
SELECT sport, CAST(rank AS INTEGER) AS rank, id, name, total_points, gold, silver, bronze
FROM athlete_ranks WHERE rank <= 3"""
COACH_MEDALS = _STEPS + "SELECT * FROM credited"
COACH_TALLY = _STEPS + "SELECT * FROM coach_tally"
TOP_COACHES = _STEPS + """
SELECT country, CAST(rank AS INTEGER) AS rank, coach_id, coach_name, total_points, gold, silver, bronze
FROM coach_ranks WHERE rank <= 5"""
MEDAL_REPORT_TEXT = _STEPS + """
SELECT a.athletes, c.coaches,
       '(' || to_json(a.athletes) || ', ' || to_json(c.coaches) || ')' AS line
FROM (SELECT coalesce(list(name ORDER BY sport) FILTER (WHERE name IS NOT NULL), []::VARCHAR[]) AS athletes
      FROM athlete_ranks WHERE rank = 1) a,
     (SELECT coalesce(list(coach_name ORDER BY country, rank) FILTER (WHERE coach_name IS NOT NULL), []::VARCHAR[])
             AS coaches
      FROM coach_ranks WHERE rank <= 5) c"""
COUNTRY_MEDAL_TABLE = _STEPS + """
SELECT country, year, CAST(count(*) FILTER (WHERE medal = 'GOLD') AS BIGINT) AS gold, CAST(count(*) FILTER (WHERE medal = 'SILVER') AS BIGINT) AS silver,
       CAST(count(*) FILTER (WHERE medal = 'BRONZE') AS BIGINT) AS bronze,
       CAST(count(*) FILTER (WHERE medal IS NULL OR medal NOT IN ('GOLD', 'SILVER', 'BRONZE')) AS BIGINT) AS other,
       CAST(sum(points) AS BIGINT) AS points
FROM matched GROUP BY country, year"""
COACHES_IN_MANY_COUNTRIES = _STEPS + """
SELECT coach_id, CAST(count(DISTINCT country) AS BIGINT) AS countries, list_sort(list(DISTINCT country)) AS country_list,
       CAST(sum(total_points) AS BIGINT) AS total_points
FROM coach_tally GROUP BY coach_id HAVING count(DISTINCT country) >= 2"""
UNMATCHED_MEDALS = _STEPS + """
SELECT s.* FROM scored s
WHERE NOT EXISTS (SELECT 1 FROM athletes a
                  WHERE a.id = s.id AND a.sport = s.sport AND a.year = s.year AND a.event = s.event)"""
ATHLETE_COACH_GAPS = _STEPS + """
SELECT a.id, a.year, a.sport, a.event, a.coach_id,
       CASE WHEN a.coach_id IS NULL THEN 'no_coach_id'
            WHEN NOT EXISTS (SELECT 1 FROM coaches c WHERE c.id = a.coach_id) THEN 'unknown_coach'
            ELSE 'other_sport' END AS reason
FROM athletes a
WHERE a.coach_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM coaches c WHERE c.id = a.coach_id AND upper(c.sport) = a.sport)"""

ORACLES = {
    "athletes_all_years": ATHLETES_ALL_YEARS,
    "scored_medals": SCORED_MEDALS,
    "athlete_medals": ATHLETE_MEDALS,
    "athlete_tally": ATHLETE_TALLY,
    "athlete_year_tally": ATHLETE_YEAR_TALLY,
    "best_athlete_per_sport": BEST_ATHLETE_PER_SPORT,
    "top_athletes_per_sport": TOP_ATHLETES_PER_SPORT,
    "coach_medals": COACH_MEDALS,
    "coach_tally": COACH_TALLY,
    "top_coaches": TOP_COACHES,
    "medal_report_text": MEDAL_REPORT_TEXT,
    "country_medal_table": COUNTRY_MEDAL_TABLE,
    "coaches_in_many_countries": COACHES_IN_MANY_COUNTRIES,
    "unmatched_medals": UNMATCHED_MEDALS,
    "athlete_coach_gaps": ATHLETE_COACH_GAPS,
}
