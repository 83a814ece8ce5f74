from pyspark.sql import functions as F

from tidemark.plans import medals as plan
from tidemark.plans.jobs import parse_medal_report

ATHLETE_SCHEMA = "id bigint, name string, sport string, event string, country string, coach_id bigint"
# Invented athletes, medals and coaches.
ATHLETES = [
    (1, "Ann", "swim", "100m", "usa", 10, 2012),
    (2, "Bo", "swim", "200m", "China", 11, 2016),
    (2, "Bo", "swim", "400m", "China", 11, 2016),
    (3, "Cy", "judo", "60kg", "France", 12, 2020),
    (4, "Di", "judo", "70kg", "India", 12, 2020),
    (5, "Ed", "judo", "80kg", "India", 10, 2020),
]
MEDALS = [
    (1, "Swim", "100M", 2012, "gold"),
    (1, "swim", "100m", 2008, "gold"),
    (2, "swim", "200m", 2016, "Gold"),
    (2, "swim", "400m", 2016, "Silver"),
    (3, "judo", "60kg", 2020, "gold"),
    (4, "judo", "70kg", 2020, "gold"),
    (5, "judo", "80kg", 2020, "bronze"),
]
COACHES = [(10, "Kim", "swim", "India"), (11, "Lee", "swim", "China"), (12, "Max", "judo", "France")]


def frames(spark, athletes=ATHLETES, medals=MEDALS, coaches=COACHES):
    by_year = {}
    for year in (2012, 2016, 2020):
        rows = [a[:6] for a in athletes if a[6] == year]
        by_year[year] = spark.createDataFrame(rows, ATHLETE_SCHEMA)
    return (by_year, spark.createDataFrame(medals, "id bigint, sport string, event string, year int, medal string"),
            spark.createDataFrame(coaches, "id bigint, name string, sport string, country string"))


def report(spark, **kw):
    by_year, medals, coaches = frames(spark, **kw)
    athletes = plan.athletes_all_years(by_year)
    scored = plan.scored_medals(medals)
    best = plan.best_athlete_per_sport(plan.athlete_tally(plan.athlete_medals(athletes, scored)))
    top = plan.top_coaches(plan.coach_tally(plan.coach_medals(athletes, coaches, scored)))
    return plan.medal_report(best, top).first()


def test_two_list_report(spark):
    row = report(spark)
    assert row.athletes == ["CY", "BO"] and row.coaches == ["LEE", "MAX", "KIM"]
    assert row.line == '(["CY","BO"], ["LEE","MAX","KIM"])'
    back = parse_medal_report(spark.createDataFrame([(row.line,)], "value string")).first()
    assert back.athletes == ["CY", "BO"] and back.coaches == ["LEE", "MAX", "KIM"]


def test_scores_and_unknown_medals(spark):
    _, medals, _ = frames(spark, medals=MEDALS + [(9, "x", "y", 2016, " Gold"), (9, "x", "y", 2020, None),
                                                  (9, "x", "y", 2012, "BRONZE")])
    points = sorted((r.year, r.medal, r.points) for r in plan.scored_medals(medals).where(F.col("id") == 9).collect())
    assert points == [(2012, "BRONZE", 10), (2016, " GOLD", 0), (2020, None, 0)]


def test_repeated_coach_rows_multiply(spark):
    coaches = COACHES + [(11, "Lee", "swim", "China")]
    by_year, medals, c = frames(spark, coaches=coaches)
    athletes = plan.athletes_all_years(by_year)
    tally = {r.coach_name: r.total_points for r in
             plan.coach_tally(plan.coach_medals(athletes, c, plan.scored_medals(medals))).collect()}
    assert tally["LEE"] == 40 and tally["KIM"] == 20


def test_top_five_of_six_and_null_names_last(spark):
    athletes = [(100 + i, f"A{i}", "run", "e", "USA", 200 + i, 2012) for i in range(6)]
    athletes.append((107, None, "run", "e", "USA", 207, 2012))
    medals = [(100 + i, "run", "e", 2012, "gold") for i in range(6)] + [(107, "run", "e", 2012, "gold")]
    coaches = [(200 + i, f"K{i}", "run", "X") for i in range(6)] + [(207, None, "run", "X")]
    by_year, m, c = frames(spark, athletes, medals, coaches)
    a = plan.athletes_all_years(by_year)
    top = plan.top_coaches(plan.coach_tally(plan.coach_medals(a, c, plan.scored_medals(m)))).collect()
    assert [(r.rank, r.coach_name) for r in top] == [(1, "K0"), (2, "K1"), (3, "K2"), (4, "K3"), (5, "K4")]
    best = plan.best_athlete_per_sport(plan.athlete_tally(plan.athlete_medals(a, plan.scored_medals(m)))).first()
    assert best.name == "A0"


def test_empty_input_gives_empty_lists(spark):
    row = report(spark, medals=[])
    assert row.athletes == [] and row.coaches == [] and row.line == "([], [])"


def test_gaps_and_unmatched(spark):
    athletes = ATHLETES + [(6, "Fa", "swim", "50m", "USA", None, 2012), (7, "Go", "swim", "50m", "USA", 99, 2012)]
    by_year, medals, coaches = frames(spark, athletes=athletes)
    a = plan.athletes_all_years(by_year)
    gaps = {(r.id, r.reason) for r in plan.athlete_coach_gaps(a, coaches).collect()}
    assert gaps == {(5, "other_sport"), (6, "no_coach_id"), (7, "unknown_coach")}
    unmatched = [(r.id, r.year) for r in plan.unmatched_medals(plan.scored_medals(medals), a).collect()]
    assert unmatched == []


def test_country_filter_applies_only_to_coaches(spark):
    by_year, medals, coaches = frames(spark)
    a = plan.athletes_all_years(by_year)
    countries = {r.country for r in plan.coach_tally(plan.coach_medals(a, coaches, plan.scored_medals(medals))).collect()}
    assert countries == {"CHINA", "INDIA", "USA"}
