import json


from conftest import lines_frame
from tidemark.plans import platform as plan
from tidemark.plans import reports
from tidemark.sources import platform_lines as src

# Invented coding-platform messages.
EVENTS = """problem u1 p1 Arrays Easy s1 Passed Python 100
problem u2 p2 Graphs Hard s2 Failed Java 200
problem u1 p3 Trees Medium s3 TLE Java 0
problem u3 p1 Arrays Easy s4 Failed Python 8000
competition k1 u1 p4 Arrays Hard s5 Passed Go 700 10
competition k1 u1 p5 Graphs Medium s6 TLE Go 700 4
competition k1 u2 p4 Arrays Easy s7 Passed Go 4000 60
competition k2 u3 p6 Trees Hard s8 Failed Go 1000 1
solution u1 p1 s1 5
solution u4 p2 s9 3
solution u4 p3 s10 2
EOF""".split("\n")


def records(spark, texts=EVENTS):
    return src.parse_platform_records(lines_frame(spark, texts))


def test_topic_counts(spark):
    counts = {r.topic: r["count"] for r in src.route_lines(lines_frame(spark, EVENTS)).groupBy("topic").count().collect()}
    assert counts == {"problem": 4, "competition": 4, "solution": 11}


def test_eof_does_not_end_input(spark):
    routed = src.route_lines(lines_frame(spark, ["EOF", " EOF ", "problem x", "", "EOFX"]))
    assert sorted((r.line_id, r.topic) for r in routed.collect()) == [
        (2, "problem"), (2, "solution"), (3, "solution"), (4, "solution")]


def test_problem_report(spark):
    row = reports.problem_report(records(spark)).first()
    assert row.most_used_language == ["Java", "Python"]
    assert row.most_difficult_category == ["Graphs", "Trees"]
    assert json.loads(row.document) == {"most_used_language": ["Java", "Python"],
                                        "most_difficult_category": ["Graphs", "Trees"]}


def test_leaderboard_truncates_per_row(spark):
    board = plan.competition_leaderboard(plan.competition_points(records(spark)))
    assert {(r.competition_id, r.user_id): r.points for r in board.collect()} == {
        ("k1", "u1"): 4406, ("k1", "u2"): 100, ("k2", "u3"): 0}
    doc = json.loads(reports.competition_report(board).first().document)
    assert doc == {"k1": {"u1": 4406, "u2": 100}, "k2": {"u3": 0}}


def test_solution_report(spark):
    recs = records(spark)
    row = reports.solution_report(plan.user_upvotes(recs), plan.user_ratings(plan.rating_deltas(recs))).first()
    assert row.best_contributor == ["u1", "u4"]
    assert json.loads(row.document)["user_elo_rating"] == {"u1": 1379, "u2": 1252, "u3": 1198}


def test_unscorable_competitions_and_negative_upvotes(spark):
    texts = ["competition k1 u1 p c Hard s Passed Go 0 10", "competition k1 u1 p c Expert s Passed Go 10 10",
             "competition k1 u1 p c Hard s WA Go 10 10", "competition k1 u1 p c Hard s Passed Go 10 NaN",
             "competition k1 u2 p c Hard s Passed Go -15 1",
             "solution u1 p s -4", "solution u2 p s -1"]
    recs = records(spark, texts)
    points = {r.line_id: r.points for r in plan.competition_points(recs).collect()}
    assert points == {4: 300}
    assert plan.best_contributors(plan.user_upvotes(recs)).count() == 0


def test_rejects(spark):
    # Made-up platform lines, several deliberately malformed.
    texts = ["problem u1 p1 Arrays Easy s1 Passed Python", "problem u1 p1 Arrays  Easy s1 Passed 1",
             "solution u1 p1 s1 3.5", "solution u1 p1 s1 many", "solution u1", "Competition k1 u1",
             "heartbeat", "solution u1 p1 s1 Java 7", "problem  u1 p1 Arrays Easy s1 Passed Python 9"]
    got = {r.line_id: (r.kind, r.reason) for r in src.platform_line_rejects(lines_frame(spark, texts)).collect()}
    assert got == {0: ("problem", "token_count"), 1: ("problem", "empty_token"), 2: ("solution", "upvotes"),
                   3: ("solution", "upvotes"), 4: ("solution", "token_count"), 8: ("problem", "token_count")}
    ok = {r.line_id: r.upvotes for r in records(spark, texts).collect()}
    assert ok == {7: 7}


def test_empty_token_reason(spark):
    texts = ["problem u1 p1 Arrays Easy s1 Passed  9"]
    got = [(r.kind, r.reason) for r in src.platform_line_rejects(lines_frame(spark, texts)).collect()]
    assert got == [("problem", "empty_token")]


def test_ordered_fold_matches_python(spark):
    recs = records(spark)
    deltas = plan.rating_deltas(recs)
    folded = {r.user_id: r.rating for r in plan.ordered_rating_fold(deltas).collect()}
    expected = {}
    for r in deltas.orderBy("line_id").collect():
        expected[r.user_id] = expected.get(r.user_id, 1200.0) + r.delta
    assert folded == {u: int(v) for u, v in expected.items()}


def test_rating_history_ends_at_rating(spark):
    recs = records(spark)
    deltas = plan.rating_deltas(recs)
    history = plan.user_rating_history(deltas, chunk_lines=2).orderBy("line_id").collect()
    last = {}
    for r in history:
        last[r.user_id] = r.rating_after
    assert last == {r.user_id: r.rating for r in plan.user_ratings(deltas).collect()}


def test_exact_fraction_ties(spark):
    texts = [f"problem u1 p c{c} Easy s {st} Go 1" for c, st in
             [(1, "Passed"), (1, "Failed"), (1, "Failed"), (2, "Passed"), (2, "Passed"), (2, "Failed"),
              (2, "Failed"), (2, "Failed"), (2, "Failed"), (3, "Passed")]]
    hardest = sorted(r.category for r in plan.hardest_categories(records(spark, texts)).collect())
    assert hardest == ["c1", "c2"]


def test_unrepresentable_scores_do_not_fail_the_job(spark):
    # Made-up records with an absurdly small runtime whose scores overflow a bigint.
    texts = ["competition k1 u1 p c Hard s Passed Go 1e-300 1", "problem u1 p c Hard s Passed Go 1e-300",
             "problem u1 p c Hard s Passed Go 5", "problem u2 p c Hard s Passed Go 5"]
    recs = records(spark, texts)
    points = plan.competition_points(recs)
    assert [(r.line_id, r.points) for r in points.collect()] == [(0, None)]  # a scorable line keeps its row
    assert [r.points for r in plan.competition_leaderboard(points).collect()] == [None]
    ratings = {r.user_id: r.rating for r in plan.user_ratings(plan.rating_deltas(recs)).collect()}
    assert ratings == {"u1": None, "u2": 3232}
