"""Ratings, profiles and retries per problem and user against plain Python over the same lines."""

import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tidemark.operators.joint_ratings import joint_ratings
from tidemark.plans import platform as plan
from tidemark.queries import platform
from tidemark.sources.platform_lines import parse_platform_records


def largest_miss(rows):
    """How far, in rating points, the equations of (user, problem, tries, wins, user's rating, problem's rating) rows are off at most."""
    c, missing, ratings = 100 * math.log(10), defaultdict(float), {}
    for user, problem, tries, wins, r, d in rows:
        gap = wins - tries / (1 + 10 ** ((d - r) / 400))
        missing["user", user] += gap
        missing["problem", problem] -= gap
        ratings["user", user], ratings["problem", problem] = r, d
    return max(abs(gap * c - (ratings[k] - 1200)) for k, gap in missing.items())


@pytest.mark.parametrize("pairs", [
    [("a", "p", 1, 1)], [("a", "p", 10 ** 7, 10 ** 7)], [("a", "p", 3, 0), ("a", "q", 2, 2), ("b", "q", 5, 1), ("c", "r", 4, 4)],
    "hot"])
def test_ratings_solve_all_equations(spark, pairs):
    if pairs == "hot":  # one pair holds most of the results
        rng = random.Random(2)
        counts = {(f"u{rng.randrange(40)}", f"p{rng.randrange(30)}"): rng.randrange(1, 4) for _ in range(300)} | {("u0", "p0"): 100_000}
        pairs = [(*k, n, rng.randrange(n + 1)) for k, n in counts.items()]
    table = spark.createDataFrame(pairs, "user string, problem string, tries long, wins long")
    found = {(r.side, r.id): r for r in joint_ratings(table).collect()}
    assert largest_miss([(u, p, n, k, found["user", u].rating, found["problem", p].rating) for u, p, n, k in pairs]) <= 0.05
    assert found["user", pairs[0][0]].tries == sum(n for u, _, n, _ in pairs if u == pairs[0][0])


def test_no_results_give_no_ratings(spark):
    assert joint_ratings(spark.createDataFrame([], "user string, problem string, tries long, wins long")).collect() == []


def accepted(spark, folder):
    """(line_id, kind, tokens, message) of the accepted records, cut by plain Python."""
    rows = []
    for r in spark.read.parquet(f"{folder}/platform_lines.parquet").select("line_id", "line").orderBy("line_id").collect():
        message = r.line.strip(" \t\n\r\f\v")
        t = message.split(" ")
        fits = {"problem": len(t) == 9, "competition": len(t) == 11, "solution": len(t) >= 3}.get(t[0], False)
        if fits and "" not in t and (t[0] != "solution" or t[-1].lstrip("+-").isdigit() and abs(int(t[-1])) < 2 ** 63):
            rows.append((r.line_id, t[0], t, message))
    return rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, accepted(spark, folder)


def test_skill_ratings_cover_judged_submissions(spark, case):
    folder, rows = case
    counts = defaultdict(lambda: [0, 0])
    for _, kind, t, _ in rows:
        user, problem, status = (t[1], t[2], t[6]) if kind == "problem" else (t[2], t[3], t[7]) if kind == "competition" else ("", "", "")
        if status in ("Passed", "Failed", "TLE"):
            counts[user, problem][0] += 1
            counts[user, problem][1] += status == "Passed"
    found = {(r.side, r.id): r for r in platform.skill_ratings(spark, folder).collect()}
    assert found.keys() == {("user", u) for u, _ in counts} | {("problem", p) for _, p in counts}
    assert largest_miss([(u, p, n, k, found["user", u].rating, found["problem", p].rating) for (u, p), (n, k) in counts.items()]) <= 0.05
    assert sum(r.passed for r in found.values()) == 2 * sum(k for _, k in counts.values())


def test_problem_profiles(spark, case):
    folder, rows = case
    found = {r.problem_id: tuple(r)[1:] for r in platform.problem_profiles(spark, folder).collect()}
    tried, solved, solutions = defaultdict(list), defaultdict(list), defaultdict(list)
    for _, kind, t, _ in rows:
        if kind == "solution":
            if len(t) > 3:
                solutions[t[2]].append(int(t[-1]))
        else:
            at = 1 + (kind == "competition")
            tried[t[at + 1]].append(t[at])
            if t[at + 5] == "Passed":
                solved[t[at + 1]].append(t[at])
    expected = {p: (len(tried[p]), len(solved[p]), len(solved[p]) / len(tried[p]) if tried[p] else None, len({*tried[p]}),
                    len({*solved[p]}), len(solutions[p]), sum(solutions[p])) for p in {*tried, *solutions}}
    assert found == expected


def test_retry_effect(spark, case):
    folder, rows = case
    points = {r.line_id: r.points for r in platform.competition_points(spark, folder).collect()}
    deltas = {r.line_id: r.delta for r in platform.rating_deltas(spark, folder).collect()}
    seen, groups, users = set(), set(), defaultdict(lambda: np.zeros(5))
    for line, kind, t, message in rows:
        user = t[2] if kind == "competition" else t[1]
        key = (kind, *(t[1:4] if kind == "competition" else t[1:3]))
        if message in seen:
            users[user] += [1, 0, points.get(line, 0), int(t[-1]) if kind == "solution" else 0, deltas.get(line, 0)]
        elif kind != "solution" and key in groups:
            users[user] += [0, 1, 0, 0, 0]
        seen.add(message)
        groups.add(key)
    found = {r.user_id: tuple(r)[1:] for r in platform.retry_effect_by_user(spark, folder).collect()}
    assert found.keys() == {u for u, v in users.items() if v[:2].any()}
    assert all(np.allclose(found[u], users[u]) for u in found)


def test_long_sums_do_not_stop_other_rows(spark):
    most = 2 ** 63 - 1
    lines = [f"solution a p s Java {most}", "solution a p s2 Java 5", "solution b p2 s3 Java 7", "solution b p2 s3 Java 7"]
    table = spark.createDataFrame([*enumerate(lines)], "line_id long, line string")
    records = parse_platform_records(table, more=["problem_id", "message"])
    assert {(r.problem_id, r.upvotes) for r in plan.problem_profiles(records).collect()} == {("p", None), ("p2", 14)}
    assert [tuple(r)[:5] for r in plan.retry_effect_by_user(records).collect()] == [("b", 1, 0, 0, 7)]


def test_only_messages_are_shuffled_to_find_retries(spark):
    """Made-up lines; white space at the ends of a line doesn't make it another submission."""
    lines = ["problem a p math Easy s1 Passed Java 100", " problem a p math Easy s1 Passed Java 100\t", "problem a p math Easy s2 Odd Java x",
             "competition k a p math Hard s3 Passed Java 100 5", "competition k a p math Hard s3 Passed Java 100 5",
             "solution b 3", "solution b 3", "solution b 4", "solution b p s4 -2", "solution b p s4 -2", "solution c p s5 1", "ping", "", None]
    table = spark.createDataFrame([*enumerate(lines)], "line_id long, line string")
    found = plan.retry_effect_by_user(parse_platform_records(table, more=["problem_id", "message"]))
    first = [x for x in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in x][-1]
    assert re.search(r"hashpartitioning\(message#\d+, \d+\)", first)
    assert sorted(map(tuple, found.collect())) == [("a", 2, 1, 29925, 0, 109.6 + 132.0), ("b", 2, 0, 0, 1, 0.0)]
    assert plan.retry_effect_by_user(parse_platform_records(table.limit(0), more=["problem_id", "message"])).count() == 0
