"""The athlete master table against plain Python over the yearly files."""

import datetime
import math
import os
from collections import defaultdict

import pytest

from tidemark.plans.medals import athlete_master
from tidemark.queries import medals


def known(value):
    if isinstance(value, str):
        return value.strip(" \t\r\n").upper() or None
    return None if isinstance(value, float) and math.isnan(value) else value


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_latest_known_values(spark, data_root, name):
    folder, athletes = os.path.join(data_root, name), defaultdict(list)
    for year, frame in medals.athlete_frames(spark, folder).items():
        for r in frame.collect():
            athletes[r.id].append({c: known(v) for c, v in r.asDict().items()} | {"year": year})
    expected = {}
    for athlete, rows in athletes.items():
        values = {c: {r[c] for r in rows} - {None} for c in ("sport", "country", "coach_id")}
        latest = []
        for c in ("name", "dob", "height", "weight", "country", "coach_id"):
            last = max((r["year"] for r in rows if r[c] is not None), default=None)
            latest.append(min((r[c] for r in rows if r["year"] == last and r[c] is not None), default=None))
        years = {r["year"] for r in rows}
        expected[athlete] = (*latest, sorted(values["sport"]), len(years), max(years), len(values["country"]), len(values["coach_id"]))
    assert {r.id: tuple(r)[1:] for r in medals.athlete_master(spark, folder).collect()} == expected


def test_ties_and_unknown_values(spark):
    """Made-up athletes."""
    schema = "id long, name string, dob date, height double, weight double, sport string, country string, coach_id long"
    old = [(1, "ann", datetime.date(1990, 1, 2), 170.0, None, "Judo", "usa", 5), (2, None, None, None, None, None, None, None)]
    new = [(1, " \n", None, float("nan"), 60.0, "judo ", "CHINA", None), (1, "", None, None, 59.5, "Golf", " india\t", None)]
    rows = athlete_master({2016: spark.createDataFrame(new, schema), 2012: spark.createDataFrame(old, schema)}).orderBy("id").collect()
    assert tuple(rows[0]) == (1, "ANN", datetime.date(1990, 1, 2), 170.0, 59.5, "CHINA", 5, ["GOLF", "JUDO"], 2, 2016, 3, 1)
    assert tuple(rows[1]) == (2, None, None, None, None, None, None, [], 1, 2012, 0, 0)
