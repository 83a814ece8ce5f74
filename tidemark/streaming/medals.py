"""Incremental athlete tallies: merge one games' athlete file at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import append_changes, start_changes, summed_batches
from tidemark.plans import medals as plan

TALLY_KEYS = ["id", "name", "sport"]
TALLY_SCHEMA = ("id bigint, name string, sport string, total_points bigint, gold bigint, silver bigint, bronze bigint, years bigint")


def merge_games_year(path: str, athletes_of_year: DataFrame, year: int, medals: DataFrame) -> None:
    """Add one games' contribution (its athletes matched to that year's scored medals) to the tallies at ``path``.

    A year is written as a batch of its own, so one that is merged again counts once. Read the tallies with :func:`read_tally`.
    """
    athletes = plan.athletes_all_years({year: athletes_of_year})
    scored = plan.scored_medals(medals.where(F.col("year") == year), years=(year,))
    tally = plan.athlete_tally(plan.athlete_medals(athletes, scored)).withColumn("years", F.lit(1).cast("bigint"))
    start_changes(medals.sparkSession, path, TALLY_SCHEMA)
    append_changes(tally, path, year)


def read_tally(spark: SparkSession, path: str) -> DataFrame:
    """Points and medal counts per athlete and sport; ``years`` counts the games that contributed to a row."""
    return summed_batches(spark, path, TALLY_KEYS, TALLY_SCHEMA).withColumn("years", F.col("years").cast("int"))
