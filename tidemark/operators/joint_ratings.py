"""Rate two sides against each other from the results of their pairs, such as users and the problems they tried.

The chance of a win follows the difference of two ratings, and every rating is drawn toward the base, so one best set of
ratings exists. It solves one equation for each rating, all tied together. The equations are solved by passes over the
pairs: each pass compares expected with counted wins by sums that combine before their shuffle, so a user with a third of
all pairs is no bottleneck, and combines the latest passes (Anderson's method), so few of them are needed. Only
sums over all ratings reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed

BASE = 1200.0
# Rating points for each unit of the logistic function: 400 points are odds of ten to one.
POINTS = 400 / math.log(10)
# How strongly a rating is drawn to the base: wins it would take per unit.
PULL = POINTS / (100 * math.log(10))
PASSES_KEPT = 10
LONGEST_STEP = 2.0


def _compared(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """``sides`` with ``miss`` (counted minus expected wins and the pull), its slope, and each row's share of the cost."""
    def rated(side: str, column: str) -> DataFrame:
        return sides.where(F.col("side") == side).select(F.col("id").alias(side), F.col("x").alias(column))

    gap = F.col("_a") - F.col("_b")
    chance = 1 / (1 + F.exp(-gap))
    expected = F.col("tries") * chance
    cost = F.col("tries") * (F.greatest(gap, F.lit(0.0)) + F.log1p(F.exp(-F.abs(gap)))) - F.col("wins") * gap

    def row(side: str, cost: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), F.col(side).alias("id"), expected.alias("expected"),
                        (expected * (1 - chance)).alias("slope"), cost.alias("cost"))

    met = pairs.join(rated("user", "_a"), "user").join(rated("problem", "_b"), "problem")
    sums = (met.select(F.inline(F.array(row("user", cost), row("problem", F.lit(0.0))))).groupBy("side", "id")
            .agg(*[F.sum(c).alias(c) for c in ("expected", "slope", "cost")]))
    sign = F.when(F.col("side") == "user", 1).otherwise(-1)
    return (sides.join(sums, ["side", "id"])
            .withColumn("miss", sign * (F.col("wins") - F.col("expected")) - PULL * F.col("x"))
            .withColumn("slope", F.col("slope") + PULL).withColumn("cost", F.col("cost") + PULL / 2 * F.col("x") * F.col("x")))


def _weights(row, kept: int) -> np.ndarray:
    """How much of each kept pass to take back, from the products of the changes since."""
    products = np.zeros((kept, kept))
    for i in range(kept):
        for j in range(i + 1):
            products[i, j] = products[j, i] = row[f"p{i}_{j}"]
    target = np.array([row[f"t{i}"] for i in range(kept)])
    return np.linalg.lstsq(products + 1e-12 * np.trace(products) * np.eye(kept), target, rcond=None)[0]


def joint_ratings(pairs: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """``side, id, tries, wins, rating`` for each user and problem of ``pairs`` (``user, problem, tries, wins``; one row a pair).

    A user wins with the chance 1 / (1 + 10 ** ((problem's - user's rating) / 400)). Passes end when no equation
    is off by more than would move a rating by ``tolerance``: as all expected wins fall in the ratings of the other side no
    faster than they rise in the own one, no rating is further from the exact solution than that.
    """
    pairs = checkpointed(pairs)
    totals = pairs.select("tries", F.inline(F.array(
        F.struct(F.lit("user").alias("side"), F.col("user").alias("id"), "wins"),
        F.struct(F.lit("problem").alias("side"), F.col("problem").alias("id"), "wins"))))
    sides = (totals.groupBy("side", "id").agg(F.sum("tries").alias("tries"), F.sum("wins").alias("wins"))
             .select("*", F.lit(0.0).alias("x"), F.lit(0.0).alias("sure"),
                     F.array().cast("array<struct<x:double,step:double>>").alias("past")))
    step, x = F.col("miss") / F.col("slope"), F.col("x")
    kept, lowest, reach = 0, math.inf, LONGEST_STEP
    while True:
        sides = checkpointed(_compared(pairs, sides))
        change = [step - F.col("past")[i]["step"] for i in range(kept)]
        row = sides.agg(F.max(F.abs("miss")).alias("miss"), F.sum("cost").alias("cost"),
                        *[F.sum(F.col("slope") * change[i] * change[j]).alias(f"p{i}_{j}") for i in range(kept) for j in range(i + 1)],
                        *[F.sum(F.col("slope") * change[i] * step).alias(f"t{i}") for i in range(kept)]).first()
        if row["miss"] is None or row["miss"] / PULL * POINTS <= tolerance:
            return sides.select("side", "id", "tries", "wins", (BASE + POINTS * x).alias("rating"))
        plain = sides.select("side", "id", "tries", "wins", "x", "miss", "slope", "sure", "past")
        if row["cost"] > lowest + 1e-9 * abs(lowest):
            # Worse than before: go back and take the step that always helps, then start afresh with shorter ones.
            following, sure, past = F.col("sure"), F.col("sure"), F.array().cast("array<struct<x:double,step:double>>")
            kept, lowest, reach = 0, math.inf, reach / 4
        else:
            lowest, reach = row["cost"], min(LONGEST_STEP, reach * 1.5)
            sure = x + F.col("miss") / (PULL + F.col("tries") / 2)
            following = x + (F.greatest(F.lit(-reach), F.least(F.lit(reach), step)) if not kept else step)
            for i, weight in enumerate(_weights(row, kept) if kept else ()):
                following -= float(weight) * (x - F.col("past")[i]["x"] + change[i])
            past = F.slice(F.concat(F.array(F.struct(x.alias("x"), step.alias("step"))), "past"), 1, PASSES_KEPT)
            kept = min(kept + 1, PASSES_KEPT)
        sides = plain.select("side", "id", "tries", "wins", following.alias("x"), sure.alias("sure"), past.alias("past"))
