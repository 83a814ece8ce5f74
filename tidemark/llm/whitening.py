"""Whiten embeddings: project them on their leading principal components, each scaled to unit variance.

Entries are scaled to whole numbers, so the scatter matrix is an exact sum of integers: it does not depend on
how rows are spread over tasks, and its eigenvectors come from its exact characteristic polynomial. Each distinct
vector counts once, so copies do not bend the components.
"""

from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from tidemark.llm.eigen import leading_eigenpairs
from tidemark.session import checkpointed

LIMB = 22  # bits of the parts in which entries are multiplied
ROWS = 1 << 10  # vectors multiplied at once, few enough for exact sums of products in doubles
HIGH = 1 << 60  # sums travel as multiples of this and a rest


def whole_entries(vector: Column, scale: int) -> Column:
    """Each entry times ``scale``, rounded down to a long; null if the vector or an entry is null, not finite or too large."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < 2.0 ** 62, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def as_matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """Rows of longs; the entries that shorter vectors lack are 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if size and (lengths == size).all():
        return values.reshape(-1, size)
    rows = np.zeros((len(column), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The sum of products of every two columns, as Python integers."""
    total, half = np.zeros((rows.shape[1],) * 2, object), 1 << LIMB - 1
    for start in range(0, len(rows), ROWS):
        rest, limbs = rows[start:start + ROWS], []
        while rest.any():
            low = (rest + half & (1 << LIMB) - 1) - half
            limbs.append(low.astype(float))
            rest = rest - low >> LIMB
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def scatter(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of ``vectors`` (column x), the sums of their entries, and count**2 times their covariance, all exact."""
    pairs = [*combinations_with_replacement(range(size + 1), 2)]  # column 0 is 1 in every row
    first, second = np.array(pairs).T

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2, object)
        for batch in batches:
            rows = as_matrix(batch.column(0), size)
            total += exact_products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        sums = total[first, second]
        parts = [pa.array([Decimal(int(x)) for x in part], pa.decimal128(38, 0)) for part in (sums // HIGH, sums % HIGH)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pairs))), *parts], names=["pair", "high", "low"])

    summed = vectors.select("x").mapInArrow(multiply, "pair long, high decimal(38,0), low decimal(38,0)")
    total = np.zeros((size + 1,) * 2, object)
    for r in summed.groupBy("pair").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        i, j = pairs[r.pair]
        total[i, j] = total[j, i] = int(r.high) * HIGH + int(r.low)
    count, sums = int(total[0, 0]), total[0, 1:]
    return count, sums, count * total[1:, 1:] - np.outer(sums, sums)


def squared_deviations(rows: np.ndarray, count: int, sums: np.ndarray) -> list[int]:
    """For each row x the exact sum of (count * x - sums)**2."""
    largest = count * int(np.abs(rows.astype(float)).max(initial=0)) + max(map(abs, sums), default=0)
    if len(sums) * largest ** 2 < 1 << 62:
        return ((count * rows - sums.astype(np.int64)) ** 2).sum(1).tolist()
    return ((count * rows.astype(object) - sums) ** 2).sum(1).tolist()


def whiten(table: DataFrame, components: int = 4, scale: int = 256, vector: str = "embedding", out: str = "whitening") -> DataFrame:
    """``table`` with each vector projected on the leading components of all distinct vectors.

    Entries are multiplied by ``scale`` and rounded down first. Rows are left out whose vector is null or has an
    entry that is null, not finite or, so scaled, beyond a long; entries that shorter vectors lack count as 0.
    Adds ``out``, a struct:
    ``n`` (distinct vectors), ``deviation`` (n**2 times the squared distance from their mean, exact; null if it has
    over 38 digits), ``whitened`` (a double for each component, with mean 0 and variance 1 over the distinct vectors),
    ``explained`` (each component's share of the variance) and ``identity_error`` (the largest difference between the
    measured covariance of ``whitened`` and the identity). Components without variance are left out, so if all
    vectors are equal both lists are empty and the error is 0.
    """
    kept = table.select(F.struct("*").alias("row"), whole_entries(F.col(vector), scale).alias("x")).where("x is not null")
    distinct = checkpointed(kept.select("x").distinct())
    size = distinct.agg(F.max(F.size("x"))).first()[0] or 0
    count, sums, matrix = scatter(distinct, size)
    vectors, values = leading_eigenpairs(table.sparkSession, matrix, components)
    mean = np.array([x / count for x in sums], float)
    weights = (vectors * count / np.sqrt(np.array(values, float))[:, None]).T  # ``matrix`` is count**2 times the covariance
    explained = [float(v / int(np.trace(matrix))) for v in values]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch.column("x"), size)
            exact = [Decimal(d) if d < 10 ** 38 else None for d in squared_deviations(rows, count, sums)]
            starts = np.arange(len(rows) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(exact, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(starts, ((rows - mean) @ weights).ravel())], names=["row", "deviation", "whitened"])

    def projected(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(project, StructType([rows.schema["row"], StructField("deviation", DecimalType(38, 0)),
                                                    StructField("whitened", ArrayType(DoubleType()))]))

    pairs = [*combinations_with_replacement(range(len(values)), 2)]
    measured = projected(distinct.select(F.lit(0).alias("row"), "x")).agg(
        F.count("*"), *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(measured, pairs)), default=0.0)
    found = F.struct(F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                     F.lit(explained).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))
    return projected(kept).select(*[F.col("row")[c].alias(c) for c in table.columns if c != out], found.alias(out))
