"""Exact search for the vectors with the largest inner products, by two cover trees.

A tree covers its vectors with balls inside balls. For a ball of queries and a ball of candidates, the
centres' product and the two radii bound every product between them. Pairs of balls are tried in the
order of their bounds; a pair is dropped when its bound is below the worst k-th score of its queries.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.blocks import bounded_blocks

QUERY_VALUES_PER_BLOCK = 1 << 20
TREE_ROWS = 20_000
CHILDREN = 8


@dataclass
class Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Ball"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Ball:
    """Balls around rows that lie far apart; each other row joins its nearest centre."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(0)
    far = ((own - centre) ** 2).sum(1)
    ball = Ball(rows, centre, float(np.sqrt(far.max())))
    if len(rows) <= leaf or not ball.radius:
        return ball
    nearest, place = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    for number in range(CHILDREN):
        pick = own[np.argmax(nearest if number else far)]
        distance = ((own - pick) ** 2).sum(1)
        place[distance < nearest] = number
        nearest = np.minimum(nearest, distance)
    ball.children = [cover_tree(vectors, leaf, rows[place == k]) for k in range(CHILDREN) if (place == k).any()]
    return ball


def bound(queries: Ball, candidates: Ball) -> float:
    """No inner product between the two balls is greater."""
    exact = (queries.centre @ candidates.centre + queries.radius * np.linalg.norm(candidates.centre)
             + candidates.radius * np.linalg.norm(queries.centre) + queries.radius * candidates.radius)
    return float(exact + 1e-9 * abs(exact) + 1e-6)


def search(query_tree: Ball, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query row, id, score) of each query's ``k`` best among ``vectors``, ties to the smaller id."""
    scores, best = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
    tree = cover_tree(vectors, 256)
    waiting, count = [(-bound(query_tree, tree), 0, query_tree, tree)], 0
    while waiting:
        limit, _, some, others = heapq.heappop(waiting)
        if -limit < scores[some.rows, -1].min():
            continue
        if some.children or others.children:
            grow_queries = some.children and (not others.children or some.radius > others.radius)
            pairs = [(q, others) for q in some.children] if grow_queries else [(some, c) for c in others.children]
            for q, c in pairs:
                count += 1
                heapq.heappush(waiting, (-bound(q, c), count, q, c))
            continue
        products = queries[some.rows] @ vectors[others.rows].T
        for row, product in zip(some.rows, products):
            good = np.flatnonzero(product >= scores[row, -1])
            every, names = np.concatenate([scores[row], product[good]]), np.concatenate([best[row], ids[others.rows[good]]])
            order = np.lexsort((names, -every))[:k]
            scores[row], best[row] = every[order], names[order]
    return [(q, int(i), int(s)) for q in range(len(queries)) for i, s in zip(best[q], scores[q]) if s > -np.inf]


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is complete and finite, components as floor(256 x)."""
    values = F.col(embedding).cast("array<double>")
    whole = F.col(vec_id).isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(whole & (F.size(embedding) > 0)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * 256).cast("double")).alias("vector"))


def nearest(vectors: DataFrame, every: int, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding",
            block_values: int = QUERY_VALUES_PER_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best partners of each row whose id is divisible by ``every``.

    Scores are inner products of the integer vectors floor(256 x), exact below 2**53; ties go to the
    smaller id. A query's own row is no candidate, but another row with its id is. Vectors that are
    null, empty or hold a null or non-finite component take no part, nor do rows without an id; only
    vectors of equal length are compared. Equal query rows are answered once. Queries go to the
    vectors in blocks of about ``block_values`` components, each of which reads all vectors.
    """
    rows = usable(vectors, vec_id, embedding)
    found = None
    for block in bounded_blocks(rows.where(F.col("vec_id") % every == 0), F.size("vector"), block_values):
        groups = defaultdict(list)
        for row in block:
            groups[len(row["vector"])].append((row["vec_id"], row["vector"]))
        trees = {}
        for width, own in groups.items():
            matrix = np.array([v for _, v in own])
            trees[width] = (cover_tree(matrix, 16), matrix, [i for i, _ in own])
        shared = rows.sparkSession.sparkContext.broadcast(trees)

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch.column(1).value_lengths().to_numpy()
                for width, (tree, queries, names) in shared.value.items():
                    own = batch.filter(pa.array(sizes == width))
                    for start in range(0, len(own), TREE_ROWS):
                        part = own.slice(start, TREE_ROWS)
                        matrix = part.column(1).flatten().to_numpy().reshape(-1, width)
                        # One more than asked for, as the query itself may be among them.
                        hits = search(tree, queries, matrix, part.column(0).to_numpy(), k + 1)
                        yield pa.RecordBatch.from_pylist(
                            [{"query_id": names[q], "query": width << 32 | q, "own": int(queries[q] @ queries[q]), "vec_id": i, "score": s}
                             for q, i, s in hits], schema=pa.schema([(n, pa.int64()) for n in ("query_id", "query", "own", "vec_id", "score")]))

        hits = rows.mapInArrow(look, "query_id long, query long, own long, vec_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        top = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
        is_self = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own"))
        before = F.min(F.when(is_self, F.col("rank"))).over(Window.partitionBy("query"))
        top = top.withColumn("self", before).where("self is null or rank != self")
        top = top.withColumn("rank", F.col("rank") - F.when(F.col("rank") > F.col("self"), 1).otherwise(0)).where(F.col("rank") <= k)
        top = top.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
        found = top if found is None else found.union(top)
    return found
