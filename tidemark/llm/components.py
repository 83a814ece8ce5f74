"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame, functions as F

from tidemark.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns a and b); the component is its smallest node.

    Every round hangs each node's neighbours under the smallest of them, first the larger neighbours,
    then the smaller ones, until all nodes hang directly under the smallest of their component. Minima
    are combined before the shuffle, so a node with very many neighbours is no bottleneck. Rounds
    grow with the logarithm of the longest path. Edges with a null end are ignored.
    """
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(hung.union(least.select("a", F.col("m").alias("b"))).distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
