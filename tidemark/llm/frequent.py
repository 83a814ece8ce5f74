"""The most frequent words of a corpus."""

from pyspark.sql import DataFrame, functions as F

from tidemark.session import checkpointed

LEVELS = 16  # of counts, for each doubling


def most_frequent(counted: DataFrame, limit: int) -> list[str]:
    """The ``limit`` words of the largest total count, largest first; ties by name. ``counted`` has columns word and n.

    A histogram of the counts tells first how large a count must be, so that only words of that count or more are
    sorted, not the most frequent ones of each task. The driver gets no more than ``limit`` words.
    """
    words = checkpointed(counted.groupBy("word").agg(F.sum("n").alias("n")))
    level = F.floor(F.log2("n") * LEVELS)
    found, least = 0, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        found, least = found + row["count"], row["level"]
        if found >= limit:
            break
    top = checkpointed(words.where(level >= least).orderBy(F.desc("n"), "word").limit(limit))
    return [r["word"] for r in sorted(top.collect(), key=lambda r: (-r["n"], r["word"]))]
