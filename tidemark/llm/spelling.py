"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

All words form two tries, one of their starts and one of their ends, and the nodes of both are numbered. Cut at any
place, a word is a pair of numbers: the node of what stands before, and that of what stands after. Two words
that differ by one replaced character share the pair around it, and a word that lacks one character of another shares the
pair around that. So equal pairs of numbers give exactly the near words, and no strings are compared.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.session import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]+"
WORDS_PER_PART = 50_000
COUNTED_WORDS = 200_000  # a task passes its counts on when it holds so many words
PART = 1 << 42  # node numbers of a part start at its number times this; its second half is for the part's own nodes


def lower_ascii(word: str) -> str:
    """``word`` with only A to Z in lower case."""
    return word.lower() if word.isascii() else "".join(c.lower() if c < "\x80" else c for c in word)


def word_counts(docs: DataFrame, text: str = "text", pattern: str = LETTERS, length: int = 6, least: int = 5) -> DataFrame:
    """``word, n``: words of at least ``length`` characters that stand ``least`` times or more in all texts.

    Words are the longest runs that ``pattern`` matches, with A to Z in lower case. Each task counts its own texts first, so
    a word that fills the corpus costs no more than another. Null and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(pattern).findall, Counter()

        def passed_on() -> pa.RecordBatch:
            lowered = Counter()
            for word, n in counts.items():
                if len(word) >= length:
                    lowered[lower_ascii(word)] += n
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(lowered.keys(), pa.string()), pa.array(lowered.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(find(value.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def number_nodes(words: DataFrame, key: Column, out: str) -> DataFrame:
    """``words`` with ``out``: the numbers of the trie nodes on the way along ``key``, from the root to its end.

    The words are sorted and split into parts, each numbered on its own. A node that reaches from one part into the next lies on the
    way to the last word of the first one, so these words, one of each part, are all that the parts have to know of each other.
    """
    parts = max(1, math.ceil(words.count() / WORDS_PER_PART))
    placed = checkpointed(words.withColumn("_key", key).repartitionByRange(parts, "_key").withColumn("_part", F.spark_partition_id()))
    lasts = {r["_part"]: r["last"] for r in placed.groupBy("_part").agg(F.max("_key").alias("last")).collect()}

    def way_to_last(part: int) -> tuple[str, list[int]]:
        """The last word up to a part, and its nodes, each numbered by the first part that has it."""
        word, nodes = "", [0]
        for p in sorted(p for p in lasts if p <= part):
            shared = len(commonprefix([word, lasts[p]]))
            word, nodes = lasts[p], nodes[:shared + 1] + [p * PART + k for k in range(shared + 1, len(lasts[p]) + 1)]
        return word, nodes

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            found = []
            for p, word in zip(batch.column("_part").to_pylist(), batch.column("_key").to_pylist()):
                if p != part:
                    part, (before, nodes), (last, last_nodes), new = p, way_to_last(p - 1), way_to_last(p), p * PART + PART // 2
                shared, known = len(commonprefix([before, word])), len(commonprefix([last, word]))
                nodes = nodes[:shared + 1]
                nodes += last_nodes[len(nodes):known + 1]
                added = len(word) + 1 - len(nodes)
                nodes += range(new, new + added)
                new, before = new + added, word
                found.append(nodes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, out])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
    ordered = placed.repartition(parts, "_part").sortWithinPartitions("_part", "_key")
    return ordered.mapInArrow(number, f"{fields}, {out} array<long>").drop("_part", "_key")


def cut_pairs(words: DataFrame) -> DataFrame:
    """``before, after, word, n, skipped, last``: every word as pairs of nodes, around each character and at each cut.

    ``skipped`` tells whether a character stands between the two; ``last`` whether the next one differs from it, since skipping either
    of two equal neighbours gives the same word.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            starts, ends = ([np.array(x) for x in batch.column(c).to_pylist()] for c in ("starts", "ends"))
            sizes = np.array([*map(len, words)])
            letters = [np.frombuffer(w.encode("utf-32-le"), np.uint32) for w in words]
            last = [np.append(x[1:] != x[:-1], True)[:len(x)] for x in letters]
            row = np.concatenate([np.repeat(np.arange(len(words)), sizes), np.repeat(np.arange(len(words)), sizes + 1)])
            before = np.concatenate([s[:-1] for s in starts] + starts)
            after = np.concatenate([e[-2::-1] for e in ends] + [e[::-1] for e in ends])
            skipped = np.arange(len(row)) < sizes.sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(before), pa.array(after), batch.column("word").take(pa.array(row)), batch.column("n").take(pa.array(row)),
                 pa.array(skipped), pa.array(np.concatenate([*last, np.zeros(len(row) - sizes.sum(), bool)]))],
                names=["before", "after", "word", "n", "skipped", "last"])

    return words.mapInArrow(cut, "before long, after long, word string, n long, skipped boolean, last boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many of ``words`` (word, n) differ from each by one character, and the most frequent of them.

    ``best`` is a struct of minus its count and the word; of equally frequent ones it is the first in code-point order. Words
    without near ones are left out. A pair of nodes is shared by no more words than there are letters, and one more.
    """
    numbered = number_nodes(number_nodes(words.select("word", "n"), F.col("word"), "starts"), F.reverse("word"), "ends")
    member = F.struct("word", "n", "skipped", "last")
    shared = cut_pairs(numbered).groupBy("before", "after").agg(F.collect_list(member).alias("all")).where(F.size("all") > 1)

    def is_near(a: Column, b: Column) -> Column:
        return (a["word"] != b["word"]) & ((a["skipped"] & b["skipped"]) | (a["last"] & ~b["skipped"]) | (b["last"] & ~a["skipped"]))

    each = shared.select(F.explode("all").alias("one"), "all")
    near = each.select(F.col("one.word").alias("word"), F.filter("all", lambda other: is_near(F.col("one"), other)).alias("near"))
    best = F.array_min(F.transform("near", lambda other: F.struct((-other["n"]).alias("minus"), other["word"].alias("word"))))
    return near.where(F.size("near") > 0).groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def spelling_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (distinct words and their counts n).

    ``form`` is the most frequent word that differs by one character, if it is at least ``factor`` times as frequent, else null; ``root`` is
    where the forms of forms end. Each is ``factor`` times as frequent as the last, so the way there is short.
    """
    words = checkpointed(words.where("word is not null"))
    near = near_words(words).select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.minus")).alias("form_n"))
    found = words.join(near, "word", "left")
    holds = F.col("form_n") >= factor * F.col("n")
    found = checkpointed(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                      F.when(holds, F.col("form")).alias("form"), F.when(holds, F.col("form_n")).alias("form_n")))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a word looks ahead
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
