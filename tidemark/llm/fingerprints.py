"""Fingerprint documents by the telling words they hold, not by their order or layout.

Words in very many or very few documents say little about a text, so only those within a band of inverse document
frequency count: the lexicon. It is dealt at random into subsets, and the sorted distinct words of a text that fall
into a subset are hashed to one signature. Similar texts share as many signatures as they share words, and
equal texts all. Everything is a Spark expression, so texts are not moved and no Python runs on the workers.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.session import checkpointed

SUBSET_BITS = 6  # 64 subsets; a signature starts with the number of its own
REST = 64 - SUBSET_BITS
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
BITS_PER_WORD = 32


def word_hashes(text: Column) -> Column:
    """A hash for each distinct word (run of letters and digits, lower-cased) of a text."""
    words = F.transform(F.split(F.lower(text), BETWEEN_WORDS), lambda w: F.xxhash64(w))
    return F.array_distinct(F.array_remove(words, F.xxhash64(F.lit(""))))


class Lexicon:
    """The words that stand in at least ``rare`` and at most ``common`` of all documents, and in two or more.

    There are at most (mean distinct words in a document) / ``rare`` of them, however many documents there are, so they
    fit into every task: as a table of bits, one set for each word. About 1 in 32 of the other words shares a set bit
    and is kept too.
    """

    def __init__(self, docs: DataFrame, text: str = "text", rare: float = 0.001, common: float = 0.02):
        n = docs.count()
        held = docs.select(F.explode(word_hashes(F.col(text))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
        band = checkpointed(held.where(F.col("n").between(max(2, math.ceil(rare * n)), math.floor(common * n))).select("word"))
        self.numbers = 1 << max(0, math.ceil(math.log2(max(1, band.count() * BITS_PER_WORD / 64))))  # of 64 bits each
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("word", 58).cast("int"))
        rows = band.groupBy(F.col("word").bitwiseAND(self.numbers - 1).alias("at")).agg(F.bit_or(bit).alias("bits")).collect()
        bits = [0] * self.numbers
        for r in rows:
            bits[r["at"]] = r["bits"]
        self.bits = F.split(F.lit(",".join(map(str, bits))), ",").cast("array<long>")

    def holds(self, word: Column) -> Column:
        number = F.get(self.bits, word.bitwiseAND(self.numbers - 1).cast("int"))
        return F.call_function("getbit", number, F.shiftrightunsigned(word, 58).cast("int")) == 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def fingerprint(text: Column, lexicon: Lexicon) -> Column:
    """The signatures of a text, an array of one to 64 longs.

    Each random subset of the lexicon has thinner and thinner ones within it, each half as large as the one before. Of a subset, the
    thinnest that still holds a word of the text is taken, so one changed word seldom alters the signature of a long
    text, and short texts have signatures too. A text without words of the lexicon is known by all its words, and one without
    words by its characters. A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    known = bound(word_hashes(text), lambda words: bound(F.filter(words, lexicon.holds), lambda kept: (
        F.when(F.size(kept) > 0, kept).when(F.size(words) > 0, words).otherwise(F.array(F.xxhash64(text))))))
    # Sorted by a second hash, the words of a subset follow each other, those of its thinnest part first.
    keys = F.sort_array(F.transform(known, lambda word: F.xxhash64(word, F.lit(1))))
    subset = lambda key: F.shiftright(key, REST)

    def signature(key: Column, *before: Column) -> Column:
        return F.shiftleft(subset(key), REST).bitwiseOR(F.shiftrightunsigned(F.xxhash64(key, *before), SUBSET_BITS))

    def thinnest(key: Column) -> Column:
        """The last key of the smallest part, of those that halve a subset again and again, that holds ``key``."""
        length = F.length(F.bin(key.bitwiseAND((1 << REST) - 1)))
        return key.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), length) - 1)

    def add(state: Column, key: Column) -> Column:
        done, upto = state["done"], state["upto"]
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(signature(key, F.element_at(done, -1))))
        return (F.when(subset(key) > subset(upto), F.struct(F.concat(done, F.array(signature(key))).alias("done"), thinnest(key).alias("upto")))
                .when(key <= upto, F.struct(joined.alias("done"), upto.alias("upto"))).otherwise(state))

    return bound(keys, lambda keys: F.aggregate(
        F.slice(keys, 2, F.size(keys)), F.struct(F.array(signature(keys[0])).alias("done"), thinnest(keys[0]).alias("upto")),
        add, lambda state: state["done"]))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal signatures among the subsets in which one of two fingerprints has any: 1 for equal texts."""
    subsets = F.array_distinct(F.transform(F.concat(a, b), lambda s: F.shiftrightunsigned(s, REST)))
    return F.size(F.array_intersect(a, b)) / F.size(subsets)


def as_text(signatures: Column) -> Column:
    """A fingerprint in hexadecimal digits, 16 for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")
