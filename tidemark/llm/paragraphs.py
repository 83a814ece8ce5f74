"""Find passages that texts share, paragraph by paragraph, and keep each passage once.

Lines are paragraphs. MinHash values of a line's word n-grams form bands; lines that share a band are compared
exactly, and similar ones form groups. But a shared passage may begin and end anywhere within lines, so runs of 20
words are short paragraphs too. Of each few neighbouring runs, only the one whose first word pair hashes lowest counts, so
equal passages hold equal runs wherever they stand (:mod:`tidemark.llm.word_windows`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.occurrences import LATER, ONCE, replies_of, rows_of, stored_chunks, with_replies
from tidemark.llm.shingle_join import linked_sets, node_of
from tidemark.llm.shingles import WORD_BASE, digest, distinct, hashed_words, mixed, word_runs
from tidemark.llm.word_windows import NO_ID, Windows, with_first_places
from tidemark.session import checkpointed

# Two sets of similarity 0.75 share a band with probability 1 - (1 - 0.75**2)**5 = 0.98.
BANDS, ROWS = 5, 2
LEAST_WORDS = 16  # of a line
SEEDS = np.random.default_rng(6).integers(1, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def line_starts(raw: np.ndarray, starts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The words at which lines begin: the first word of each text, and each after a line break."""
    line = np.cumsum((raw == 0x0A) | (raw == 0x0D))[starts]
    return distinct(np.concatenate([firsts[:-1][np.diff(firsts) > 0], np.flatnonzero(np.diff(line)) + 1]))


class Lines:
    """The lines of a chunk of texts that are long enough to count: first word, end word and place in bytes."""

    def __init__(self, row: dict, size: int):
        raw, offsets = np.frombuffer(row["texts"], np.uint8), np.array([0, *row["ends"]], np.int64)
        starts, ends, words, firsts = hashed_words(raw, offsets)
        first = line_starts(raw, starts, firsts)
        until = np.append(first[1:], len(words))[:len(first)]
        long = until - first >= max(LEAST_WORDS, size)
        self.first, self.until = first[long], until[long]
        self.text = np.searchsorted(firsts, self.first, "right") - 1
        self.start, self.end = starts[self.first], ends[self.until - 1]
        self.grams, self.size = word_runs(words, size), size

    def names(self) -> np.ndarray:
        """For each line, a name for each band, and one for its n-grams altogether."""
        names = np.zeros((len(self.first), BANDS + 1), np.uint64)
        if len(names):
            edges = np.stack([self.first, self.until - self.size + 1], 1).ravel()
            for band in range(BANDS):
                for seed in SEEDS[band]:
                    values = np.append(self.grams * seed, np.uint64(0))
                    names[:, band] = names[:, band] * WORD_BASE + np.minimum.reduceat(values, edges)[::2]
                names[:, band] = mixed(names[:, band] + np.uint64(band))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(self.grams)])
            names[:, BANDS] = mixed(sums[edges[1::2]] - sums[edges[::2]])
        return names

    def shared(self, names: np.ndarray, replies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which bands occur in other lines, and which lines an earlier chunk holds too."""
        known, counts = np.unique(names, return_counts=True)
        place = np.searchsorted(known, names)
        return ((counts > 1) | (replies != ONCE))[place[:, :BANDS]], replies[place[:, BANDS]] >= LATER

    def set_of(self, k: int) -> np.ndarray:
        return distinct(self.grams[self.first[k]:self.until[k] - self.size + 1])


def colliding_lines(chunks: DataFrame, size: int) -> DataFrame:
    """A row for each line that shares a band with another; of equal ones, only the first has its text."""
    known = with_replies(chunks, lambda row: Lines(row, size).names().ravel(), "found")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = Lines(row, size)
            names = found.names()
            bands, shared, elsewhere = names[:, :BANDS], *found.shared(names, replies_of(row, "found"))
            rows, seen = [], set()
            for k in np.flatnonzero(shared.any(1)).tolist():
                s, grams, text = found.set_of(k), None, None
                key = digest(s)
                if key not in seen and not elsewhere[k]:
                    seen.add(key)
                    grams, text = bands[k][shared[k]].view(np.int64), row["texts"][found.start[k]:found.end[k]]
                rows.append((row["chunk"], row["doc_ids"][found.text[k]], int(found.start[k]), int(found.end[k]), len(s), key,
                             node_of(key), grams, text))
            types = [pa.int64()] * 5 + [pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["chunk", "doc_id", "start", "end", "n", "key", "node", "grams", "text"])

    return checkpointed(known.mapInArrow(encode, "chunk long, doc_id long, start long, end long, n long, key binary, node long, "
                                                 "grams array<long>, text binary"))


def shared_lines(found: DataFrame, size: int, percent: int) -> DataFrame:
    """``chunk, start, end, first_id, stays`` of each line in a group of several; the one of the smallest doc_id stays."""
    graph = linked_sets(found, size, percent).withColumnRenamed("node", "key")
    grouped = found.select("chunk", "doc_id", "start", "end", "key").join(graph, "key", "left").select(
        "chunk", "start", "end", F.coalesce("component", "key").alias("group"),
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "chunk", "start", "end").alias("place"))
    first = grouped.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    return grouped.join(first, "group").select("chunk", "start", "end", F.coalesce("first.doc_id", F.lit(NO_ID)).alias("first_id"),
                                               (F.col("place") == F.col("first")).alias("stays"))


def cut_shared_paragraphs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 75) -> DataFrame:
    """``doc_id, n_bytes, shared, removed, first_ids, kept`` for every row of ``docs``.

    Lines are similar when their sets of ``size``-word n-grams are ``percent`` % similar (Jaccard) or
    more. Of each group that such links connect, the line with the smallest doc_id stays. Equal passages within or across
    lines are always found from 27 words on, and half of them at 22 words, up to a few words at either end; the one
    with the smallest doc_id stays.
    ``shared`` and ``removed`` are the maximal runs of bytes in passages of any group and in removed ones, as (start,
    end); ``first_ids`` are the documents whose passages stay for them; ``kept`` is the remaining text.
    Lines under 16 words are never shared by themselves. A word or phrase that is repeated on and on is one passage. A null text is
    empty; rows with the same id are texts of their own; a null id comes last. Passages within lines are known by 64-bit hashes.
    """
    chunks = stored_chunks(docs, doc_id, text)
    lines = shared_lines(colliding_lines(chunks, size), size, percent)
    spans = checkpointed(lines.groupBy("chunk").agg(F.collect_list(F.struct("start", "end", "first_id", "stays")).alias("spans")))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        edges = np.zeros(length + 1, np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, ends, -1)
        return np.cumsum(edges[:-1]) > 0

    def runs(marks: np.ndarray) -> list[dict]:
        edges = np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2)
        return [{"start": a, "end": b} for a, b in edges.tolist()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            raw, lines = np.frombuffer(row["texts"], np.uint8), row["spans"] or []
            starts, ends, first_ids, stays = (
                np.concatenate([np.array([line[name] for line in lines], values.dtype), values])
                for name, values in zip(("start", "end", "first_id", "stays"), Windows(row).shared(row["places"])))
            shared, gone = covered(len(raw), starts, ends), covered(len(raw), starts[~stays], ends[~stays])
            firsts: list[set[int]] = [set() for _ in row["ends"]]
            pairs = np.stack([np.searchsorted(row["ends"], starts, "right"), first_ids], 1)[first_ids != NO_ID]
            for k, first in np.unique(pairs, axis=0).tolist():
                firsts[k].add(first)
            texts = [slice(a, b) for a, b in zip([0, *row["ends"]], row["ends"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([t.stop - t.start for t in texts], pa.int64()),
                 pa.array([runs(shared[t]) for t in texts], span), pa.array([runs(gone[t]) for t in texts], span),
                 pa.array([sorted(f) for f in firsts], pa.list_(pa.int64())),
                 pa.array([raw[t][~gone[t]].tobytes() for t in texts], pa.binary())],
                names=["doc_id", "n_bytes", "shared", "removed", "first_ids", "kept"])

    runs_type = "array<struct<start:long,end:long>>"
    return with_first_places(chunks, "places").join(spans, "chunk", "left").mapInArrow(
        cut, f"doc_id long, n_bytes long, shared {runs_type}, removed {runs_type}, first_ids array<long>, kept binary")
