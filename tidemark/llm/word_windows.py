"""Find short runs of words that stand in several texts, and which text holds each first.

A run begins where a word pair hashes lowest among ``REACH`` neighbours. That choice depends on the words near it only, so
any two equal passages of ``RUN_WORDS + REACH - 1`` words hold an equal run. Runs are named by hashes. Each chunk of texts
sends its distinct names once, all names of a range are sorted together, and the chunk hears who was first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.occurrences import rows_of
from tidemark.llm.shingles import WORD_BASE, hashed_words, mixed, powers
from tidemark.session import work_dir

RUN_WORDS = 20  # long enough that a shared short line and a few common words after it are no run
REACH = 8
NO_ID = np.iinfo(np.int64).max  # stands for a null id, so that it comes last
ALONE, FIRST, LATER = 0, 1, 2
CHUNKS_PER_RANGE = 64  # a range of names holds about as many as this many chunks do


def slid(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``REACH`` values in a row."""
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def run_starts(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The words at which runs begin. Runs never cross texts."""
    if len(words) < RUN_WORDS:
        return np.empty(0, np.int64)
    none = np.iinfo(np.uint64).max
    values = np.append(mixed(words[:-1] * WORD_BASE + words[1:]), none)
    counts = np.diff(firsts)
    left = np.repeat(firsts[1:], counts) - np.arange(len(words))
    # The last words of a text begin no run. They are more than REACH, so that no text influences another.
    values[left < RUN_WORDS] = none
    edge = np.full(REACH - 1, none)
    lowest = slid(slid(np.concatenate([edge, values, edge]), np.minimum), np.maximum)
    return np.flatnonzero((lowest == values) & (left >= RUN_WORDS))


class Windows:
    """The chosen runs of a chunk of texts, in order of their names.

    Equal runs that overlap, as in a phrase that is repeated on and on, are one stretch.
    """

    def __init__(self, row: dict):
        raw, offsets = np.frombuffer(row["texts"], np.uint8), np.array([0, *row["ends"]], np.int64)
        starts, ends, words, firsts = hashed_words(raw, offsets)
        at = run_starts(words, firsts)
        names = np.zeros(len(at), np.uint64)
        for k, power in enumerate(powers(WORD_BASE, RUN_WORDS)):
            names += words[at + k] * power
        names = mixed(names)
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        self.start, self.end = starts[at], ends[at + RUN_WORDS - 1]
        new = np.concatenate([[True], names[1:] != names[:-1]])[:len(names)]
        heads = new | np.concatenate([[True], np.diff(at) >= RUN_WORDS])[:len(names)]
        self.name, self.stretch = np.cumsum(new) - 1, np.cumsum(heads) - 1
        ids = np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
        head_ids, head_names = ids[np.searchsorted(firsts, at[heads], "right") - 1], self.name[heads]
        by_id = np.lexsort((head_ids, head_names))
        self.names, self.stretches = names[new], np.bincount(head_names, minlength=int(new.sum()))
        # For each name, the stretch in the text of the smallest id, and that id.
        self.first = by_id[np.cumsum(self.stretches) - self.stretches]
        self.first_id = head_ids[self.first]

    def shared(self, places: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, smallest id and whether it stays, of each run that stands elsewhere too."""
        place = np.frombuffer(b"".join(p["place"] for p in places), np.uint8)
        first_id = self.first_id.copy()
        first_id[place == LATER] = np.frombuffer(b"".join(p["first"] for p in places), np.int64)
        found = ((place != ALONE) | (self.stretches > 1))[self.name]
        stays = (place != LATER)[self.name] & (self.stretch == self.first[self.name])
        return self.start[found], self.end[found], first_id[self.name][found], stays[found]


def with_first_places(chunks: DataFrame, column: str) -> DataFrame:
    """``chunks`` with a column for :meth:`Windows.shared`: where else each name is, and the smallest id that has it."""
    spark = chunks.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chunks.count() // CHUNKS_PER_RANGE)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.uint64(min((1 << 64) // ranges + 1, (1 << 64) - 1))
        for row in rows_of(batches):
            found = Windows(row)
            numbers, cuts = np.unique(found.names // width, return_index=True)
            # Ids of a chunk are often close to each other, so their distances from the smallest take few bytes.
            least = int(found.first_id.min(initial=NO_ID))
            ids = found.first_id.astype(np.uint64) - np.uint64(least % (1 << 64))
            ids = ids.astype(np.min_scalar_type(int(ids.max(initial=0))))
            parts = lambda values: pa.array([p.tobytes() for p in np.split(values, cuts[1:])] if len(cuts) else [], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["chunk"]] * len(cuts), pa.int64()), pa.array(numbers.astype(np.int32)), parts(found.names),
                 pa.array([least] * len(cuts), pa.int64()), parts(ids)], names=["chunk", "range", "names", "least", "ids"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []

        def answer() -> pa.RecordBatch:
            names = np.concatenate([n for _, n, _ in held])
            ids = np.concatenate([i for _, _, i in held])
            order = np.lexsort((ids, names))  # of equal ids, the first chunk's comes first
            new = np.concatenate([[True], names[order][1:] != names[order][:-1]])
            counts = np.diff(np.flatnonzero(new), append=len(names))
            place, first = np.empty(len(names), np.uint8), np.empty(len(names), np.int64)
            place[order] = np.where(new, np.repeat(np.where(counts > 1, FIRST, ALONE), counts), LATER)
            first[order] = np.repeat(ids[order][new], counts)
            cuts = np.cumsum([len(n) for _, n, _ in held])[:-1]
            places, firsts = np.split(place, cuts), np.split(first, cuts)
            return pa.RecordBatch.from_arrays(
                [pa.array([c for c, _, _ in held], pa.int64()), pa.array([at] * len(held), pa.int32()),
                 pa.array([p.tobytes() for p in places], pa.binary()),
                 pa.array([f[p == LATER].tobytes() for p, f in zip(places, firsts)], pa.binary())],
                names=["chunk", "range", "place", "first"])

        for batch in batches:
            for chunk, number, names, least, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if number != at and held:
                    yield answer()
                    held = []
                at, names = number, np.frombuffer(names, np.uint64)
                ids = np.frombuffer(ids, f"u{len(ids) // len(names)}").astype(np.uint64) + np.uint64(least % (1 << 64))
                held.append((chunk, names, ids.astype(np.int64)))
        if held:
            yield answer()

    messages = chunks.mapInArrow(send, "chunk long, range int, names binary, least long, ids binary")
    replies = messages.repartition("range").sortWithinPartitions("range", "chunk").mapInArrow(
        compare, "chunk long, range int, place binary, first binary")
    path = work_dir(spark, "places")
    replies.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "place", "first"))).alias(column)).write.parquet(path)
    none = F.array().cast("array<struct<range:int,place:binary,first:binary>>")
    return chunks.join(spark.read.parquet(path), "chunk", "left").withColumn(column, F.coalesce(column, none))
