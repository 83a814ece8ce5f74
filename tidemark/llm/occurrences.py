"""Ask of hashes in all texts at once which of them occur elsewhere.

Texts are packed into chunks and stored by chunk number. A question sends one message per chunk and range
of hashes, all chunks' hashes of a range are sorted together, and one byte per hash comes back. The
texts themselves are never shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.shingles import text_slices
from tidemark.session import work_dir

# A reply is ONCE for a hash that no other chunk has. For others it grows with the number of chunks that have it,
# four steps for each doubling; LATER is added for all but the first of them.
ONCE, LATER = 0, 128


def pack_texts(docs: DataFrame) -> DataFrame:
    """Texts as UTF-8 bytes, joined into chunks of a few MB."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, raw, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([batch.column(0)[first:end].to_pylist()], pa.list_(pa.int64())),
                     pa.array([offsets[1:]], pa.list_(pa.int64())), pa.array([raw.tobytes()], pa.binary())],
                    names=["chunk", "doc_ids", "ends", "texts"])
                number += 1

    return docs.mapInArrow(pack, "chunk long, doc_ids array<long>, ends array<long>, texts binary")


def stored_chunks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``chunk, doc_ids, ends, texts`` of all rows, in a table that is read chunk by chunk without a shuffle."""
    path = work_dir(docs.sparkSession, "chunks")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = pack_texts(docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")))
    packed.write.bucketBy(ranges, "chunk").option("path", path).saveAsTable(table)
    return docs.sparkSession.table(table)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of some batches, one after the other, so that only one chunk at a time is copied."""
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def send_hashes(chunks: DataFrame, hashes_of: Callable[[dict], np.ndarray], kind: type = np.uint64) -> DataFrame:
    """Each chunk's distinct hashes, one message for each range of hashes that it has.

    As ``np.uint32``, only the first 32 bits of a hash within its range are sent.
    """
    ranges = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.uint64(min((1 << 64) // ranges + 1, (1 << 64) - 1))
        spare = np.uint64(max(0, int(width).bit_length() - 32))
        for row in rows_of(batches):
            names = np.unique(hashes_of(row))
            numbers, cuts = np.unique(names // width, return_index=True)
            sent = names if kind is np.uint64 else (names % width >> spare).astype(kind)
            parts = [p.tobytes() for p in np.split(sent, cuts[1:])] if len(names) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["chunk"]] * len(parts), pa.int64()), pa.array(numbers.astype(np.int32)),
                 pa.array(parts, pa.binary())], names=["chunk", "range", "names"])

    return chunks.mapInArrow(send, "chunk long, range int, names binary")


def sort_names(messages: DataFrame, kind: type = np.uint64) -> DataFrame:
    """Sort each range of names over all chunks and say of each name where else it is."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []

        def answer() -> pa.RecordBatch:
            names = np.concatenate([np.frombuffer(n, kind) for _, n in held])
            order = np.argsort(names, kind="stable")  # equal names stay in the order of their chunks
            new = np.concatenate([[True], names[order][1:] != names[order][:-1]])[:len(names)]
            counts = np.diff(np.flatnonzero(new), append=len(names))
            spread = np.repeat(np.minimum(4 * np.log2(counts), LATER - 1).astype(np.uint8), counts)
            replies = np.empty(len(names), np.uint8)
            replies[order] = np.where(new, spread, spread + np.uint8(LATER))
            parts = np.split(replies, np.cumsum([len(n) // names.itemsize for _, n in held])[:-1])
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in held], pa.int64()), pa.array([at] * len(held), pa.int32()),
                                               pa.array([p.tobytes() for p in parts], pa.binary())], names=["chunk", "range", "reply"])

        for batch in batches:
            for chunk, number, names in zip(*(c.to_pylist() for c in batch.columns)):
                if number != at and held:
                    yield answer()
                    held = []
                at = number
                held.append((chunk, names))
        if held:
            yield answer()

    dealt = messages.repartition("range").sortWithinPartitions("range", "chunk")
    return dealt.mapInArrow(compare, "chunk long, range int, reply binary")


def with_replies(chunks: DataFrame, hashes_of: Callable[[dict], np.ndarray], column: str, kind: type = np.uint64) -> DataFrame:
    """``chunks`` with a column that says of each distinct hash of a chunk, in order, where else it is.

    With ``np.uint32`` half as much is shuffled, but about one hash in a thousand is said to be elsewhere though it isn't.
    """
    replies = sort_names(send_hashes(chunks, hashes_of, kind), kind)
    whole = replies.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "reply"))).alias(column))
    path = work_dir(chunks.sparkSession, "replies")
    whole.write.parquet(path)
    none = F.array().cast("array<struct<range:int,reply:binary>>")
    return chunks.join(chunks.sparkSession.read.parquet(path), "chunk", "left").withColumn(column, F.coalesce(column, none))


def replies_of(row: dict, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(part["reply"] for part in row[column]), np.uint8)


def spread_of(names: np.ndarray, replies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's distinct hashes, and how widely each is spread: 0 if it occurs once, more the more chunks have it."""
    known, counts = np.unique(names, return_counts=True)
    return known, np.maximum(replies % LATER, counts > 1)


def is_repeated(names: np.ndarray, replies: np.ndarray) -> np.ndarray:
    """Which of a chunk's hashes occur more than once, here or in another chunk."""
    _, place, counts = np.unique(names, return_inverse=True, return_counts=True)
    return ((counts > 1) | (replies != ONCE))[place]
