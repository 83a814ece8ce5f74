"""Token ids packed into fixed-width bits, in blocks that can be read on their own.

An id takes as many bits as the vocabulary needs, so the position of every id is known and numpy
unpacks a block at once. A store is a folder of two Parquet tables. ``blocks`` holds one row per
block: its number within its part, its packed ids, and the ids and lengths of its documents.
``parts`` holds the number of tokens before each part. Ids keep the order of the documents' ids.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.pieces import PieceEncoder
from tidemark.llm.vocabulary import load_tokenizer

BLOCK_TOKENS = 1 << 18
BLOCKS = "part int, block int, bits int, n_tokens long, payload binary, doc_ids array<long>, lengths array<long>"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide little-endian fields."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    fields = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(fields.astype(np.uint8), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on; only their bytes are touched."""
    if bits == 16:
        return np.frombuffer(payload, "<u2", count, 2 * start).astype(np.uint32)
    first, last = start * bits, (start + count) * bits
    raw = np.frombuffer(payload, np.uint8)[first // 8:-(-last // 8)]
    fields = np.unpackbits(raw, bitorder="little")[first % 8:first % 8 + count * bits].reshape(count, bits)
    return fields.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


@lru_cache(1)
def piece_encoder(tokenizer_file: str) -> tuple[PieceEncoder, int]:
    """An encoder for each worker process, so its pieces outlive a task, and the bits of an id."""
    tokenizer = load_tokenizer(tokenizer_file)
    # Byte-level vocabularies write a space as this letter.
    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[number for token, number in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        """Pieces that begin with a space are encoded as one text; their ids begin where a token has that space."""
        joined = [p for p in pieces if p[0] == " " and not p.isspace()]
        ids = encode("".join(joined))
        starts = (4 * np.flatnonzero(spaced[ids])).tolist()
        raw = ids.tobytes()
        found = {p: raw[a:b] for p, a, b in zip(joined, starts, [*starts[1:], len(raw)], strict=True)}
        return [found[p] if p in found else encode(p).tobytes() for p in pieces]

    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    bits = max(1, (tokenizer.get_vocab_size() - 1).bit_length())
    return PieceEncoder(added, encode_pieces, lambda text: encode(text).tobytes()), bits


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, doc_id: str = "doc_id",
                 text: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, append ``end_id`` to each and write the ids to a new store at ``path``.

    Documents are dealt out in ranges of their id, nulls first; rows with the same id are ordered by
    a hash of their text, so even one id that fills the table spreads over tasks. A null text counts
    as empty. A document longer than a block makes a longer block.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bits = piece_encoder(tokenizer_file)
        part, block, held, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            values = [part, block, bits, size, pack(np.concatenate(ids), bits), held, [len(x) for x in ids]]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              names=["part", "block", "bits", "n_tokens", "payload", "doc_ids", "lengths"])

        def encoded(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield from zip(part.column(0).to_pylist(), encoder.encode_all([t or "" for t in part.column(1).to_pylist()]))

        for batch in batches:
            for key, made in encoded(batch):
                made = np.append(made, np.int32(end_id))
                if held and size + len(made) > block_tokens:
                    yield row()
                    block, held, ids, size = block + 1, [], [], 0
                held.append(key)
                ids.append(made)
                size += len(made)
        if held:
            yield row()

    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text").asc()]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order, "text")
    sorted_docs.mapInArrow(encode, BLOCKS).write.parquet(os.path.join(path, "blocks"))
    sizes = docs.sparkSession.read.parquet(os.path.join(path, "blocks")).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row for each part
    sizes.select("part", before.alias("start")).coalesce(1).write.parquet(os.path.join(path, "parts"))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store with ``start``, the number of tokens before each."""
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    parts = spark.read.parquet(os.path.join(path, "parts"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("part", "block", inside.alias("inside")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("start") + F.col("inside")).alias("start"))
    return blocks.join(starts, ["part", "block"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store: doc_id, start, n_tokens and its ids as little-endian 32-bit bytes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                made = [unpack(block["payload"], block["bits"], int(a), int(b - a)).astype("<u4").tobytes()
                        for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"], pa.int64()),
                     pa.array(block["lengths"], pa.int64()), pa.array(made, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    wanted = read_blocks(spark, path).select("bits", "start", "payload", "doc_ids", "lengths")
    return wanted.mapInArrow(split, "doc_id long, start long, n_tokens long, ids binary")
