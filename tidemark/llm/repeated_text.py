"""Cut byte strings out of a corpus that occur in it more than once.

A difference cover is a small set of residues such that any two positions, each moved on by the same
small distance, land on it together. Hence two equal long strings always contain an equal block
that starts at a sampled position in both. The sampled blocks of all texts are named by their hashes and
sorted; equal names lie next to each other. Only suffixes that reach a repeated block within
the period can begin a repeated string. These remaining suffixes are named by their full prefixes,
sorted in turn, and compared with their neighbours.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.occurrences import LATER, ONCE, is_repeated, replies_of, rows_of, stored_chunks, with_replies
from tidemark.llm.shingles import BASE, BYTE_VALUES, INVERSE, mixed, powers

PERIOD = 273
# Any difference modulo PERIOD is the difference of two of these.
COVER = np.array([0, 1, 3, 7, 15, 31, 63, 90, 116, 127, 136, 181, 194, 204, 233, 238, 255])


class Chunk:
    """Some texts one after another, with what is known of their repeats so far."""

    def __init__(self, raw: np.ndarray, ends: np.ndarray, length: int):
        self.raw, self.ends, self.length = raw, ends, length
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw)))])
        self.back = powers(INVERSE, len(raw) + 1)

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.sums[at + length] - self.sums[at]) * self.back[at])

    def texts(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and names of the texts that are long enough to hold a repeat."""
        long = np.flatnonzero(self.ends - self.starts >= self.length)
        digests = [hashlib.blake2b(self.raw[self.starts[k]:self.ends[k]], digest_size=8).digest() for k in long]
        return long, np.frombuffer(b"".join(digests), np.uint64)

    def copies(self, replies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that have an exact copy, and the one of each set of copies whose strings stand for all."""
        long, names = self.texts()
        _, first, place, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        copied = long[(counts[place] > 1) | (replies[place] != ONCE)]
        return copied, long[np.sort(first[replies < LATER])]

    def samples(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions of ``texts`` and the names of their blocks."""
        block = self.length - PERIOD + 1
        places = []
        for start, end in zip(self.starts[texts], self.ends[texts]):
            at = (np.arange(start, end, PERIOD)[:, None] + COVER).ravel()
            places.append(at[at + block <= end])
        at = np.concatenate([np.empty(0, np.int64), *places])
        return at, self.hashes(at, block)

    def suffixes(self, texts: np.ndarray, replies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions from which a repeated block is in reach, and the names of their full prefixes."""
        at, names = self.samples(texts)
        edges = np.zeros(len(self.raw) + 1, np.int32)
        repeated = at[is_repeated(names, replies)]
        np.add.at(edges, np.maximum(repeated - PERIOD + 1, 0), 1)
        np.add.at(edges, repeated + 1, -1)
        at = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        text = np.searchsorted(self.ends, at, "right")
        live = np.zeros(len(self.ends), bool)
        live[texts] = True
        at = at[live[text] & (at + self.length <= self.ends[text])]
        return at, self.hashes(at, self.length)


def chunk_names(chunk: Chunk, known: list[np.ndarray]) -> np.ndarray:
    """The names to sort next, given the replies to the earlier sorts."""
    if not known:
        return chunk.texts()[1]
    _, kept = chunk.copies(known[0])
    return chunk.samples(kept)[1] if len(known) == 1 else chunk.suffixes(kept, known[1])[1]


def opened(row: dict, length: int) -> tuple[Chunk, list[np.ndarray]]:
    """A stored chunk and the replies so far."""
    chunk = Chunk(np.frombuffer(row["texts"], np.uint8), np.array(row["ends"], np.int64), length)
    return chunk, [replies_of(row, column) for column in row if column.startswith("sorted")]


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``.

    A byte is removed when it lies in a string of ``length`` bytes that also starts anywhere else, in the
    same text or another. ``removed`` holds the maximal removed runs as (start, end) in bytes, ``kept`` the
    remaining bytes. Strings never cross texts; a null text is empty; rows with the same id are texts
    of their own. ``length`` must be greater than the cover's period. Names are 64-bit hashes.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    chunks = stored_chunks(docs, doc_id, text)
    for step in range(3):
        chunks = with_replies(chunks, lambda row: chunk_names(*opened(row, length)), f"sorted{step}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            chunk, known = opened(row, length)
            copied, kept_texts = chunk.copies(known[0])
            at, names = chunk.suffixes(kept_texts, known[1])
            at = at[is_repeated(names, known[2])]
            edges = np.zeros(len(chunk.raw) + 1, np.int32)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            for k in copied:
                gone[chunk.starts[k]:chunk.ends[k]] = True
            runs, kept = [], []
            for start, end in zip(chunk.starts, chunk.ends):
                own = gone[start:end]
                runs.append(np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2).tolist())
                kept.append(chunk.raw[start:end][~own].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(chunk.ends - chunk.starts),
                 pa.array([[{"start": a, "end": b} for a, b in r] for r in runs],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return chunks.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
