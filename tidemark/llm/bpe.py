"""Byte-pair encoding and decoding with a lexicon of the corpus's frequent words.

A byte-level tokenizer cuts text into units and merges each unit's bytes by rank. Most running text
consists of few distinct words, so those are merged once, compiled into a lexicon and looked up;
all other words of some texts are merged exactly, side by side.
"""

import heapq
import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.frequent import most_frequent
from tidemark.llm.lexicon import Lexicon, build_lexicon
from tidemark.llm.pieces import PIECE, PieceEncoder
from tidemark.llm.shingles import text_slices
from tidemark.llm.vocabulary import load_tokenizer
from tidemark.session import work_dir

LEXICON_WORDS = 50_000
LONG_UNIT = 64  # bytes; longer units are merged one by one
NO_MERGE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Merges:
    """The vocabulary, merge ranks and unit rules of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary = data["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.ranks = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.byte_ids = np.array([vocabulary[s] for s in byte_symbols()])
        # The same ranks for many pairs at once: pairs as numbers in order, their ranks, and the id that each rank makes.
        self.width = 1 + max(vocabulary.values())
        pairs = np.array([a * self.width + b for a, b in self.ranks] or [-1])
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.array([r for r, _ in self.ranks.values()] or [NO_MERGE])[order]
        self.made = dict(self.ranks.values())
        self.made = np.array([self.made.get(rank, -1) for rank in range(1 + max(self.made, default=0))])
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.units = load_tokenizer(path).pre_tokenizer
        bytes_of = self.bytes_of = {ord(s): b for b, s in enumerate(byte_symbols())}
        self.decoded = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, number in vocabulary.items():
            self.decoded[number] = bytes(bytes_of[ord(c)] for c in token) if token not in self.added else token.encode()
        for token, number in self.added.items():
            self.decoded[number] = token.encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None

    def merge(self, unit: bytes) -> list[int]:
        """Merge the bytes of one unit, always the pair of lowest rank, then the leftmost."""
        ids = self.byte_ids[np.frombuffer(unit, np.uint8)].tolist()
        following, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        waiting = [(*self.ranks[p], k, p) for k, p in enumerate(zip(ids, ids[1:])) if p in self.ranks]
        waiting = [(rank, k, new, p) for rank, new, k, p in waiting]
        heapq.heapify(waiting)
        while waiting:
            _, k, new, pair = heapq.heappop(waiting)
            right = following[k]
            if right < 0 or (ids[k], ids[right]) != pair:
                continue  # one of the two has been merged since
            ids[k], ids[right], following[k] = new, -1, following[right]
            if following[k] >= 0:
                before[following[k]] = k
            for left, other in ((before[k], k), (k, following[k])):
                if left >= 0 and other >= 0 and (found := self.ranks.get((ids[left], ids[other]))):
                    heapq.heappush(waiting, (found[0], left, found[1], (ids[left], ids[other])))
        return [i for i in ids if i >= 0]

    def ranks_at(self, ids: np.ndarray, unit: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each position of ``at``; none at the end of a unit."""
        following = np.minimum(at + 1, len(ids) - 1)
        pairs = ids[at] * self.width + ids[following]
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        found = (self.pairs[place] == pairs) & (unit[following] == unit[at]) & (following > at)
        return np.where(found, self.pair_ranks[place], NO_MERGE)

    def merge_all(self, units: list[bytes]) -> list[bytes]:
        """The ids of each unit. In every round, each unit merges its leftmost pair of lowest rank."""
        alone = {k: np.array(self.merge(u), np.int32).tobytes() for k, u in enumerate(units) if len(u) > LONG_UNIT}
        short = [b"" if k in alone else u for k, u in enumerate(units)]
        ids = self.byte_ids[np.frombuffer(b"".join(short), np.uint8)]
        unit = np.repeat(np.arange(len(units)), np.fromiter(map(len, short), np.int64, len(short)))
        rank = self.ranks_at(ids, unit, np.arange(len(ids)))
        finished = []
        while len(ids):
            starts = np.flatnonzero(np.diff(unit, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            merges = least < NO_MERGE
            finished.append((unit[~merges], ids[~merges]))
            ids, unit, rank, least = ids[merges], unit[merges], rank[merges], least[merges]
            at = np.flatnonzero(rank == least)
            at = at[np.diff(unit[at], prepend=-1) > 0]
            ids[at] = self.made[rank[at]]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ids, unit, rank = ids[stays], unit[stays], rank[stays]
            at -= np.arange(len(at))  # one id fewer for each merge before
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self.ranks_at(ids, unit, changed)
        unit, ids = (np.concatenate(x) for x in zip(*finished)) if finished else (np.empty(0, np.int64),) * 2
        made = ids[np.argsort(unit, kind="stable")].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(unit, minlength=len(units)))
        return [alone[k] if k in alone else made[a:b] for k, (a, b) in enumerate(zip([0, *ends.tolist()], ends.tolist()))]

    def units_of(self, text: str) -> list[bytes]:
        if text.removeprefix(" ").isalpha():
            return [text.encode()]
        return [bytes(map(self.bytes_of.__getitem__, map(ord, unit))) for unit, _ in self.units.pre_tokenize_str(text)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as 32-bit integers."""
        units = [self.units_of(p) for p in pieces]
        merged = iter(self.merge_all([u for some in units for u in some]))
        return [b"".join(islice(merged, len(some))) for some in units]

    def encode_whole(self, text: str) -> bytes:
        """The ids of a text in which added tokens count."""
        sections = self.cut.split(text) if self.cut else [text]
        return b"".join(np.int32(self.added[s]).tobytes() if s in self.added else self.encode_pieces([s])[0] for s in sections if s)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(1)
def merges_of(tokenizer_file: str) -> Merges:
    """Read once per process."""
    return Merges(tokenizer_file)


def encoder(merges: Merges, lexicon: Lexicon) -> PieceEncoder:
    """Encodes whole texts: words from the lexicon, others merged anew."""
    def encode_pieces(pieces: list[str]) -> list[bytes]:
        found = lexicon.find([p.encode() for p in pieces])
        merged = iter(merges.encode_pieces([p for p, ids in zip(pieces, found) if ids is None]))
        return [next(merged) if ids is None else ids.tobytes() for ids in found]

    return PieceEncoder(merges.added, encode_pieces, merges.encode_whole)


@lru_cache(1)
def encoder_of(tokenizer_file: str, lexicon: str) -> PieceEncoder:
    """One encoder per worker process, so its words outlive a task."""
    return encoder(merges_of(tokenizer_file), Lexicon(np.memmap(SparkFiles.get(lexicon), "<i4", "r")))


def frequent_words(docs: DataFrame, text: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent words, with the space before them, over all texts; ties by name."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for value in batch.column(0):
                counts.update(PIECE.findall(value.as_py() or ""))
            words = {w: n for w, n in counts.items() if len(w) <= 40}
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                             names=["word", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return most_frequent(counted, limit)


def share_file(spark: SparkSession, data: np.ndarray) -> str:
    """Write an array to the shared work folder and have every executor fetch it; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}.i32"
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(work_dir(spark, "lexicon"), name))
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(data.astype("<i4").tobytes()))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


class Codec:
    """Encoding and decoding for one tokenizer file and one corpus's lexicon."""

    def __init__(self, docs: DataFrame, tokenizer_file: str, text: str = "text", words: int = LEXICON_WORDS):
        merges = merges_of(tokenizer_file)
        frequent = frequent_words(docs, text, words)
        ids = {w.encode(): np.frombuffer(i, np.int32) for w, i in zip(frequent, merges.encode_pieces(frequent))}
        self.file, self.lexicon = tokenizer_file, share_file(docs.sparkSession, build_lexicon(ids))

    def encode(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``doc_id, ids`` of whole texts; a null text counts as empty."""
        file, name = self.file, self.lexicon

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = encoder_of(file, name)
            for batch in batches:
                for first, end, raw, offsets in text_slices(batch.column(1)):
                    texts = [raw[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])]
                    ids = pa.array(encoder.encode_all(texts), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), ids], names=["doc_id", "ids"])

        return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(run, "doc_id long, ids array<int>")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """``doc_id, ids, text``: added tokens are part of the text, and bytes that aren't UTF-8 become U+FFFD."""
        file = self.file

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            merges = merges_of(file)
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    texts = [merges.decode(x.values.to_numpy()) if x.is_valid else "" for x in part.column(1)]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

        return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
