"""Find passages of test items in training documents.

Every run of 13 item words is a window. The windows' hashes go to every task as one sorted array;
a document's word windows are looked up in it, hits are verified word by word, and the covered
words can be cut out or the whole document rejected.
"""

import re
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from tidemark.llm.blocks import bounded_blocks
from tidemark.session import checkpointed

WINDOW = 13
ITEM_BYTES_PER_BLOCK = 8 << 20
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
# Bytes of words: digits, letters (lower-cased) and everything beyond ASCII; the rest separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
HITS = "struct<n_words:bigint,n_hit:bigint,ranges:array<array<bigint>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


def rolling(ids: np.ndarray, length: int, base: np.uint64) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` ids."""
    count = len(ids) - length + 1
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * base + ids[k:k + count]
    return total


class ItemWindows:
    """All distinct windows of a block of items, by window length."""

    def __init__(self, items: list[tuple], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[int, dict[tuple, set[str]]] = {}
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            length = min(window, len(ids))
            for k in range(len(ids) - length + 1 if ids else 0):
                found = owners.setdefault(length, {}).setdefault(tuple(ids[k:k + length]), set())
                found.update(() if item_id is None else [str(item_id)])
        self.base, self.tables = np.uint64(0x9E3779B97F4A7C15), {}
        for length, by_window in owners.items():
            self.tables[length] = self._table(length, by_window)

    def _table(self, length: int, by_window: dict) -> tuple:
        rows = np.array(list(by_window), np.uint64)
        names = [sorted(x) for x in by_window.values()]
        while True:
            keys = np.concatenate([rolling(r, length, self.base) for r in rows])
            order = np.argsort(keys)
            if (np.diff(keys[order]) != 0).all():
                return keys[order], rows[order], [names[k] for k in order]
            # Two windows share a hash: another base tells them apart. Tables made so far follow it.
            self.base += np.uint64(2)
            self.tables = {n: self._table(n, {tuple(r): x for r, x in zip(t[1].tolist(), t[2])})
                           for n, t in self.tables.items()}

    def find(self, text: str | None, ranges=None, items=None) -> tuple:
        """(words, hit words, maximal hit word ranges, ids of occurring items), with earlier finds added."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        edges = np.zeros(len(words) + 1, np.int64)
        names = set(() if items is None else items)
        for start, end in () if ranges is None else ranges:
            edges[start] += 1
            edges[end] -= 1
        for length, (keys, rows, owners) in self.tables.items():
            if len(words) < length:
                continue
            hashes = rolling(ids, length, self.base)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            for start in np.flatnonzero(keys[at] == hashes):
                if (rows[at[start]] == ids[start:start + length]).all():
                    edges[start] += 1
                    edges[start + length] -= 1
                    names.update(owners[at[start]])
        covered = np.concatenate([[0], np.cumsum(edges)[:-1] > 0, [0]]).astype(np.int8)
        turns = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
        return len(words), int((turns[:, 1] - turns[:, 0]).sum()), turns.tolist(), sorted(names)


def mark_hits(docs: DataFrame, items: DataFrame, text: str = "text", out: str = "hits", window: int = WINDOW,
              item_bytes_per_block: int = ITEM_BYTES_PER_BLOCK) -> DataFrame:
    """Add a struct column ``out`` that says which words of each document occur in test items.

    ``items`` has the columns item_id and text. Words are runs of letters, digits and characters
    beyond ASCII, with A-Z lower-cased. ``n_words`` and ``n_hit`` count the document's words and
    those inside any window's occurrence, ``ranges`` holds the maximal [start, end) runs of hit
    words and ``items`` the ids of the items that occur, sorted as text. A null or empty text has
    no words. An item without words never occurs; one without an id is found but not named. Items
    beyond one block are searched block by block; the finds so far are then written to the
    checkpoint folder, so one block is in memory at a time.
    """
    blocks = bounded_blocks(items.select("item_id", "text"), F.coalesce(F.octet_length("text"), F.lit(0)),
                            item_bytes_per_block)
    docs = docs.withColumn(out, F.lit(None).cast(HITS))
    for number, block in enumerate(blocks):
        docs = checkpointed(docs) if number else docs
        index = docs.sparkSession.sparkContext.broadcast(ItemWindows([tuple(r) for r in block], window))

        @F.pandas_udf(HITS)
        def scan(texts: pd.Series, ranges: pd.Series, names: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(list(map(index.value.find, texts, ranges, names)),
                                columns=["n_words", "n_hit", "ranges", "items"])

        docs = docs.withColumn(out, scan(F.col(text), F.col(out)["ranges"], F.col(out)["items"]))
    return docs


def contaminated(hits: Column) -> Column:
    """A document counts as contaminated when at least a twentieth of its words are hit."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def cut_words(text: str | None, ranges) -> str | None:
    """``text`` without the words of ``ranges`` and what stands between them."""
    if text is None or ranges is None or not len(ranges):
        return text
    spans, kept, at = [m.span() for m in WORD.finditer(text)], [], 0
    for start, end in ranges:
        kept.append(text[at:spans[start][0]])
        at = spans[end - 1][1]
    return "".join([*kept, text[at:]])


@F.pandas_udf(StringType())
def without_hits(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    """The texts with their hit passages cut out."""
    return pd.Series(list(map(cut_words, texts, ranges)), dtype=object)
