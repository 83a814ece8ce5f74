"""Find credentials in text by fixed patterns and by compressed novelty.

Patterns catch keys of known shape and private key blocks. Beyond them, a long token that stands near
a word such as ``auth`` or ``key``, or right after another secret, is a candidate. Random strings are what a compressor can't shorten, so each
candidate is judged by the bytes it adds when it is compressed after the text before it, with a
zstandard dictionary primed with the most common short words of the corpus. A name or path adds
few bytes; a generated secret adds nearly its full information content. Repetition makes no secret
known: no string long enough to be one enters the dictionary, and a value is compared with the text
before it without its own copies and without other secrets.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.frequent import most_frequent

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
SENSITIVE = re.compile(r"auth|bearer|credential|key|passphrase|passw|private|pwd|secret|signature|token",
                       re.IGNORECASE | re.ASCII)
ASSIGNED = re.compile(rf"""(?:{SENSITIVE.pattern})[A-Z0-9_-]*["'`\]]*\s*[:=]>?\s*(?:(?:basic|bearer|token)\s+)?["'`]?\Z""",
                      re.IGNORECASE | re.ASCII)
JOINED = re.compile(r"[A-Za-z0-9+/_=-]*\Z")
# Line breaks, also written as \n in a string, dots, quotes and the like.
GAP = re.compile(r"(?:\\[nrt]|[^A-Za-z0-9])*+")
KEY_BEGIN = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
KEY_HEADER = re.compile(r"[A-Z][A-Za-z-]++: [^\n\\]*+")
KEY_LINE = re.compile(r"[A-Za-z0-9+/]++=*+")
FULL_LINE = 32  # characters that a line within a key has at least
# Not within longer strings, as those may be secrets that stand in many texts.
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_][A-Za-z0-9_]{3,10}(?![A-Za-z0-9+/_=-])")
CUT_OFF = re.compile(r"[A-Za-z0-9+/_=-]*")

LEAST = 12  # characters of the shortest value that can be a secret, more than any word of the dictionary has
CONTEXT = 256  # characters of text before a candidate that count as known
NEAR = 48  # characters before a candidate in which a sensitive word must stand, unless a secret is right before it
LONG = 20  # characters that a candidate must have, with what is joined to it by =, if no sensitive name is given it
NOVEL_BYTES_PER_CHAR = 0.6
DICTIONARY_WORDS = 8192


def common_words(docs: DataFrame, text: str = "text", limit: int = DICTIONARY_WORDS) -> list[str]:
    """The ``limit`` most frequent words of 4 to 11 characters over all texts, rarest first; ties by name.

    Each batch is counted before the shuffle, so a word that fills the corpus costs no more than another.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for value in batch.column(0):
                counts.update(WORD.findall(value.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return most_frequent(counted, limit)[::-1]


class SecretFinder:
    """Pattern and novelty spans of one text after another."""

    def __init__(self, identifiers: list[str], novel_bytes_per_char: float = NOVEL_BYTES_PER_CHAR):
        words = " ".join(identifiers).encode()
        known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if words else None
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)
        self.least = novel_bytes_per_char

    def added_bytes(self, before: str, value: str) -> int:
        """How many bytes ``value`` adds to the compressed text before it."""
        size = lambda s: len(self.compressor.compress(s.encode()))
        return size(before + value) - size(before)

    def is_novel(self, text: str, start: int, end: int, secrets: list[tuple[int, str]]) -> bool:
        """Whether a value adds much to the text before it, apart from its own copies and the ``secrets`` found there."""
        value, at = text[start:end], max(0, start - CONTEXT)
        if at:
            at = min(start, CUT_OFF.match(text, at).end())  # a part of a copy would not be recognised as one
        before = text[at:start].replace(value, "")
        for stop, secret in reversed(secrets):
            if stop <= at:
                break
            before = before.replace(secret, "")
        return self.added_bytes(before, value) >= self.least * len(value)

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, kind number, end) of all spans, sorted."""
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        named = sorted(end for _, kind, end in found if kind < 2)
        found += [(start, 3, end) for start, end in key_blocks(text)]
        found.sort()
        starts, ends = [start for start, _, _ in found], list(accumulate((end for _, _, end in found), max))
        inside = lambda start, end: (k := bisect_left(starts, end)) > 0 and ends[k - 1] > start
        novel: dict[str, bool] = {}
        secrets: list[tuple[int, str]] = []
        last = -1  # where the last secret ended
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            if k := bisect_right(named, start):
                last = max(last, named[k - 1])
            before = text[max(0, start - NEAR):start]
            long = end - JOINED.search(before).start() - max(0, start - NEAR) >= LONG
            if (long and (SENSITIVE.search(before) or last >= 0 and GAP.fullmatch(text, last, start))
                    or not long and ASSIGNED.search(before)):
                if m[0] not in novel:
                    novel[m[0]] = self.is_novel(text, start, end, secrets)
                if novel[m[0]]:
                    secrets.append((end, m[0]))
                if novel[m[0]] or inside(start, end):
                    last = end
        for start, end in copies(text, {secret for _, secret in secrets}):
            if not inside(start, end):
                found.append((start, 3, end))
        return sorted(found)


def key_blocks(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the lines of each private key block, without its marks and headers.

    The text is read onwards only, so the time grows with its length whatever it holds.
    """
    at = 0
    while mark := KEY_BEGIN.search(text, at):
        at = GAP.match(text, mark.end()).end()
        while header := KEY_HEADER.match(text, at):
            at = GAP.match(text, header.end()).end()
        start, end = at, None
        while (line := KEY_LINE.match(text, at)) and len(line[0].rstrip("=")) >= FULL_LINE:
            end = line.end()
            at = GAP.match(text, end).end()
        if end is None:
            continue
        last = at
        for _ in range(2):  # a short last line, and a checksum in some formats, count if the end mark follows
            if not (line := KEY_LINE.match(text, last)):
                break
            last = GAP.match(text, line.end()).end()
            if text.startswith("END", last):
                end = line.end()
                break
        yield start, end


def copies(text: str, values: set[str]) -> Iterator[tuple[int, int]]:
    """(start, end) of every place of ``values`` in ``text``, also within longer strings; of overlapping ones, the first."""
    lengths = defaultdict(set)
    for value in values:
        lengths[value[:LEAST]].add(len(value))
    for m in CANDIDATE.finditer(text) if values else ():
        at, end = m.span()
        if m[0] in values:
            yield at, end
            continue
        while at <= end - LEAST:
            n = max((n for n in lengths.get(text[at:at + LEAST], ()) if text[at:at + n] in values), default=0)
            if n:
                yield at, at + n
            at += n or 1


def secret_spans(docs: DataFrame, text: str = "text", identifiers: list[str] | None = None,
                 novel_bytes_per_char: float = NOVEL_BYTES_PER_CHAR) -> Column:
    """A column of ``docs``: its secrets as array<struct<kind, start, end>>, by start, then kind.

    Positions count characters and ends are exclusive. Kinds: ``assign`` (a password, secret, token
    or key given a value of 12 characters or more), ``access`` (an access key id), ``hex`` (16 or more hex
    digits) and ``novel`` (the lines of a private key block, or an incompressible string of 20 characters or
    more near a sensitive word or right after another secret, or of 12 or more that is assigned to a sensitive
    name, outside the other spans). A value found so is reported wherever it stands in its text.
    ``identifiers`` defaults to the most common short words of ``docs``. A null or empty text has no spans.
    """
    finder = _shared_finder(docs, text, identifiers, novel_bytes_per_char)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spans = finder().spans
        for batch in texts:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t)] for t in batch], dtype=object)

    return scan(F.col(text))


def _shared_finder(docs: DataFrame, text: str, identifiers: list[str] | None, novel_bytes_per_char: float) -> Callable[[], SecretFinder]:
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs, text) if identifiers is None else identifiers)
    return lambda: SecretFinder(words.value, novel_bytes_per_char)


def redacted(docs: DataFrame, text: str = "text", identifiers: list[str] | None = None,
             novel_bytes_per_char: float = NOVEL_BYTES_PER_CHAR) -> Column:
    """A column of ``docs``: its texts with every run of overlapping secrets (see :func:`secret_spans`) replaced by a mark."""
    finder = _shared_finder(docs, text, identifiers, novel_bytes_per_char)

    @F.pandas_udf("string")
    def replace(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spans = finder().spans
        for batch in texts:
            yield pd.Series([redact(t, [(a, b) for a, _, b in spans(t)]) for t in batch], dtype=object)

    return replace(F.col(text))


def redact(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` with every run of overlapping (start, end) spans replaced by ``[SECRET]``."""
    if text is None or not spans:
        return text
    kept, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            kept += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])
