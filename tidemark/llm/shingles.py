"""Hashed word n-grams of many texts at once."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
# A random 64-bit value for each byte; A-Z share those of a-z.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
LOWER_VALUES = BYTE_VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 20


POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; the longest list so far is kept."""
    if len(POWERS.get(int(base), ())) < count:
        POWERS[int(base)] = np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(count, SLICE_BYTES + 1) - 1, base))])
    return POWERS[int(base)][:count]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than hashing for the short lists of one text."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets within them) of runs of texts of about ``limit`` bytes; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        end = min(end, len(column))
        yield first, end, raw[ends[first]:ends[end]], ends[first:end + 1] - ends[first]
        first = end


def hashed_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of some texts, A-Z lower-cased, and each text's first word.

    Words are separated by ASCII white space.
    """
    # Texts touch each other, so a word also ends where its text ends.
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    inside = ~IS_SPACE[raw]
    before = np.concatenate([[False], inside[:-1]])[:len(raw)]
    after = np.concatenate([inside[1:], [False]])[:len(raw)]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    # The hash of a word is the difference of two prefix sums, moved back to position 0.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(LOWER_VALUES[raw] * powers(BASE, len(raw)))])
    words = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(raw) + 1)[starts] + (ends - starts).astype(np.uint64))
    return starts, ends, words, np.searchsorted(starts, offsets)


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on."""
    grams = np.zeros(len(words), np.uint64)
    for k in range(size):
        grams[:len(words) - k] = grams[:len(words) - k] * WORD_BASE + words[k:]
    return mixed(grams)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one n-gram of them all; a text without words has none.
    """
    _, _, words, firsts = hashed_words(raw, offsets)
    if not len(words):
        return [np.empty(0, np.uint64)] * (len(offsets) - 1)
    counts = np.diff(firsts)
    grams = word_runs(words, size)
    found = []
    for at, count in zip(firsts, counts):
        if 0 < count < size:
            short = np.array([count], np.uint64)
            for word in words[at:at + count]:
                short = short * WORD_BASE + word
            found.append(mixed(short))
        else:
            found.append(distinct(grams[at:at + max(0, count - size + 1)]))
    return found


def digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
