"""Score text quality with a factorisation machine.

A text becomes a sparse vector: its hashed words, scaled to unit length, and statistics of its
structure, each in one of a few ranges. The model adds a weight per feature and, for every pair of
features, the product of their factor vectors. All pairs together need only linear time:
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i x_i v_i|^2 - sum_i |x_i v_i|^2) / 2``.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

WORD_BUCKETS = 1 << 14
RANGES = 16
STATISTICS = 10
FEATURES = WORD_BUCKETS + RANGES * STATISTICS
TRAINING_ROWS = 12_000
# Letters, digits, white space, capitals, marks and bytes beyond ASCII.
BYTE_CLASS = np.array([5 if b >= 0x80 else 3 if 65 <= b <= 90 else 0 if 97 <= b <= 122 else 1 if 48 <= b <= 57
                       else 2 if b in b" \t\n\r\x0b\x0c" else 4 for b in range(256)], np.uint8)


class Buckets(dict):
    """Word to feature number; forgotten and filled anew when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = number = zlib.crc32(word) % WORD_BUCKETS
        return number


def features(text: str | None, buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; an empty or null text has only its statistics."""
    raw = (text or "").encode()
    words, size = raw.split(), max(1, len(raw))
    numbers = np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
    distinct, counts = np.unique(numbers, return_counts=True)
    kinds = np.bincount(BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=6) / size
    lines = raw.split(b"\n")
    shares = [*kinds, len(distinct) / max(1, len(words)), counts.max(initial=0) / max(1, len(words)),
              len(set(lines)) / len(lines), min(1.0, np.log1p(size) / 16)]
    steps = np.minimum(np.sqrt(np.array(shares)) * RANGES, RANGES - 1).astype(np.int64)
    values = counts / max(1.0, np.sqrt((counts ** 2).sum()))
    return (np.concatenate([distinct, WORD_BUCKETS + RANGES * np.arange(STATISTICS) + steps]),
            np.concatenate([values, np.full(STATISTICS, 0.3)]).astype(np.float32))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits of rows that begin at ``starts`` in the flat feature lists, and each row's factor sum."""
        scaled = self.factors[at] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled ** 2).sum(1), starts)
        linear = np.add.reduceat(self.weights[at] * values, starts)
        return self.bias + linear + ((sums ** 2).sum(1) - squares) / 2, sums


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(rows: list[tuple], rank: int = 4, steps: int = 600, batch: int = 128, rate: float = 0.02,
        decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Fit on (feature numbers, values, label) rows by Adam on the log loss; no rows give an even score."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, rank)).astype(np.float32))
    table = np.concatenate([model.weights[:, None], model.factors], 1)
    first, second, step, bias_speed = np.zeros_like(table), np.zeros_like(table), 0, 0.05
    while rows and step < steps:
        order = rng.permutation(len(rows))
        for k in range(0, len(order), batch):
            chosen = [rows[i] for i in order[k:k + batch]]
            sizes = np.array([len(r[0]) for r in chosen])
            at, x = np.concatenate([r[0] for r in chosen]), np.concatenate([r[1] for r in chosen])
            starts, labels = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.array([r[2] for r in chosen])
            model.weights, model.factors = table[:, 0], table[:, 1:]
            logits, sums = model.logits(at, x, starts)
            error = ((probability(logits) - labels) / len(chosen)).astype(np.float32)
            model.bias -= bias_speed * float(error.sum())
            each = np.repeat(error, sizes) * x
            slope = each[:, None] * (np.repeat(sums, sizes, 0) - table[at, 1:] * x[:, None])
            touched, where = np.unique(at, return_inverse=True)
            gradient = decay * table[touched]
            for column, values in enumerate([each, *slope.T]):
                gradient[:, column] += np.bincount(where, values, len(touched))
            step += 1
            first[touched] = 0.9 * first[touched] + 0.1 * gradient
            second[touched] = 0.999 * second[touched] + 0.001 * gradient ** 2
            speed = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            table[touched] -= speed * first[touched] / (np.sqrt(second[touched]) + 1e-8)
    model.weights, model.factors = table[:, 0].copy(), table[:, 1:].copy()
    return model


def training_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "quality", rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, chosen by a hash of their ids.

    An id that repeats in ``labels`` has its highest label. The chosen ids are few enough to go to
    every task, so no text is shuffled.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).na.drop()
    chosen = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")


def train(sample: DataFrame, rows: int = TRAINING_ROWS, **options) -> FactorisationMachine:
    """Fit on ``text, label``; of more than ``rows`` rows, on those with the smallest hash of their features.

    Features are made where the texts are; only those of the chosen rows come to the driver.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            made = [features(t.as_py(), buckets) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a.astype(np.int32).tobytes() for a, _ in made], pa.binary()),
                 pa.array([x.tobytes() for _, x in made], pa.binary()), batch.column(1)], names=["at", "x", "label"])

    made = sample.select("text", "label").mapInArrow(encode, "at binary, x binary, label double")
    made = made.orderBy(F.xxhash64("at", "x"), "label").limit(rows).collect()
    return fit([(np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32), r["label"]) for r in made], **options)


def quality_score(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> Column:
    """A column of ``docs``: the probability, from 0 to 1, that a text is good. Every text gets one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = Buckets()
        for batch in texts:
            scores = np.empty(len(batch))
            for k in range(0, len(batch), 64):
                made = [features(t, buckets) for t in batch.iloc[k:k + 64]]
                starts = np.cumsum([0, *(len(a) for a, _ in made[:-1])])
                logits, _ = shared.value.logits(*map(np.concatenate, zip(*made)), starts)
                scores[k:k + 64] = probability(logits)
            yield pd.Series(scores)

    return score(F.col(text))
