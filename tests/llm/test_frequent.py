"""The most frequent words, against a plain count."""

import random
from collections import Counter

import pytest

from tidemark.llm.frequent import most_frequent


@pytest.mark.parametrize("limit", [1, 40, 333, 5000])
def test_most_frequent_words_equal_a_plain_count(spark, limit):
    rng = random.Random(limit)
    words = ["".join(rng.choices("abé日", k=1 + int(rng.expovariate(0.5)))) for _ in range(4000)]
    counted = spark.createDataFrame([(w, 1 + k % 3) for k, w in enumerate(words)], "word string, n long").repartition(7)
    totals = Counter()
    for k, w in enumerate(words):
        totals[w] += 1 + k % 3
    assert most_frequent(counted, limit) == sorted(totals, key=lambda w: (-totals[w], w))[:limit]


def test_no_words(spark):
    assert most_frequent(spark.createDataFrame([], "word string, n long"), 5) == []
