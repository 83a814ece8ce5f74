"""Spelling variants against a comparison of all words."""

import random

import pytest

from tidemark.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if differ_by_one(word, other))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        forms[word] = form
        rows[word] = (n, len(near), form, counts.get(form))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] += (root,)
    return rows


@pytest.mark.parametrize("part", [50_000, 37])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "WORDS_PER_PART", part)
    rng = random.Random(6)
    words = {"".join(rng.choices("aaabé𝔵", k=rng.randrange(1, 8))) for _ in range(500)} | {"", "x" * 3000, "x" * 3001, "z"}
    counts = {w: 5 ** rng.randrange(9) + rng.randrange(2) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    rows = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(table).collect()}
    assert rows == expected(counts)
    assert sum(r[4] != r[2] for r in rows.values() if r[2]) > 20  # ways of more than one step


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    texts = ["Planet planet's PLANET", None, "", "planet-planet Élevés élevés short", "Élevés " * 4, "x" * 90_000, "planets " * 4]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {(r.word, r.n) for r in spelling.word_counts(docs).collect()} == {("planet", 5), ("Élevés", 5)}
