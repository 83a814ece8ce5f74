"""Runs of words that stand in several texts, against all runs of the texts; the prose is made up."""

import random

import pytest

from tidemark.llm import paragraphs


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefé", k=6)) for _ in range(n))


def test_equal_passages_within_lines_are_found_by_length(spark):
    rng = random.Random(3)
    texts, lengths = {}, {}
    for k in range(0, 1200, 2):
        n = (19, 22, 24, 27, 35, 50)[k // 2 % 6]
        passage = prose(rng, n)
        for i in (k, k + 1):
            texts[i], lengths[i] = f"{prose(rng, rng.randrange(30, 80))} {passage} {prose(rng, rng.randrange(30, 80))}", (n, passage)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {n: [] for n, _ in lengths.values()}
    for row in paragraphs.cut_shared_paragraphs(docs).collect():
        n, passage = lengths[row.doc_id]
        if row.doc_id % 2 == 0:
            assert not row.removed
            continue
        removed = " ".join(texts[row.doc_id].encode()[s.start:s.end].decode() for s in row.removed)
        assert removed in passage and (not removed or row.first_ids == [row.doc_id - 1])
        found[n].append(removed != "")
    assert not any(found[19]) and sum(found[22]) > 0.3 * len(found[22]) and sum(found[24]) > 0.7 * len(found[24])
    assert all(found[27] + found[35] + found[50])


@pytest.mark.parametrize("ids", [[7, 7, 2, None], [None, None, None, None]])
def test_repeated_and_missing_ids(spark, ids):
    """Of four copies of a text, the one of the smallest id stays, and a missing id comes last."""
    text = prose(random.Random(4), 60)
    docs = spark.createDataFrame([(i, text, "x") for i in ids], "doc_id long, text string, places string").repartition(3)
    rows = paragraphs.cut_shared_paragraphs(docs).collect()
    kept = [r.doc_id for r in rows if r.kept.decode() == text]
    assert kept == [min((i for i in ids if i is not None), default=None)]
    assert all(r.shared and (r.first_ids == [2] if 2 in ids else r.first_ids == []) for r in rows)


def test_a_phrase_repeated_on_and_on_is_one_stretch(spark):
    phrase = "ab cd ef " * 200
    docs = spark.createDataFrame([(1, phrase), (2, f"{phrase} {prose(random.Random(5), 30)}"), (3, "gh " * 500)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in paragraphs.cut_shared_paragraphs(docs).collect()}
    assert not rows[1].removed and not rows[3].shared
    assert len(rows[2].kept) < 0.3 * rows[2].n_bytes and rows[2].first_ids == [1]
