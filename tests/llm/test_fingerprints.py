"""Fingerprints: equal for equal texts, alike as far as texts share telling words."""

import random

from pyspark.sql import functions as F

from tidemark.llm.fingerprints import Lexicon, as_text, fingerprint, likeness


def test_likeness_follows_the_share_of_common_words(spark):
    """Made-up words: pairs of texts share a known part of their words, and all texts share frequent ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(20_000)]
    rows, shares = [], [0, 0.25, 0.5, 0.75, 0.9, 1]
    for k in range(240):
        own, other, n = rng.sample(words, 300), rng.sample(words, 300), rng.choice([40, 300])
        same = round(shares[k % 6] * n)
        rows.append((k, " ".join(["The", "of"] + own[:n]), " - ".join(own[:same] + other[same:n] + ["the"]).upper()))
    table = spark.createDataFrame(rows, "doc_id long, text string, other string")
    lexicon = Lexicon(table.select("text").union(table.select("other")), rare=0, common=0.4)
    a, b = fingerprint(F.col("text"), lexicon), fingerprint(F.col("other"), lexicon)
    found = table.select("doc_id", a.alias("a"), b.alias("b")).withColumn("near", likeness(F.col("a"), F.col("b"))).collect()
    for k, share in enumerate(shares):
        near = [r.near for r in found if r.doc_id % 6 == k]
        assert abs(sum(near) / len(near) - share / (2 - share)) < 0.08
    assert all(r.a == r.b and 1 <= len(r.a) <= 64 for r in found if r.doc_id % 6 == 5)


def test_odd_texts_have_fingerprints(spark):
    texts = [None, "", " ", "...", "!?", "word", "Word!", "two words", "x" * 100_000, "ä " * 50_000, "Ä", "日本 語"]
    for some in (texts, texts[:1], []):
        docs = spark.createDataFrame([(t, 1) for t in some], "text string, word int")
        rows = docs.select("text", as_text(fingerprint(F.col("text"), Lexicon(docs))).alias("f")).collect()
        by_text = {r.text: r.f for r in rows}
        assert len(rows) == len(some) and all(by_text.values())
    by_text = {r.text: r.f for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", as_text(fingerprint(F.col("text"), Lexicon(spark.createDataFrame([("a a",)], "text string")))).alias("f")).collect()}
    assert by_text[None] == by_text[""] != by_text[" "] and by_text["word"] == by_text["Word!"] and by_text["Ä"] == by_text["ä " * 50_000]
    assert len(set(by_text.values())) == len(texts) - 3


def test_fingerprints_need_no_python(spark):
    docs = spark.createDataFrame([("some text",)], "text string")
    plan = docs.select(fingerprint(F.col("text"), Lexicon(docs)))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
