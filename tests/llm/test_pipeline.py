"""Every stage of the pipeline on made-up rows: nulls, empty and repeated texts, repeated ids and columns with clashing names."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, x string, label string, _row long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(words))


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def ids(df):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in df.collect())


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "x", None, 1) for i, t in rows], SCHEMA)


def test_stages_keep_clean_rows_and_columns(spark, tmp_path):
    item = prose(99, 40)
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(k, prose(k, 80)) for k in range(12)]
    odd = [(100, None), (101, ""), (None, prose(50, 30)), (102, "one two")]
    copies, repeated = [(20, texts[0][1]), (21, texts[0][1] + " more")], [(3, texts[3][1]), (4, prose(60, 80))]
    docs = table(spark, [*texts, *odd, *copies, *repeated]).repartition(3)

    kept = stage("near_duplicates")(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([(i if i is not None else -1, t or "") for i, t in [*texts, *odd, repeated[1]]])

    dirty = table(spark, [*texts, *odd, (30, f"{prose(7, 20)} {item} {prose(8, 20)}")])
    clean = stage("decontamination")(spark, dirty, str(tmp_path))
    assert clean.columns == docs.columns and ids(clean) == ids(table(spark, [*texts, *odd]))

    secret = "password = 'made0up0for0this0test'"
    cut = stage("secrets")(spark, table(spark, [*texts, *odd, (31, f"a {secret} b")]), str(tmp_path))
    rows = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and rows[31].text == "a [SECRET]' b" and rows[31].n_chars == len(rows[31].text)
    assert ids(cut.where("doc_id is null or doc_id != 31")) == ids(table(spark, [*texts, *odd]))

    tokens = stage("tokens")(spark, table(spark, [*texts, *odd]), str(tmp_path))
    assert tokens.count() == len(texts) + len(odd) and tokens.where("doc_id in (100, 101) and size(ids) > 0").count() == 0
    for name in ("near_duplicates", "decontamination", "secrets", "tokens"):
        assert stage(name)(spark, table(spark, []), str(tmp_path)).count() == 0


def test_quality_stage_rejects_what_labels_call_bad(spark, tmp_path):
    good, bad = [(k, prose(k, 60)) for k in range(200)], [(1000 + k, "buy now " * random.Random(k).randrange(5, 40)) for k in range(200)]
    labels = [(k, int(k < 1000), 0) for k, _ in [*good, *bad] if k % 2] + [(5, None, None), (9999, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = stage("quality")(spark, table(spark, [*good, *bad]), str(tmp_path))
    found = {r.doc_id for r in kept.collect()}
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert len(found & {k for k, _ in good}) > 190 and len(found & {k for k, _ in bad}) < 10
