"""The corpus operators over whole tables, one function of (spark, data_dir) each."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm import (bpe, decontamination, nearest, paragraphs, quality, repeated_text, secret_scan, shingle_join,
                          token_store, url_rules, whitening)
from tidemark.llm.vocabulary import tokenizer_path
from tidemark.session import work_dir
from tidemark.sources.tables import load

BYTE_BPE = "byte_bpe_50k.json"
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def joined_sha256(parts: Column) -> Column:
    """SHA-256 of an array of strings joined by commas, in lower-case hex."""
    return F.sha2(F.array_join(parts.cast("array<string>"), ",").cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and whether it counts as contaminated."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    hits = decontamination.mark_hits(docs, load(spark, data_dir, "benchmark"))
    found = F.col("hits")
    return hits.select("doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
                       F.size(found["items"]).cast("long").alias("n_items"), joined_sha256(found["items"]).alias("items_sha256"),
                       decontamination.contaminated(found).alias("contaminated"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and return each document's place and checksum."""
    store = work_dir(spark, "packed_tokens")
    token_store.write_tokens(load(spark, data_dir, "documents"), store, tokenizer_path(BYTE_BPE))
    return token_store.read_documents(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts by kind, and all spans as text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_scan.secret_spans(docs).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("novel"),
                        joined_sha256(written(base)).alias("base_sha256"),
                        F.array_join(written(F.col("spans")), ",").alias("spans"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token ids and their decoded text, as counts and checksums."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    codec = bpe.Codec(docs, tokenizer_path(BYTE_BPE))
    decoded = codec.decode(codec.encode(docs))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), joined_sha256(F.col("ids")).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when strings of 400 bytes that occur more than once are cut out."""
    cut = repeated_text.cut_repeats(load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")


def shared_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that shares passages with others: how much, which documents keep them, and what is left of it."""
    cut = paragraphs.cut_shared_paragraphs(load(spark, data_dir, "documents")).where(F.size("shared") > 0)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "shared", "removed",
                      "first_ids", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    return nearest.nearest(load(spark, data_dir, "embeddings"), every=50)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 75 % similar sets of five-word n-grams, named by their smallest id."""
    return shingle_join.near_duplicates(load(spark, data_dir, "documents"))


def held_out() -> Column:
    """Rows that never train the quality model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labelled documents that aren't held out."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(quality.training_sample(docs, load(spark, data_dir, "labels").where(~held_out())))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector on the four leading components of all distinct vectors, scaled to unit variance."""
    rows = whitening.whiten(load(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    found = F.col("whitening")
    each = rows.select("vec_id", "whitening", F.posexplode(found["whitened"]).alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), found["n"].alias("n"),
                       found["deviation"].try_cast("long").alias("deviation"), "whitened",
                       found["explained"][F.col("at")].alias("explained"), found["identity_error"].alias("identity_error"))
