"""Prepare a corpus for training, stage by stage.

Each stage takes the documents that the one before it kept. It is written as Parquet and read
again, so a later failure never repeats an earlier stage. The last stage returns token ids.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import bpe, decontamination, quality, queries, secret_scan, shingle_join
from tidemark.llm.vocabulary import tokenizer_path
from tidemark.session import checkpointed
from tidemark.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones among them, does not reject."""
    model = quality.train(quality.training_sample(docs, load(spark, data_dir, "labels").where(~queries.held_out())))
    return docs.where(quality.quality_score(docs, model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows without an id or without words belong to no group and stay. Of rows that repeat an id and its text, one stays.
    """
    groups = shingle_join.near_duplicates(docs.where("doc_id is not null"))
    dropped = groups.where("n_shingles > 0 and doc_id != component_id").select("doc_id").distinct()
    others = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return others.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(others.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those of which a twentieth or more occurs in benchmark items."""
    marked = decontamination.mark_hits(docs, load(spark, data_dir, "benchmark"), out="_benchmark_hits")
    return marked.where(~decontamination.contaminated(F.col("_benchmark_hits"))).drop("_benchmark_hits")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    changed = docs.withColumn("text", secret_scan.redacted(docs))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id and token ids."""
    return bpe.Codec(docs, tokenizer_path(queries.BYTE_BPE)).encode(docs)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each_group), ("decontamination", drop_contaminated),
          ("secrets", redact_secrets), ("tokens", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir))
    return docs
