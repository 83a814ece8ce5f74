"""Store job entry points: each takes a session and the folder holding ``store_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import stores as plan
from tidemark.sources import store_docs as src
from tidemark.sources.tables import load_text_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_text_table(spark, data_dir, "store_docs")


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.parse_store_docs(_lines(spark, data_dir), keep_exact=True)


def parse_store_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per valid store document."""
    return src.parse_store_docs(_lines(spark, data_dir))


def store_doc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that are not valid store documents, with the reason."""
    return src.store_doc_rejects(_lines(spark, data_dir))


def usable_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed categories with a complete sales entry, one row per list position."""
    return plan.usable_store_sales(_stores(spark, data_dir))


def store_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store exact net and profit/loss/no_data class."""
    return plan.store_profit(_stores(spark, data_dir))


def city_profit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss store counts per city."""
    return plan.city_profit_counts(plan.store_profit(_stores(spark, data_dir)))


def category_net_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per city and category."""
    return plan.category_net_by_city(_stores(spark, data_dir))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net margin per store category."""
    return plan.category_margin(_stores(spark, data_dir))


def loss_store_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category that loses most in each store with a loss, and whether the store would profit without it."""
    return plan.loss_store_causes(_stores(spark, data_dir))
