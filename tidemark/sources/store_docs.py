"""Reader for retail store exports: a JSON array laid out one store object per line, or JSON Lines.

Each line is handled on its own, so the scan splits across tasks however large a file is.
Documents are parsed once into a VARIANT, which keeps JSON numbers as exact decimals and
lets every field's JSON type be checked without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.exact import exact_parts, plain_number
from tidemark.functions.text import evaluate_once, strip_ws

# Variant type names of JSON numbers.
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_null_json(v: Column) -> Column:
    return v.isNull() | (_json_type(v) == "VOID")


def _is_number_or_null(v: Column) -> Column:
    kind = _json_type(v)
    finite = F.try_variant_get(v, "$", "double")
    return v.isNull() | (kind == "VOID") | kind.startswith("DECIMAL") | (
        kind.isin(*NUMBER_TYPES) & ~F.isnan(finite) & (F.abs(finite) < F.lit(float("inf"))))


def classify_store_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and tag it ``ok``, ``skip``, ``malformed`` or ``bad_field``.

    Input columns: ``line_id``, ``file_name``, ``line_no``, ``line``. Output adds ``status``,
    ``city``, ``categories``, ``sales_data`` (doubles) and ``sales_exact`` (the numbers as written);
    the typed columns are null unless the status is ``ok``.
    """
    body = F.regexp_replace(strip_ws(F.col("line")), ",$", "")
    # Each line is parsed once, inside one-row generators: filters on the results cannot be
    # pushed below them, so later checks read the stored document instead of re-parsing.
    # The text is parsed as the only element of a JSON array, so anything after the object (a
    # second object, stray characters) makes the line invalid instead of being ignored.
    parsed = evaluate_once(lines.select("line_id", "file_name", "line_no", "line"),
                           body.isin("", "[", "]").alias("_skip"),
                           F.try_parse_json(F.concat(F.lit("["), body, F.lit(', "#end"]'))).alias("_wrapped"))
    # A bracket in the text would close the array early and hide what follows; then the mark is missing.
    single = ((F.try_variant_get("_wrapped", "$[1]", "string") == "#end")
              & F.try_variant_get("_wrapped", "$[2]", "variant").isNull())
    doc = F.when(single, F.try_variant_get("_wrapped", "$[0]",
                                           "struct<city:variant,categories:variant,sales_data:variant>"))
    staged = evaluate_once(parsed, doc.alias("_doc")).drop("_wrapped").select(
        "*",
        F.try_variant_get("_doc.categories", "$", "array<variant>").alias("_cats"),
        F.transform_values(
            F.try_variant_get("_doc.sales_data", "$", "map<string,variant>"),
            lambda k, v: F.try_variant_get(v, "$", "struct<revenue:variant,cogs:variant>"),
        ).alias("_sales"),
    )
    city_v, cats_v, sales_v = F.col("_doc.city"), F.col("_doc.categories"), F.col("_doc.sales_data")
    city_ok = _is_null_json(city_v) | (_json_type(city_v) == "STRING")
    cats_ok = _is_null_json(cats_v) | (
        F.col("_cats").isNotNull() & F.forall("_cats", lambda e: _json_type(e) == "STRING"))
    sales_ok = _is_null_json(sales_v) | (
        F.col("_sales").isNotNull()
        & F.forall(F.map_values("_sales"), lambda e: e.isNotNull()
                   & _is_number_or_null(e["revenue"]) & _is_number_or_null(e["cogs"])))
    status = (F.when(F.col("_skip"), "skip")
              .when(F.col("_doc").isNull(), "malformed")
              .when(city_ok & cats_ok & sales_ok, "ok")
              .otherwise("bad_field"))
    # The checks run once per line; filters on the status read the stored result.
    staged = evaluate_once(staged, status.alias("status"))
    ok = F.col("status") == "ok"
    city = F.coalesce(F.variant_get(city_v, "$", "string"), F.lit("Unknown"))
    cats = F.coalesce(F.transform("_cats", lambda e: F.variant_get(e, "$", "string")),
                      F.array().cast("array<string>"))
    sales = F.coalesce(F.col("_sales"), F.create_map().cast("map<string,struct<revenue:variant,cogs:variant>>"))

    def amounts(entries: Column, number) -> Column:
        return F.transform_values(entries, lambda k, e: F.struct(number(e["revenue"]).alias("revenue"), number(e["cogs"]).alias("cogs")))

    # Numbers become plain text in steps of their own, since each next step looks at the text many times.
    written = amounts(amounts(sales, lambda v: F.try_variant_get(v, "$", "string")), plain_number)

    return staged.select(
        "line_id", "file_name", "line_no", "line", "status",
        F.when(ok, city).alias("city"),
        F.when(ok, cats).alias("categories"),
        F.when(ok, amounts(sales, lambda v: F.try_variant_get(v, "$", "double"))).alias("sales_data"),
        F.when(ok, amounts(written, exact_parts)).alias("sales_exact"),
    )


def parse_store_docs(lines: DataFrame, keep_exact: bool = False) -> DataFrame:
    """One typed row per accepted store document, with defaults for missing fields."""
    cols = ["line_id", "file_name", "city", "categories", "sales_data"] + (["sales_exact"] if keep_exact else [])
    parsed = classify_store_lines(lines).where(F.col("status") == "ok").select(*cols)
    return parsed if keep_exact else parsed.drop("file_name")


def store_doc_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor valid store documents, with the reason."""
    return (classify_store_lines(lines)
            .where(F.col("status").isin("malformed", "bad_field"))
            .select("line_id", "file_name", "line_no", "line", F.col("status").alias("reason")))


def read_store_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load export lines: a table with ``line_id, file_name, line_no, line``, or raw text files.

    Raw text gets ``file_name`` from the file path, ``line_no`` unknown (null) and a unique
    ``line_id`` per line.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("line_id", "file_name", "line_no", "line")
    raw = spark.read.text(path).select(F.col("value").alias("line"),
                                       F.col("_metadata.file_path").alias("file_name"))
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "file_name",
                      F.lit(None).cast("int").alias("line_no"), "line")
