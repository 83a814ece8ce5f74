"""The store job: usable sales, per-store net and class, and profit/loss counts per city.

Per-store work is done inside each row with higher-order functions, so it needs no shuffle;
the only shuffles are the final groupings, which aggregate partially before the exchange,
so a city holding a large share of stores costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exact import REST_SUM, WHOLE, as_double, carried, minus


def _complete(entry: Column) -> Column:
    return entry.isNotNull() & entry["revenue"].isNotNull() & entry["cogs"].isNotNull()


def _found(category: Column) -> Column:
    """What a store sold of a category, as doubles and exactly."""
    return F.struct(F.try_element_at("sales_data", category).alias("entry"), F.try_element_at("sales_exact", category).alias("exact"))


def _amounts(found: Column) -> Column:
    """Revenue, cogs and their difference of a category, each as a double and exactly."""
    entry, exact = found["entry"], found["exact"]
    return F.struct(entry["revenue"].alias("revenue"), entry["cogs"].alias("cogs"), exact["revenue"].alias("exact_revenue"),
                    exact["cogs"].alias("exact_cogs"), minus(exact["revenue"], exact["cogs"]).alias("exact_net"),
                    (entry["revenue"] - entry["cogs"]).alias("rough_net"))


def _total(exact: str, rough: str) -> Column:
    """The exact sum of a group's amounts, or the sum of doubles if one of them has no exact form."""
    return F.coalesce(F.when(F.count(exact) == F.count(rough), as_double(F.try_sum(f"{exact}.whole"), F.sum(f"{exact}.rest"))), F.sum(rough))


def _class(sales: Column, entries: Column, net: Column) -> Column:
    """A store without sales data has no class; one with a positive net is a profit, and all others are a loss."""
    return F.when(sales == 0, "no_data").when((entries > 0) & (net > 0), "profit").otherwise("loss")


def usable_store_sales(stores: DataFrame) -> DataFrame:
    """One row per store and listed position whose category has both revenue and cogs."""
    return _listed(stores).select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "category", "a.revenue",
                                  "a.cogs", 
                                  F.coalesce(as_double(F.col("a.exact_net.whole"), F.col("a.exact_net.rest")), "a.rough_net").alias("net"))


def _listed(stores: DataFrame) -> DataFrame:
    exploded = stores.select("line_id", "city", "categories", "sales_data", "sales_exact",
                             F.posexplode("categories").alias("pos", "category"))
    return exploded.withColumn("a", _amounts(_found(F.col("category")))).where(_complete(F.col("a")))


def store_profit(stores: DataFrame, *carried: str) -> DataFrame:
    """Net over usable categories (exact decimals) and class profit, loss or no_data; ``carried`` names columns to keep."""
    # The usable list is built once per store inside a one-row generator, then read twice.
    staged = stores.select("line_id", "city", *carried, F.size("sales_data").alias("_sales"),
                           F.inline(F.array(F.struct(F.filter(
                               F.transform(F.transform("categories", _found), _amounts), _complete).alias("_u")))))
    # One amount without an exact form, or a sum beyond it, leaves the whole part null; then the doubles count.
    whole = F.aggregate("_u", F.lit(0).cast(WHOLE), lambda acc, x: F.try_add(acc, x["exact_net"]["whole"]))
    rest = F.aggregate("_u", F.lit(0).cast(REST_SUM), lambda acc, x: (acc + x["exact_net"]["rest"]).cast(REST_SUM))
    rough = F.aggregate("_u", F.lit(0.0), lambda acc, x: acc + x["rough_net"])
    summed = staged.select("line_id", "city", *carried, "_sales", F.size("_u").alias("_n"), whole.alias("_whole"), rest.alias("_rest"), rough.alias("_rough"))
    summed = summed.withColumn("_net", F.coalesce(as_double(F.col("_whole"), F.col("_rest")), "_rough"))
    return summed.select("line_id", "city", F.col("_n").cast("bigint").alias("usable_entries"), F.col("_net").alias("net"),
                         _class(F.col("_sales"), F.col("_n"), F.col("_net")).alias("class"), *carried)


def judged_lines(classified: DataFrame) -> DataFrame:
    """Every store's city and class, and every rejected line with its ``reason``, from one pass over classified lines."""
    rejected = F.col("status").isin("malformed", "bad_field")
    kept = [F.when(rejected, F.col(c)).alias(c) for c in ("file_name", "line_no", "line")]
    rows = classified.where(F.col("status") != "skip").select("line_id", *kept, "city", "categories", "sales_data", "sales_exact",
                                                              F.when(rejected, F.col("status")).alias("reason"))
    return store_profit(rows, "file_name", "line_no", "line", "reason").select(
        "line_id", "file_name", "line_no", "line", "reason", "city", F.when(F.col("reason").isNull(), F.col("class")).alias("class"))


def city_profit_counts(profits: DataFrame, *more: str) -> DataFrame:
    """Profit and loss store counts per exact city text, and ``more`` columns; no_data stores are left out."""
    return (profits.where(F.col("class") != "no_data")
            .groupBy("city", *more)
            .agg(F.count_if(F.col("class") == "profit").alias("profit_stores"),
                 F.count_if(F.col("class") == "loss").alias("loss_stores")))


def category_net_by_city(stores: DataFrame) -> DataFrame:
    """Net, revenue and cogs totals per (city, category) over usable entries.

    A store that lists a category more than once counts all its entries, but itself only at the first.
    """
    listed = _listed(stores).select("city", "category", "a.*", (F.array_position("categories", F.col("category"))
                                                                == F.col("pos") + 1).alias("first"))
    return (listed.groupBy("city", "category")
            .agg(F.count("*").alias("entries"), F.count_if("first").alias("stores"),
                 _total("exact_net", "rough_net").alias("net_total"), _total("exact_revenue", "revenue").alias("revenue_total"),
                 _total("exact_cogs", "cogs").alias("cogs_total")))


def category_margin(stores: DataFrame) -> DataFrame:
    """Net over revenue per category across all cities, from usable sales entries."""
    return (_listed(stores).select("category", "a.*").groupBy("category")
            .agg(F.count("*").alias("entries"), _total("exact_net", "rough_net").alias("net_total"),
                 _total("exact_revenue", "revenue").alias("revenue_total"))
            .withColumn("margin", F.try_divide(F.col("net_total"), F.col("revenue_total"))))


def loss_store_causes(stores: DataFrame) -> DataFrame:
    """For each store of class loss the category that loses most, and whether the store would profit without it.

    Entries are summed for each store and category, and these for each store, so a store with very many categories is no
    bottleneck and every line is parsed once.
    """
    usable = F.filter(F.transform("categories", lambda c: F.struct(c.alias("category"), _amounts(_found(c)).alias("a"))), lambda e: _complete(e["a"]))
    entries = stores.select("line_id", "city", F.size("sales_data").alias("sales"), F.explode_outer(usable).alias("e"))
    exact = F.col("e.a.exact_net")
    sums = lambda n, whole, rest, rough: [F.sum(n).alias("n"), F.when(F.count(whole) == F.sum(n), F.try_sum(whole)).alias("whole"),
                                          F.sum(rest).cast(REST_SUM).alias("rest"), F.sum(rough).alias("rough")]
    usable_entry = F.col("e").isNotNull().cast("int")
    by_category = entries.groupBy("line_id", "city", "sales", F.col("e.category").alias("category")).agg(
        *sums(usable_entry, exact["whole"], exact["rest"], F.col("e.a.rough_net")))
    net = F.coalesce(as_double(F.col("whole"), F.col("rest")), "rough")
    # Sums that are one double are told apart by their exact parts.
    whole, rest = carried(F.col("whole"), F.col("rest"))
    worst = F.struct(net.alias("net"), whole.alias("whole"), rest.alias("rest"), "category")
    by_store = by_category.withColumn("worst", F.when(F.col("n") > 0, worst)).groupBy("line_id", "city", "sales").agg(
        F.sum("n").alias("n"), F.when(F.count("whole") == F.count("worst"), F.coalesce(F.try_sum("whole"), F.lit(0))).alias("whole"),
        F.coalesce(F.sum("rest"), F.lit(0)).cast(REST_SUM).alias("rest"), F.sum("rough").alias("rough"), F.min("worst").alias("worst"))
    without = F.coalesce(as_double(F.try_subtract("whole", "worst.whole"), F.col("rest") - F.col("worst.rest")), F.col("rough") - F.col("worst.net"))
    return (by_store.where(_class(F.col("sales"), F.col("n"), net) == "loss")
            .select("line_id", "city", net.alias("net"), F.col("worst.category").alias("worst_category"), F.col("worst.net").alias("worst_net"),
                    F.coalesce(without > 0, F.lit(False)).alias("recovers")))
