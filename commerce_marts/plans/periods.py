"""Figures for any range of months from stored monthly parts.

What a month adds is stored once: bitmaps of its buyers, sketches of its prices. Parts of
several months can be merged, so a range is answered without reading orders or items again,
and a new month adds its own part and leaves the others as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.operators.relational import ranked_running_sum
from commerce_marts.plans.common import cut_lineage, store_for_run
from commerce_marts.sources.table_store import TableStore
from commerce_marts.sources.tables import RawTables

#: Size of the price sketches; ranks are then off by less than 0.5% of the rows.
SKETCH_SIZE = 1000


def purchase_month() -> Column:
    return F.substring("order_purchase_timestamp", 1, 7)


def months_of(parts: DataFrame) -> list[str]:
    return sorted(r["month"] for r in parts.select("month").distinct().collect())


def add_months(store: TableStore, name: str, rows: DataFrame, summarise: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Store the parts of those months of ``rows`` that the table ``name`` lacks, and return these months.

    A month is added once, so add it when it is over.
    """
    stored = set(months_of(store.read_appended(name))) if store.batches(name) else set()
    new = [month for month in months_of(rows) if month not in stored]
    if new:
        store.append(name, summarise(rows.where(F.col("month").isin(new))), ["month"])
    return new


def from_each_month(parts: DataFrame) -> DataFrame:
    """Every part once for each month up to its own, as ``first_month``."""
    months = F.array(*map(F.lit, months_of(parts))).cast("array<string>")
    return parts.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))


def so_far(*keys: str):
    """Everything from ``first_month`` to the month of the row."""
    return Window.partitionBy("first_month", *keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)


# ---- distinct buyers ----------------------------------------------------------


def number_buyers(store: TableStore, buyers: DataFrame) -> DataFrame:
    """``buyer`` and ``number``, without gaps from 1, of all buyers so far; known ones keep their number."""
    known = store.read_appended("buyer_numbers") if store.batches("buyer_numbers") else None
    fresh = buyers.select("buyer").distinct()
    if known is not None:
        fresh = fresh.join(known, "buyer", "left_anti")
    start = known.count() if known is not None else 0
    ranked = ranked_running_sum(fresh.withColumn("_one", F.lit(1)), [F.col("buyer")], "_one", position_col="_place")
    store.append("buyer_numbers", ranked.select("buyer", (F.col("_place") + start).alias("number")))
    return store.read_appended("buyer_numbers")


def add_buyer_months(store: TableStore, orders: DataFrame) -> list[str]:
    """Store who bought in every new month of ``orders`` (month, order_id, buyer; one row per order).

    A month is a bitmap for each 32,768 buyers of the numbering, and the number of their orders.
    """

    def bitmaps(rows: DataFrame) -> DataFrame:
        placed = rows.join(number_buyers(store, rows), "buyer")
        return placed.groupBy("month", F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("buyers"), F.count("*").alias("orders")
        )

    return add_months(store, "buyers_by_month", orders, bitmaps)


def buyers_of_ranges(store: TableStore) -> DataFrame:
    """first_month, last_month and the exact numbers of distinct buyers and orders from one to the other."""
    merged = from_each_month(store.read_appended("buyers_by_month")).withColumn(
        "until_now", F.bitmap_count(F.bitmap_or_agg("buyers").over(so_far("bucket")))
    )
    before = F.lag("until_now", 1, 0).over(Window.partitionBy("first_month", "bucket").orderBy("month"))
    # Buyers that the range gains with the month; a bucket may have no part in some months.
    gained = merged.withColumn("new", F.col("until_now") - before).groupBy("first_month", "month").agg(F.sum("new").alias("new"), F.sum("orders").alias("orders"))
    return gained.select(
        "first_month",
        F.col("month").alias("last_month"),
        F.sum("new").over(so_far()).alias("buyers"),
        F.sum("orders").over(so_far()).alias("orders"),
    )


def distinct_buyers_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct buyers and orders of every range of months."""
    raw, store = RawTables(spark, raw_dir), store_for_run(spark, "periods")
    buyers = raw.dim_customer.select("customer_id", F.col("customer_unique_id").alias("buyer")).distinct()
    orders = raw.fact_order.select("order_id", "customer_id", purchase_month().alias("month")).distinct()
    add_buyer_months(store, orders.join(buyers, "customer_id").select("month", "order_id", "buyer"))
    return buyers_of_ranges(store)


# ---- price percentiles --------------------------------------------------------


def add_price_months(store: TableStore, items: DataFrame) -> list[str]:
    """Store a sketch of the prices of every category in each new month of ``items`` (month, product_category_name, price)."""
    return add_months(
        store,
        "prices_by_month",
        items,
        lambda rows: rows.groupBy("product_category_name", "month").agg(
            F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("prices"), F.count("*").alias("items")
        ),
    )


def prices_of_ranges(store: TableStore) -> DataFrame:
    """Items, median and 90th percentile of price per category from one of its months to another."""
    category, parts = "product_category_name", store.read_appended("prices_by_month")
    merged = from_each_month(parts)
    own = parts.select(F.col(category).alias("_category"), F.col("month").alias("_month"))
    # A range starts in a month in which the category has items.
    starts = F.col(category).eqNullSafe(F.col("_category")) & (F.col("first_month") == F.col("_month"))
    merged = merged.join(own, starts, "left_semi").select(
        category,
        "first_month",
        F.col("month").alias("last_month"),
        F.sum("items").over(so_far(category)).alias("items"),
        F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).over(so_far(category)).alias("_prices"),
    )
    return merged.select(
        category, "first_month", "last_month", "items",
        F.kll_sketch_get_quantile_double("_prices", F.lit(0.5)).alias("p50_price"),
        F.kll_sketch_get_quantile_double("_prices", F.lit(0.9)).alias("p90_price"),
    )


def category_price_percentiles_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Price percentiles of every category and range of months."""
    raw, store = RawTables(spark, raw_dir), store_for_run(spark, "periods")
    months = raw.fact_order.select("order_id", purchase_month().alias("month")).distinct()
    items = (
        raw.fact_order_item.where("price >= 0").select("order_id", "product_id", "price")
        .join(months, "order_id")
        .join(raw.dim_product.select("product_id", "product_category_name"), "product_id")
    )
    add_price_months(store, items)
    return prices_of_ranges(store)


# ---- buyers that categories share ---------------------------------------------


def shared_buyers(purchases: DataFrame, log_size: int = 17) -> DataFrame:
    """Buyers of every pair of categories, and how many bought in both, from one sketch per category.

    ``purchases`` has product_category_name and buyer. Counts are exact up to about 2 ** ``log_size``
    buyers of a category; above, half of them are off by less than 0.2%.
    """
    sketches = purchases.groupBy("product_category_name").agg(F.theta_sketch_agg("buyer", log_size).alias("buyers"))
    sketches = cut_lineage(sketches)  # read three times; there are only as many rows as categories
    names = sorted(r["product_category_name"] for r in sketches.select("product_category_name").collect())
    partners = F.filter(F.array(*map(F.lit, names)).cast("array<string>"), lambda b: b > F.col("category_a"))
    pairs = sketches.select(F.col("product_category_name").alias("category_a"), F.col("buyers").alias("_a"))
    pairs = pairs.withColumn("category_b", F.explode(partners))
    others = sketches.select(F.col("product_category_name").alias("category_b"), F.col("buyers").alias("_b"))
    return pairs.join(others, "category_b").select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate("_a").alias("buyers_a"),
        F.theta_sketch_estimate("_b").alias("buyers_b"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared_buyers"),
    )


def category_buyer_overlap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many buyers each pair of product categories shares."""
    raw = RawTables(spark, raw_dir)
    buyers = raw.dim_customer.select("customer_id", F.col("customer_unique_id").alias("buyer")).distinct()
    orders = raw.fact_order.select("order_id", "customer_id").distinct().join(buyers, "customer_id")
    products = raw.dim_product.where("product_category_name is not null").select("product_id", "product_category_name")
    return shared_buyers(raw.fact_order_item.select("order_id", "product_id").join(products, "product_id").join(orders, "order_id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): exact figures from the raw tables.

DISTINCT_BUYERS_BY_PERIOD_SQL = """
WITH bought AS (SELECT DISTINCT order_purchase_timestamp[1:7] AS month, order_id, customer_unique_id AS buyer
                FROM fact_order JOIN dim_customer USING (customer_id)),
months AS (SELECT DISTINCT month FROM bought)
SELECT f.month AS first_month, l.month AS last_month, count(DISTINCT buyer) AS buyers, count(DISTINCT order_id) AS orders
FROM months f JOIN months l ON f.month <= l.month JOIN bought ON bought.month BETWEEN f.month AND l.month
GROUP BY ALL
"""

CATEGORY_BUYER_OVERLAP_SQL = """
WITH bought AS (SELECT DISTINCT product_category_name AS category, customer_unique_id AS buyer
                FROM fact_order_item JOIN dim_product USING (product_id) JOIN fact_order USING (order_id) JOIN dim_customer USING (customer_id)
                WHERE category IS NOT NULL),
sizes AS (SELECT category, count(*) AS buyers FROM bought GROUP BY ALL),
shared AS (SELECT a.category AS a, b.category AS b, count(*) AS n FROM bought a JOIN bought b USING (buyer) WHERE a.category < b.category GROUP BY ALL)
SELECT a.category, b.category, a.buyers, b.buyers, ifnull(n, 0)
FROM sizes a JOIN sizes b ON a.category < b.category LEFT JOIN shared ON shared.a = a.category AND shared.b = b.category
"""
