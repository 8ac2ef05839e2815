"""Market-basket analytics: products bought together and frequent category sets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.sources.tables import RawTables

MIN_PAIR_ORDERS = 3
MIN_SET_SUPPORT = 0.0005
MIN_SET_BASKETS = 2


def co_purchase_pairs(items: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Unordered pairs of distinct products sharing at least ``min_orders`` orders.

    A pair can reach the threshold only if both products do, so pairs are
    formed only between products in ``min_orders`` or more orders.
    """
    baskets = items.select("order_id", "product_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = per_product.where(F.col("_orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).where(
        F.col("orders_together") >= min_orders
    )
    total = baskets.select("order_id").distinct().agg(F.count(F.lit(1)))
    pa = per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a"))
    pb = per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b"))
    joined = together.join(pa, "product_a").join(pb, "product_b")
    lift = F.col("orders_together") * total.scalar() / (F.col("orders_a") * F.col("orders_b"))
    return joined.select(
        "product_a", "product_b", F.col("orders_together").cast("bigint"), F.col("orders_a").cast("bigint"),
        F.col("orders_b").cast("bigint"), lift.cast("double").alias("lift"),
    )


def product_co_purchase_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return co_purchase_pairs(RawTables(spark, raw_dir).fact_order_item)


def category_baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, the set of non-NULL categories of its known products."""
    cats = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    return items.join(cats, "product_id").groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_category_name")).alias("items")
    )


def frequent_category_sets(spark: SparkSession, raw_dir: str, min_support: float = MIN_SET_SUPPORT,
                           min_baskets: int = MIN_SET_BASKETS) -> DataFrame:
    """Category sets contained in at least max(ceil(min_support * B), min_baskets) baskets.

    Uses Spark ML's parallel FP-growth. A basket's category set is bounded by
    the number of categories, not by the number of items in the order.
    """
    raw = RawTables(spark, raw_dir)
    baskets = category_baskets(raw.fact_order_item, raw.dim_product)
    n = baskets.count()
    if n == 0:
        schema = "categories array<string>, set_size bigint, baskets bigint, support double"
        return spark.createDataFrame([], schema)
    need = max(math.ceil(min_support * n), min_baskets)
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.col("freq") >= need)
    return sets.select(
        F.array_sort("items").alias("categories"),
        F.size("items").cast("bigint").alias("set_size"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRODUCT_CO_PURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM fact_order_item),
n AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS total FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, CAST(p.together AS BIGINT) AS orders_together, CAST(na.c AS BIGINT) AS orders_a,
       CAST(nb.c AS BIGINT) AS orders_b, CAST(p.together * (SELECT total FROM t) AS DOUBLE) / (na.c * nb.c) AS lift
FROM p JOIN n na ON p.product_a = na.product_id JOIN n nb ON p.product_b = nb.product_id
"""
