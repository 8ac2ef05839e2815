"""Approximate answers for dashboards over very large histories, and sampling.

Distinct counts use HyperLogLog++ sketches, quantiles the Greenwald-Khanna
sketch behind ``percentile_approx``, heavy hitters the frequent-items sketch;
all are merged from per-partition partial states, so no group is ever held
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.sources.tables import RawTables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def approx_distinct_buyers_by_month(spark: SparkSession, raw_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers and customer ids ordering per purchase month."""
    raw = RawTables(spark, raw_dir)
    customers = raw.dim_customer.select("customer_id", "customer_unique_id")
    joined = raw.fact_order.select("customer_id", C.month_of("order_purchase_timestamp").alias("month")).join(
        customers, "customer_id"
    )
    return joined.groupBy("month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("buyers_estimate"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customer_ids_estimate"),
    )


def approx_price_quantiles_by_category(spark: SparkSession, raw_dir: str,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Item count and approximate median and 90th-percentile price per category.

    Rank error is at most ``1 / accuracy`` of the group size.
    """
    raw = RawTables(spark, raw_dir)
    items = raw.fact_order_item.where(F.col("price").isNotNull() & (F.col("price") >= 0)).select(
        "product_id", "price"
    )
    joined = items.join(raw.dim_product.select("product_id", "product_category_name"), "product_id")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    per_cat = joined.groupBy("product_category_name").agg(F.count(F.lit(1)).cast("bigint").alias("items"), q.alias("_q"))
    return per_cat.select(
        "product_category_name", "items", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p90_price")
    )


def heavy_hitters(df: DataFrame, column: str, share: float, slack: float = 0.9) -> DataFrame:
    """Values holding at least ``share`` of all rows, with their row counts.

    A frequent-items sketch (merged per partition) proposes every value above
    ``slack * share``; at most ``1 / (slack * share)`` candidates exist, so the
    candidate list is a bounded broadcast. Only candidate rows are then counted.
    """
    support = share * slack
    candidates = df.stat.freqItems([column], support).select(
        F.explode(f"{column}_freqItems").alias(column)
    )
    counted = df.select(column).join(F.broadcast(candidates), column).groupBy(column).agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counted.where(F.col("_n") >= F.lit(share) * total.scalar()).select(column, F.col("_n").alias("rows"))


def approx_heavy_sellers(spark: SparkSession, raw_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Sellers holding at least ``share`` of all item rows, without a full group-by."""
    items = RawTables(spark, raw_dir).fact_order_item
    hh = heavy_hitters(items, "seller_id", share)
    return hh.select("seller_id", F.col("rows").cast("bigint").alias("item_rows_estimate"))


def stratified_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row and the seed, so it does not depend on how
    rows are partitioned; every stratum is sampled at the same rate, and a
    stratum of size m yields about ``fraction * m`` rows.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(buckets))
    return df.where(draw < F.lit(int(fraction * buckets)))


def sample_orders_by_status(spark: SparkSession, raw_dir: str, fraction: float = SAMPLE_FRACTION,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """About ``fraction`` of the distinct order rows of every status."""
    orders = RawTables(spark, raw_dir).fact_order.distinct()
    return stratified_sample(orders, fraction, seed)
