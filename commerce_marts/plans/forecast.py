"""Forecast of the units that each product category will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.plans.common import cut_lineage
from commerce_marts.sources.tables import RawTables


def monthly_units(raw: RawTables) -> DataFrame:
    """Items on valid orders per product_category_name and month; repeated rows count once.

    Items are added up per product before they meet the products, so a best-seller is a few rows.
    """
    orders = raw.fact_order.where(C.is_valid_status("order_status")).select(
        "order_id", C.month_of("order_purchase_timestamp").alias("month")
    ).distinct()
    sold = raw.fact_order_item.distinct().join(orders, "order_id").groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("units"))
    products = raw.dim_product.select("product_id", "product_category_name").distinct()
    known = sold.join(products, "product_id").where(F.col("product_category_name").isNotNull())
    return known.groupBy("product_category_name", "month").agg(F.sum("units").alias("units"))


def forecast_units(units: DataFrame, first: str, months: int, level_months: int = 3, share_months: int = 12) -> DataFrame:
    """Forecast ``months`` months from ``first`` ('yyyy-MM') on, from the months before it only.

    A category gets its share of all units over the last ``share_months`` months, of as many
    units as all categories sold in a month over the last ``level_months``. So the forecast follows
    the shop's growth, while a category's own few sales are averaged over a longer time.
    Returns product_category_name, month and forecast_units for every category sold before.
    """
    start = F.to_date(F.lit(f"{first}-01"))
    age = F.months_between(start, F.to_date(F.concat("month", F.lit("-01")))).cast("int")
    known = units.withColumn("age", age).where("age > 0")

    def within(last: int):
        return F.coalesce(F.sum(F.when(F.col("age") <= last, F.col("units"))), F.lit(0))

    shop = known.agg((within(level_months) / level_months).alias("level"), within(share_months).alias("all_units"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    forecast = F.coalesce(F.try_divide(F.col("level") * F.col("own_units"), F.col("all_units")), F.lit(0.0))
    return (
        known.groupBy("product_category_name").agg(within(share_months).alias("own_units"))
        .join(F.broadcast(shop))  # a single row
        .select("product_category_name", forecast.alias("forecast_units"), ahead)
        .select("product_category_name", F.date_format(F.add_months(start, F.col("ahead")), "yyyy-MM").alias("month"), "forecast_units")
    )


def category_demand_forecast(spark: SparkSession, raw_dir: str, first: str = "2018-07", months: int = 3) -> DataFrame:
    """Forecast and actual units per category for the three months from July 2018 on."""
    units = cut_lineage(monthly_units(RawTables(spark, raw_dir)))
    return forecast_units(units, first, months).join(units, ["product_category_name", "month"], "left").select(
        "product_category_name", "month", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "forecast_units"
    )
