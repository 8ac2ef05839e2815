"""Tables made for other systems: a sales cube for dashboards, and orders as documents.

Repeated rows of the raw tables count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.plans.silver import (
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_payments,
    clean_reviews,
    translate_products,
)
from commerce_marts.session import scratch_path
from commerce_marts.sources.tables import RawTables


def product_categories(raw: RawTables) -> DataFrame:
    """The English category of each product."""
    products = translate_products(raw.dim_product.distinct(), raw.dim_product_category.distinct())
    return products.select("product_id", "product_category_english")


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, items and revenue by month, category and customer state, with all subtotals.

    NULL in one of these columns stands for all its values. An order has one month and one
    state but can span categories. So orders are counted once with and once without the
    category, and both counts only need to be added up for the other subtotals.
    """
    raw = RawTables(spark, raw_dir)
    orders = raw.fact_order.where(C.is_valid_status("order_status")).select(
        "order_id", "customer_id", C.month_of("order_purchase_timestamp").alias("month")
    ).distinct()
    states = clean_customers(raw.dim_customer).select("customer_id", "customer_state").distinct()
    placed = orders.join(states, "customer_id", "left").select(
        "order_id", "month", F.coalesce("customer_state", F.lit("unknown")).alias("customer_state")
    )
    sums = [F.sum("items").alias("items"), F.sum("cents").alias("cents")]
    per_product = raw.fact_order_item.distinct().groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(C.cents(C.non_negative("price"))).alias("cents")
    )
    category = F.coalesce("product_category_english", F.lit("unknown")).alias("category")
    cells = (
        per_product.join(product_categories(raw), "product_id", "left")
        .groupBy("order_id", category).agg(*sums)
        .join(placed, "order_id")
    )
    totals = [F.sum("orders").alias("orders"), *sums]
    keys = ["month", "category", "customer_state"]
    by_category = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), *sums).groupingSets(
        [keys, ["month", "category"], ["category", "customer_state"], ["category"]], *keys
    ).agg(*totals)
    across = cells.groupBy("order_id", "month", "customer_state").agg(*sums)
    across = across.groupBy("month", "customer_state").agg(F.count(F.lit(1)).alias("orders"), *sums)
    across = across.cube("month", "customer_state").agg(*totals).withColumn("category", F.lit(None).cast("string"))
    return by_category.unionByName(across).where("items > 0").select(
        *keys, "orders", "items", C.from_cents("cents").alias("revenue")
    )


def _per_order(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def nested_orders(raw: RawTables) -> DataFrame:
    """Each order with its customer and sorted lists of its items, payments and reviews."""
    orders = clean_orders(raw.fact_order.distinct()).select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    customers = clean_customers(raw.dim_customer.distinct()).select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    items = clean_order_items(raw.fact_order_item.distinct()).join(product_categories(raw), "product_id", "left")
    items = items.withColumn("product_category_english", F.coalesce("product_category_english", F.lit("unknown")))
    lists = {
        "items": (items, "order_item_id", "product_id", "product_category_english", "seller_id", "price", "freight_value"),
        "payments": (clean_payments(raw.fact_order_payment.distinct()), "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        "reviews": (clean_reviews(raw.fact_order_review.distinct()), "review_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date"),
    }
    nested = orders.join(customers, "customer_id", "left").drop("customer_id")
    for name, (rows, *fields) in lists.items():
        nested = nested.join(_per_order(rows, name, *fields), "order_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return nested.select(
        "order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_city", "customer_state", *lists
    )


def order_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write every order as one line of JSON and return the documents as they are in the files."""
    documents, path = nested_orders(RawTables(spark, raw_dir)), scratch_path(spark, "order-documents")
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SALES_CUBE_SQL = """
WITH english AS (SELECT DISTINCT * FROM dim_product_category),
sold AS (
  SELECT substr(o.order_purchase_timestamp, 1, 7) AS month,
         coalesce(e.product_category_name_english, 'unknown') AS category,
         coalesce(upper(trim(c.customer_state, ' ')), 'unknown') AS customer_state,
         i.order_id, round(greatest(coalesce(i.price, 0), 0) * 100) AS cents
  FROM (SELECT DISTINCT * FROM fact_order_item) i
  JOIN (SELECT DISTINCT * FROM fact_order WHERE order_status NOT IN ('canceled', 'unavailable')) o USING (order_id)
  LEFT JOIN (SELECT DISTINCT * FROM dim_product) p ON p.product_id = i.product_id
  LEFT JOIN english e ON e.product_category_name = p.product_category_name
  LEFT JOIN (SELECT DISTINCT * FROM dim_customer) c ON c.customer_id = o.customer_id)
SELECT month, category, customer_state, count(DISTINCT order_id) AS orders, count(*) AS items, sum(cents) / 100 AS revenue
FROM sold GROUP BY CUBE (month, category, customer_state)
"""
