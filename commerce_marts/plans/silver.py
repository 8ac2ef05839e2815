"""Silver models: cleaned copies of the raw tables, one output row per input row.

None of them filters or deduplicates; repeated and orphan rows are kept so the
gold marts and checks can see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.plans.common import materialize
from commerce_marts.sources.tables import RawTables

# Sort key of every silver table; NULL keys sort first.
SILVER_SORT_KEYS: dict[str, tuple[str, ...]] = {
    "silver_dim_customers": ("customer_id",),
    "silver_dim_sellers": ("seller_id",),
    "silver_dim_products": ("product_id",),
    "silver_fact_orders": ("order_id",),
    "silver_fact_order_items": ("order_id", "order_item_id"),
    "silver_fact_payments": ("order_id", "payment_sequential"),
    "silver_fact_reviews": ("review_id",),
}


def clean_customers(dim_customer: DataFrame) -> DataFrame:
    """Trim city and state, title-case the city, upper-case the state."""
    return dim_customer.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        C.clean_city("customer_city").alias("customer_city"),
        C.clean_state("customer_state").alias("customer_state"),
    )


def clean_sellers(dim_seller: DataFrame) -> DataFrame:
    return dim_seller.select(
        "seller_id",
        "seller_zip_code_prefix",
        C.clean_city("seller_city").alias("seller_city"),
        C.clean_state("seller_state").alias("seller_state"),
    )


def translate_products(dim_product: DataFrame, dim_product_category: DataFrame) -> DataFrame:
    """Add the English category name; 'unknown' when no lookup row matches.

    A left equi-join: NULL categories never match, and a lookup key present
    twice yields its products twice. The lookup is a small dimension, so the
    planner broadcasts it when its measured size is under the session's
    broadcast threshold and falls back to a sort-merge join otherwise.
    """
    lookup = dim_product_category.select(
        F.col("product_category_name").alias("_lookup_name"),
        F.col("product_category_name_english").alias("_lookup_english"),
    )
    joined = dim_product.join(
        lookup, dim_product["product_category_name"] == lookup["_lookup_name"], "left"
    )
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce("_lookup_english", F.lit("unknown")).alias("product_category_english"),
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def clean_orders(fact_order: DataFrame) -> DataFrame:
    """Parse the five times, flag delivered and cancelled orders, approval hours."""
    purchase = C.parse_time("order_purchase_timestamp")
    approved = C.parse_time("order_approved_at")
    return fact_order.select(
        "order_id",
        "customer_id",
        "order_status",
        purchase.alias("order_purchase_timestamp"),
        approved.alias("order_approved_at"),
        C.parse_time("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        C.parse_time("order_delivered_customer_date").alias("order_delivered_customer_date"),
        C.parse_time("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
        C.is_delivered("order_status").alias("is_delivered"),
        C.is_cancelled("order_status").alias("is_canceled"),
        C.hours_between(purchase, approved).alias("approval_hours"),
    )


def clean_order_items(fact_order_item: DataFrame) -> DataFrame:
    """Floor price and freight at zero and parse the shipping limit."""
    return fact_order_item.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        C.parse_time("shipping_limit_date").alias("shipping_limit_date"),
        C.non_negative("price").alias("price"),
        C.non_negative("freight_value").alias("freight_value"),
    )


def clean_payments(fact_order_payment: DataFrame) -> DataFrame:
    return fact_order_payment.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        C.non_negative("payment_value").alias("payment_value"),
    )


def clean_reviews(fact_order_review: DataFrame) -> DataFrame:
    """Clamp scores into 1..5 (NULL stays) and parse the two review times."""
    return fact_order_review.select(
        "review_id",
        "order_id",
        C.clamp_score("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        C.parse_time("review_creation_date").alias("review_creation_date"),
        C.parse_time("review_answer_timestamp").alias("review_answer_timestamp"),
    )


# Raw tables each silver model reads.
SILVER_INPUTS: dict[str, tuple[str, ...]] = {
    "silver_dim_customers": ("dim_customer",),
    "silver_dim_sellers": ("dim_seller",),
    "silver_dim_products": ("dim_product", "dim_product_category"),
    "silver_fact_orders": ("fact_order",),
    "silver_fact_order_items": ("fact_order_item",),
    "silver_fact_payments": ("fact_order_payment",),
    "silver_fact_reviews": ("fact_order_review",),
}

_BUILDERS = {
    "silver_dim_customers": clean_customers,
    "silver_dim_sellers": clean_sellers,
    "silver_dim_products": translate_products,
    "silver_fact_orders": clean_orders,
    "silver_fact_order_items": clean_order_items,
    "silver_fact_payments": clean_payments,
    "silver_fact_reviews": clean_reviews,
}


def build_silver_model(name: str, raw) -> DataFrame:
    """One silver model over ``raw`` (any mapping of raw table name to DataFrame)."""
    return _BUILDERS[name](*[raw[t] for t in SILVER_INPUTS[name]])


def build_silver(raw) -> dict[str, DataFrame]:
    """All seven silver models as lazy plans over the raw tables."""
    return {name: build_silver_model(name, raw) for name in _BUILDERS}


def _job(name: str, build):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        df = build(RawTables(spark, raw_dir))
        return materialize(spark, name, df, SILVER_SORT_KEYS[name])

    run.__name__ = name
    run.__doc__ = f"Build {name} from the raw tables in ``raw_dir`` and store it sorted."
    return run


silver_dim_customers = _job("silver_dim_customers", lambda r: clean_customers(r.dim_customer))
silver_dim_sellers = _job("silver_dim_sellers", lambda r: clean_sellers(r.dim_seller))
silver_dim_products = _job(
    "silver_dim_products", lambda r: translate_products(r.dim_product, r.dim_product_category)
)
silver_fact_orders = _job("silver_fact_orders", lambda r: clean_orders(r.fact_order))
silver_fact_order_items = _job(
    "silver_fact_order_items", lambda r: clean_order_items(r.fact_order_item)
)
silver_fact_payments = _job("silver_fact_payments", lambda r: clean_payments(r.fact_order_payment))
silver_fact_reviews = _job("silver_fact_reviews", lambda r: clean_reviews(r.fact_order_review))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each silver model returns.

# Title case in DuckDB: capitalise the first character of every run of letters
# and digits, lower-case the rest.
def _duck_title(expr: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all("
        + expr
        + r", '[\pL\pN]+|[^\pL\pN]+'), lambda x: upper(x[1]) || lower(x[2:])), '')"
    )


def _duck_time(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
        f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


SILVER_DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       {_duck_title("trim(customer_city, ' ')")} AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state
FROM dim_customer
"""

SILVER_DIM_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix,
       {_duck_title("trim(seller_city, ' ')")} AS seller_city,
       upper(trim(seller_state, ' ')) AS seller_state
FROM dim_seller
"""

SILVER_DIM_PRODUCTS_SQL = """
SELECT p.product_id, p.product_category_name,
       coalesce(c.product_category_name_english, 'unknown') AS product_category_english,
       p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM dim_product p
LEFT JOIN dim_product_category c ON p.product_category_name = c.product_category_name
"""

SILVER_FACT_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {_duck_time("order_purchase_timestamp")} AS order_purchase_timestamp,
       {_duck_time("order_approved_at")} AS order_approved_at,
       {_duck_time("order_delivered_carrier_date")} AS order_delivered_carrier_date,
       {_duck_time("order_delivered_customer_date")} AS order_delivered_customer_date,
       {_duck_time("order_estimated_delivery_date")} AS order_estimated_delivery_date,
       coalesce(order_status = 'delivered', false) AS is_delivered,
       coalesce(order_status IN ('canceled', 'unavailable'), false) AS is_canceled,
       CAST(date_diff('second', {_duck_time("order_purchase_timestamp")},
                      {_duck_time("order_approved_at")}) AS DOUBLE) / 3600 AS approval_hours
FROM fact_order
"""

SILVER_FACT_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {_duck_time("shipping_limit_date")} AS shipping_limit_date,
       CASE WHEN price IS NULL OR price < 0 THEN 0.0 ELSE price END AS price,
       CASE WHEN freight_value IS NULL OR freight_value < 0 THEN 0.0 ELSE freight_value END
           AS freight_value
FROM fact_order_item
"""

SILVER_FACT_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments,
       CASE WHEN payment_value IS NULL OR payment_value < 0 THEN 0.0 ELSE payment_value END
           AS payment_value
FROM fact_order_payment
"""

SILVER_FACT_REVIEWS_SQL = f"""
SELECT review_id, order_id,
       CAST(CASE WHEN review_score < 1 THEN 1 WHEN review_score > 5 THEN 5
                 ELSE review_score END AS BIGINT) AS review_score,
       review_comment_title, review_comment_message,
       {_duck_time("review_creation_date")} AS review_creation_date,
       {_duck_time("review_answer_timestamp")} AS review_answer_timestamp
FROM fact_order_review
"""
