"""Declared schemas of the raw marketplace tables and the product feed."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", L),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "dim_seller": _struct(
        ("seller_id", S),
        ("seller_zip_code_prefix", L),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "dim_product": _struct(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", D),
        ("product_description_lenght", D),
        ("product_photos_qty", D),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "dim_product_category": _struct(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "fact_order": _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "fact_order_item": _struct(
        ("order_id", S),
        ("order_item_id", L),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", D),
        ("freight_value", D),
    ),
    "fact_order_payment": _struct(
        ("order_id", S),
        ("payment_sequential", L),
        ("payment_type", S),
        ("payment_installments", L),
        ("payment_value", D),
    ),
    "fact_order_review": _struct(
        ("review_id", S),
        ("order_id", S),
        ("review_score", L),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "feed_payload": _struct(
        ("payload_id", L),
        ("fetched_at", T.TimestampType()),
        ("http_status", L),
        ("body", S),
    ),
}

# The eight marketplace tables loaded by the refresh, in load order.
RAW_TABLES = (
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_product_category",
    "fact_order",
    "fact_order_item",
    "fact_order_payment",
    "fact_order_review",
)

# Grain of each raw table (the key that should identify one row).
RAW_GRAIN: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id",),
    "dim_seller": ("seller_id",),
    "dim_product": ("product_id",),
    "dim_product_category": ("product_category_name",),
    "fact_order": ("order_id",),
    "fact_order_item": ("order_id", "order_item_id"),
    "fact_order_payment": ("order_id", "payment_sequential"),
    "fact_order_review": ("review_id",),
}

# One element of a product-API payload's ``products`` array.
FEED_PRODUCT = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("title", S),
        T.StructField("description", S),
        T.StructField("category", S),
        T.StructField("price", D),
        T.StructField("rating", D),
        T.StructField("stock", L),
        T.StructField("tags", T.ArrayType(S)),
        T.StructField("dimensions", T.MapType(S, D)),
    ]
)

# The envelope ``{"products": [...], "total": n, "skip": 0, "limit": n}``.
FEED_ENVELOPE = T.StructType(
    [
        T.StructField("products", T.ArrayType(FEED_PRODUCT)),
        T.StructField("total", L),
        T.StructField("skip", L),
        T.StructField("limit", L),
    ]
)
