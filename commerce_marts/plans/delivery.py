"""Delivery and review analytics: lateness per state and seller, delivery-time
percentiles, the order funnel, review scores by delay, answer latency, the
seller scorecard and review vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.operators.relational import rank_in_group
from commerce_marts.sources.tables import RawTables


def _delivered_orders(raw: RawTables) -> DataFrame:
    """Distinct orders with status 'delivered' and a valid delivered-to-customer time."""
    o = raw.fact_order.distinct()
    delivered = C.parse_time("order_delivered_customer_date")
    return o.where((F.col("order_status") == C.DELIVERED_STATUS) & delivered.isNotNull()).select(
        "order_id", "customer_id", C.month_of("order_purchase_timestamp").alias("month"),
        C.parse_time("order_purchase_timestamp").alias("_purchase"),
        C.parse_time("order_estimated_delivery_date").alias("_estimated"),
        delivered.alias("_delivered"),
    )


def delivery_performance_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered orders, late rate and mean delivery and delay days per customer state."""
    raw = RawTables(spark, raw_dir)
    customers = raw.dim_customer.distinct().select("customer_id", C.clean_state("customer_state").alias("state"))
    joined = _delivered_orders(raw).join(customers, "customer_id")
    late = F.col("_delivered") > F.col("_estimated")
    per_state = joined.groupBy("state").agg(
        F.count_distinct("order_id").cast("bigint").alias("delivered_orders"),
        F.count_distinct(F.when(late, F.col("order_id"))).cast("bigint").alias("late_orders"),
        F.sum(C.seconds_between("_purchase", "_delivered")).alias("_ds"),
        F.count(C.seconds_between("_purchase", "_delivered")).alias("_dn"),
        F.sum(C.seconds_between("_estimated", "_delivered")).alias("_ls"),
        F.count(C.seconds_between("_estimated", "_delivered")).alias("_ln"),
    )
    return per_state.select(
        "state", "delivered_orders", "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"),
        (F.col("_ds") / F.col("_dn") / 86400.0).alias("avg_delivery_days"),
        (F.col("_ls") / F.col("_ln") / 86400.0).alias("avg_delay_days"),
    )


def seller_shipping_sla(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: shipped items, items handed to the carrier late and mean lateness."""
    raw = RawTables(spark, raw_dir)
    carrier = C.parse_time("order_delivered_carrier_date")
    orders = raw.fact_order.distinct().where(carrier.isNotNull()).select("order_id", carrier.alias("_carrier"))
    items = raw.fact_order_item.distinct().select(
        "order_id", "seller_id", C.parse_time("shipping_limit_date").alias("_limit")
    ).where(F.col("_limit").isNotNull())
    joined = items.join(orders, "order_id")
    late = F.col("_carrier") > F.col("_limit")
    per_seller = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipped_items"),
        F.count_if(late).cast("bigint").alias("late_items"),
        F.sum(F.when(late, C.seconds_between("_limit", "_carrier"))).alias("_s"),
    )
    return per_seller.select(
        "seller_id", "shipped_items", "late_items",
        (F.col("late_items") / F.col("shipped_items")).alias("late_rate"),
        F.when(F.col("late_items") > 0, F.col("_s") / F.col("late_items") / 3600.0).alias("avg_late_hours"),
    )


def delivery_time_percentiles_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery days per month.

    Ranks come from one range-partitioned sort, so a month holding most orders
    is not collected into one task.
    """
    raw = RawTables(spark, raw_dir)
    days = _delivered_orders(raw).select(
        "month", (C.seconds_between("_purchase", "_delivered") / 86400.0).alias("days")
    )
    ranked = rank_in_group(days, ["month"], [F.col("days").asc()], rank_col="_rank", size_col="_n")
    k50 = F.ceil(F.col("_n") * 0.5)
    k90 = F.ceil(F.col("_n") * 0.9)
    per_month = ranked.groupBy("month").agg(
        F.first("_n").cast("bigint").alias("orders"),
        F.max(F.when(F.col("_rank") == k50, F.col("days"))).alias("p50_days"),
        F.max(F.when(F.col("_rank") == k90, F.col("days"))).alias("p90_days"),
        F.max("days").alias("max_days"),
    )
    return per_month


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month: orders approved, handed to the carrier, delivered, cancelled."""
    raw = RawTables(spark, raw_dir)
    o = raw.fact_order.distinct()
    oid = F.col("order_id")
    return o.groupBy(C.month_of("order_purchase_timestamp").alias("month")).agg(
        F.count_distinct(oid).cast("bigint").alias("orders"),
        F.count_distinct(F.when(F.col("order_approved_at").isNotNull(), oid)).cast("bigint").alias("approved"),
        F.count_distinct(F.when(C.is_valid_time("order_delivered_carrier_date"), oid)).cast("bigint")
        .alias("handed_to_carrier"),
        F.count_distinct(F.when(C.is_valid_time("order_delivered_customer_date"), oid)).cast("bigint")
        .alias("delivered"),
        F.count_distinct(F.when(C.is_cancelled("order_status"), oid)).cast("bigint").alias("canceled"),
    )


# Delivery-delay buckets in days (delivered minus estimated), upper bounds inclusive.
DELAY_BUCKETS = (("early_over_7", -7.0), ("on_time", 0.0), ("late_upto_7", 7.0))
LATE_BUCKET = "late_over_7"


def review_score_by_delay_bucket(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review count, mean clamped score and low-score share per delivery-delay bucket."""
    raw = RawTables(spark, raw_dir)
    delivered = C.parse_time("order_delivered_customer_date")
    orders = raw.fact_order.distinct().where(delivered.isNotNull()).select(
        "order_id", C.days_between(C.parse_time("order_estimated_delivery_date"), delivered).alias("_d")
    )
    reviews = raw.fact_order_review.distinct().where(F.col("review_score").isNotNull()).select(
        "order_id", C.clamp_score("review_score").alias("_score")
    )
    joined = reviews.join(orders, "order_id")
    bucket = F.when(F.col("_d") <= DELAY_BUCKETS[0][1], DELAY_BUCKETS[0][0])
    for name, bound in DELAY_BUCKETS[1:]:
        bucket = bucket.when(F.col("_d") <= bound, name)
    bucket = bucket.when(F.col("_d").isNotNull(), LATE_BUCKET)
    per_bucket = joined.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("_score").alias("avg_score"),
        F.count_if(F.col("_score") <= 2).alias("_low"),
    )
    return per_bucket.where(F.col("bucket").isNotNull()).select(
        "bucket", "reviews", "avg_score", (F.col("_low") / F.col("reviews")).alias("low_share")
    )


def review_answer_latency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month of review creation: count, mean and max answer hours, early answers."""
    raw = RawTables(spark, raw_dir)
    created = C.parse_time("review_creation_date")
    answered = C.parse_time("review_answer_timestamp")
    r = raw.fact_order_review.distinct().where(created.isNotNull() & answered.isNotNull()).select(
        C.month_of("review_creation_date").alias("month"), C.seconds_between(created, answered).alias("_s")
    )
    per_month = r.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.sum("_s").alias("_sum"),
        F.max("_s").alias("_max"),
        F.count_if(F.col("_s") < 0).cast("bigint").alias("answered_before_created"),
    )
    return per_month.select(
        "month", "reviews", (F.col("_sum") / F.col("reviews") / 3600.0).alias("avg_answer_hours"),
        (F.col("_max") / 3600.0).alias("max_answer_hours"), "answered_before_created",
    )


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: orders, revenue, cancellations, late shipping and item-weighted reviews."""
    raw = RawTables(spark, raw_dir)
    items = raw.fact_order_item.distinct()
    orders = raw.fact_order.distinct().groupBy("order_id").agg(
        F.max(C.is_cancelled("order_status")).alias("_cancelled"),
        F.max(C.parse_time("order_delivered_carrier_date")).alias("_carrier"),
    )
    limit = C.parse_time("shipping_limit_date")
    item_rows = items.select("order_id", "seller_id", "price", limit.alias("_limit")).join(orders, "order_id", "left")
    shippable = F.col("_carrier").isNotNull() & F.col("_limit").isNotNull()
    per_seller = item_rows.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum(C.cents(C.non_negative("price"))).alias("_cents"),
        F.count_distinct(F.when(F.coalesce("_cancelled", F.lit(False)), F.col("order_id"))).alias("_canc"),
        F.count_if(shippable).alias("_shippable"),
        F.count_if(shippable & (F.col("_carrier") > F.col("_limit"))).alias("_late"),
    )
    per_order_reviews = raw.fact_order_review.distinct().groupBy("order_id").agg(
        F.count(C.clamp_score("review_score")).alias("_scored"), F.sum(C.clamp_score("review_score")).alias("_sum")
    )
    weighted = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_k")).join(
        per_order_reviews, "order_id"
    ).groupBy("seller_id").agg(
        F.sum(F.col("_k") * F.col("_scored")).alias("_wn"), F.sum(F.col("_k") * F.col("_sum")).alias("_ws")
    )
    joined = raw.dim_seller.select("seller_id").distinct().join(per_seller, "seller_id", "left").join(
        weighted, "seller_id", "left"
    )
    return joined.select(
        "seller_id",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
        C.from_cents(F.coalesce("_cents", F.lit(0))).alias("revenue"),
        F.coalesce("_canc", F.lit(0)).cast("bigint").alias("canceled_orders"),
        F.when(F.col("_orders") > 0, F.col("_canc") / F.col("_orders")).alias("cancel_rate"),
        F.when(F.col("_shippable") > 0, F.col("_late") / F.col("_shippable")).alias("late_ship_rate"),
        F.when(F.col("_wn") > 0, F.col("_ws") / F.col("_wn")).alias("avg_review"),
    )


# Words are maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def review_word_counts(spark: SparkSession, raw_dir: str, min_reviews: int = 5) -> DataFrame:
    """Words of review messages with the reviews and low-score reviews using them."""
    raw = RawTables(spark, raw_dir)
    r = raw.fact_order_review.distinct().where(F.col("review_comment_message").isNotNull())
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD_PATTERN), 0))
    low = F.coalesce(C.clamp_score("review_score") <= 2, F.lit(False))
    exploded = r.select(F.explode(words).alias("word"), low.alias("_low"))
    per_word = exploded.groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.count_if("_low").cast("bigint").alias("low_reviews")
    )
    return per_word.where(F.col("reviews") >= min_reviews).withColumn(
        "low_share", F.col("low_reviews") / F.col("reviews")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_T = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
      "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")


def _t(c: str) -> str:
    return _T.format(c=c)


_DELIVERED = f"""
SELECT order_id, customer_id, substr(order_purchase_timestamp, 1, 7) AS month,
       {_t("order_purchase_timestamp")} AS purchase, {_t("order_estimated_delivery_date")} AS estimated,
       {_t("order_delivered_customer_date")} AS delivered
FROM (SELECT DISTINCT * FROM fact_order)
WHERE order_status = 'delivered' AND {_t("order_delivered_customer_date")} IS NOT NULL
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = f"""
WITH d AS ({_DELIVERED}),
j AS (SELECT upper(trim(c.customer_state, ' ')) AS state, d.*, date_diff('second', purchase, delivered) AS ds,
             date_diff('second', estimated, delivered) AS ls
      FROM d JOIN (SELECT DISTINCT * FROM dim_customer) c ON d.customer_id = c.customer_id)
SELECT state, CAST(count(DISTINCT order_id) AS BIGINT) AS delivered_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE delivered > estimated) AS BIGINT) AS late_orders,
       count(DISTINCT order_id) FILTER (WHERE delivered > estimated) / count(DISTINCT order_id) AS late_rate,
       CAST(sum(ds) AS DOUBLE) / count(ds) / 86400.0 AS avg_delivery_days,
       CAST(sum(ls) AS DOUBLE) / count(ls) / 86400.0 AS avg_delay_days
FROM j GROUP BY state
"""

SELLER_SHIPPING_SLA_SQL = f"""
WITH o AS (SELECT order_id, {_t("order_delivered_carrier_date")} AS carrier FROM (SELECT DISTINCT * FROM fact_order)
           WHERE {_t("order_delivered_carrier_date")} IS NOT NULL),
i AS (SELECT order_id, seller_id, {_t("shipping_limit_date")} AS lim FROM (SELECT DISTINCT * FROM fact_order_item)
      WHERE {_t("shipping_limit_date")} IS NOT NULL),
j AS (SELECT i.seller_id, o.carrier, i.lim FROM i JOIN o ON i.order_id = o.order_id)
SELECT seller_id, CAST(count(*) AS BIGINT) AS shipped_items,
       CAST(count(*) FILTER (WHERE carrier > lim) AS BIGINT) AS late_items,
       count(*) FILTER (WHERE carrier > lim) / count(*) AS late_rate,
       CASE WHEN count(*) FILTER (WHERE carrier > lim) > 0 THEN
         CAST(sum(date_diff('second', lim, carrier)) FILTER (WHERE carrier > lim) AS DOUBLE)
         / count(*) FILTER (WHERE carrier > lim) / 3600.0 END AS avg_late_hours
FROM j GROUP BY seller_id
"""

DELIVERY_TIME_PERCENTILES_BY_MONTH_SQL = f"""
WITH d AS (SELECT month, date_diff('second', purchase, delivered) / 86400.0 AS days FROM ({_DELIVERED})),
r AS (SELECT month, days, row_number() OVER (PARTITION BY month ORDER BY days) AS rk, count(*) OVER (PARTITION BY month) AS n
      FROM d)
SELECT month, CAST(max(n) AS BIGINT) AS orders, max(days) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_days,
       max(days) FILTER (WHERE rk = ceil(0.9 * n)) AS p90_days, max(days) AS max_days
FROM r GROUP BY month
"""

ORDER_STATUS_FUNNEL_SQL = f"""
SELECT substr(order_purchase_timestamp, 1, 7) AS month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_approved_at IS NOT NULL) AS BIGINT) AS approved,
       CAST(count(DISTINCT order_id) FILTER (WHERE {_t("order_delivered_carrier_date")} IS NOT NULL) AS BIGINT)
           AS handed_to_carrier,
       CAST(count(DISTINCT order_id) FILTER (WHERE {_t("order_delivered_customer_date")} IS NOT NULL) AS BIGINT)
           AS delivered,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS BIGINT) AS canceled
FROM (SELECT DISTINCT * FROM fact_order) GROUP BY 1
"""

REVIEW_SCORE_BY_DELAY_BUCKET_SQL = f"""
WITH o AS (SELECT order_id, date_diff('second', {_t("order_estimated_delivery_date")},
                                      {_t("order_delivered_customer_date")}) / 86400.0 AS d
           FROM (SELECT DISTINCT * FROM fact_order) WHERE {_t("order_delivered_customer_date")} IS NOT NULL),
r AS (SELECT order_id, CASE WHEN review_score < 1 THEN 1 WHEN review_score > 5 THEN 5 ELSE review_score END AS s
      FROM (SELECT DISTINCT * FROM fact_order_review) WHERE review_score IS NOT NULL),
j AS (SELECT CASE WHEN d <= -7 THEN 'early_over_7' WHEN d <= 0 THEN 'on_time' WHEN d <= 7 THEN 'late_upto_7'
                  WHEN d IS NOT NULL THEN 'late_over_7' END AS bucket, s
      FROM r JOIN o ON r.order_id = o.order_id)
SELECT bucket, CAST(count(*) AS BIGINT) AS reviews, avg(s) AS avg_score, count(*) FILTER (WHERE s <= 2) / count(*) AS low_share
FROM j WHERE bucket IS NOT NULL GROUP BY bucket
"""

REVIEW_ANSWER_LATENCY_SQL = f"""
WITH r AS (SELECT substr(review_creation_date, 1, 7) AS month,
                  date_diff('second', {_t("review_creation_date")}, {_t("review_answer_timestamp")}) AS s
           FROM (SELECT DISTINCT * FROM fact_order_review)
           WHERE {_t("review_creation_date")} IS NOT NULL AND {_t("review_answer_timestamp")} IS NOT NULL)
SELECT month, CAST(count(*) AS BIGINT) AS reviews, CAST(sum(s) AS DOUBLE) / count(*) / 3600.0 AS avg_answer_hours,
       max(s) / 3600.0 AS max_answer_hours, CAST(count(*) FILTER (WHERE s < 0) AS BIGINT) AS answered_before_created
FROM r GROUP BY month
"""

SELLER_SCORECARD_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM fact_order_item),
o AS (SELECT order_id, bool_or(coalesce(order_status IN ('canceled', 'unavailable'), false)) AS canc,
             max({_t("order_delivered_carrier_date")}) AS carrier
      FROM (SELECT DISTINCT * FROM fact_order) GROUP BY order_id),
a AS (SELECT i.seller_id, count(DISTINCT i.order_id) AS orders,
             sum(CAST(round(CASE WHEN i.price IS NULL OR i.price < 0 THEN 0 ELSE i.price END * 100) AS BIGINT)) AS cents,
             count(DISTINCT i.order_id) FILTER (WHERE o.canc) AS canc,
             count(*) FILTER (WHERE o.carrier IS NOT NULL AND {_t("i.shipping_limit_date")} IS NOT NULL) AS shippable,
             count(*) FILTER (WHERE o.carrier IS NOT NULL AND {_t("i.shipping_limit_date")} IS NOT NULL
                              AND o.carrier > {_t("i.shipping_limit_date")}) AS late
      FROM i LEFT JOIN o ON i.order_id = o.order_id GROUP BY i.seller_id),
r AS (SELECT i.seller_id, avg(CASE WHEN r.review_score < 1 THEN 1 WHEN r.review_score > 5 THEN 5 ELSE r.review_score END)
             AS avg_review
      FROM i JOIN (SELECT DISTINCT * FROM fact_order_review) r ON i.order_id = r.order_id GROUP BY i.seller_id)
SELECT s.seller_id, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders, coalesce(a.cents, 0) / 100.0 AS revenue,
       CAST(coalesce(a.canc, 0) AS BIGINT) AS canceled_orders,
       CASE WHEN a.orders > 0 THEN a.canc / a.orders END AS cancel_rate,
       CASE WHEN a.shippable > 0 THEN a.late / a.shippable END AS late_ship_rate, r.avg_review
FROM (SELECT DISTINCT seller_id FROM dim_seller) s LEFT JOIN a ON s.seller_id = a.seller_id
LEFT JOIN r ON s.seller_id = r.seller_id
"""

REVIEW_WORD_COUNTS_SQL = r"""
WITH r AS (SELECT list_distinct(regexp_extract_all(lower(review_comment_message), '[\pL\pN]+')) AS words,
                  coalesce(CASE WHEN review_score < 1 THEN 1 WHEN review_score > 5 THEN 5 ELSE review_score END <= 2, false)
                      AS low
           FROM (SELECT DISTINCT * FROM fact_order_review) WHERE review_comment_message IS NOT NULL),
w AS (SELECT unnest(words) AS word, low FROM r)
SELECT word, CAST(count(*) AS BIGINT) AS reviews, CAST(count(*) FILTER (WHERE low) AS BIGINT) AS low_reviews,
       count(*) FILTER (WHERE low) / count(*) AS low_share
FROM w GROUP BY word HAVING count(*) >= 5
"""
