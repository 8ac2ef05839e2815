"""Streaming jobs over arriving order, item, review and payload files.

Each job is a streaming DataFrame plus an exactly-once sink; running it with
the same checkpoint resumes where the last committed micro-batch ended.
Event times are UTC instants. Counts per hour and day keep state for 31 days;
jobs that must hold every order keep all order ids, however late one arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.plans.common import store_for_run
from commerce_marts.plans.feed import APPENDED_TABLE, QUARANTINE_TABLE, rated_products
from commerce_marts.plans.order_changes import fact_of_orders
from commerce_marts.session import scratch_path
from commerce_marts.sources.feed import parse_payloads, product_snapshots, unreadable_payloads
from commerce_marts.sources.partitioned_table import PartitionedTable
from commerce_marts.sources.table_store import TableStore
from commerce_marts.sources.tables import RawTables
from commerce_marts.streaming.runner import (
    AppendSink,
    FinalWindowSink,
    UpsertSink,
    file_stream,
    run_until_caught_up,
    utc_instant,
)

# How late a row may arrive, by event time, and still be counted.
LATENESS = "31 days"
ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)


def first_orders(orders: DataFrame) -> DataFrame:
    """Each order id once, with event time; repeats within the watermark are dropped."""
    return (
        orders.withColumn("_ts", utc_instant("order_purchase_timestamp"))
        .withWatermark("_ts", LATENESS)
        .dropDuplicatesWithinWatermark(["order_id"])
    )


def orders_once(orders: DataFrame) -> DataFrame:
    """Each order id once, however late it arrives; all ids seen are kept as state."""
    return orders.dropDuplicates(["order_id"])


# ---- hourly order counts ---------------------------------------------------

def orders_per_hour(orders: DataFrame) -> DataFrame:
    """Streaming counts of distinct orders per purchase hour."""
    return first_orders(orders).groupBy(F.window("_ts", "1 hour")).agg(
        F.min(F.substring("order_purchase_timestamp", 1, 13)).alias("_hour"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == C.DELIVERED_STATUS).alias("delivered"),
        F.count_if(C.is_cancelled("order_status")).alias("canceled"),
    )


def _hour_rows(batch: DataFrame) -> DataFrame:
    start = F.concat(F.col("_hour"), F.lit(":00:00")).try_cast("timestamp_ntz")
    return batch.select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("orders").cast("bigint"),
        F.col("delivered").cast("bigint"),
        F.col("canceled").cast("bigint"),
    )


LATENESS_SECONDS = 31 * 86400


def hourly_order_sink(store: TableStore) -> FinalWindowSink:
    """Keeps every hour current and emits an hour to 'orders_per_hour_final'
    once it lies more than the lateness allowance behind the newest hour."""
    return FinalWindowSink(store, "orders_per_hour", ["window_start"], "window_end", LATENESS_SECONDS,
                           "orders_per_hour_final", _hour_rows)


def run_orders_per_hour(orders: DataFrame, sink, checkpoint: str) -> None:
    run_until_caught_up(orders_per_hour(orders).writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def stream_orders_per_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly order counts from the order rows of ``raw_dir`` read as a stream."""
    sink = hourly_order_sink(store_for_run(spark, "stream"))
    run_orders_per_hour(file_stream(spark, raw_dir, "fact_order"), sink, scratch_path(spark, "cp-orders-per-hour"))
    return sink.read()


# ---- order de-duplication and late-delivery alerts ---------------------------

def stream_order_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pass each order id downstream once; repeats are dropped."""
    sink = AppendSink(store_for_run(spark, "stream"), "orders_deduplicated", ["order_id"])
    deduped = orders_once(file_stream(spark, raw_dir, "fact_order")).select(*ORDER_COLUMNS)
    run_until_caught_up(deduped.writeStream.outputMode("append").foreachBatch(sink),
                        scratch_path(spark, "cp-order-dedup"))
    return sink.read()


def late_deliveries(orders: DataFrame) -> DataFrame:
    delivered = C.parse_time("order_delivered_customer_date")
    estimated = C.parse_time("order_estimated_delivery_date")
    late = (F.col("order_status") == C.DELIVERED_STATUS) & delivered.isNotNull() & (delivered > estimated)
    return orders_once(orders.where(late)).select(
        "order_id", "customer_id", estimated.alias("order_estimated_delivery_date"),
        delivered.alias("order_delivered_customer_date"),
        C.days_between(estimated, delivered).alias("delay_days"),
    )


def stream_late_delivery_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One alert per delivered order that arrived after its estimated date."""
    sink = AppendSink(store_for_run(spark, "stream"), "late_delivery_alerts", ["order_id"])
    alerts = late_deliveries(file_stream(spark, raw_dir, "fact_order"))
    run_until_caught_up(alerts.writeStream.outputMode("append").foreachBatch(sink),
                        scratch_path(spark, "cp-late-alerts"))
    return sink.read()


# ---- order fact kept current by micro-batch upserts ---------------------------

class OrderFactSink:
    """Upserts the order fact of each micro-batch into a table partitioned by
    purchase month, rewriting only the months the batch's orders fall in.

    Children are first cut down to the batch's order ids, so a micro-batch
    aggregates only the items, payments and reviews it needs. An order's
    purchase month never changes, so its old row is always in a touched month.
    """

    def __init__(self, spark: SparkSession, path: str, raw: RawTables):
        month = F.date_format("order_purchase_timestamp", "yyyy-MM")
        self.table = PartitionedTable(spark, path, ["order_id"], month, ["order_id"])
        self.raw = raw

    def build(self, batch: DataFrame) -> DataFrame:
        return fact_of_orders(batch.select(*ORDER_COLUMNS), self.raw)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.build(batch), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def order_fact_sink(spark: SparkSession, path: str, raw: RawTables) -> OrderFactSink:
    return OrderFactSink(spark, path, raw)


def stream_gold_fct_orders_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keep the order fact current from the order stream, one upsert per micro-batch."""
    sink = order_fact_sink(spark, scratch_path(spark, "stream-order-fact"), RawTables(spark, raw_dir))
    orders = orders_once(file_stream(spark, raw_dir, "fact_order"))
    run_until_caught_up(orders.writeStream.outputMode("append").foreachBatch(sink),
                        scratch_path(spark, "cp-order-fact"))
    return sink.read()


# ---- running seller totals ----------------------------------------------------

def seller_changes(items: DataFrame) -> DataFrame:
    """What arriving item rows add to their seller: one row per item, one per new (seller, order).

    Only the pairs are state, so a dominant seller is not a single hot state key.
    """
    none = F.lit(0).cast("bigint")
    sold = items.select(
        "seller_id", F.lit(1).cast("bigint").alias("items"), none.alias("orders"),
        C.cents(C.non_negative("price")).alias("revenue"), C.cents(C.non_negative("freight_value")).alias("freight"),
    )
    orders = items.select("seller_id", "order_id").dropDuplicates().select(
        "seller_id", none.alias("items"), F.lit(1).cast("bigint").alias("orders"), none.alias("revenue"), none.alias("freight"),
    )
    return sold.unionByName(orders)


class SellerTotalsSink(UpsertSink):
    """Adds each micro-batch of ``seller_changes`` to the totals of its sellers."""

    def __init__(self, store: TableStore):
        super().__init__(store, "seller_running_totals", ["seller_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.store.read_before_batch(self.table, batch_id)
        if before is not None:
            batch = batch.unionByName(before.withColumns({c: C.cents(c) for c in ("revenue", "freight")}))
        totals = batch.groupBy("seller_id").agg(
            F.sum("items").alias("items"), F.sum("orders").alias("orders"),
            C.from_cents(F.sum("revenue")).alias("revenue"), C.from_cents(F.sum("freight")).alias("freight"),
        )
        self.store.publish_batch_version(self.table, totals, batch_id, self.keys)


def stream_seller_running_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running items, distinct orders, cleaned revenue and freight per seller, in one table."""
    sink = SellerTotalsSink(store_for_run(spark, "stream"))
    changes = seller_changes(file_stream(spark, raw_dir, "fact_order_item"))
    run_until_caught_up(changes.writeStream.outputMode("append").foreachBatch(sink),
                        scratch_path(spark, "cp-seller-totals"))
    return sink.read()


# ---- daily revenue per category ------------------------------------------------

def category_day_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Streaming items enriched with static orders and products, summed per day and category."""
    order_days = orders.distinct().select("order_id", F.to_date(C.parse_time("order_purchase_timestamp")).alias("day"))
    cats = products.select("product_id", "product_category_name")
    enriched = items.dropDuplicates().join(order_days, "order_id").join(cats, "product_id", "left")
    return enriched.groupBy("day", "product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum(C.cents(C.non_negative("price"))).alias("_r"),
        F.sum(C.cents(C.non_negative("freight_value"))).alias("_f"),
    )


def stream_revenue_by_category_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    sink = UpsertSink(store_for_run(spark, "stream"), "revenue_by_category_day", ["day", "product_category_name"])
    agg = category_day_revenue(file_stream(spark, raw_dir, "fact_order_item"), raw.fact_order, raw.dim_product)
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(sink),
                        scratch_path(spark, "cp-category-day"))
    return sink.read().select(
        "day", "product_category_name", "items", C.from_cents("_r").alias("revenue"),
        C.from_cents("_f").alias("freight"),
    )


# ---- daily review scores --------------------------------------------------------

def review_scores_daily(reviews: DataFrame) -> DataFrame:
    score = C.clamp_score("review_score")
    deduped = (
        reviews.withColumn("_ts", utc_instant("review_creation_date"))
        .withWatermark("_ts", LATENESS)
        .dropDuplicatesWithinWatermark(list(reviews.columns))
    )
    return deduped.groupBy(F.window("_ts", "1 day")).agg(
        F.min(F.substring("review_creation_date", 1, 10)).alias("_day"),
        F.count(F.lit(1)).alias("reviews"),
        F.count(score).alias("scored"),
        F.avg(score).alias("avg_score"),
        F.count_if(score <= 2).alias("low_reviews"),
    )


def stream_review_scores_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.to_date("_day").alias("day"), F.col("reviews").cast("bigint"), F.col("scored").cast("bigint"),
            "avg_score", F.col("low_reviews").cast("bigint"),
        )

    sink = UpsertSink(store_for_run(spark, "stream"), "review_scores_daily", ["day"], rows)
    agg = review_scores_daily(file_stream(spark, raw_dir, "fact_order_review"))
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(sink),
                        scratch_path(spark, "cp-review-daily"))
    return sink.read()


# ---- rated products as payloads land ---------------------------------------------

class FeedBatchSink:
    """Per payload batch: set unreadable payloads aside, append rated products."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payloads(batch).persist()
        try:
            self.store.append_batch(QUARANTINE_TABLE, unreadable_payloads(parsed), batch_id, ["payload_id"])
            self.store.append_batch(APPENDED_TABLE, rated_products(product_snapshots(parsed)), batch_id, ["id_produk"])
        finally:
            parsed.unpersist()

    def read(self) -> DataFrame:
        found = self.store.read_appended_batches(APPENDED_TABLE)
        if found is None:
            raise FileNotFoundError("no payload batch has been written")
        return found


def stream_rated_products_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    sink = FeedBatchSink(store_for_run(spark, "stream"))
    payloads = file_stream(spark, raw_dir, "feed_payload")
    run_until_caught_up(payloads.writeStream.foreachBatch(sink), scratch_path(spark, "cp-feed"))
    return sink.read()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final results.

STREAM_ORDERS_PER_HOUR_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM fact_order)
SELECT CAST(substr(order_purchase_timestamp, 1, 13) || ':00:00' AS TIMESTAMP) AS window_start,
       CAST(substr(order_purchase_timestamp, 1, 13) || ':00:00' AS TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS BIGINT) AS canceled
FROM o GROUP BY 1, 2
"""

STREAM_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM fact_order"

_T = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
      "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")

STREAM_LATE_DELIVERY_ALERTS_SQL = f"""
SELECT DISTINCT order_id, customer_id, {_T.format(c="order_estimated_delivery_date")} AS order_estimated_delivery_date,
       {_T.format(c="order_delivered_customer_date")} AS order_delivered_customer_date,
       date_diff('second', {_T.format(c="order_estimated_delivery_date")},
                 {_T.format(c="order_delivered_customer_date")}) / 86400.0 AS delay_days
FROM fact_order
WHERE order_status = 'delivered' AND {_T.format(c="order_delivered_customer_date")} > {_T.format(c="order_estimated_delivery_date")}
"""


def _stream_fact_sql() -> str:
    from commerce_marts.plans.gold import GOLD_FCT_ORDERS_SQL

    return f"SELECT DISTINCT * FROM ({GOLD_FCT_ORDERS_SQL})"


STREAM_GOLD_FCT_ORDERS_UPSERT_SQL = _stream_fact_sql()

_CLEAN_CENTS = "CAST(round(CASE WHEN {c} IS NULL OR {c} < 0 THEN 0 ELSE {c} END * 100) AS BIGINT)"

STREAM_SELLER_RUNNING_REVENUE_SQL = f"""
SELECT seller_id, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       sum({_CLEAN_CENTS.format(c="price")}) / 100.0 AS revenue,
       sum({_CLEAN_CENTS.format(c="freight_value")}) / 100.0 AS freight
FROM fact_order_item GROUP BY seller_id
"""

STREAM_REVENUE_BY_CATEGORY_DAY_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
           FROM fact_order)
SELECT o.day, p.product_category_name, CAST(count(*) AS BIGINT) AS items,
       sum({_CLEAN_CENTS.format(c="i.price")}) / 100.0 AS revenue,
       sum({_CLEAN_CENTS.format(c="i.freight_value")}) / 100.0 AS freight
FROM (SELECT DISTINCT * FROM fact_order_item) i JOIN o ON i.order_id = o.order_id
LEFT JOIN dim_product p ON i.product_id = p.product_id
GROUP BY 1, 2
"""

STREAM_REVIEW_SCORES_DAILY_SQL = """
WITH r AS (SELECT CAST(substr(review_creation_date, 1, 10) AS DATE) AS day,
                  CASE WHEN review_score < 1 THEN 1 WHEN review_score > 5 THEN 5 ELSE review_score END AS s
           FROM (SELECT DISTINCT * FROM fact_order_review))
SELECT day, CAST(count(*) AS BIGINT) AS reviews, CAST(count(s) AS BIGINT) AS scored, avg(s) AS avg_score,
       CAST(count(*) FILTER (WHERE s <= 2) AS BIGINT) AS low_reviews
FROM r GROUP BY day
"""
