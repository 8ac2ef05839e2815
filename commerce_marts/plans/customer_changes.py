"""The customer mart while orders keep changing.

Next to the mart, a table keeps one row per (customer, order) with what the order adds to
the customer's figures. An export of changed orders replaces the rows of these orders. Only
the customers that lost or gained such a row are summed up again, so counts of distinct
orders, means and first and last dates can fall as well as rise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.plans.gold import GOLD_DIM_CUSTOMERS_SQL, customers_with_totals, orders_per_customer
from commerce_marts.plans.silver import clean_customers, clean_orders, clean_payments, clean_reviews
from commerce_marts.session import scratch_path
from commerce_marts.sources.partitioned_table import PartitionedTable
from commerce_marts.sources.tables import RawTables

#: Doubles closer than this are equal.
TOLERANCE = 1e-6


def _same(old: Column, new: Column, kind: str) -> Column:
    close = F.coalesce(F.abs(old - new) < TOLERANCE, F.lit(False)) if kind == "double" else F.lit(False)
    return old.eqNullSafe(new) | close


class CustomerMart:
    """The customer mart in a folder, split into ``parts`` by a hash of the customer.

    ``orders`` holds the rows per (customer, order), found by order through an index, and
    ``mart`` the mart's own rows with ``last_changed_at``.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = 16):
        part = F.pmod(F.xxhash64("customer_id"), F.lit(parts))
        self.orders = PartitionedTable(spark, f"{path}/orders", ["order_id"], part, ["customer_id"], index_buckets=parts)
        self.mart = PartitionedTable(spark, f"{path}/mart", ["customer_id"], part, ["customer_id"])

    def read(self) -> DataFrame:
        return self.mart.read()

    def refresh(self, raw: RawTables) -> list[int]:
        """Fill the mart if it is new, then apply every export that it lacks, oldest first.

        Returns the exports applied, each as its time in microseconds. Readers see the mart as of
        the last finished export; a stopped refresh can be run again.
        """
        done = self.mart.last_batch()
        if done is None:
            done = 0
            # Dealt by order and by customer once, the rows aren't moved again to be compared, counted and joined.
            self.orders.upsert(self._details(raw.fact_order.repartition("order_id").distinct(), raw, some=False), done)
            rows = customers_with_totals(clean_customers(raw.dim_customer.repartition("customer_id")), self.orders.read())
            self.mart.upsert(rows.withColumn("last_changed_at", F.lit(None).cast("timestamp")), done)
        changes = raw.fact_order_change
        exports = changes.select(F.unix_micros("exported_at").alias("at")).distinct().where(F.col("at") > done).collect()
        applied = sorted(r["at"] for r in exports)
        for at in applied:
            self._apply(changes.where(F.col("exported_at") == F.timestamp_micros(F.lit(at))).drop("exported_at").distinct(), raw, at)
        return applied

    def _details(self, orders: DataFrame, raw: RawTables, some: bool) -> DataFrame:
        payments, reviews = raw.fact_order_payment, raw.fact_order_review
        if some:
            ids = orders.select("order_id").distinct()
            payments, reviews = (t.join(ids, "order_id", "left_semi") for t in (payments, reviews))
        return orders_per_customer(clean_orders(orders), clean_payments(payments), clean_reviews(reviews))

    def _apply(self, orders: DataFrame, raw: RawTables, at: int) -> None:
        details = self._details(orders, raw, some=True)
        touched = details.select("customer_id")
        before = self.orders.find(details, before_batch=at)
        if before is not None:
            touched = touched.union(before.select("customer_id"))
        touched = touched.distinct().persist()
        try:
            self.orders.upsert(details, at)
            own = self.orders.read().join(touched, "customer_id", "left_semi")
            customers = clean_customers(raw.dim_customer.join(touched, "customer_id", "left_semi"))
            self.mart.upsert(self._changed(customers_with_totals(customers, own), at), at)
        finally:
            touched.unpersist()

    def _changed(self, rows: DataFrame, at: int) -> DataFrame:
        """Those of ``rows`` that differ from what the mart held before, marked with the time of the export."""
        now = self.mart.read().join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
        same = F.lit(True)
        for name, kind in rows.dtypes:
            same &= _same(F.col(f"now.{name}"), F.col(f"new.{name}"), kind)
        changed = rows.alias("new").join(now.alias("now"), F.col("new.customer_id").eqNullSafe(F.col("now.customer_id")), "left").where(~same)
        return changed.select("new.*", F.timestamp_micros(F.lit(at)).alias("last_changed_at"))


def gold_dim_customers_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer mart after all exports of changed orders, and when each row last changed."""
    mart = CustomerMart(spark, scratch_path(spark, "customer-mart"))
    mart.refresh(RawTables(spark, raw_dir))
    return mart.read()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the mart rebuilt after every export, and compared with the one before.


def _mart_as_of(exports: str) -> str:
    """The customer mart over the newest version of every order in ``fact_order`` and some exports."""
    versions = f"""(SELECT * EXCLUDE (exported_at) FROM (
      SELECT DISTINCT ON (order_id) * FROM (SELECT *, NULL::TIMESTAMPTZ AS exported_at FROM fact_order
                                            UNION ALL BY NAME SELECT * FROM fact_order_change WHERE {exports})
      ORDER BY order_id, exported_at DESC NULLS LAST))"""
    return GOLD_DIM_CUSTOMERS_SQL.replace("FROM fact_order\n", f"FROM {versions}\n")


_NAMES = ("customer_unique_id", "customer_city", "customer_state", "total_orders", "delivered_orders", "canceled_orders",
          "delivery_rate", "total_revenue", "avg_review_score", "first_order_date", "last_order_date", "customer_tenure_days")
_DOUBLES = {"delivery_rate", "total_revenue", "avg_review_score"}
_DIFFERENT = " OR ".join(f"abs(a.{c} - b.{c}) >= 1e-6" if c in _DOUBLES else f"a.{c} IS DISTINCT FROM b.{c}" for c in _NAMES)

GOLD_DIM_CUSTOMERS_INCREMENTAL_SQL = f"""
WITH exports AS (SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS n FROM (SELECT DISTINCT exported_at FROM fact_order_change)),
m0 AS ({_mart_as_of("false")}),
{"".join(f"m{i} AS ({_mart_as_of(f'exported_at <= (SELECT exported_at FROM exports WHERE n = {i})')})," for i in (1, 2, 3))}
changed AS ({" UNION ALL ".join(f"SELECT a.customer_id, {i + 1} AS n FROM m{i} a JOIN m{i + 1} b ON a.customer_id IS NOT DISTINCT FROM b.customer_id WHERE {_DIFFERENT}" for i in (0, 1, 2))}),
latest AS (SELECT customer_id, max(exported_at) AS last_changed_at FROM changed JOIN exports USING (n) GROUP BY ALL)
SELECT m3.*, last_changed_at FROM m3 LEFT JOIN latest USING (customer_id)
"""
