"""The order fact while orders keep changing: brought up to date export by export, and
compared with a rebuild before that is published.

Changed orders arrive as exports of later order versions. Fact rows are only computed for
the orders that an export holds, from the items, payments and reviews of those orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.plans.gold import FCT_ORDER_COLUMNS, GOLD_FCT_ORDERS_SQL, order_fact
from commerce_marts.plans.silver import clean_order_items, clean_orders, clean_payments, clean_reviews
from commerce_marts.session import scratch_path
from commerce_marts.sources.partitioned_table import PartitionedTable
from commerce_marts.sources.tables import RawTables


def fact_of_orders(orders: DataFrame, raw: RawTables, some: bool = True) -> DataFrame:
    """Fact rows of ``orders`` (raw order rows). With ``some``, the other tables are first
    cut down to these orders."""
    children = [raw.fact_order_item, raw.fact_order_payment, raw.fact_order_review]
    if some:
        ids = orders.select("order_id").distinct()
        children = [child.join(ids, "order_id", "left_semi") for child in children]
    items, payments, reviews = children
    return order_fact(clean_orders(orders), clean_order_items(items), clean_payments(payments), clean_reviews(reviews))


def order_fact_table(spark: SparkSession, path: str, index_buckets: int = 16) -> PartitionedTable:
    """The order fact by purchase month, with an index of the month that each order is in."""
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    return PartitionedTable(spark, path, ["order_id"], month, ["order_id"], index_buckets)


def refresh_order_fact(table: PartitionedTable, raw: RawTables) -> list[int]:
    """Fill ``table`` if it is new, then apply every export that it lacks, oldest first.

    An order's purchase month may change, so ``table`` needs an index (see ``order_fact_table``).
    Returns the exports applied, each as its time in microseconds. The table records them, so a
    rerun applies only newer ones; an export has to arrive before the next one is applied.
    A cancelled order gives no row and leaves an earlier row of the order as it is.
    """
    done = table.last_batch()
    if done is None:
        table.upsert(fact_of_orders(raw.fact_order.distinct(), raw, some=False), done := 0)
    changes = raw.fact_order_change
    # One number per export, not per order.
    exports = changes.select(F.unix_micros("exported_at").alias("at")).distinct().where(F.col("at") > done).collect()
    applied = sorted(r["at"] for r in exports)
    for at in applied:
        orders = changes.where(F.col("exported_at") == F.timestamp_micros(F.lit(at))).distinct()
        table.upsert(fact_of_orders(orders, raw), at)
    return applied


def gold_fct_orders_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order fact after all exports of changed orders, split by purchase month."""
    table = order_fact_table(spark, scratch_path(spark, "order-fact"))
    refresh_order_fact(table, RawTables(spark, raw_dir))
    return table.read()


#: Amounts closer than this are equal.
TOLERANCE = 1e-6


def _differs(name: str, kind: str) -> Column:
    a, b = F.col(f"now.{name}"), F.col(f"new.{name}")
    if kind == "double":
        return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) >= TOLERANCE, F.lit(True))
    return ~a.eqNullSafe(b)


def compare_order_facts(now: DataFrame, new: DataFrame) -> DataFrame:
    """Orders added, removed or changed from ``now`` to ``new``, with the names of differing columns."""
    kinds = {name: kind for name, kind in now.dtypes if name != "order_id"}
    names = F.array_compact(F.array(*(F.when(_differs(n, kinds[n]), F.lit(n)) for n in sorted(kinds))))
    old_id, new_id = F.col("now.order_id"), F.col("new.order_id")
    change = F.when(old_id.isNull(), "added").when(new_id.isNull(), "removed").otherwise("changed")
    compared = now.alias("now").join(new.alias("new"), old_id == new_id, "full").select(
        F.coalesce(old_id, new_id).alias("order_id"),
        change.alias("change"),
        F.when(old_id.isNull() | new_id.isNull(), F.array().cast("array<string>")).otherwise(names).alias("changed_columns"),
    )
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def order_fact_diff(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What a rebuild over the newest version of every order would change in the order fact.

    Orders without a later version are the same in both, so only the others are built.
    """
    raw = RawTables(spark, raw_dir)
    changes = raw.fact_order_change
    version = F.struct(*(c for c in raw.fact_order.columns if c != "order_id"))
    newest = changes.groupBy("order_id").agg(F.max_by(version, "exported_at").alias("version")).select("order_id", "version.*")
    current = raw.fact_order.join(changes.select("order_id").distinct(), "order_id", "left_semi").distinct()
    return compare_order_facts(fact_of_orders(current, raw), fact_of_orders(newest, raw))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _fact_over(orders: str) -> str:
    return GOLD_FCT_ORDERS_SQL.replace("FROM fact_order\n", f"FROM {orders}\n")


_VERSIONS = """
versions AS (SELECT *, NULL::TIMESTAMPTZ AS exported_at FROM fact_order
             UNION ALL BY NAME SELECT * FROM fact_order_change),
newest AS (SELECT DISTINCT ON (order_id) * FROM versions {where} ORDER BY order_id, exported_at DESC NULLS LAST)
"""

GOLD_FCT_ORDERS_INCREMENTAL_SQL = f"""
WITH {_VERSIONS.format(where="WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')")}
SELECT * FROM ({_fact_over("newest")})
"""

_CHANGED = ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(FCT_ORDER_COLUMNS) if c != "order_id"
)

ORDER_FACT_DIFF_SQL = f"""
WITH {_VERSIONS.format(where="")},
a AS (SELECT DISTINCT * FROM ({GOLD_FCT_ORDERS_SQL})),
b AS (SELECT * FROM ({_fact_over("newest")})),
compared AS (
  SELECT coalesce(a.order_id, b.order_id) AS order_id,
         CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN a.order_id IS NULL OR b.order_id IS NULL THEN []
              ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM a FULL JOIN b ON a.order_id = b.order_id)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
"""
