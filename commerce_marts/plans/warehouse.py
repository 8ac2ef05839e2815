"""The scheduled refresh: raw tables to silver to gold, plus table publication
helpers (sorted materialisation, latest row per key).

Every table is written as a new version and published atomically, so a stop at
any point leaves each table at its previous or its new complete version, and
a rerun with the same inputs reproduces the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commerce_marts.functions import columns as C
from commerce_marts.operators.relational import latest_by_key
from commerce_marts.plans.common import store_for_run
from commerce_marts.plans.gold import GOLD_INPUTS, GOLD_SORT_KEYS, build_gold_model, upsert_order_fact
from commerce_marts.plans.silver import SILVER_INPUTS, SILVER_SORT_KEYS, build_silver_model, clean_order_items
from commerce_marts.plans.ingest import clean_text_table
from commerce_marts.sources.csv_files import ManifestEntry, load_csv_table, read_csv_text
from commerce_marts.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from commerce_marts.sources.table_store import TableStore
from commerce_marts.sources.tables import RawTables, read_raw

SILVER_ORDER = tuple(SILVER_SORT_KEYS)
GOLD_DIMENSIONS = ("gold_dim_customers", "gold_dim_products", "gold_dim_sellers")


class RefreshFailed(RuntimeError):
    """Raised after a refresh in which some raw table could not be loaded."""


def _run_all(tasks: list[tuple[str, Callable[[], None]]], workers: int) -> list[tuple[str, BaseException | None]]:
    """Run independent table builds as concurrent Spark jobs; report each outcome.

    Spark schedules jobs submitted from several threads side by side, so small
    tables do not wait for large ones and the cluster stays busy.
    """
    if workers <= 1 or len(tasks) <= 1:
        out = []
        for name, task in tasks:
            try:
                task()
                out.append((name, None))
            except Exception as exc:
                out.append((name, exc))
        return out
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [(name, pool.submit(task)) for name, task in tasks]
        return [(name, f.exception()) for name, f in futures]


def refresh_warehouse(
    spark: SparkSession,
    sources: Mapping[str, Callable[[], DataFrame]],
    store: TableStore,
    full_refresh: bool = False,
    on_table_written: Callable[[str], None] | None = None,
    workers: int = 8,
    run_id: str | None = None,
) -> DataFrame:
    """Load raw tables, build seven silver tables and four gold marts.

    ``sources`` maps each raw table name to a loader. A table whose loader
    fails is not written and nothing downstream of it is rebuilt; the refresh
    raises ``RefreshFailed`` once every buildable table is written. Tables of
    one layer are independent and are written by up to ``workers`` concurrent
    jobs. ``on_table_written`` hears of every table that is complete.

    To go on after a stop, start again with the same inputs and the same
    ``run_id``: tables whose current version this run has published stay as they
    are, and only the others are built. Without a ``run_id`` all are built anew.
    Returns (table_name, row_count) for every table of the run, in build order.
    """
    written: set[str] = set()
    failed: dict[str, str] = {}

    def run_layer(tasks: list[tuple[str, Callable[[], None]]], raw_layer: bool = False) -> None:
        for name, error in _run_all(tasks, workers):
            if error is None:
                written.add(name)
                if on_table_written is not None:
                    on_table_written(name)
            elif raw_layer:
                failed[name] = f"{type(error).__name__}: {error}"
            else:
                raise error

    def unless_done(name: str, build: Callable[[], object]) -> tuple[str, Callable[[], object]]:
        return name, (lambda: None) if run_id and store.is_current(name, run_id) else build

    run_layer([unless_done(name, lambda n=name: store.publish(n, sources[n](), run_id=run_id)) for name in RAW_TABLES], raw_layer=True)

    raw = {name: store.read(name) for name in RAW_TABLES if name in written}
    run_layer([
        unless_done(name, lambda n=name: store.publish(n, build_silver_model(n, raw), SILVER_SORT_KEYS[n], run_id=run_id))
        for name in SILVER_ORDER
        if all(t in raw for t in SILVER_INPUTS[name])
    ])

    silver = {name: store.read(name) for name in SILVER_ORDER if name in written}
    marts = [g for g in (*GOLD_DIMENSIONS, "gold_fct_orders") if all(t in silver for t in GOLD_INPUTS[g])]

    def build_mart(name: str) -> None:
        if name == "gold_fct_orders":
            upsert_order_fact(store, build_gold_model(name, silver), full_refresh=full_refresh, run_id=run_id)
        else:
            store.publish(name, build_gold_model(name, silver), GOLD_SORT_KEYS[name], run_id=run_id)

    run_layer([unless_done(name, lambda n=name: build_mart(n)) for name in marts])

    if failed:
        raise RefreshFailed(f"raw tables not loaded: {failed}")
    order = [*RAW_TABLES, *SILVER_ORDER, *GOLD_DIMENSIONS, "gold_fct_orders"]
    counts = [(name, store.read(name).count()) for name in order if name in written]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def parquet_sources(spark: SparkSession, raw_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Loaders of the raw tables from a landing folder of Parquet files."""
    return {name: (lambda n=name: read_raw(spark, raw_dir, n)) for name in RAW_TABLES}


def csv_sources(spark: SparkSession, manifest: Sequence[ManifestEntry]) -> dict[str, Callable[[], DataFrame]]:
    """Loaders of the raw tables from CSV exports: text, missing markers to NULL,
    then the table's declared types (inferred types for tables without one)."""

    def loader(entry: ManifestEntry) -> Callable[[], DataFrame]:
        def load() -> DataFrame:
            if entry.table in RAW_SCHEMAS:
                return clean_text_table(read_csv_text(spark, entry.path, entry.multiline), entry.table)
            return load_csv_table(spark, entry)

        return load

    return {entry.table: loader(entry) for entry in manifest}


def warehouse_refresh(spark: SparkSession, raw_dir: str, full_refresh: bool = False,
                      store: TableStore | None = None) -> DataFrame:
    """Run the refresh from the landing folder ``raw_dir`` into ``store``."""
    target = store or store_for_run(spark, "warehouse")
    return refresh_warehouse(spark, parquet_sources(spark, raw_dir), target, full_refresh=full_refresh)


def sorted_table_materialize(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the cleaned order items as a new version sorted by (order_id, order_item_id).

    The table is published twice: readers of the first version keep it until
    the second is complete, then resolve to the second.
    """
    store = store_for_run(spark, "materialize")
    model = clean_order_items(RawTables(spark, raw_dir).fact_order_item)
    keys = SILVER_SORT_KEYS["silver_fact_order_items"]
    store.publish("silver_fact_order_items", model, keys)
    store.publish("silver_fact_order_items", model, keys)
    return store.read("silver_fact_order_items")


def orders_latest_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The latest row of each order: greatest approval time, then delivery time."""
    orders = RawTables(spark, raw_dir).fact_order
    version = [C.parse_time("order_approved_at"), C.parse_time("order_delivered_customer_date")]
    return latest_by_key(orders, ["order_id"], version)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ORDERS_LATEST_BY_KEY_SQL = """
SELECT order_id, a.customer_id, a.order_status, a.order_purchase_timestamp, a.order_approved_at,
       a.order_delivered_carrier_date, a.order_delivered_customer_date, a.order_estimated_delivery_date
FROM (SELECT order_id, arg_max(fact_order, (coalesce(strptime(order_approved_at, '%Y-%m-%d %H:%M:%S'),
                                                     TIMESTAMP '0001-01-01'),
                                            coalesce(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'),
                                                     TIMESTAMP '0001-01-01'))) AS a
      FROM fact_order GROUP BY order_id)
"""


def _refresh_counts_sql() -> str:
    from commerce_marts.plans import gold, silver

    parts = [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_TABLES]
    models = [
        ("silver_dim_customers", silver.SILVER_DIM_CUSTOMERS_SQL),
        ("silver_dim_sellers", silver.SILVER_DIM_SELLERS_SQL),
        ("silver_dim_products", silver.SILVER_DIM_PRODUCTS_SQL),
        ("silver_fact_orders", silver.SILVER_FACT_ORDERS_SQL),
        ("silver_fact_order_items", silver.SILVER_FACT_ORDER_ITEMS_SQL),
        ("silver_fact_payments", silver.SILVER_FACT_PAYMENTS_SQL),
        ("silver_fact_reviews", silver.SILVER_FACT_REVIEWS_SQL),
        ("gold_dim_customers", gold.GOLD_DIM_CUSTOMERS_SQL),
        ("gold_dim_products", gold.GOLD_DIM_PRODUCTS_SQL),
        ("gold_dim_sellers", gold.GOLD_DIM_SELLERS_SQL),
        ("gold_fct_orders", gold.GOLD_FCT_ORDERS_SQL),
    ]
    parts += [f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({q})" for n, q in models]
    return " UNION ALL ".join(parts)


WAREHOUSE_REFRESH_SQL = _refresh_counts_sql()
