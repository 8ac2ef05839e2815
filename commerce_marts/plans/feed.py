"""Rated-products feed: product-API payloads to the rated-products tables.

Products rated 4 or more are renamed to the feed's output names, their names
upper-cased, and written to two stores: a row-store table that each run
replaces, and a column-store table that each run appends to (sorted by id).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.plans.common import store_for_run
from commerce_marts.sources import jdbc
from commerce_marts.sources.feed import parse_payloads, product_snapshots, unreadable_payloads
from commerce_marts.sources.table_store import TableStore
from commerce_marts.sources.tables import read_raw

MIN_RATING = 4.0
PREVIEW_ROWS = 5
FEED_COLUMNS = ("id_produk", "nama_produk", "stok", "kategori", "harga", "skor_rating")
REPLACED_TABLE = "produk_rating"
APPENDED_TABLE = "produk_rating_history"
QUARANTINE_TABLE = "feed_payload_quarantine"


def rated_products(snapshots: DataFrame, min_rating: float = MIN_RATING) -> DataFrame:
    """Products rated at least ``min_rating``, under the feed's output names."""
    return snapshots.where((F.col("rating") >= min_rating) & ~F.isnan("rating")).select(
        F.col("id").alias("id_produk"),
        F.upper("title").alias("nama_produk"),
        F.col("stock").alias("stok"),
        F.col("category").alias("kategori"),
        F.col("price").alias("harga"),
        F.col("rating").alias("skor_rating"),
    )


@dataclass
class FeedStores:
    """Where the feed writes: a table store, and optionally a JDBC row store."""

    store: TableStore
    jdbc_url: str | None = None
    jdbc_options: dict[str, str] | None = None

    def replace_rows(self, df: DataFrame, run_id: str) -> None:
        if not self.jdbc_url:
            self.store.publish(REPLACED_TABLE, df, run_id=run_id)
            return
        jdbc.replace_table(df, self.jdbc_url, REPLACED_TABLE, self.jdbc_options)
        self.store.fs.touch(self._replaced_mark(run_id))

    def has_replaced(self, run_id: str) -> bool:
        if self.jdbc_url:
            return self.store.fs.exists(self._replaced_mark(run_id))
        return self.store.written_by(REPLACED_TABLE, run_id)

    def _replaced_mark(self, run_id: str) -> str:
        return f"{self.store.table_dir('feed_runs')}/{run_id}-replaced"

    def read_replaced(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            return jdbc.read_table(spark, self.jdbc_url, REPLACED_TABLE, self.jdbc_options)
        return self.store.read(REPLACED_TABLE)


def run_feed(payloads: DataFrame, stores: FeedStores, run_id: str | None = None) -> DataFrame:
    """Set unreadable payloads aside, then replace and append the rated products.

    The parsed rows are persisted once so both writes reuse one parse. To retry a run that
    stopped, give its ``run_id`` again: only the writes that it hasn't finished are made, so
    every run is once in each table. Without one, each call is a run of its own.
    """
    run_id, store = run_id or uuid.uuid4().hex, stores.store
    parsed = parse_payloads(payloads)
    if not store.written_by(QUARANTINE_TABLE, run_id):
        store.append(QUARANTINE_TABLE, unreadable_payloads(parsed), ("payload_id",), run_id)
    rows = rated_products(product_snapshots(parsed)).persist()
    try:
        if not stores.has_replaced(run_id):
            stores.replace_rows(rows, run_id)
        if not store.written_by(APPENDED_TABLE, run_id):
            store.append(APPENDED_TABLE, rows, ("id_produk",), run_id)
    finally:
        rows.unpersist()
    return rows


def copies_per_store(spark: SparkSession, stores: FeedStores) -> DataFrame:
    """How often each product row is in the replaced and in the appended table."""
    replaced = stores.read_replaced(spark).withColumn("store", F.lit("replaced"))
    appended = stores.store.read_appended(APPENDED_TABLE).withColumn("store", F.lit("appended"))
    both = replaced.unionByName(appended)
    return both.groupBy("store", *FEED_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def rated_products_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the feed once over the landed payloads; return the replaced table."""
    stores = FeedStores(store_for_run(spark, "feed"))
    run_feed(read_raw(spark, raw_dir, "feed_payload"), stores)
    return stores.read_replaced(spark)


def rated_products_rerun(spark: SparkSession, raw_dir: str, runs: int = 2) -> DataFrame:
    """Run the feed ``runs`` times on the same payloads and count copies per store.

    The replaced table holds one run's rows; the appended table holds every run's.
    """
    stores = FeedStores(store_for_run(spark, "feed"))
    payloads = read_raw(spark, raw_dir, "feed_payload")
    for _ in range(runs):
        run_feed(payloads, stores)
    return copies_per_store(spark, stores)


def feed_preview(spark: SparkSession, raw_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rated products in a fixed order, numbered from 1."""
    parsed = parse_payloads(read_raw(spark, raw_dir, "feed_payload"))
    rows = rated_products(product_snapshots(parsed))
    order = [
        F.col("id_produk").asc(), F.col("skor_rating").desc(), F.col("stok").asc(),
        F.col("harga").asc_nulls_last(), F.col("nama_produk").asc(),
    ]
    top = rows.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *FEED_COLUMNS)


def feed_product_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest snapshot of every product id, how often it was seen and its price range."""
    snaps = product_snapshots(parse_payloads(read_raw(spark, raw_dir, "feed_payload")))
    latest = F.max_by(
        F.struct("title", "category", "price", "rating", "stock", "fetched_at"),
        F.struct("fetched_at", "position"),
    )
    per_id = snaps.groupBy("id").agg(
        latest.alias("_l"),
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_id.select(
        "id", "_l.title", "_l.category", "_l.price", "_l.rating", "_l.stock",
        F.col("_l.fetched_at").alias("last_fetched_at"), "snapshots", "min_price", "max_price",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SNAPSHOTS = """
WITH p AS (SELECT payload_id, fetched_at,
                  json_transform(body, '{"products":[{"id":"BIGINT","title":"VARCHAR","category":"VARCHAR",
                                         "price":"DOUBLE","rating":"DOUBLE","stock":"BIGINT"}]}') AS j
           FROM feed_payload WHERE http_status = 200 AND json_valid(body)),
e AS (SELECT payload_id, fetched_at, unnest(j.products) AS x, unnest(range(len(j.products))) AS pos
      FROM p WHERE j.products IS NOT NULL)
"""

RATED_PRODUCTS_FEED_SQL = _SNAPSHOTS + """
SELECT x.id AS id_produk, upper(x.title) AS nama_produk, x.stock AS stok, x.category AS kategori,
       x.price AS harga, x.rating AS skor_rating
FROM e WHERE x.rating >= 4.0
"""

RATED_PRODUCTS_RERUN_SQL = f"""
WITH f AS ({RATED_PRODUCTS_FEED_SQL.replace(chr(10), ' ')}),
g AS (SELECT id_produk, nama_produk, stok, kategori, harga, skor_rating, count(*) AS n FROM f GROUP BY ALL)
SELECT 'replaced' AS store, id_produk, nama_produk, stok, kategori, harga, skor_rating, CAST(n AS BIGINT) AS copies FROM g
UNION ALL
SELECT 'appended' AS store, id_produk, nama_produk, stok, kategori, harga, skor_rating, CAST(2 * n AS BIGINT) AS copies FROM g
"""

FEED_PREVIEW_SQL = f"""
WITH f AS ({RATED_PRODUCTS_FEED_SQL.replace(chr(10), ' ')})
SELECT CAST(row_number() OVER (ORDER BY id_produk, skor_rating DESC, stok, harga NULLS LAST, nama_produk) AS BIGINT)
           AS position, id_produk, nama_produk, stok, kategori, harga, skor_rating
FROM f ORDER BY position LIMIT 5
"""

FEED_PRODUCT_LATEST_SQL = _SNAPSHOTS + """,
g AS (SELECT x.id AS id, arg_max({'t': x.title, 'c': x.category, 'p': x.price, 'r': x.rating, 's': x.stock},
                                 (fetched_at, pos)) AS l,
             max(fetched_at) AS last_fetched_at, count(*) AS snapshots, min(x.price) AS min_price,
             max(x.price) AS max_price
      FROM e GROUP BY x.id)
SELECT id, l.t AS title, l.c AS category, l.p AS price, l.r AS rating, l.s AS stock, last_fetched_at,
       CAST(snapshots AS BIGINT) AS snapshots, min_price, max_price
FROM g
"""
