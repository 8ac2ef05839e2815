"""When products of the landed feed were in the rated list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.sources.feed import parse_payloads, product_snapshots
from commerce_marts.sources.tables import RawTables


def rated_periods(snapshots: DataFrame, least: float = 4.0) -> DataFrame:
    """One row per product and unbroken run of snapshots rated ``least`` or better.

    ``snapshots`` has id, fetched_at, payload_id, position, rating and price. Of several
    snapshots of a product at one time, that of the last payload and place counts. A period
    ends with the next snapshot after the run, and is open (NULL) without one.
    """
    last = F.max_by(F.struct("rating", "price"), F.struct("payload_id", "position"))
    once = snapshots.groupBy("id", "fetched_at").agg(last.alias("s")).select("id", "fetched_at", "s.*")
    rated = F.coalesce((F.col("rating") >= least) & ~F.isnan("rating"), F.lit(False))
    history = Window.partitionBy("id").orderBy("fetched_at")
    runs = once.withColumn("rated", rated).select(
        "*", F.lead("fetched_at").over(history).alias("next"), F.count_if(~F.col("rated")).over(history).alias("run")
    )
    return runs.where("rated").groupBy("id", "run").agg(
        F.min("fetched_at").alias("listed_from"),
        F.max_by("next", "fetched_at").alias("listed_until"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("price", "fetched_at").alias("first_price"),
        F.min("price").alias("lowest_price"),
    ).drop("run")


def rated_product_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Periods in which each product of the landed payloads was rated 4 or better."""
    return rated_periods(product_snapshots(parse_payloads(RawTables(spark, raw_dir).feed_payload)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

RATED_PRODUCT_PERIODS_SQL = """
WITH valid AS (SELECT payload_id, fetched_at, CAST(json_extract(body, '$.products') AS JSON[]) AS products
               FROM feed_payload WHERE http_status = 200 AND json_valid(body)),
elements AS (SELECT payload_id, fetched_at, unnest(products) AS p, generate_subscripts(products, 1) AS place FROM valid),
once AS (SELECT DISTINCT ON (id, fetched_at) (p->>'id')::BIGINT AS id, fetched_at,
                coalesce((p->>'rating')::DOUBLE >= 4, false) AS rated, (p->>'price')::DOUBLE AS price
         FROM elements ORDER BY id, fetched_at, payload_id DESC, place DESC),
runs AS (SELECT *, lead(fetched_at) OVER w AS next, count(*) FILTER (NOT rated) OVER w AS run
         FROM once WINDOW w AS (PARTITION BY id ORDER BY fetched_at))
SELECT id, min(fetched_at) AS listed_from, CASE WHEN count(next) = count(*) THEN max(next) END AS listed_until,
       count(*) AS snapshots, arg_min_null(price, fetched_at) AS first_price, min(price) AS lowest_price
FROM runs WHERE rated GROUP BY id, run
"""
