"""What reviews say about sellers: at the moment of each purchase, and in their wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.plans.delivery import SELLER_SCORECARD_SQL, WORD_PATTERN, seller_scorecard
from commerce_marts.sources.tables import RawTables

MEASURES = ("reviews", "low", "score")


def seller_reputation_at_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number, low scores and mean score of a seller's reviews before each purchase from them.

    Reviews of the order itself don't count. Purchases and reviews of a seller are ordered
    within a day, and whole days are added up before that, so that a seller with very many
    sales is no single task.
    """
    raw = RawTables(spark, raw_dir)
    score = C.clamp_score("review_score")
    pairs = raw.fact_order_item.select("order_id", "seller_id").distinct()
    orders = raw.fact_order.select("order_id", C.parse_time("order_purchase_timestamp").alias("at")).distinct()
    reviews = raw.fact_order_review.distinct().select("order_id", C.parse_time("review_creation_date").alias("at"), score.alias("given"))
    reviews = reviews.where("at is not null and given is not null").groupBy("order_id", "at").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("given") <= 2).alias("low"), F.sum("given").alias("score")
    )
    sums = [F.sum(m).alias(m) for m in MEASURES]
    own = reviews.withColumnRenamed("at", "reviewed").join(orders, "order_id").where("reviewed < at").groupBy("order_id").agg(
        *(F.sum(m).alias(f"own_{m}") for m in MEASURES)
    )
    purchases = pairs.join(orders, "order_id").select("seller_id", "at", F.lit(0).alias("kind"), "order_id", *(F.lit(0).cast("long").alias(m) for m in MEASURES))
    received = pairs.join(reviews, "order_id").groupBy("seller_id", "at").agg(*sums)
    received = received.select("seller_id", "at", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("order_id"), *MEASURES)
    events = purchases.unionByName(received).withColumn("day", F.to_date("at"))
    # Kind 0 comes first, so a review of the same second isn't counted.
    so_far = Window.partitionBy("seller_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("seller_id", "day").agg(*sums)
    days = days.select("seller_id", "day", *(F.sum(m).over(days_before).alias(f"past_{m}") for m in MEASURES))
    today = events.select("seller_id", "order_id", "at", "day", "kind", *(F.sum(m).over(so_far).alias(m) for m in MEASURES))
    found = today.where("kind = 0").join(days, ["seller_id", "day"], "left").join(own, "order_id", "left")

    def prior(measure: str) -> Column:
        return F.col(measure) + F.coalesce(f"past_{measure}", F.lit(0)) - F.coalesce(f"own_{measure}", F.lit(0))

    return found.select(
        "order_id", "seller_id", F.col("at").alias("purchased_at"),
        prior("reviews").alias("prior_reviews"), prior("low").alias("prior_low_reviews"),
        F.when(prior("reviews") > 0, prior("score") / prior("reviews")).alias("prior_avg_score"),
    )


DAMAGE_WORDS = ("quebrado", "quebrada", "danificado", "danificada", "defeito")
DELAY_WORDS = ("atrasado", "atrasada", "atraso", "atrasou", "demorou", "demora")


def seller_review_text_risk(spark: SparkSession, raw_dir: str, least_texts: int = 10, limit: float = 2.0) -> DataFrame:
    """Sellers whose reviews mention damage or delay unusually often, with scorecard figures.

    The z values compare a seller's share of such texts with that of all sellers together;
    a seller with at least ``least_texts`` texts and a value above ``limit`` is flagged.
    """
    raw = RawTables(spark, raw_dir)
    words = F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD_PATTERN), 0)
    has = {name: F.arrays_overlap(words, F.array(*map(F.lit, found))) for name, found in (("damage", DAMAGE_WORDS), ("delay", DELAY_WORDS))}
    written = raw.fact_order_review.where(F.col("review_comment_message").isNotNull()).distinct()
    per_order = written.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("texts"), *(F.count_if(c).alias(f"{name}_texts") for name, c in has.items())
    )
    counts = ("texts", "damage_texts", "delay_texts")
    per_seller = raw.fact_order_item.select("order_id", "seller_id").distinct().join(per_order, "order_id").groupBy("seller_id").agg(
        *(F.sum(c).alias(c) for c in counts)
    )
    listed = raw.dim_seller.select("seller_id").join(per_seller, "seller_id", "left").select(
        "seller_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)
    )
    shares = listed.agg(*(F.try_divide(F.sum(f"{name}_texts"), F.sum("texts")).alias(f"{name}_share") for name in has))
    figures = seller_scorecard(spark, raw_dir).select("seller_id", "orders", "late_ship_rate", "avg_review")

    def z(name: str) -> Column:
        p, n = F.col(f"{name}_share"), F.col("texts")
        return F.when((n > 0) & (p > 0) & (p < 1), (F.col(f"{name}_texts") / n - p) / F.sqrt(p * (1 - p) / n))

    # ``shares`` is a single row.
    scored = listed.join(F.broadcast(shares)).join(figures, "seller_id")
    scored = scored.withColumns({f"{name}_z": z(name) for name in has})
    high = F.coalesce(F.greatest("damage_z", "delay_z") > limit, F.lit(False))
    return scored.select(
        "seller_id", "orders", "late_ship_rate", "avg_review", *counts, "damage_z", "delay_z",
        ((F.col("texts") >= least_texts) & high).alias("flagged"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SELLER_REPUTATION_AT_PURCHASE_SQL = """
WITH pairs AS (SELECT DISTINCT order_id, seller_id FROM fact_order_item),
given AS (SELECT p.seller_id, r.order_id, try_cast(r.review_creation_date AS TIMESTAMP) AS at, least(greatest(r.review_score, 1), 5) AS score
          FROM pairs p JOIN (SELECT DISTINCT * FROM fact_order_review WHERE review_score IS NOT NULL) r ON r.order_id = p.order_id),
bought AS (SELECT DISTINCT order_id, try_cast(order_purchase_timestamp AS TIMESTAMP) AS at FROM fact_order)
SELECT p.order_id, p.seller_id, b.at AS purchased_at, count(g.score) AS prior_reviews,
       count(g.score) FILTER (g.score <= 2) AS prior_low_reviews, avg(g.score) AS prior_avg_score
FROM pairs p JOIN bought b ON b.order_id = p.order_id
LEFT JOIN given g ON g.seller_id = p.seller_id AND g.order_id <> p.order_id AND g.at < b.at
GROUP BY ALL
"""


def _mentions(words: tuple[str, ...]) -> str:
    return f"list_has_any(regexp_extract_all(lower(r.review_comment_message), '[\\p{{L}}\\p{{N}}]+'), {list(words)})"


SELLER_REVIEW_TEXT_RISK_SQL = f"""
WITH told AS (SELECT DISTINCT s.seller_id, r.*, {_mentions(DAMAGE_WORDS)} AS damage, {_mentions(DELAY_WORDS)} AS delay
              FROM fact_order_review r JOIN fact_order_item s ON s.order_id = r.order_id WHERE r.review_comment_message IS NOT NULL),
n AS (SELECT s.seller_id, count(t.review_id) AS texts, count(*) FILTER (t.damage) AS damage, count(*) FILTER (t.delay) AS delay
      FROM dim_seller s LEFT JOIN told t ON t.seller_id = s.seller_id GROUP BY 1),
p AS (SELECT *, sum(damage) OVER () / sum(texts) OVER () AS pd, sum(delay) OVER () / sum(texts) OVER () AS pl FROM n),
z AS (SELECT *, CASE WHEN texts > 0 AND pd > 0 AND pd < 1 THEN (damage / texts - pd) / sqrt(pd * (1 - pd) / texts) END AS zd,
             CASE WHEN texts > 0 AND pl > 0 AND pl < 1 THEN (delay / texts - pl) / sqrt(pl * (1 - pl) / texts) END AS zl FROM p)
SELECT seller_id, c.orders, c.late_ship_rate, c.avg_review, texts, damage, delay, zd, zl,
       texts >= 10 AND coalesce(greatest(zd, zl) > 2, false)
FROM z JOIN ({SELLER_SCORECARD_SQL}) c USING (seller_id)
"""
