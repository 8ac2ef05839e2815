"""Buyer-level analytics: person profiles, repeat rates, monthly cohorts, RFM
scores and how much city cleaning merges spellings.

A buyer is a ``customer_unique_id``; one buyer gets a new ``customer_id`` per
order, so order facts are rolled up through the customer dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.operators.relational import ranked_running_sum
from commerce_marts.plans.common import cut_lineage
from commerce_marts.sources.tables import RawTables


def buyer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per buyer: customer ids, orders, delivered orders, paid value and dates."""
    raw = RawTables(spark, raw_dir)
    customers = raw.dim_customer.select("customer_id", "customer_unique_id").distinct()
    buyers = customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customer_ids")
    )
    orders = raw.fact_order.distinct().select(
        "order_id", "customer_id", "order_status", C.parse_time("order_purchase_timestamp").alias("_ts")
    )
    paid = raw.fact_order_payment.distinct().groupBy("order_id").agg(
        F.sum(C.cents(C.non_negative("payment_value"))).alias("_paid")
    )
    per_buyer = (
        orders.join(customers, "customer_id").join(paid, "order_id", "left").groupBy("customer_unique_id").agg(
            F.count_distinct("order_id").alias("_orders"),
            F.count_distinct(F.when(F.col("order_status") == C.DELIVERED_STATUS, F.col("order_id"))).alias("_del"),
            F.sum("_paid").alias("_paid"),
            F.min("_ts").alias("first_purchase"),
            F.max("_ts").alias("last_purchase"),
        )
    )
    joined = buyers.join(per_buyer, "customer_unique_id", "left")
    return joined.select(
        "customer_unique_id",
        "customer_ids",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("_del", F.lit(0)).cast("bigint").alias("delivered_orders"),
        C.from_cents(F.coalesce("_paid", F.lit(0))).alias("total_paid"),
        "first_purchase",
        "last_purchase",
    )


def buyer_orders(raw: RawTables) -> DataFrame:
    """Distinct non-cancelled orders (NULL status kept) with their buyer."""
    customers = raw.dim_customer.select("customer_id", "customer_unique_id").distinct()
    orders = raw.fact_order.distinct().where(C.is_not_cancelled("order_status"))
    return orders.join(customers, "customer_id").select(
        "order_id", "customer_unique_id", C.parse_time("order_purchase_timestamp").alias("_ts")
    )


def repeat_customer_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of buyers ordering at least twice, by the month of their first order."""
    per_buyer = buyer_orders(RawTables(spark, raw_dir)).groupBy("customer_unique_id").agg(
        F.date_format(F.min("_ts"), "yyyy-MM").alias("first_month"),
        F.count_distinct("order_id").alias("_orders"),
    )
    per_month = per_buyer.groupBy("first_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.count_if(F.col("_orders") >= 2).cast("bigint").alias("repeat_buyers"),
    )
    return per_month.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts)


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Of buyers whose first order fell in a month, how many order again k months later."""
    orders = buyer_orders(RawTables(spark, raw_dir))
    active = orders.select("customer_unique_id", _month_index(F.col("_ts")).alias("_m")).distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("_m").alias("_c"))
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_unique_id").groupBy("_c", (F.col("_m") - F.col("_c")).alias("_k")).agg(
        F.count(F.lit(1)).alias("active_buyers")
    )
    joined = offsets.join(sizes, "_c")
    year = F.floor((F.col("_c") - 1) / 12)
    month = F.col("_c") - year * 12
    return joined.select(
        F.format_string("%04d-%02d", year.cast("int"), month.cast("int")).alias("cohort_month"),
        F.col("_k").cast("bigint").alias("month_offset"),
        F.col("cohort_size").cast("bigint"),
        F.col("active_buyers").cast("bigint"),
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"),
    )


def _quintile(df: DataFrame, order, score_col: str) -> DataFrame:
    ranked = ranked_running_sum(df.withColumn("_one", F.lit(1)), order, "_one",
                                position_col="_p", running_col="_r", total_col="_n")
    score = (F.lit(1) + F.floor(F.lit(5) * (F.col("_p") - 1) / F.col("_n"))).cast("int")
    return ranked.withColumn(score_col, score).drop("_one", "_p", "_r", "_n")


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores of buyers with delivered orders.

    Each score needs a global ordering of all buyers; positions come from a
    range-partitioned sort, not from a single-partition window.
    """
    raw = RawTables(spark, raw_dir)
    all_orders = raw.fact_order.distinct()
    ref = all_orders.agg(F.date_add(F.to_date(F.max(C.parse_time("order_purchase_timestamp"))), 1).alias("_ref"))
    customers = raw.dim_customer.select("customer_id", "customer_unique_id").distinct()
    delivered = all_orders.where(F.col("order_status") == C.DELIVERED_STATUS).join(customers, "customer_id")
    paid = raw.fact_order_payment.distinct().groupBy("order_id").agg(
        F.sum(C.cents(C.non_negative("payment_value"))).alias("_paid")
    )
    per_order = delivered.select(
        "order_id", "customer_unique_id", C.parse_time("order_purchase_timestamp").alias("_ts")
    ).join(paid, "order_id", "left")
    per_buyer = per_order.groupBy("customer_unique_id").agg(
        F.to_date(F.max("_ts")).alias("_last"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("_paid"), F.lit(0)).alias("_cents"),
    )
    base = per_buyer.select(
        "customer_unique_id",
        F.datediff(ref.scalar(), "_last").cast("bigint").alias("recency_days"),
        "frequency",
        "_cents",
    )
    uid = F.col("customer_unique_id").asc()
    # The three rankings are independent sorts of the same per-buyer rows.
    base = cut_lineage(base)
    r = _quintile(base.select("customer_unique_id", "recency_days"), [F.col("recency_days").desc(), uid], "r_score")
    f = _quintile(base.select("customer_unique_id", "frequency"), [F.col("frequency").asc(), uid], "f_score")
    m = _quintile(base.select("customer_unique_id", "_cents"), [F.col("_cents").asc(), uid], "m_score")
    scored = base.join(r.drop("recency_days"), "customer_unique_id").join(
        f.drop("frequency"), "customer_unique_id"
    ).join(m.drop("_cents"), "customer_unique_id")
    return scored.select(
        "customer_unique_id", "recency_days", "frequency", C.from_cents("_cents").alias("monetary"),
        "r_score", "f_score", "m_score",
    )


def customer_city_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned city names reached by two or more raw spellings."""
    raw = RawTables(spark, raw_dir)
    values = raw.dim_customer.distinct().select(F.col("customer_city").alias("raw"), F.lit("c").alias("_src")).unionByName(
        raw.dim_seller.distinct().select(F.col("seller_city").alias("raw"), F.lit("s").alias("_src"))
    ).where(F.col("raw").isNotNull())
    per_clean = values.groupBy(C.clean_city("raw").alias("cleaned_city")).agg(
        F.count_distinct("raw").cast("bigint").alias("raw_variants"),
        F.count_if(F.col("_src") == "c").cast("bigint").alias("customer_rows"),
        F.count_if(F.col("_src") == "s").cast("bigint").alias("seller_rows"),
    )
    return per_clean.where(F.col("raw_variants") >= 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PAY = "CAST(round(CASE WHEN payment_value IS NULL OR payment_value < 0 THEN 0 ELSE payment_value END * 100) AS BIGINT)"

BUYER_PROFILE_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, customer_unique_id FROM dim_customer),
b AS (SELECT customer_unique_id, count(DISTINCT customer_id) AS ids FROM c GROUP BY ALL),
p AS (SELECT order_id, sum({_PAY}) AS paid FROM (SELECT DISTINCT * FROM fact_order_payment) GROUP BY ALL),
o AS (SELECT c.customer_unique_id, o.order_id, o.order_status,
             strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts, p.paid
      FROM (SELECT DISTINCT * FROM fact_order) o JOIN c ON o.customer_id = c.customer_id
      LEFT JOIN p ON o.order_id = p.order_id),
a AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n,
             count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS d,
             sum(paid) AS paid, min(ts) AS f, max(ts) AS l FROM o GROUP BY ALL)
SELECT b.customer_unique_id, CAST(b.ids AS BIGINT) AS customer_ids, CAST(coalesce(a.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(a.d, 0) AS BIGINT) AS delivered_orders, coalesce(a.paid, 0) / 100.0 AS total_paid,
       a.f AS first_purchase, a.l AS last_purchase
FROM b LEFT JOIN a ON b.customer_unique_id = a.customer_unique_id
"""

_BUYER_ORDERS = """
SELECT DISTINCT o.order_id, c.customer_unique_id, strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
FROM (SELECT DISTINCT * FROM fact_order) o
JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM dim_customer) c ON o.customer_id = c.customer_id
WHERE o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable')
"""

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH o AS ({_BUYER_ORDERS}),
b AS (SELECT customer_unique_id, strftime(min(ts), '%Y-%m') AS first_month, count(DISTINCT order_id) AS n
      FROM o GROUP BY ALL)
SELECT first_month, CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM b GROUP BY first_month
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH o AS ({_BUYER_ORDERS}),
a AS (SELECT DISTINCT customer_unique_id, year(ts) * 12 + month(ts) AS m FROM o),
c AS (SELECT customer_unique_id, min(m) AS cm FROM a GROUP BY ALL),
s AS (SELECT cm, count(*) AS size FROM c GROUP BY cm),
g AS (SELECT c.cm, a.m - c.cm AS k, count(*) AS active FROM a JOIN c USING (customer_unique_id) GROUP BY ALL)
SELECT printf('%04d-%02d', (g.cm - 1) // 12, g.cm - ((g.cm - 1) // 12) * 12) AS cohort_month,
       CAST(g.k AS BIGINT) AS month_offset, CAST(s.size AS BIGINT) AS cohort_size,
       CAST(g.active AS BIGINT) AS active_buyers, g.active / s.size AS retention
FROM g JOIN s ON g.cm = s.cm
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM fact_order),
ref AS (SELECT CAST(max(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) + 1 AS d FROM o),
p AS (SELECT order_id, sum({_PAY}) AS paid FROM (SELECT DISTINCT * FROM fact_order_payment) GROUP BY ALL),
d AS (SELECT c.customer_unique_id, o.order_id, strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts, p.paid
      FROM o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM dim_customer) c ON o.customer_id = c.customer_id
      LEFT JOIN p ON o.order_id = p.order_id WHERE o.order_status = 'delivered'),
b AS (SELECT customer_unique_id, CAST(max(ts) AS DATE) AS last, count(DISTINCT order_id) AS frequency,
             coalesce(sum(paid), 0) AS cents FROM d GROUP BY ALL),
x AS (SELECT customer_unique_id, CAST(date_diff('day', last, (SELECT d FROM ref)) AS BIGINT) AS recency_days,
             CAST(frequency AS BIGINT) AS frequency, cents, count(*) OVER () AS n FROM b)
SELECT customer_unique_id, recency_days, frequency, cents / 100.0 AS monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_unique_id) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY cents, customer_unique_id) - 1) / n) AS INTEGER) AS m_score
FROM x
"""


def _city_variants_sql() -> str:
    from commerce_marts.plans.silver import _duck_title

    return f"""
WITH v AS (SELECT customer_city AS raw, 'c' AS src FROM (SELECT DISTINCT * FROM dim_customer) WHERE customer_city IS NOT NULL
           UNION ALL
           SELECT seller_city AS raw, 's' AS src FROM (SELECT DISTINCT * FROM dim_seller) WHERE seller_city IS NOT NULL)
SELECT {_duck_title("trim(raw, ' ')")} AS cleaned_city, CAST(count(DISTINCT raw) AS BIGINT) AS raw_variants,
       CAST(count(*) FILTER (WHERE src = 'c') AS BIGINT) AS customer_rows,
       CAST(count(*) FILTER (WHERE src = 's') AS BIGINT) AS seller_rows
FROM v GROUP BY 1 HAVING count(DISTINCT raw) >= 2
"""


CUSTOMER_CITY_VARIANTS_SQL = _city_variants_sql()
