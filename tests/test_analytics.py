"""Approximate, sampled and mined results against exact or brute-force answers,
held-out quality of the learned models, and plan properties."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from commerce_marts.plans import approx, baskets, models
from commerce_marts.sources.tables import RawTables
from oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_approx_distinct_buyers(spark, sf001, con):
    got = {r.month: r for r in approx.approx_distinct_buyers_by_month(spark, sf001).collect()}
    exact = {m: (b, c) for m, b, c in con.execute(
        "SELECT substr(o.order_purchase_timestamp, 1, 7), count(DISTINCT c.customer_unique_id), "
        "count(DISTINCT c.customer_id) FROM fact_order o JOIN dim_customer c ON o.customer_id = c.customer_id "
        "GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    errors = []
    for m, (b, c) in exact.items():
        errors += [abs(got[m].buyers_estimate - b) / b, abs(got[m].customer_ids_estimate - c) / c]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_price_quantiles(spark, sf001, con):
    got = {r.product_category_name: r for r in approx.approx_price_quantiles_by_category(spark, sf001).collect()}
    prices = defaultdict(list)
    for cat, price in con.execute(
        "SELECT p.product_category_name, i.price FROM fact_order_item i JOIN dim_product p "
        "ON i.product_id = p.product_id WHERE i.price IS NOT NULL AND i.price >= 0").fetchall():
        prices[cat].append(price)
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat].items == n
        for q, v in ((0.5, got[cat].p50_price), (0.9, got[cat].p90_price)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(ranks) - 0.01 * n <= target <= max(ranks) + 0.01 * n


def test_approx_heavy_sellers(spark, sf001, con):
    got = {r.seller_id: r.item_rows_estimate for r in approx.approx_heavy_sellers(spark, sf001).collect()}
    exact = dict(con.execute("SELECT seller_id, count(*) FROM fact_order_item GROUP BY 1").fetchall())
    n = sum(exact.values())
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, est in got.items():
        assert exact[s] <= est <= exact[s] + 0.001 * n


def test_sample_orders_by_status(spark, sf001, con):
    first = approx.sample_orders_by_status(spark, sf001)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in approx.sample_orders_by_status(spark, sf001).collect())
    assert len({r[0] for r in a}) == len(a)
    sizes = dict(con.execute("SELECT order_status, count(*) FROM (SELECT DISTINCT * FROM fact_order) GROUP BY 1")
                 .fetchall())
    picked = Counter(r[2] for r in a)
    for status, m in sizes.items():
        assert abs(picked.get(status, 0) - 0.1 * m) <= 3 * math.sqrt(0.1 * 0.9 * m) + 1


def test_frequent_category_sets_brute_force(spark, sf0001, data_root):
    got = {tuple(r.categories): (r.set_size, r.baskets, r.support)
           for r in baskets.frequent_category_sets(spark, sf0001).collect()}
    con = duck(sf0001)
    per_order = defaultdict(set)
    for order_id, cat in con.execute(
        "SELECT i.order_id, p.product_category_name FROM fact_order_item i JOIN dim_product p "
        "ON i.product_id = p.product_id WHERE p.product_category_name IS NOT NULL").fetchall():
        per_order[order_id].add(cat)
    b = len(per_order)
    need = max(math.ceil(0.0005 * b), 2)
    counts = Counter()
    for cats in per_order.values():
        items = sorted(cats)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    want = {c: (len(c), n, n / b) for c, n in counts.items() if n >= need}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c][:2] == want[c][:2] and got[c][2] == pytest.approx(want[c][2])


def test_low_review_model_auc(spark, sf001):
    scored = models.low_review_risk_model(spark, sf001)
    assert scored.where("p_low < 0 OR p_low > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(
        scored.selectExpr("CAST(label AS DOUBLE) AS label", "p_low"))
    assert auc >= 0.6


def test_delivery_model_held_out_error(spark, sf001):
    pred = models.delivery_days_model(spark, sf001).toPandas()
    assert len(pred) > 0
    mae = (pred.actual_days - pred.predicted_days).abs().mean()
    # In these tables delivery time barely depends on the order facts, so the
    # model must at least match always predicting the held-out mean.
    baseline = (pred.actual_days - pred.actual_days.mean()).abs().mean()
    assert mae <= baseline * 1.02


def test_segments_cover_every_buyer_once(spark, sf0001):
    seg = models.customer_segments_kmeans(spark, sf0001)
    assert seg.count() == seg.select("customer_unique_id").distinct().count()
    assert seg.where("segment < 0 OR segment >= 5").count() == 0


def test_recommendations(spark, sf0001):
    recs = models.product_recommendations(spark, sf0001)
    per_buyer = recs.groupBy("customer_unique_id").count().collect()
    bought = models.purchase_counts(RawTables(spark, sf0001))
    assert len(per_buyer) == bought.select("customer_unique_id").distinct().count()
    assert all(r["count"] == 10 for r in per_buyer)
    assert recs.join(bought, "product_id", "left_anti").count() == 0
    assert recs.join(bought, ["customer_unique_id", "product_id"]).count() == 0


def test_recommendations_follow_shared_taste(spark):
    # Made up: two circles of buyers with three products each, and one buyer who has bought all but one.
    rows = [(f"{circle}{i}", f"{circle}-{p}") for circle in "ab" for i in range(60) for p in range(3) if i % 3 != p or i < 30]
    rows += [("all", f"{circle}-{p}") for circle in "ab" for p in range(3) if (circle, p) != ("b", 2)]
    recs = models.recommend(spark.createDataFrame(rows, "customer_unique_id string, product_id string"), 2)
    found = {(r["customer_unique_id"], r["rank"]): r["product_id"] for r in recs.collect()}
    assert all(found[f"{circle}{i}", 1] == f"{circle}-{i % 3}" for circle in "ab" for i in range(30, 60))
    assert found["all", 1] == "b-2" and ("all", 2) not in found


def test_recommendations_find_held_out_purchases(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    counts = models.purchase_counts(RawTables(spark, sf001))
    by_buyer = Window.partitionBy("customer_unique_id")
    ranked = counts.withColumn("_r", F.row_number().over(by_buyer.orderBy(F.xxhash64("product_id")))).withColumn(
        "_m", F.count(F.lit(1)).over(by_buyer))
    held = ranked.where("_m >= 2 AND _r = 1").select("customer_unique_id", "product_id")
    train = counts.join(held, ["customer_unique_id", "product_id"], "left_anti")
    hits = models.recommend(train, 10).join(held, ["customer_unique_id", "product_id"]).count()
    random_hits = held.count() * 10 / counts.select("product_id").distinct().count()
    assert hits > 4 * random_hits


def test_segments_are_separated(spark, sf0001):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    seg = models.customer_segments_kmeans(spark, sf0001)
    feats = VectorAssembler(inputCols=["recency_days", "frequency", "monetary", "avg_review", "avg_delivery_days"],
                            outputCol="_raw").transform(seg.withColumn("monetary", F.log1p("monetary")))
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(feats).transform(feats)
    assert ClusteringEvaluator(predictionCol="segment").evaluate(scaled) > 0.2


def test_co_purchase_pairs_symmetry(spark, sf0001):
    pairs = baskets.product_co_purchase_pairs(spark, sf0001)
    assert pairs.where("product_a >= product_b OR orders_together < 3").count() == 0


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_popular_products_are_listed_by_several_tasks(spark):
    from commerce_marts.plans.models import popular_products

    bought = spark.createDataFrame([(f"b{i}", i % 5 + 1) for i in range(200)], "customer_unique_id string, place long")
    products = spark.createDataFrame([(f"p{i}", 100 - i, i) for i in range(1, 9)], "product_id string, buyers long, place long")
    rows = popular_products(bought, products, 3, 4).select("customer_unique_id", "place", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 600 and len({r["task"] for r in rows}) == 4
    assert {r["place"] for r in rows if r["customer_unique_id"] == "b1"} == {1, 3, 4}
