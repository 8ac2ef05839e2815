"""Learned models with Spark ML: low-review risk, delivery time, buyer segments
and product recommendations.

Features are built with DataFrame aggregations (one row per order or buyer)
and the models train with Spark ML's distributed estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.operators.relational import ranked_running_sum
from commerce_marts.plans.common import cut_lineage
from commerce_marts.plans.silver import clean_order_items, clean_orders, clean_payments, clean_reviews
from commerce_marts.sources.tables import RawTables

SPLIT_TIME = "2018-05-01"
SEED = 7
#: Buyers that a product needs before what they share with others counts for half.
DAMPING = 50
#: So many of the most popular products are sent to all tasks.
FIRST_PLACES = 1000
#: Buyers for whom one task lists popular products.
BUYERS_OF_TASK = 50_000


def order_features(raw: RawTables) -> DataFrame:
    """One row per order: delivery timing, item and payment facts, NULLs filled.

    Every feature is known once the order has been delivered (or not).
    """
    orders = clean_orders(raw.fact_order.distinct()).groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.max(F.col("is_delivered").cast("int")).alias("delivered"),
        F.max(F.col("is_canceled").cast("int")).alias("canceled"),
        F.max(C.days_between("order_estimated_delivery_date", "order_delivered_customer_date")).alias("delay_days"),
        F.max(C.days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("delivery_days"),
        F.max(C.days_between("order_purchase_timestamp", "order_estimated_delivery_date")).alias("promised_days"),
        F.max("approval_hours").alias("approval_hours"),
        F.min("order_purchase_timestamp").alias("purchase_ts"),
    )
    items = clean_order_items(raw.fact_order_item).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("items_freight"),
        F.count_distinct("seller_id").alias("n_sellers"),
    )
    pays = clean_payments(raw.fact_order_payment).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"),
        F.max("payment_installments").alias("installments"),
        F.count(F.lit(1)).alias("n_payments"),
    )
    joined = orders.join(items, "order_id", "left").join(pays, "order_id", "left")
    late = F.coalesce(F.col("delay_days") > 0, F.lit(False)).cast("int")
    return joined.select(
        "order_id", "customer_id", "purchase_ts",
        F.col("delivered").cast("double"),
        F.col("canceled").cast("double"),
        late.cast("double").alias("late"),
        F.coalesce(F.col("delay_days"), F.lit(0.0)).alias("delay_days"),
        F.coalesce(F.greatest(F.col("delay_days"), F.lit(0.0)), F.lit(0.0)).alias("days_late"),
        F.col("delay_days").isNull().cast("double").alias("no_delivery_time"),
        F.coalesce(F.col("delivery_days"), F.lit(0.0)).alias("delivery_days"),
        F.coalesce(F.col("promised_days"), F.lit(0.0)).alias("promised_days"),
        F.coalesce(F.col("approval_hours"), F.lit(0.0)).alias("approval_hours"),
        F.coalesce(F.col("n_items"), F.lit(0)).cast("double").alias("n_items"),
        F.coalesce(F.col("items_price"), F.lit(0.0)).alias("items_price"),
        F.coalesce(F.col("items_freight"), F.lit(0.0)).alias("items_freight"),
        F.coalesce(F.col("n_sellers"), F.lit(0)).cast("double").alias("n_sellers"),
        F.coalesce(F.col("installments"), F.lit(0)).cast("double").alias("installments"),
        F.coalesce(F.col("n_payments"), F.lit(0)).cast("double").alias("n_payments"),
        F.abs(F.coalesce(F.col("paid"), F.lit(0.0)) - F.coalesce(F.col("items_price"), F.lit(0.0))
              - F.coalesce(F.col("items_freight"), F.lit(0.0))).alias("pay_gap"),
    )


RISK_FEATURES = (
    "delivered", "canceled", "late", "delay_days", "days_late", "no_delivery_time", "delivery_days",
    "promised_days", "approval_hours", "n_items", "items_price", "items_freight", "n_sellers",
    "installments", "n_payments", "pay_gap",
)


def low_review_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Train on reviews created before the split date, score the later ones.

    Label 1 marks a clamped score of 1 or 2. Features come from the review's
    order, items and payments only, never from the review itself.
    """
    raw = RawTables(spark, raw_dir)
    reviews = clean_reviews(raw.fact_order_review.distinct()).where(F.col("review_score").isNotNull())
    examples = reviews.select(
        "review_id", "order_id", F.col("review_creation_date").alias("_created"),
        (F.col("review_score") <= 2).cast("int").alias("label"),
    ).join(order_features(raw).drop("customer_id", "purchase_ts"), "order_id", "left").fillna(0.0)
    # Fitting scans the examples several times; compute the features once.
    examples = cut_lineage(examples)
    split = F.lit(SPLIT_TIME).cast("timestamp_ntz")
    train = examples.where(F.col("_created") < split)
    test = examples.where(F.col("_created") >= split)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "review_id", "order_id", F.col("label").cast("int"),
        vector_to_array("probability")[1].alias("p_low"),
    )


def delivery_days_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict days from purchase to delivery for orders purchased after the split date.

    Features known at purchase: customer and seller states, promised days,
    items, price, freight and product weight. An elastic-net linear model is
    trained on earlier orders.
    """
    raw = RawTables(spark, raw_dir)
    feats = order_features(raw).where((F.col("delivered") == 1.0) & (F.col("no_delivery_time") == 0.0))
    customers = raw.dim_customer.select("customer_id", C.clean_state("customer_state").alias("customer_state")).distinct()
    sellers = raw.dim_seller.select("seller_id", C.clean_state("seller_state").alias("seller_state"))
    item_facts = raw.fact_order_item.join(sellers, "seller_id", "left").join(
        raw.dim_product.select("product_id", "product_weight_g"), "product_id", "left"
    ).groupBy("order_id").agg(
        F.max_by("seller_state", "price").alias("seller_state"),
        F.coalesce(F.sum("product_weight_g"), F.lit(0.0)).alias("weight_g"),
    )
    data = feats.join(customers, "customer_id", "left").join(item_facts, "order_id", "left").select(
        "order_id", "purchase_ts", F.col("delivery_days").alias("label"),
        F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("unknown")).alias("seller_state"),
        (F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False))).cast("double").alias("same_state"),
        "promised_days", "n_items", "items_price", "items_freight", F.coalesce("weight_g", F.lit(0.0)).alias("weight_g"),
    )
    data = cut_lineage(data)
    split = F.lit(SPLIT_TIME).cast("timestamp_ntz")
    train = data.where(F.col("purchase_ts") < split)
    test = data.where(F.col("purchase_ts") >= split)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["_ci", "_si"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ci", "_si"], outputCols=["_co", "_so"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["_co", "_so", "same_state", "promised_days", "n_items", "items_price", "items_freight", "weight_g"],
            outputCol="features",
        ),
        # Regularised, so features that carry no signal pull predictions to the mean.
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.5),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select(
        "order_id", F.col("label").alias("actual_days"), F.col("prediction").alias("predicted_days")
    )


SEGMENT_FEATURES = ("recency_days", "frequency", "log_monetary", "avg_review", "avg_delivery_days")


def buyer_features(raw: RawTables) -> DataFrame:
    """Per buyer: recency, frequency, spend, mean review and mean delivery days."""
    feats = order_features(raw).where(F.col("canceled") == 0.0)
    customers = raw.dim_customer.select("customer_id", "customer_unique_id").distinct()
    reviews = clean_reviews(raw.fact_order_review).groupBy("order_id").agg(F.avg("review_score").alias("_rev"))
    per_order = feats.join(customers, "customer_id").join(reviews, "order_id", "left")
    latest = per_order.agg(F.max("purchase_ts").alias("_ref"))
    per_buyer = per_order.groupBy("customer_unique_id").agg(
        F.max("purchase_ts").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(F.col("items_price") + F.col("items_freight")).alias("monetary"),
        F.avg("_rev").alias("avg_review"),
        F.avg(F.when(F.col("no_delivery_time") == 0.0, F.col("delivery_days"))).alias("avg_delivery_days"),
    )
    return per_buyer.select(
        "customer_unique_id",
        F.datediff(F.to_date(latest.scalar()), F.to_date("_last")).cast("double").alias("recency_days"),
        F.col("frequency").cast("double"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        F.log1p(F.coalesce("monetary", F.lit(0.0))).alias("log_monetary"),
        F.coalesce("avg_review", F.lit(0.0)).alias("avg_review"),
        F.coalesce("avg_delivery_days", F.lit(0.0)).alias("avg_delivery_days"),
    )


def customer_segments_kmeans(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """Behavioural segments of buyers by k-means on standardised measures."""
    buyers = cut_lineage(buyer_features(RawTables(spark, raw_dir)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=30),
    ])
    model = pipeline.fit(buyers)
    return model.transform(buyers).select(
        "customer_unique_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary",
        "avg_review", "avg_delivery_days",
    )


def purchase_counts(raw: RawTables) -> DataFrame:
    """Item rows per (buyer, product) on orders that were not cancelled."""
    customers = raw.dim_customer.select("customer_id", "customer_unique_id").distinct()
    orders = raw.fact_order.where(C.is_not_cancelled("order_status")).select("order_id", "customer_id").distinct()
    bought = raw.fact_order_item.join(orders, "order_id").join(customers, "customer_id")
    return bought.groupBy("customer_unique_id", "product_id").agg(F.count(F.lit(1)).alias("n"))


def related_products(bought: DataFrame, buyers: int, min_shared: int, profile: int, neighbours: int) -> DataFrame:
    """For each product, those bought by the same buyers more often than popularity explains.

    ``gain`` is by how much the share of buyers rises among those of the product; it is
    damped, so that a few shared buyers of a rare product don't count for much. The
    ``profile`` least common products of each buyer form pairs, which bounds their number.
    """
    rarest = Window.partitionBy("customer_unique_id").orderBy("buyers", "product_id")
    mine = bought.withColumn("_r", F.row_number().over(rarest)).where(F.col("_r") <= profile)
    other = mine.select("customer_unique_id", F.col("product_id").alias("related"), F.col("buyers").alias("related_buyers"))
    pairs = (
        mine.join(other, "customer_unique_id").where("product_id != related")
        .groupBy("product_id", "buyers", "related", "related_buyers").agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
    )
    expected = F.col("buyers") * F.col("related_buyers") / F.lit(buyers)
    gains = pairs.withColumn("gain", (F.col("shared") - expected) / (F.col("buyers") + DAMPING)).where("gain > 0")
    best = Window.partitionBy("product_id").orderBy(F.desc("gain"), "related")
    return gains.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= neighbours).select(
        "product_id", "related", "related_buyers", "gain")


def popular_products(bought: DataFrame, products: DataFrame, k: int, tasks: int) -> DataFrame:
    """For each buyer, the ``k`` most popular products that they have not bought.

    A buyer's row becomes ``k`` rows, so the buyers are dealt to ``tasks`` by number and not by size.
    """
    taken = bought.repartition(tasks, "customer_unique_id").groupBy("customer_unique_id").agg(F.collect_set("place").alias("taken"))
    free = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.size("taken") + F.lit(k).cast("bigint")), "taken")
    places = taken.select("customer_unique_id", F.explode(F.slice(free, 1, k)).alias("place"))
    # Nearly all places are among the first, the same few for every buyer.
    first = places.where(F.col("place") <= FIRST_PLACES).join(
        F.broadcast(products.where(F.col("place") <= FIRST_PLACES)), "place")
    return first.unionByName(places.where(F.col("place") > FIRST_PLACES).join(products, "place"))


def recommend(counts: DataFrame, k: int = 10, min_shared: int = 3, profile: int = 50, neighbours: int = 50) -> DataFrame:
    """The ``k`` products that each buyer of ``counts`` (customer_unique_id, product_id) is most likely to buy next.

    Candidates are products related to those bought and the most popular ones; products
    already bought are left out. The score is a product's share of all buyers plus its gains.
    Every buyer gets ``k`` products unless fewer are left in the catalogue.
    """
    counts = cut_lineage(counts.select("customer_unique_id", "product_id").distinct())
    buyers = counts.select("customer_unique_id").distinct().count()
    sold = counts.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    products = ranked_running_sum(sold, [F.desc("buyers"), F.col("product_id")], "buyers", position_col="place")
    products = products.select("product_id", "buyers", "place")
    bought = cut_lineage(counts.join(products, "product_id"))
    related = related_products(bought, buyers, min_shared, profile, neighbours)
    similar = (
        bought.select("customer_unique_id", "product_id").join(related, "product_id")
        .groupBy("customer_unique_id", F.col("related").alias("product_id"), F.col("related_buyers").alias("buyers"))
        .agg(F.sum("gain").alias("gain"))
        .join(counts, ["customer_unique_id", "product_id"], "left_anti")
    )
    popular = popular_products(bought, products, k, buyers // BUYERS_OF_TASK + 1).select("customer_unique_id", "product_id", "buyers", F.lit(0.0).alias("gain"))
    scored = similar.unionByName(popular).groupBy("customer_unique_id", "product_id").agg(
        (F.max("buyers") / F.lit(buyers) + F.sum("gain")).alias("score"))
    best = Window.partitionBy("customer_unique_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= k).select(
        "customer_unique_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """``k`` products for each buyer, from what buyers of the same products bought and from popularity."""
    return recommend(purchase_counts(RawTables(spark, raw_dir)), k)
