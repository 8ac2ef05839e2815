"""Cases that once gave wrong results: late orders, folders as tables, ties, odd text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C
from commerce_marts.operators.relational import ranked_running_sum, share_of_total
from commerce_marts.plans.feed import rated_products
from commerce_marts.sources.csv_files import infer_column_types
from commerce_marts.sources.feed import parse_payloads, product_snapshots
from commerce_marts.streaming import jobs


@pytest.mark.parametrize("job", [jobs.stream_order_dedup, jobs.stream_late_delivery_alerts, jobs.stream_gold_fct_orders_upsert])
def test_streams_keep_late_orders_of_folder_tables(spark, sf0001, tmp_path, job, monkeypatch):
    """Orders arrive newest first, in several micro-batches, as part files of one folder."""
    whole = tmp_path / "whole"
    for table in ("fact_order", "fact_order_item", "fact_order_payment", "fact_order_review"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        if table == "fact_order":
            rows = rows.repartitionByRange(4, F.col("order_purchase_timestamp").desc())
        rows.write.parquet(str(whole / f"{table}.parquet"))
    stream = jobs.file_stream
    monkeypatch.setattr(jobs, "file_stream", lambda *a, **b: stream(*a, **b, files_per_batch=1))
    late = {tuple(r) for r in job(spark, str(whole)).select("order_id").collect()}
    monkeypatch.setattr(jobs, "file_stream", stream)
    assert late == {tuple(r) for r in job(spark, sf0001).select("order_id").collect()}
    assert late


def test_positions_have_no_gaps_without_exchange_reuse(spark):
    names = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "3"}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(5000).withColumn("v", F.xxhash64("id") % 1000)
        found = [r["position"] for r in ranked_running_sum(rows, [F.col("v"), F.col("id")], "id").collect()]
    finally:
        for name in names:
            spark.conf.unset(name)
    assert sorted(found) == list(range(1, 5001))


def test_share_keeps_ties(spark):
    rows = spark.createDataFrame([(23,), (137,)], "n long")
    assert {r[0] for r in rows.select(C.round_half_up(share_of_total("n", whole=100.0), 2)).collect()} == {14.38, 85.63}


def test_odd_text_is_no_number_time_or_envelope(spark):
    assert infer_column_types(spark.createDataFrame([("10D", "1.5"), ("20F", "2e3")], "a string, b string")) == {"a": "string", "b": "double"}
    assert spark.createDataFrame([("2018-01-01 00:00:00\n",)], "t string").select(C.parse_time("t")).first()[0] is None
    product = '{"products": [{"id": 1, "title": "a", "rating": %s}]}'  # made up for this test
    bodies = [product % "4.5", product % "4.5" + " and more", product % '"NaN"', product % "3", "{", None]
    payloads = spark.createDataFrame([(i, "2018-01-01 00:00:00", 200, b) for i, b in enumerate(bodies)], "payload_id long, fetched_at string, http_status int, body string")
    assert [r["payload_id"] for r in parse_payloads(payloads).where("_readable").orderBy("payload_id").collect()] == [0, 2, 3]
    assert rated_products(product_snapshots(parse_payloads(payloads))).count() == 1
