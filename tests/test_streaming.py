"""Streaming jobs over files arriving one by one, including a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from commerce_marts.plans.common import store_for_run
from commerce_marts.sources.table_store import TableStore
from commerce_marts.sources.tables import read_raw
from commerce_marts.streaming import jobs
from commerce_marts.streaming.runner import AppendSink, UpsertSink, file_stream, run_until_caught_up
from oracle import assert_same, duck


def arrivals(spark, folder, table, files=4):
    """Write the table in stored order as separate files, one write per file."""
    out = tempfile.mkdtemp(prefix="run-")
    rows = read_raw(spark, folder, table).withColumn("_row", F.monotonically_increasing_id())
    lo, hi = rows.agg(F.min("_row"), F.max("_row")).first()
    step = (hi - lo) // files + 1
    for i in range(files):
        part = rows.where((F.col("_row") >= lo + i * step) & (F.col("_row") < lo + (i + 1) * step)).drop("_row")
        part.coalesce(1).write.parquet(os.path.join(out, f"part-{i:03d}"))
    return os.path.join(out, "*")


class FailAfter:
    def __init__(self, sink, batches):
        self.sink, self.batches, self.seen = sink, batches, 0

    def __call__(self, batch, batch_id):
        if self.seen >= self.batches:
            raise RuntimeError("stopped")
        self.sink(batch, batch_id)
        self.seen += 1


def test_hourly_counts_survive_a_restart(spark, sf0001):
    src = arrivals(spark, sf0001, "fact_order")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    checkpoint = os.path.join(tempfile.mkdtemp(prefix="run-"), "cp")
    sink = jobs.hourly_order_sink(store)
    stopping = FailAfter(sink, 2)
    try:
        jobs.run_orders_per_hour(file_stream(spark, src, "fact_order", glob="*.parquet", files_per_batch=1),
                                 stopping, checkpoint)
    except Exception:
        pass
    assert stopping.seen == 2
    partial = sink.read().count()
    jobs.run_orders_per_hour(file_stream(spark, src, "fact_order", glob="*.parquet", files_per_batch=1),
                             sink, checkpoint)
    result = sink.read()
    assert result.count() >= partial
    assert_same(result, duck(sf0001), jobs.STREAM_ORDERS_PER_HOUR_SQL)
    final = sink.read_final()
    assert final is not None and final.count() > 0
    # Each final hour is emitted once, with the values of the complete result.
    assert final.count() == final.select("window_start").distinct().count()
    assert final.exceptAll(result).count() == 0


def test_an_upsert_computes_its_batch_once(spark):
    sink = UpsertSink(store_for_run(spark, "test-stream"), "counts", ["k"])
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(k):
        computed.add(1)
        return k

    for batch in (0, 1):
        sink(spark.range(batch, batch + 10).select(seen("id").alias("k")), batch)
    assert computed.value == 20
    assert sink.read().count() == 11


def test_dedup_across_batches(spark, sf0001):
    src = arrivals(spark, sf0001, "fact_order")
    sink = AppendSink(store_for_run(spark, "test-stream"), "dedup", ["order_id"])
    deduped = jobs.first_orders(file_stream(spark, src, "fact_order", glob="*.parquet", files_per_batch=1))
    run_until_caught_up(deduped.select(*jobs.ORDER_COLUMNS).writeStream.foreachBatch(sink),
                        os.path.join(tempfile.mkdtemp(prefix="run-"), "cp"))
    assert_same(sink.read(), duck(sf0001), jobs.STREAM_ORDER_DEDUP_SQL)


def test_order_fact_stream_multi_batch(spark, sf0001):
    src = arrivals(spark, sf0001, "fact_order")
    from commerce_marts.sources.tables import RawTables

    sink = jobs.order_fact_sink(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "fact"), RawTables(spark, sf0001))
    orders = jobs.first_orders(file_stream(spark, src, "fact_order", glob="*.parquet", files_per_batch=1))
    run_until_caught_up(orders.writeStream.foreachBatch(sink), os.path.join(tempfile.mkdtemp(prefix="run-"), "cp"))
    assert_same(sink.read(), duck(sf0001), jobs.STREAM_GOLD_FCT_ORDERS_UPSERT_SQL)


def test_seller_totals_are_current_after_every_batch(spark, sf0001):
    sink = jobs.SellerTotalsSink(store_for_run(spark, "test-stream"))
    rows = []

    def checked(batch, batch_id):
        sink(batch, batch_id)
        sink(batch, batch_id)  # a replayed batch changes nothing
        rows.append(sink.read().agg(F.sum("items")).first()[0])

    items = file_stream(spark, arrivals(spark, sf0001, "fact_order_item"), "fact_order_item", "*.parquet", files_per_batch=1)
    run_until_caught_up(jobs.seller_changes(items).writeStream.foreachBatch(checked), os.path.join(tempfile.mkdtemp(prefix="run-"), "cp"))
    assert len(rows) == 4 and rows == sorted(set(rows))
    assert_same(sink.read(), duck(sf0001), jobs.STREAM_SELLER_RUNNING_REVENUE_SQL)
