"""Jobs over changing orders, documents, seller texts, erasure and forecasts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from commerce_marts.plans.common import store_for_run
from commerce_marts.plans.customer_changes import GOLD_DIM_CUSTOMERS_INCREMENTAL_SQL, CustomerMart
from commerce_marts.plans.erasure import ERASED_TABLES, erase_buyers
from commerce_marts.plans.exports import nested_orders, order_documents
from commerce_marts.plans.feed_periods import rated_periods
from commerce_marts.plans.forecast import category_demand_forecast, monthly_units
from commerce_marts.plans.order_changes import order_fact_table, refresh_order_fact
from commerce_marts.plans.reputation import SELLER_REVIEW_TEXT_RISK_SQL, seller_review_text_risk
from commerce_marts.session import scratch_path
from commerce_marts.sources.partitioned_table import PartitionedTable
from commerce_marts.sources.tables import RawTables
from oracle import assert_same, duck


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_moved_keys_leave_their_old_partition(spark):
    table = PartitionedTable(spark, scratch_path(spark, "moves"), ["id"], F.col("month"), ["id"], index_buckets=4)
    schema = "id long, month string, n long"
    table.upsert(spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "c", 1)], schema), 0)
    before = table.partitions()
    table.upsert(spark.createDataFrame([(1, "b", 2), (3, "d", 2)], schema), 1)
    assert _rows(table.read()) == [(1, "b", 2), (2, "a", 1), (3, "d", 2), (4, "c", 1)]
    assert table.partitions()["c"] == before["c"]
    table.upsert(spark.createDataFrame([(4, "a", 3)], schema), 2)
    assert set(table.partitions()) == {"a", "b", "d"}


def test_partitions_are_stored_with_zstd(spark):
    """Keys are hexadecimal text, which takes far more room without it."""
    table = PartitionedTable(spark, scratch_path(spark, "codec"), ["id"], F.col("month"), ["id"], index_buckets=4)
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "id long, month string"), 0)
    assert table.read().where("_metadata.file_name not like '%.zstd.parquet'").isEmpty()


def test_index_over_many_batches(spark):
    """Random moves, null keys and replays; the index is read and grows only where its keys are."""
    draw, expected = random.Random(5), {}
    table = PartitionedTable(spark, scratch_path(spark, "moves"), ["id"], F.col("month"), ["id"], index_buckets=4)
    for batch in range(12):
        rows = {k: (k, draw.choice("abcde"), batch) for k in draw.sample([None, *range(40)], 41 if batch == 0 else 3)}
        expected |= rows
        before = table.index_parts()
        for _ in range(1 + (batch % 5 == 2)):  # a replayed batch
            table.upsert(spark.createDataFrame(list(rows.values()), "id long, month string, n long"), batch)
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(expected.values(), key=str)
        after = table.index_parts()
        assert batch == 0 or sum(after[b] != before[b] for b in after) <= 3
        assert max(map(len, after.values())) <= 8
    found = table.find(spark.createDataFrame([(3,), (None,), (99,)], "id long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([expected[3], expected[None]], key=str)
    assert table.find(spark.createDataFrame([], "id long")) is None


def test_a_month_with_most_orders_is_written_by_many_tasks(spark):
    table = PartitionedTable(spark, scratch_path(spark, "hot-month"), ["id"], F.col("month"), ["id"], index_buckets=4)
    month = F.when(F.col("id") % 10 > 0, "2018-01").otherwise(F.concat(F.lit("2017-1"), F.col("id") % 3))
    rows = spark.range(0, 200_000, 1, 16).select("id", month.alias("month"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        table.upsert(rows, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    task = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    sizes = [r["count"] for r in table.read().groupBy(task).count().collect()]
    assert len(sizes) >= 8 and max(sizes) <= 2 * sum(sizes) / len(sizes)


def test_finished_exports_are_not_applied_again(spark, folder):
    raw = RawTables(spark, folder)
    table = order_fact_table(spark, scratch_path(spark, "order-fact"))
    assert len(refresh_order_fact(table, raw)) == raw.fact_order_change.select("exported_at").distinct().count()
    parts = table.partitions()
    assert refresh_order_fact(table, raw) == []
    assert table.partitions() == parts


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_customer_mart_after_exports(spark, data_root, name):
    """Equal to a rebuild after each export; a rerun changes nothing."""
    folder = os.path.join(data_root, name)
    raw, mart = RawTables(spark, folder), CustomerMart(spark, scratch_path(spark, "customer-mart"), parts=3)
    assert len(mart.refresh(raw)) == 3
    assert_same(mart.read(), duck(folder), GOLD_DIM_CUSTOMERS_INCREMENTAL_SQL)
    assert mart.read().where("last_changed_at is not null").count() > 0
    assert mart.refresh(raw) == []


def test_documents_in_files_equal_the_orders(spark, folder):
    nested = nested_orders(RawTables(spark, folder))
    documents = order_documents(spark, folder)
    assert [c for c, _ in documents.dtypes] == [c for c, _ in nested.dtypes]
    assert sorted(map(repr, documents.collect())) == sorted(map(repr, nested.collect()))
    raw = RawTables(spark, folder)
    ids = raw.fact_order.select("order_id").distinct()
    assert documents.count() == ids.count()
    for name, table in (("items", raw.fact_order_item), ("payments", raw.fact_order_payment), ("reviews", raw.fact_order_review)):
        assert documents.agg(F.sum(F.size(name))).first()[0] == table.distinct().join(ids, "order_id").count()


def test_seller_text_risk(spark, folder):
    assert_same(seller_review_text_risk(spark, folder), duck(folder), SELLER_REVIEW_TEXT_RISK_SQL)


def test_rated_periods_of_made_up_snapshots(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [
        (1, day[0], 1, 0, 4.0, None), (1, day[1], 2, 0, 4.5, 3.0), (1, day[2], 3, 0, None, 1.0), (1, day[3], 4, 0, 5.0, 9.0),
        (2, day[0], 1, 1, 5.0, 2.0), (2, day[0], 1, 2, 3.0, 2.0), (2, day[1], 2, 1, float("nan"), 2.0),
    ]
    found = rated_periods(spark.createDataFrame(rows, "id long, fetched_at timestamp, payload_id long, position int, rating double, price double"))
    assert [tuple(r) for r in found.orderBy("listed_from").collect()] == [(1, day[0], day[2], 2, None, 3.0), (1, day[3], None, 1, 9.0, 9.0)]


def test_erased_buyers_are_in_no_table(spark, folder):
    raw = RawTables(spark, folder)
    tables = {name: raw[name] for name in ERASED_TABLES}
    buyers = tables["dim_customer"].select("customer_unique_id").distinct().orderBy("customer_unique_id").limit(20)
    store = store_for_run(spark, "erasure")
    first = {r["table_name"]: r for r in erase_buyers(tables, buyers, store).collect()}
    assert set(first) == set(ERASED_TABLES) and first["dim_customer"]["rows_erased"] >= 20
    assert all(r["rows_before"] == r["rows_erased"] + r["rows_left"] for r in first.values())
    left = {name: store.read(name) for name in ERASED_TABLES}
    again = erase_buyers(left, buyers, store_for_run(spark, "erasure")).collect()
    assert all(r["rows_erased"] == 0 for r in again)


def test_forecast_beats_repeating_recent_months(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    forecast = category_demand_forecast(spark, folder)
    recent = monthly_units(RawTables(spark, folder)).where("month between '2018-04' and '2018-06'")
    plain = recent.groupBy("product_category_name").agg((F.sum("units") / 3).alias("plain"))
    compared = forecast.join(plain, "product_category_name", "left").fillna(0.0, ["plain"])
    error, plain_error = compared.agg(F.sum(F.abs(F.col("forecast_units") - F.col("units"))), F.sum(F.abs(F.col("plain") - F.col("units")))).first()
    assert error < plain_error
    assert forecast.where("forecast_units is null or forecast_units < 0").isEmpty()
