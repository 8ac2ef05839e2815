"""Figures of ranges of months against exact ones from the raw tables."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from commerce_marts.plans import periods
from commerce_marts.plans.common import store_for_run
from oracle import assert_same, duck


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def test_distinct_buyers(spark, folder):
    assert_same(periods.distinct_buyers_by_period(spark, folder), duck(folder), periods.DISTINCT_BUYERS_BY_PERIOD_SQL)


def test_buyers_of_added_months(spark, monkeypatch):
    """Months that come later leave earlier parts alone, also with many buckets of buyers."""
    store = store_for_run(spark, "periods")
    schema = "month string, order_id long, buyer string"
    rows = [("2020-01", i, f"b{i % 40}") for i in range(60)] + [("2020-02", 100 + i, f"b{i}") for i in range(30, 50)]
    assert periods.add_buyer_months(store, spark.createDataFrame(rows, schema)) == ["2020-01", "2020-02"]
    first = store.batches("buyers_by_month")
    late = [("2020-04", 200 + i, f"b{i}") for i in range(70_000)]
    assert periods.add_buyer_months(store, spark.createDataFrame([*rows, *late], schema)) == ["2020-04"]
    assert store.batches("buyers_by_month")[:1] == first
    assert periods.add_buyer_months(store, spark.createDataFrame(rows, schema)) == []
    found = {(r["first_month"], r["last_month"]): (r["buyers"], r["orders"]) for r in periods.buyers_of_ranges(store).collect()}
    assert found == {
        ("2020-01", "2020-01"): (40, 60), ("2020-01", "2020-02"): (50, 80), ("2020-01", "2020-04"): (70_000, 70_080),
        ("2020-02", "2020-02"): (20, 20), ("2020-02", "2020-04"): (70_000, 70_020), ("2020-04", "2020-04"): (70_000, 70_000),
    }


PRICES = """
SELECT product_category_name, order_purchase_timestamp[1:7] AS month, list(price) AS prices
FROM fact_order_item JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM fact_order) USING (order_id) JOIN dim_product USING (product_id)
WHERE price >= 0 GROUP BY ALL
"""


def test_price_percentiles(spark, folder, monkeypatch):
    monkeypatch.setattr(periods, "SKETCH_SIZE", 400)  # so small that ranks are inexact
    by_month = {(category, month): prices for category, month, prices in duck(folder).execute(PRICES).fetchall()}
    found = {(r[0], r[1], r[2]): r[3:] for r in periods.category_price_percentiles_by_period(spark, folder).collect()}
    ranges = {(c, first, last) for c, first in by_month for other, last in by_month if c == other and first <= last}
    assert set(found) == ranges
    for (category, first, last), (items, *percentiles) in found.items():
        prices = sorted(p for (c, month), some in by_month.items() if c == category and first <= month <= last for p in some)
        assert items == len(prices)
        for share, price in zip((0.5, 0.9), percentiles):
            low, high, wanted = bisect_left(prices, price) + 1, bisect_right(prices, price), ceil(share * items)
            assert low <= high and max(low - wanted, wanted - high, 0) <= 0.01 * items


def test_shared_buyers(spark, folder):
    assert_same(periods.category_buyer_overlap(spark, folder), duck(folder), periods.CATEGORY_BUYER_OVERLAP_SQL)


def test_shared_buyers_of_small_sketches(spark):
    """A sketch much smaller than the number of buyers stays within its error."""
    rows = spark.range(120_000).selectExpr("concat('b', id) buyer", "explode(filter(array('x', 'y'), c -> if(c = 'x', id < 80000, id >= 40000))) product_category_name")
    a, b, n_a, n_b, both = periods.shared_buyers(rows, log_size=14).first()
    assert (a, b) == ("x", "y") and abs(n_a - 80_000) < 2_400 and abs(n_b - 80_000) < 2_400 and abs(both - 40_000) < 2_400
