"""The refresh: a failed raw load stops what depends on it, reruns give equal tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from commerce_marts.plans.warehouse import parquet_sources
from commerce_marts.sources.table_store import TableStore


def test_materialized_files_are_sorted_by_key(spark, sf0001):
    import glob

    import pyarrow.parquet as pq

    from commerce_marts.plans.warehouse import sorted_table_materialize

    df = sorted_table_materialize(spark, sf0001)
    folder = df.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    files = glob.glob(os.path.join(folder, "*.parquet"))
    assert files
    for path in files:
        table = pq.read_table(path, columns=["order_id", "order_item_id"]).to_pylist()
        keys = [((r["order_id"] is not None, r["order_id"] or ""), (r["order_item_id"] is not None,
                 r["order_item_id"] or 0)) for r in table]
        assert keys == sorted(keys)


def test_a_write_that_breaks_off_leaves_the_earlier_version(spark, sf0001):
    from pyspark.sql import functions as F

    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    items = parquet_sources(spark, sf0001)["fact_order_item"]()
    store.publish("fact_order_item", items)
    failed = F.raise_error(F.lit("stopped")).cast("boolean")
    broken = items.where(F.when(F.monotonically_increasing_id() >= 100, failed).otherwise(True))
    with pytest.raises(Exception, match="stopped"):
        store.publish("fact_order_item", broken)
    assert store.read("fact_order_item").count() == items.count()
    store.publish("fact_order_item", items.limit(5))
    assert store.read("fact_order_item").count() == 5
