"""Erase buyers from all raw tables that hold their data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from commerce_marts.plans.common import cut_lineage
from commerce_marts.sources.table_store import TableStore

ORDER_TABLES = ("fact_order", "fact_order_change")
CHILD_TABLES = ("fact_order_item", "fact_order_payment", "fact_order_review")
ERASED_TABLES = ("dim_customer", *ORDER_TABLES, *CHILD_TABLES)


class ErasureIncomplete(RuntimeError):
    """Raised if rows of an erased buyer are still in a table."""


def rows_of_buyers(tables: Mapping[str, DataFrame], buyers: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """For each table, the keys of the rows that belong to ``buyers`` (customer_unique_id), and their column."""
    customers = cut_lineage(tables["dim_customer"].join(buyers, "customer_unique_id", "left_semi").select("customer_id").distinct())
    held = [tables[name].join(customers, "customer_id", "left_semi").select("order_id") for name in ORDER_TABLES]
    orders = cut_lineage(held[0].union(held[1]).distinct())
    return {
        "dim_customer": (buyers, "customer_unique_id"),
        **{name: (customers, "customer_id") for name in ORDER_TABLES},
        **{name: (orders, "order_id") for name in CHILD_TABLES},
    }


def erase_buyers(tables: Mapping[str, DataFrame], buyers: DataFrame, store: TableStore) -> DataFrame:
    """Publish the tables to ``store`` without the rows of ``buyers`` and report the rows removed.

    ``buyers`` has customer_unique_id. Rows with an unknown customer or order stay. Returns
    table_name, rows_before, rows_erased and rows_left.
    """
    buyers = cut_lineage(buyers.select("customer_unique_id").distinct())
    report = []
    for name, (keys, column) in rows_of_buyers(tables, buyers).items():
        store.publish(name, tables[name].join(keys, column, "left_anti").select(*tables[name].columns))
        stored = store.read(name)
        if not stored.join(keys, column, "left_semi").isEmpty():
            raise ErasureIncomplete(name)
        before, left = tables[name].count(), stored.count()
        report.append((name, before, before - left, left))
    return buyers.sparkSession.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_left long")
