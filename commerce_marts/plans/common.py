"""Helpers every job uses to read inputs and store its result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.session import scratch_path, work_dir
from commerce_marts.sources.table_store import TableStore


def store_for_run(spark: SparkSession, label: str = "warehouse") -> TableStore:
    """A table store in a new folder below the session's shared work folder."""
    return TableStore(spark, scratch_path(spark, label))


def materialize(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    sort_keys: Sequence[str] = (),
    store: TableStore | None = None,
) -> DataFrame:
    """Publish ``df`` as a sorted table version and return the stored rows."""
    target = store or store_for_run(spark)
    path = target.publish(name, df, sort_keys)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and continue from there.

    Used where one intermediate feeds several sorts: they read the stored rows
    instead of recomputing the plan, and a lost executor does not force a
    recomputation from the raw tables.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
