"""Raw loads: a manifest of CSV exports into raw tables, with per-file status.

One failing file never stops the others; each entry reports 'loaded' with its
row count or 'failed' with the error text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commerce_marts.plans.common import store_for_run
from commerce_marts.sources import jdbc
from commerce_marts.sources.csv_files import (
    ManifestEntry,
    cast_to_schema,
    load_csv_table,
    normalize_types,
    null_markers,
)
from commerce_marts.sources.schemas import RAW_SCHEMAS
from commerce_marts.sources.table_store import TableStore

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def ingest_manifest(spark: SparkSession, manifest: Sequence[ManifestEntry], store: TableStore) -> DataFrame:
    """Replace each raw table from its CSV export; one status row per entry."""
    statuses = []
    for entry in manifest:
        try:
            df = load_csv_table(spark, entry)
            store.publish(entry.table, df)
            statuses.append((entry.table, "loaded", store.read(entry.table).count(), None))
        except Exception as exc:
            message = f"{type(exc).__name__}: {str(exc).strip() or 'load failed'}"
            statuses.append((entry.table, "failed", None, message))
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


def clean_text_table(df: DataFrame, table: str) -> DataFrame:
    """Missing markers to NULL in every text column, then the table's declared types."""
    return cast_to_schema(null_markers(df), RAW_SCHEMAS[table])


def normalized_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Store each table with normalized types and list (table, column, type)."""
    store = store_for_run(spark, "normalized")
    rows = []
    for name, df in tables.items():
        store.publish(name, normalize_types(df))
        for f in store.read(name).schema.fields:
            rows.append((name, f.name, f.dataType.simpleString()))
    schema = "table_name string, column_name string, normalized_type string"
    return spark.createDataFrame(rows, schema)


def copy_to_database(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                     batch_rows: int = jdbc.DEFAULT_BATCH_ROWS) -> DataFrame:
    """Drop and recreate ``table`` over JDBC, insert ``df`` in batches, read it back."""
    jdbc.replace_table(df, url, table, options, batch_rows=batch_rows)
    return jdbc.read_table(df.sparkSession, url, table, options)
