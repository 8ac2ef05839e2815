"""Read the raw marketplace tables from a landing folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.sources.schemas import RAW_SCHEMAS


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema when it has one."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(raw_path(folder, name))


class RawTables:
    """Lazy access to the raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.folder, name)
