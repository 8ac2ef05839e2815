"""Headed CSV exports: read as text, turn missing markers into NULL, settle types.

Columns are read as text first, because a CSV export marks missing values with
many spellings and Spark's reader accepts only one. Types are then decided by
one aggregation over the data: a column whose present values are all integers
becomes bigint, all numbers double, anything else stays text (times included).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text a CSV export uses for a missing value (exact, case-sensitive matches).
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A cast alone would also take text such as 10D or 20F.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every column as text. Quoted fields may hold commas, doubled quotes and
    line breaks; ``multiline`` must stay on for such files (each file is then
    read by one task, so large exports should be split into several files)."""
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def null_markers(df: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Each text value equal to a missing marker, and each floating NaN, becomes NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(*markers), c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """'bigint', 'double' or 'string' per text column, from one aggregation pass."""
    checks: list[Column] = []
    for name in df.columns:
        c = F.col(name)
        present = c.isNotNull()
        not_int = present & ~(c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull())
        not_num = present & ~(c.rlike(NUMBER_TEXT) & c.try_cast("double").isNotNull())
        checks += [F.count_if(not_int).alias(f"{name}__i"), F.count_if(not_num).alias(f"{name}__d")]
    flags = df.agg(*checks).first()
    types = {}
    for name in df.columns:
        if flags[f"{name}__i"] == 0:
            types[name] = "bigint"
        elif flags[f"{name}__d"] == 0:
            types[name] = "double"
        else:
            types[name] = "string"
    return types


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in df.columns])


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to a declared schema (names must match)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def normalize_types(df: DataFrame) -> DataFrame:
    """Collapse every column to nullable bigint, double or string.

    Integer types become bigint; floating and decimal types double; anything
    else string, with timestamps written as 'yyyy-MM-dd HH:mm:ss'.
    """
    out = []
    for f in df.schema.fields:
        c, t = F.col(f.name), f.dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            c = c.cast("bigint")
        elif isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            c = c.cast("double")
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(t, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


@dataclass(frozen=True)
class ManifestEntry:
    """One raw table and the CSV export that fills it."""

    table: str
    path: str
    multiline: bool = True


def load_csv_table(spark: SparkSession, entry: ManifestEntry) -> DataFrame:
    text = null_markers(read_csv_text(spark, entry.path, entry.multiline))
    return cast_columns(text, infer_column_types(text))
