"""Shared steps of the corpus operators: written tables, row keys, set filters and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.session import scratch_path

ROW_KEY = ("__row_file", "__row_pos")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written rows.

    Later jobs read the files instead of computing the plan again, also when an
    executor is lost, and the planner knows the table's size. Tasks hold only a
    small group of rows in memory while writing.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**{"parquet.block.size": 16 << 20}).parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """Add the columns ``ROW_KEY``: which file a row is in, and where.

    They tell repeated rows apart and stay the same however the table is split
    into tasks. A DataFrame that isn't a plain read of files is written first, so
    add the key once where several steps have to agree on it; if there, it stays.
    """
    if set(ROW_KEY) <= set(df.columns):
        return df
    try:
        return df.select(
            "*",
            F.xxhash64("_metadata.file_path").alias(ROW_KEY[0]),
            F.col("_metadata.row_index").alias(ROW_KEY[1]),
        )
    except AnalysisException:
        return with_row_key(stored(df, "rows"))


def hash_bits(df: DataFrame, hashed: str, log2_bits: int = 22) -> Column:
    """A bit array of fixed size in which the hash of every row of ``df`` is set.

    The result is a scalar subquery: one array of ``2 ** log2_bits / 64`` longs,
    however many rows ``df`` has. Test values with ``maybe_set``.
    """
    words = 1 << (log2_bits - 6)
    by_word = (
        df.select(F.col(hashed).alias("h"))
        .groupBy((F.shiftrightunsigned("h", 6).bitwiseAND(words - 1)).alias("id"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits"))
    )
    full = df.sparkSession.range(words).join(by_word, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return full.agg(ordered["bits"].alias("words")).scalar()


def keep_likely(df: DataFrame, hashes: str, wanted: DataFrame, hashed: str) -> DataFrame:
    """``df`` with only those elements of the array ``hashes`` that may be in ``wanted``."""
    # The subquery can't stand inside filter(); the planner folds the two steps into one.
    bits = df.withColumn("__bits", hash_bits(wanted, hashed))
    return bits.withColumn(hashes, F.filter(hashes, lambda h: maybe_set(F.col("__bits"), h))).drop("__bits")


def maybe_set(bits: Column, h: Column, log2_bits: int = 22) -> Column:
    """False only if the hash ``h`` is surely absent from ``bits``."""
    word = F.get(bits, F.shiftrightunsigned(h, 6).bitwiseAND((1 << (log2_bits - 6)) - 1).cast("int"))
    return F.getbit(word, h.bitwiseAND(63).cast("int")) == 1


def without_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``df`` without the rows whose ROW_KEY is in ``rows``.

    Only rows that may be in it are joined; all others stay where they are read.
    """
    rows = stored(rows.select(*ROW_KEY, F.xxhash64(*ROW_KEY).alias("__hash")), "unwanted-rows")
    keyed = with_row_key(df)
    maybe = maybe_set(hash_bits(rows, "__hash"), F.xxhash64(*ROW_KEY))
    return keyed.where(~maybe).unionByName(keyed.where(maybe).join(rows.drop("__hash"), list(ROW_KEY), "left_anti")).drop(*ROW_KEY)


def only_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``df`` with only the rows whose ROW_KEY is in ``rows``; only rows that may be are joined."""
    rows = stored(rows.select(*ROW_KEY, F.xxhash64(*ROW_KEY).alias("__hash")), "wanted-rows")
    keyed = with_row_key(df)
    maybe = maybe_set(hash_bits(rows, "__hash"), F.xxhash64(*ROW_KEY))
    return keyed.where(maybe).join(rows.drop("__hash"), list(ROW_KEY), "left_semi").drop(*ROW_KEY)


def ranks_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, block: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in the order of ``block`` and ``order``.

    ``block`` splits every key into parts small enough for one task each. Rows are
    ranked inside their part, and each part starts where the parts before it end.
    """
    inside = Window.partitionBy(*keys, block).orderBy(*order)
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys, block).count()
        .withColumn("__start", F.coalesce(F.sum("count").over(before), F.lit(0).cast("long")))
        .drop("count")
    )
    return (
        df.withColumn("__rank", F.row_number().over(inside) - 1)
        .join(starts, [*keys, block])
        .withColumn(name, F.col("__start") + F.col("__rank"))
        .drop("__start", "__rank")
    )
