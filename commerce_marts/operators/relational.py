"""Table-level operators that several jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.session import scratch_path


def latest_by_key(df: DataFrame, keys: Sequence[str], version: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the one with the greatest version (NULL lowest).

    Uses ``max_by`` over a struct of the version columns, which aggregates
    partially before the shuffle; a key holding a large share of all rows is
    reduced on the map side instead of landing whole in one task.
    """
    cols = df.columns
    ver = F.struct(*[F.col(v) if isinstance(v, str) else v for v in version])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ver).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def unpivot_columns(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                    value_col: str = "value") -> DataFrame:
    """One row per (input row, column) with the column's value as text."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in columns]
    )
    return df.select(F.inline(pairs))


def share_of_total(value: str, partition: Sequence[str] = (), whole: float = 1.0) -> Column:
    """``whole * value / sum(value)``, divided last so that ties stay exact, over the partition (the whole frame by default).

    Meant for aggregated rows: a global window runs in one task.
    """
    return F.col(value) * whole / F.sum(value).over(Window.partitionBy(*partition))


def rank_within(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """Gapless 1-based position inside each partition."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))


def ranked_running_sum(df: DataFrame, order: Sequence[Column], value: str,
                       position_col: str = "position", running_col: str = "running",
                       total_col: str | None = None) -> DataFrame:
    """Global 1-based position and running sum of ``value`` in ``order``.

    A window without partitions would pull every row into one task. Instead
    the rows are range-partitioned by the order, each range computes its own
    positions and sums, and the offsets of earlier ranges (one row per range,
    so a small table) are added back.
    """
    ordered = df.orderBy(*order).withColumn("_rrs_chunk", F.spark_partition_id())
    # Written once: two runs of the sort may draw the ranges differently.
    path = scratch_path(df.sparkSession, "ranked")
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.schema(ordered.schema).parquet(path)
    within = Window.partitionBy("_rrs_chunk").orderBy(*order)
    ranked = ordered.withColumn("_rrs_pos", F.row_number().over(within)).withColumn(
        "_rrs_run", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    chunks = ranked.groupBy("_rrs_chunk").agg(
        F.count(F.lit(1)).alias("_rrs_n"), F.sum(value).alias("_rrs_s")
    )
    before = Window.orderBy("_rrs_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "_rrs_chunk",
        F.coalesce(F.sum("_rrs_n").over(before), F.lit(0)).alias("_rrs_pos_off"),
        F.coalesce(F.sum("_rrs_s").over(before), F.lit(0)).alias("_rrs_run_off"),
        F.sum("_rrs_s").over(Window.partitionBy()).alias(total_col or "_rrs_grand"),
    )
    if total_col is None:
        offsets = offsets.drop("_rrs_grand")
    # One row per range partition: bounded by the partition count.
    return (
        ranked.join(F.broadcast(offsets), "_rrs_chunk")
        .withColumn(position_col, (F.col("_rrs_pos") + F.col("_rrs_pos_off")).cast("bigint"))
        .withColumn(running_col, F.col("_rrs_run") + F.col("_rrs_run_off"))
        .drop("_rrs_chunk", "_rrs_pos", "_rrs_run", "_rrs_pos_off", "_rrs_run_off")
    )


def rank_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  rank_col: str = "rank", size_col: str | None = None) -> DataFrame:
    """1-based position of each row inside its group, without a per-group window.

    Rows are ranked in one global (group, order) ordering that is spread over
    range partitions; subtracting each group's first position gives the rank
    inside the group. A group holding most rows is spread over many tasks.
    """
    keyed = df.withColumn("_one", F.lit(1))
    ranked = ranked_running_sum(keyed, [*[F.col(g).asc_nulls_first() for g in group], *order], "_one",
                                position_col="_gpos", running_col="_grun")
    starts = ranked.groupBy(*group).agg(
        F.min("_gpos").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    renamed = [f"_g{i}" for i in range(len(group))]
    starts = starts.select(*[F.col(g).alias(r) for g, r in zip(group, renamed)], "_first", "_size")
    cond = None
    for g, r in zip(group, renamed):
        c = F.col(g).eqNullSafe(F.col(r))
        cond = c if cond is None else cond & c
    joined = ranked.join(starts, cond).select(
        *df.columns,
        (F.col("_gpos") - F.col("_first") + 1).cast("bigint").alias(rank_col),
        "_size",
    )
    if size_col:
        joined = joined.withColumnRenamed("_size", size_col)
    else:
        joined = joined.drop("_size")
    return joined


def keyed_upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from the batch, plus every batch row.

    Keys compare NULL-safely; the batch itself is not deduplicated.
    """
    if target is None:
        return batch
    batch_keys = batch.select(*[F.col(k).alias(f"_bk_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_bk_{k}"))
        cond = c if cond is None else cond & c
    return target.join(batch_keys, cond, "left_anti").unionByName(batch)
