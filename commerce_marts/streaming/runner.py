"""Reading arriving files as streams, running a query until it has caught up,
and exactly-once sinks into the versioned table store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from commerce_marts.operators.relational import keyed_upsert
from commerce_marts.plans.common import cut_lineage
from commerce_marts.sources.hadoop_fs import HadoopFS
from commerce_marts.sources.schemas import RAW_SCHEMAS
from commerce_marts.sources.table_store import TableStore


def file_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``table`` arriving in ``folder`` as a stream.

    By default the table is the file named after it, or all files in the folder
    of that name; pass ``glob`` (such as '*.parquet') for a folder that receives
    files of one table only.
    """
    if glob is None and HadoopFS(spark).is_folder(f"{folder}/{table}.parquet"):
        folder, glob = f"{folder}/{table}.parquet", "*.parquet"
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("pathGlobFilter", glob or f"{table}.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def utc_instant(text: str | Column) -> Column:
    """Raw 'yyyy-MM-dd HH:mm:ss' UTC text as an instant (event-time type),
    independent of the session time zone."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source
    allows, then stop. Progress and state live under ``checkpoint``; a rerun
    resumes after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class AppendSink:
    """foreachBatch sink appending each micro-batch once, even when replayed."""

    def __init__(self, store: TableStore, table: str, sort_keys: Sequence[str] = (),
                 transform: Callable[[DataFrame], DataFrame] | None = None):
        self.store, self.table, self.sort_keys, self.transform = store, table, sort_keys, transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        self.store.append_batch(self.table, out, batch_id, self.sort_keys)

    def read(self) -> DataFrame:
        found = self.store.read_appended_batches(self.table)
        if found is None:
            raise FileNotFoundError(f"no batch of {self.table} has been written")
        return found


class UpsertSink:
    """foreachBatch sink upserting each micro-batch into a keyed table.

    Batch ``k`` upserts into the version written by batch ``k - 1`` and writes
    version ``k``; replaying batch ``k`` therefore gives the same table.
    """

    def __init__(self, store: TableStore, table: str, keys: Sequence[str],
                 transform: Callable[[DataFrame], DataFrame] | None = None):
        self.store, self.table, self.keys, self.transform = store, table, list(keys), transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the rows twice; computed anew, they would read and write the stream's state twice too.
        # Streams run without adaptive execution, so the batch would be written as one file per partition of the state.
        tasks = batch.sparkSession.sparkContext.defaultParallelism
        rows = cut_lineage((self.transform(batch) if self.transform else batch).repartition(tasks))
        target = self.store.read_before_batch(self.table, batch_id)
        self.store.publish_batch_version(self.table, keyed_upsert(target, rows, self.keys), batch_id, self.keys)

    def read(self) -> DataFrame:
        return self.store.read_batch_versioned(self.table)


class FinalWindowSink(UpsertSink):
    """An upsert sink for windowed counts that also emits each window once it is final.

    After batch ``k`` the newest window end seen, minus the allowed lateness,
    bounds the windows no later row can change; those not yet emitted are
    appended to ``final_table`` under batch ``k``, so a replay emits the same rows.
    """

    def __init__(self, store: TableStore, table: str, keys: Sequence[str], end_col: str,
                 lateness_seconds: int, final_table: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
        super().__init__(store, table, keys, transform)
        self.end_col, self.lateness, self.final_table = end_col, lateness_seconds, final_table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        current = self.store.read_batch_versioned(self.table)
        horizon = current.agg(F.max(self.end_col).alias("_h"))
        cutoff = horizon.select((F.col("_h") - F.expr(f"INTERVAL {self.lateness} SECONDS")).alias("_c"))
        final = current.where(F.col(self.end_col) <= cutoff.scalar())
        emitted = self.store.read_appended_batches(self.final_table, before=batch_id)
        if emitted is not None:
            final = final.join(emitted.select(*self.keys), self.keys, "left_anti")
        self.store.append_batch(self.final_table, final, batch_id, self.keys)

    def read_final(self) -> DataFrame | None:
        return self.store.read_appended_batches(self.final_table)
