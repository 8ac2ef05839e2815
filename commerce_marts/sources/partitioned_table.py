"""A keyed table split into partitions by a column (such as an order's purchase month),
so an upsert rewrites only the partitions that gain or lose rows.

Each batch writes its rewritten partitions to a new folder and then a manifest naming
the partition folders that make up the table after that batch; the manifest becomes
visible through a ``_PUBLISHED`` marker. Readers resolve the newest published manifest,
so they see whole batches only, and a replayed batch writes a fresh folder and manifest
without deleting anything.

Where keys may change their partition, an index tells which partitions hold a key. It is
split into buckets by a hash of the key. A batch reads only the buckets of its own keys
and adds what changed as one more part of each; a bucket of many parts is merged into one.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.operators.relational import keyed_upsert
from commerce_marts.sources.hadoop_fs import HadoopFS
from commerce_marts.sources.table_store import COMPRESSION, PUBLISHED_MARKER

PART_COLUMN = "_part"
BUCKET_COLUMN = "_bucket"
#: Parts of an index bucket from which on they are merged.
MOST_INDEX_PARTS = 8


class PartitionedTable:
    """``index_buckets`` is needed where a key may change its partition; 0 keeps no index.

    A batch reads the whole buckets of its keys, so more of them help small batches.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], partition: Column,
                 sort_keys: Sequence[str] = (), index_buckets: int = 0):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.partition, self.sort_keys = list(keys), partition, list(sort_keys)
        self.index_buckets = index_buckets
        self.fs = HadoopFS(spark)

    def _manifests(self) -> list[tuple[str, str]]:
        """(batch number, manifest folder) of published manifests, newest last."""
        found = {}
        for n in sorted(self.fs.list_names(self.path)):
            parts = n.split("-")
            if len(parts) == 3 and parts[0] == "m" and self.fs.exists(f"{self.path}/{n}/{PUBLISHED_MARKER}"):
                found[parts[1]] = f"{self.path}/{n}"
        return [(k, found[k]) for k in sorted(found)]

    def _listed(self, file: str, before_batch: int | None) -> list[list[str]]:
        """Lines of a file of the newest manifest, or of the newest before ``before_batch``."""
        manifests = self._manifests()
        if before_batch is not None:
            manifests = [m for m in manifests if m[0] < f"{before_batch:020d}"]
        if not manifests or not self.fs.exists(f"{manifests[-1][1]}/{file}"):
            return []
        return [line.split("\t", 1) for line in self.fs.read_text(f"{manifests[-1][1]}/{file}").splitlines() if line]

    def partitions(self, before_batch: int | None = None) -> dict[str, str]:
        """Partition value -> data folder, as of the newest batch before ``before_batch``."""
        return dict(self._listed("manifest.txt", before_batch))

    def index_parts(self, before_batch: int | None = None) -> dict[int, list[str]]:
        """Index bucket -> folders of its parts, as of the newest batch before ``before_batch``."""
        found: dict[int, list[str]] = {}
        for bucket, folder in self._listed("index.txt", before_batch):
            found.setdefault(int(bucket), []).append(folder)
        return found

    def read(self) -> DataFrame:
        paths = list(self.partitions().values())
        if not paths:
            raise FileNotFoundError(f"{self.path} has no published batch")
        return self.spark.read.parquet(*paths)

    def last_batch(self) -> int | None:
        """The number of the newest published batch."""
        manifests = self._manifests()
        return int(manifests[-1][0]) if manifests else None

    def find(self, rows: DataFrame, before_batch: int | None = None) -> DataFrame | None:
        """The table's rows that share their key with one of ``rows``; None if there can't be any.

        Reads only the index buckets of these keys and the partitions that hold them.
        """
        places = self._places(rows, self.index_parts(before_batch))
        if places is None:
            return None
        current = self.partitions(before_batch)
        held = [r[0] for r in places.select(F.explode("_parts")).distinct().collect()]
        paths = [current[p] for p in sorted(held) if p in current]
        if not paths:
            return None
        keys = rows.select(self._key().alias("_key")).distinct()
        return self.spark.read.parquet(*paths).withColumn("_key", self._key()).join(keys, "_key", "left_semi").drop("_key")

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the target rows whose key is in ``batch``, in all partitions that an index
        names for the keys, without one in those that the batch's rows fall in."""
        tagged = self._tagged(batch).persist()
        try:
            self._upsert(tagged, batch_id)
        finally:
            tagged.unpersist()

    def _tagged(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART_COLUMN, F.coalesce(self.partition.cast("string"), F.lit("unknown")))

    def _key(self) -> Column:
        """All key columns as one, in which nulls are equal."""
        return F.struct(*self.keys)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.index_buckets)).cast("int")

    def _places(self, rows: DataFrame, index: dict[int, list[str]]) -> DataFrame | None:
        """``_key`` and ``_parts``, the partitions that hold it, of the keys of ``rows`` in ``index``."""
        # At most ``index_buckets`` numbers.
        buckets = [r[0] for r in rows.select(self._bucket()).distinct().collect()] if index else []
        paths = [p for b in buckets for p in index.get(b, [])]
        if not paths:
            return None
        known = self.spark.read.parquet(*paths).join(rows.select(self._key().alias("_key")).distinct(), "_key", "left_semi")
        return known.groupBy("_key").agg(F.max_by("_parts", "_batch").alias("_parts"))

    def _write_index(self, tagged: DataFrame, places: DataFrame | None, index: dict[int, list[str]], batch_id: int, path: str) -> dict[int, list[str]]:
        """Write where the keys of the batch are now, if that is new, and return the parts of all buckets."""
        entries = tagged.groupBy(self._bucket().alias(BUCKET_COLUMN), self._key().alias("_key")).agg(
            F.sort_array(F.collect_set(PART_COLUMN)).alias("_parts")
        )
        if places is not None:
            entries = entries.join(places, ["_key", "_parts"], "left_anti")
        entries = entries.select(BUCKET_COLUMN, "_key", "_parts", F.lit(batch_id).cast("long").alias("_batch"))
        merged = {b for b, parts in index.items() if len(parts) >= MOST_INDEX_PARTS}
        for bucket in sorted(merged):
            old = self.spark.read.parquet(*index[bucket]).withColumn(BUCKET_COLUMN, F.lit(bucket))
            entries = entries.unionByName(old)
        if merged:
            entries = entries.groupBy(BUCKET_COLUMN, "_key").agg(F.max_by("_parts", "_batch").alias("_parts"), F.max("_batch").alias("_batch"))
        entries.hint("rebalance", F.col(BUCKET_COLUMN)).write.partitionBy(BUCKET_COLUMN).mode("errorifexists").parquet(path, compression=COMPRESSION)
        left = {b: [] if b in merged else parts for b, parts in index.items()}
        for name in self.fs.list_names(path):
            if name.startswith(f"{BUCKET_COLUMN}="):
                left.setdefault(int(name.split("=")[1]), []).append(f"{path}/{name}")
        return left

    def _upsert(self, tagged: DataFrame, batch_id: int) -> None:
        current, index = self.partitions(before_batch=batch_id), self.index_parts(before_batch=batch_id)
        places = self._places(tagged, index)
        parts = tagged.select(PART_COLUMN)
        if places is not None:
            parts = parts.union(places.select(F.explode("_parts")))
        # The partition values of one batch: at most one per partition of the table.
        touched = sorted(r[0] for r in parts.distinct().collect())
        old_paths = [current[p] for p in touched if p in current]
        old = self._tagged(self.spark.read.parquet(*old_paths)) if old_paths else None
        merged = keyed_upsert(old, tagged, self.keys)
        stamp = f"{batch_id:020d}-{time.time_ns():020d}"
        data = f"{self.path}/p-{stamp}"
        # Adaptive execution gives a large partition to several tasks and several small ones to one.
        out = merged.hint("rebalance", F.col(PART_COLUMN)).sortWithinPartitions(
            PART_COLUMN, *[F.col(k).asc_nulls_first() for k in self.sort_keys])
        out.write.partitionBy(PART_COLUMN).mode("errorifexists").parquet(data, compression=COMPRESSION)
        for p in touched:
            current.pop(p, None)  # a partition that has lost all its rows has no folder
            if self.fs.exists(f"{data}/{PART_COLUMN}={p}"):
                current[p] = f"{data}/{PART_COLUMN}={p}"
        manifest = f"{self.path}/m-{stamp}"
        self.fs.mkdirs(manifest)
        if self.index_buckets:
            index = self._write_index(tagged, places, index, batch_id, f"{self.path}/i-{stamp}")
            self.fs.touch(f"{manifest}/index.txt", "".join(f"{b}\t{d}\n" for b, folders in sorted(index.items()) for d in folders))
        self.fs.touch(f"{manifest}/manifest.txt", "".join(f"{p}\t{d}\n" for p, d in sorted(current.items())))
        self.fs.touch(f"{manifest}/{PUBLISHED_MARKER}", "manifest")
