"""Versioned Parquet tables with atomic publication.

Each write goes to a new version folder ``<root>/<table>/v-<ns>-<id>``. Only
after Spark has committed every file does the store create a ``_PUBLISHED``
marker in it; readers resolve a table to the newest marked version. A reader
therefore sees either the previous complete version or the new complete one,
never a partial write, and a stopped write leaves an unmarked folder that no
reader picks up. Older versions are kept for readers still scanning them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.sources.hadoop_fs import HadoopFS

PUBLISHED_MARKER = "_PUBLISHED"
#: Of the tables' files.
COMPRESSION = "zstd"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Published versions of a table, oldest first."""
        base = self.table_dir(name)
        names = sorted(n for n in self.fs.list_names(base) if n.startswith("v-"))
        return [
            f"{base}/{n}" for n in names if self.fs.exists(f"{base}/{n}/{PUBLISHED_MARKER}")
        ]

    def current_path(self, name: str) -> str | None:
        """The newest published version; checks markers from the newest folder down."""
        base = self.table_dir(name)
        for n in sorted((n for n in self.fs.list_names(base) if n.startswith("v-")), reverse=True):
            if self.fs.exists(f"{base}/{n}/{PUBLISHED_MARKER}"):
                return f"{base}/{n}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no published version in {self.root}")
        return self.spark.read.parquet(path)

    def publish(
        self,
        name: str,
        df: DataFrame,
        sort_keys: Sequence[str] = (),
        partitions: int | None = None,
        run_id: str | None = None,
    ) -> str:
        """Write ``df`` as a new version sorted within files, then publish it."""
        path = f"{self.table_dir(name)}/v-{time.time_ns():020d}-{run_id or uuid.uuid4().hex[:8]}"
        out = df
        if partitions is not None:
            out = out.repartition(partitions)
        if sort_keys:
            out = out.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in sort_keys])
        out.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self.fs.touch(f"{path}/{PUBLISHED_MARKER}", name)
        return path

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def written_by(self, name: str, run_id: str) -> bool:
        """Whether the run has published a version or batch of the table.

        Publishing and recording the run are one step, so a stop can't fall between them.
        """
        return any(path.endswith(f"-{run_id}") for path in (*self.versions(name), *self.batches(name)))

    def is_current(self, name: str, run_id: str) -> bool:
        """Whether the newest published version of the table is from this run."""
        return (self.current_path(name) or "").endswith(f"-{run_id}")

    def append(self, name: str, df: DataFrame, sort_keys: Sequence[str] = (), run_id: str | None = None) -> str:
        """Add ``df`` to an append-only table as one new published batch."""
        path = f"{self.table_dir(name)}/b-{time.time_ns():020d}-{run_id or uuid.uuid4().hex[:8]}"
        out = df
        if sort_keys:
            out = out.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in sort_keys])
        out.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self.fs.touch(f"{path}/{PUBLISHED_MARKER}", name)
        return path

    def batches(self, name: str) -> list[str]:
        base = self.table_dir(name)
        names = sorted(n for n in self.fs.list_names(base) if n.startswith("b-"))
        return [
            f"{base}/{n}" for n in names if self.fs.exists(f"{base}/{n}/{PUBLISHED_MARKER}")
        ]

    def read_appended(self, name: str) -> DataFrame:
        """Every published batch of an append-only table."""
        paths = self.batches(name)
        if not paths:
            raise FileNotFoundError(f"table {name} has no published batch in {self.root}")
        return self.spark.read.parquet(*paths)

    # Micro-batch writes: each attempt of batch ``k`` writes a new folder named
    # after ``k``; readers take the newest published attempt of every batch, so
    # replaying a batch after a failure replaces its rows without deleting files.

    def _attempt_path(self, name: str, prefix: str, batch_id: int) -> str:
        return f"{self.table_dir(name)}/{prefix}-{batch_id:020d}-{time.time_ns():020d}"

    def _latest_attempts(self, name: str, prefix: str) -> list[str]:
        base = self.table_dir(name)
        latest: dict[str, str] = {}
        for n in sorted(self.fs.list_names(base)):
            parts = n.split("-")
            if len(parts) == 3 and parts[0] == prefix and self.fs.exists(f"{base}/{n}/{PUBLISHED_MARKER}"):
                latest[parts[1]] = f"{base}/{n}"
        return [latest[k] for k in sorted(latest)]

    def _write_attempt(self, path: str, name: str, df: DataFrame, sort_keys: Sequence[str]) -> str:
        out = df
        if sort_keys:
            out = out.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in sort_keys])
        out.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self.fs.touch(f"{path}/{PUBLISHED_MARKER}", name)
        return path

    def publish_batch_version(self, name: str, df: DataFrame, batch_id: int,
                              sort_keys: Sequence[str] = ()) -> str:
        return self._write_attempt(self._attempt_path(name, "s", batch_id), name, df, sort_keys)

    def read_before_batch(self, name: str, batch_id: int) -> DataFrame | None:
        """The table as written by the newest batch earlier than ``batch_id``."""
        older = [p for p in self._latest_attempts(name, "s") if p.rsplit("/", 1)[1].split("-")[1] < f"{batch_id:020d}"]
        return self.spark.read.parquet(older[-1]) if older else None

    def read_batch_versioned(self, name: str) -> DataFrame:
        found = self._latest_attempts(name, "s")
        if not found:
            raise FileNotFoundError(f"table {name} has no published batch version in {self.root}")
        return self.spark.read.parquet(found[-1])

    def append_batch(self, name: str, df: DataFrame, batch_id: int, sort_keys: Sequence[str] = ()) -> str:
        return self._write_attempt(self._attempt_path(name, "a", batch_id), name, df, sort_keys)

    def appended_batches(self, name: str) -> list[str]:
        return self._latest_attempts(name, "a")

    def read_appended_batches(self, name: str, before: int | None = None) -> DataFrame | None:
        """Rows of every batch (newest attempt each), optionally only batches before ``before``."""
        paths = self.appended_batches(name)
        if before is not None:
            paths = [p for p in paths if p.rsplit("/", 1)[1].split("-")[1] < f"{before:020d}"]
        return self.spark.read.parquet(*paths) if paths else None
