"""Shards of near equal size from a k-d tree over the documents' metadata.

A node that is to become m shards is split in two along the dimension in which it is widest,
at the weighted median (or, for an odd m, the matching share of its bytes). The medians of all
nodes of a level are found together, from sums over bins that are narrowed a few times; only
these sums reach the driver. The cuts then tell every document its shard where it is read, so the
texts are moved once, to the files of their shard. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.tables import ROW_KEY, ranks_within, read_table, stored, with_row_key

DIMENSIONS = ("by_size", "by_text")
#: Bins of a node in each narrowing; after four, a bin is narrower than the distance of any two values.
BINS, NARROWINGS = 4096, 4
#: Bytes of text in a file of a shard.
FILE_BYTES = 16 << 20
#: What a written document has besides its own columns and ROW_KEY.
ADDED = ("__size", "__text_crc32", "__shard", "__part")


class Node:
    """``shards`` shards from ``first`` on; once split, with a cut and two nodes below."""

    def __init__(self, first: int, shards: int) -> None:
        self.first, self.shards, self.cut, self.below = first, shards, None, ()

    def place(self, within: str = "") -> Column:
        """The node (by its first shard) in which a row lies; ``within`` goes before the names of the dimensions."""
        if not self.below:
            return F.lit(self.first)
        dimension, value = self.cut
        return F.when(F.col(within + dimension) < value, self.below[0].place(within)).otherwise(self.below[1].place(within))


def split_level(points: DataFrame, root: Node, nodes: list[Node]) -> list[Node]:
    """Split ``nodes``, the leaves of ``root`` with several shards; returns the nodes below."""
    placed = points.withColumn("node", root.place())
    ends = [f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("low", F.min), ("high", F.max))]
    spans = {r["node"]: r for r in placed.groupBy("node").agg(F.sum("size").alias("size"), *ends).collect()}
    search = {}
    for node in nodes:
        if span := spans.get(node.first):
            widest = max(DIMENSIONS, key=lambda d: span[f"high_{d}"] - span[f"low_{d}"])
            low, high = span[f"low_{widest}"], span[f"high_{widest}"]
            search[node] = [widest, low, (high - low) * (1 + 1e-12) + 1e-15, span["size"] * (node.shards // 2) / node.shards]
        else:
            search[node] = [DIMENSIONS[0], 0.0, 1.0, 0.0]
    for _ in range(NARROWINGS):
        offset = F.lit(None).cast("double")
        for node, (dimension, low, width, _) in search.items():
            offset = F.when(F.col("node") == node.first, (F.col(dimension) - low) / width).otherwise(offset)
        inside = placed.withColumn("offset", offset).where("offset >= 0 and offset < 1")
        sums = defaultdict(dict)
        for r in inside.groupBy("node", F.floor(F.col("offset") * BINS).alias("bin")).agg(F.sum("size").alias("size")).collect():
            sums[r["node"]][r["bin"]] = r["size"]
        for node, (dimension, low, width, left) in search.items():
            bins = sorted(sums[node.first].items())
            for i, size in bins:
                if size >= left or i == bins[-1][0]:
                    search[node] = [dimension, low + width * i / BINS, width / BINS, left]
                    break
                left -= size
    for node, (dimension, low, width, left) in search.items():
        half = node.shards // 2
        node.cut = (dimension, low + (width if left > 0 else 0))
        node.below = (Node(node.first, half), Node(node.first + half, node.shards - half))
    return [x for node in nodes for x in node.below]


def write_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Write every row of ``docs`` (doc_id, text, others) to one of ``shards`` shards.

    A row's size is the bytes of its text in UTF-8 and 8 more; the sums of the shards are near
    equal. The dimensions are the size and a checksum of the text, each scaled to 0..1, so equal
    texts share a shard unless a cut has to go through them. A null text is empty. Each shard is
    a folder of files of about FILE_BYTES, sorted by doc_id. Returns the written rows: all columns
    of ``docs``, ROW_KEY and ADDED.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = with_row_key(docs).withColumns({"__size": (F.octet_length(text) + 8).cast("long"), "__text_crc32": F.crc32(text)})
    # Under the last digit of each value, rows are spread, so that no group is too large to cut.
    spread = F.pmod(F.xxhash64(*ROW_KEY), F.lit(1 << 20)) / float(1 << 20) * 1e-10
    values = {
        "by_size": 1 - 4096 / (4096 + F.col("__size")) + spread,
        "by_text": F.col("__text_crc32") / float(1 << 32) + spread,
    }
    points = stored(docs.select(F.col("__size").alias("size"), *(v.alias(k) for k, v in values.items())), "points")
    root = Node(0, shards)
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        level = split_level(points, root, level)
    parts = -(-(points.agg(F.sum("size")).first()[0] or 1) // (shards * FILE_BYTES))
    placed = (
        docs.select("*", F.struct(*(v.alias(k) for k, v in values.items())).alias("__point"))
        .withColumn("__shard", root.place("__point."))
        .withColumn("__part", F.pmod(F.xxhash64(*ROW_KEY, F.lit("part")), F.lit(parts)).cast("int"))
        .drop("__point")
    )
    files = placed.repartition(shards * parts, "__shard", "__part").sortWithinPartitions("__shard", "__part", "doc_id", *ROW_KEY)
    return stored(files, "shards", partitionBy="__shard")


def shard_by_size(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where ``write_shards`` puts every row of ``docs``.

    Returns ROW_KEY, doc_id, size, text_crc32, shard and slot (the row's place in its shard, from 0).
    """
    written = write_shards(docs, shards).select(*ROW_KEY, "doc_id", *(F.col(c).alias(c[2:]) for c in ADDED))
    return ranks_within(written, ["shard"], ["doc_id", *ROW_KEY], "slot", "part").select(*ROW_KEY, "doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = shard_by_size(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
