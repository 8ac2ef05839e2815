"""Exact de-duplication by content-defined chunk recipes.

Every text is cut into chunks where its own content says so. A chunk is known by
a short identifier, and a text by the ordered list of its chunks' identifiers, its
recipe. Only recipes are shuffled and compared; the texts stay where they are read.
An identifier stands for one content only: where two different chunks share one,
the recipes that hold it use the chunks' full digests instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.tables import ROW_KEY, read_table, stored, with_row_key

SMALLEST_CHUNK, LARGEST_CHUNK = 1 << 10, 1 << 16
#: A cut falls after one byte in 2 ** CUT_BITS, beside the limits above.
CUT_BITS = 12
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(data: bytes) -> bytes:
    """``data`` with each run of ASCII white space as one space."""
    words = data.split()
    if not words:
        return b" " if data else b""
    return b" " * data[:1].isspace() + b" ".join(words) + b" " * data[-1:].isspace()


def cut(data: bytes) -> list[bytes]:
    """Chunks of ``data``; each ends where the eight bytes before the cut hash to zero bits."""
    if len(data) <= SMALLEST_CHUNK:
        return [data]
    last_eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    ends = np.flatnonzero(last_eight * _MIX >> np.uint64(64 - CUT_BITS) == 0) + 8
    chunks, start = [], 0
    for end in [*ends.tolist(), len(data)]:
        while end - start > LARGEST_CHUNK:
            chunks.append(data[start : start + LARGEST_CHUNK])
            start += LARGEST_CHUNK
        if end - start >= SMALLEST_CHUNK or end == len(data) > start:
            chunks.append(data[start:end])
            start = end
    return chunks


def text_recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Per row of ``docs``: ROW_KEY, doc_id, text_sha256 and its chunks' ids and digests.

    ``docs`` needs doc_id and text; a null text counts as empty.
    """
    keep = (1 << id_bits) - 1

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shas, ids, digests = [], [], []
            for text in (value.as_py() for value in batch.column("text")):
                text = normalized(text or b"")
                shas.append(hashlib.sha256(text).hexdigest())
                digests.append([hashlib.sha256(chunk).digest() for chunk in cut(text)])
                ids.append([(int.from_bytes(d[:8], "little") & keep) - (1 << 63) for d in digests[-1]])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*ROW_KEY, "doc_id")), pa.array(shas, pa.string()), pa.array(ids, pa.list_(pa.int64())), pa.array(digests, pa.list_(pa.binary()))],
                [*ROW_KEY, "doc_id", "text_sha256", "ids", "digests"],
            )

    rows = with_row_key(docs).select(*ROW_KEY, "doc_id", F.col("text").cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        recipes,
        f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, doc_id {id_type}, text_sha256 string, ids array<long>, digests array<binary>",
    )


def verified_recipes(recipes: DataFrame) -> DataFrame:
    """``recipes`` with the column ``recipe``: identifiers that each stand for one content."""
    chunks = recipes.select(F.explode(F.arrays_zip("ids", "digests")).alias("c")).select("c.*")
    clashing = stored(
        chunks.groupBy("ids").agg(F.min("digests").alias("low"), F.max("digests").alias("high")).where("low != high").select("ids"),
        "clashing-chunks",
    )
    if clashing.isEmpty():
        return recipes.withColumn("recipe", F.col("ids").cast("array<string>"))
    touched = (
        recipes.select(*ROW_KEY, F.explode("ids").alias("ids"))
        .join(clashing, "ids")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("ids").alias("clashes"))
    )
    return recipes.join(touched, list(ROW_KEY), "left").withColumn(
        "recipe",
        F.transform(
            F.arrays_zip("ids", "digests"),
            lambda c: F.when(F.array_contains("clashes", c["ids"]), F.hex(c["digests"])).otherwise(c["ids"].cast("string")),
        ),
    ).drop("clashes")


def mark_exact_copies(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """One row per row of ``docs`` that tells which row of its group of equal texts stays.

    Texts are equal if they are identical once each run of white space is one space;
    a null text equals an empty one. The row with the smallest doc_id stays, null ids
    last; of rows that repeat an id, the first in the table. Returns ROW_KEY, doc_id,
    keep_id, group_size, kept and text_sha256 (of the text so normalised).
    """
    recipes = verified_recipes(stored(text_recipes(docs, id_bits), "recipes"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *ROW_KEY))
    repeated = stored(
        recipes.groupBy("recipe").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1"),
        "repeated-recipes",
    )
    return recipes.join(repeated, "recipe", "left").select(
        *ROW_KEY,
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        (F.col("n").isNull() | F.struct(*ROW_KEY).eqNullSafe(F.struct(*(F.col(f"first.{k}").alias(k) for k in ROW_KEY)))).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return mark_exact_copies(read_table(spark, folder, "documents")).drop(*ROW_KEY)
