"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Signatures are cut into bands, and documents that agree on a band are candidates.
Candidates are compared signature batch by signature batch; a pair is given up as soon
as its matches so far make a similarity at the threshold improbable. Survivors are
verified on their full shingle sets, so no link is wrong.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.components import components
from commerce_marts.llm.shingles import MinHash, shingle_set
from commerce_marts.llm.tables import ROW_KEY, hash_bits, keep_likely, maybe_set, read_table, stored, with_row_key

#: 24 bands of 4: two documents at a similarity of 0.85 miss all bands once in 50 million times, at 0.8 once in 300,000.
BANDS, ROWS, BATCH = 24, 4, 32
#: Texts whose shingles a task holds at once while reading.
SLICE = 500
#: Members of a candidate group that one task compares with as many others.
BLOCK = 512


def least_matches(threshold: float, miss: float, n: int = BANDS * ROWS, batch: int = BATCH) -> list[int]:
    """After each batch, the fewest matching places with which a pair stays.

    With a uniform prior, the similarity after m matches in k places is Beta(m + 1, k - m + 1)
    distributed, and reaches the threshold with the chance that a Binomial(k + 1, threshold)
    variable is at most m. Pairs for which that is below ``miss`` are given up.
    """
    needed = []
    for k in range(batch, n + 1, batch):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(k + 1, m) * threshold**m * (1 - threshold) ** (k + 1 - m)
        needed.append(m)
    return needed


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, SLICE) for batch in batches for start in range(0, len(batch), SLICE))


def hash_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The 64-bit hashes in every value of a binary column, without copying them."""
    found = []
    for chunk in column.chunks:
        _, ends, data = chunk.buffers()
        if len(chunk):
            ends = np.frombuffer(ends, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1].tolist()
            found += [np.frombuffer(data, np.uint8)[a:b].view(np.uint64) if b > a else np.empty(0, np.uint64) for a, b in zip(ends, ends[1:])]
    return found


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """ROW_KEY, doc_id, n_shingles, wording (a digest of the words), bands and signature per row."""
    minhash = MinHash(BANDS * ROWS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sizes, wordings, bands, signed = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text or b"", shingle_words)
                signature = minhash(shingles)
                sizes.append(len(shingles))
                wordings.append(hashlib.blake2b(b" ".join((text or b"").lower().split()), digest_size=16).digest())
                keys = [hashlib.blake2b(bytes([i]) + part.tobytes(), digest_size=8).digest() for i, part in enumerate(signature.reshape(BANDS, ROWS))]
                bands.append(np.frombuffer(b"".join(keys), np.int64) if len(shingles) else None)
                signed.append(signature.astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*ROW_KEY, "doc_id")), pa.array(sizes, pa.int64()), pa.array(wordings, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signed, pa.binary())],
                [*ROW_KEY, "doc_id", "n_shingles", "wording", "bands", "signature"],
            )

    rows = docs.select(*ROW_KEY, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(sign, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, doc_id long, n_shingles long, wording binary, bands array<long>, signature binary")


def candidate_groups(texts: DataFrame) -> DataFrame:
    """``id`` and ``root`` of the texts that share a band with another, directly or through others."""
    banded = texts.select("id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1").select("band", "low"), "shared-bands")
    likely = keep_likely(texts.select("id", "bands"), "bands", shared, "band").select("id", F.explode("bands").alias("band"))
    return components(likely.join(shared, "band").select(F.col("id").alias("a"), F.col("low").alias("b")))


def linker(threshold: float, miss: float) -> Callable[[pa.Table], pa.Table]:
    """A function that links the similar texts of two blocks of a candidate group.

    It returns a spanning forest, at most one link per text, not all pairs.
    """
    needed = least_matches(threshold, miss)

    def link(rows: pa.Table) -> pa.Table:
        ids = rows.column("id").to_numpy()
        block = rows.column("block").to_numpy()
        sets = hash_sets(rows.column("shingles"))
        sizes = np.array([len(x) for x in sets])
        signed = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)
        across = rows.column("first")[0].as_py() != rows.column("second")[0].as_py()
        root = list(range(len(ids)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        found = []
        for i in range(len(ids) - 1):
            others = np.arange(i + 1, len(ids))
            others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i]) - 1e-9]
            if across:
                others = others[block[others] != block[i]]
            matches = np.zeros(len(others), int)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches += (signed[others, part] == signed[i, part]).sum(axis=1)
                others, matches = others[matches >= least], matches[matches >= least]
            for j in others[np.argsort(-matches, kind="stable")].tolist():
                if top(i) != top(j):
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if both >= threshold * (sizes[i] + sizes[j] - both) - 1e-9:
                        root[top(i)] = top(j)
                        found.append((ids[i], ids[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """One row per row of ``docs`` (doc_id and text are used) with its group of near duplicates.

    Two documents are linked if the Jaccard similarity of their word shingles is at least
    ``threshold``. Returns ROW_KEY, doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, a null id last) and first (true for one row of each group).
    Texts without words have no shingles and are linked with nothing, not even each other.
    """
    docs = with_row_key(docs)
    signed = stored(signatures(docs, shingle_words), "signatures")
    texts = stored(
        signed.where("n_shingles > 0")
        .groupBy("wording")
        .agg(F.min(F.struct(*ROW_KEY)).alias("row"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .select(F.monotonically_increasing_id().alias("id"), "wording", "row.*", "bands", "signature"),
        "texts",
    )
    groups = candidate_groups(texts)
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = stored(
        groups.join(blocks, "root").join(texts, "id").select("id", "root", "blocks", *ROW_KEY, "signature", F.xxhash64(*ROW_KEY).alias("row_hash")),
        "candidates",
    )
    bits = hash_bits(members, "row_hash")
    likely = docs.where(maybe_set(bits, F.xxhash64(*ROW_KEY))).select(*ROW_KEY, F.col("text").cast("binary").alias("text"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            shingles = [shingle_set(text or b"", shingle_words).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ROW_KEY), pa.array(shingles, pa.binary())], [*ROW_KEY, "shingles"])

    sized = likely.mapInArrow(sets, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, shingles binary")
    own, other = F.col("block"), F.col("other")
    placed = (
        members.join(sized, list(ROW_KEY))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "root", "block", F.least(own, other).alias("first"), F.greatest(own, other).alias("second"), "signature", "shingles")
    )
    links = placed.groupBy("root", "first", "second").applyInArrow(linker(threshold, miss), "a long, b long")
    linked = components(links)
    grouped = texts.select("id", "wording").join(linked, "id", "left").select("wording", F.coalesce("root", "id").alias("root"))
    rows = stored(signed.select(*ROW_KEY, "doc_id", "n_shingles", "wording").join(grouped, "wording", "left").drop("wording"), "grouped")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *ROW_KEY))
    several = stored(rows.where("root is not null").groupBy("root").agg(least.alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"), "groups")
    return rows.join(several, "root", "left").select(
        *ROW_KEY,
        "doc_id",
        "n_shingles",
        F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        (F.col("least").isNull() | ((F.col("least")[ROW_KEY[0]] == F.col(ROW_KEY[0])) & (F.col("least")[ROW_KEY[1]] == F.col(ROW_KEY[1])))).alias("first"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, threshold=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
