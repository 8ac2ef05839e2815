"""K-means in whole numbers, with a matrix of dot products that is kept up to date.

Vectors and centroids have integer components, so no sum depends on the order of its terms. Each
vector keeps its dot products with all centroids. When centroids move, only the components that
changed are multiplied and added, and the nearest centroid follows from the products alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.tables import read_table, stored

SCHEMA = "vec_id {}, components array<long>, products array<long>, cluster int, distance long"


def whole_vectors(table: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and ``components``, floor(``scale`` * x) for every x, of the usable rows of ``table``.

    Usable are rows whose ``embedding`` has exactly ``size`` components, all of them finite.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return table.where((F.size("embedding") == size) & finite).select("vec_id", whole.alias("components"))


def reassign(state: DataFrame, changes: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``state`` after its centroids changed by ``changes`` to ``centroids``.

    Every vector goes to the nearest centroid, of several to the first.
    """

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("components").flatten().to_numpy().reshape(len(batch), -1)
            products = batch.column("products").flatten().to_numpy().reshape(len(batch), -1).copy()
            for i, change in enumerate(changes):
                moved = np.flatnonzero(change)
                products[:, i] += vectors[:, moved] @ change[moved]
            apart = (centroids * centroids).sum(axis=1) - 2 * products
            cluster = apart.argmin(axis=1)
            distance = (vectors * vectors).sum(axis=1) + apart[np.arange(len(batch)), cluster]
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(centroids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("components"), pa.ListArray.from_arrays(offsets, products.reshape(-1)), pa.array(cluster, pa.int32()), pa.array(distance)],
                ["vec_id", "components", "products", "cluster", "distance"],
            )

    return state.select("vec_id", "components", "products").mapInArrow(update, SCHEMA.format(state.schema["vec_id"].dataType.simpleString()))


def cluster_vectors(vectors: DataFrame, starts: Sequence[Sequence[int]], rounds: int) -> DataFrame:
    """The nearest centroid of every vector after ``rounds`` of k-means from the centroids ``starts``.

    ``vectors`` has vec_id and ``components`` (integers). In a round every vector goes to its
    nearest centroid, and a centroid with vectors moves to the floor of their mean. Returns vec_id,
    cluster, distance (squared), cluster_inertia and inertia (sums of it) and ``centroid``. Repeated
    vectors count each time. Squared distances have to stay below 2**63. Without ``starts`` there are
    no clusters and no rows.
    """
    spark = vectors.sparkSession
    if not starts:
        return vectors.limit(0).selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "components centroid")
    centroids = np.array(starts, np.int64).reshape(len(starts), -1)
    changes, state = centroids, vectors.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(starts)))
    for left in range(rounds, -1, -1):
        # Kept on the executors; what a lost one held is computed again from the vectors.
        before, state = state, reassign(state, changes, centroids).persist()
        width = range(centroids.shape[1])
        totals = state.groupBy("cluster").agg(F.count("*"), F.sum("distance"), *(F.sum(F.col("components")[i]) for i in width)).collect()
        before.unpersist()
        moved = centroids.copy()
        for cluster, n, _, *sums in totals:
            moved[cluster] = [total // n for total in sums]
        changes = moved - centroids
        if not left or not changes.any():
            break
        centroids = moved
    inertia = sum(row[2] for row in totals)
    ends = spark.createDataFrame(
        [(row[0], row[2], inertia, centroids[row[0]].tolist()) for row in totals],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    found = stored(state.select("vec_id", "cluster", "distance"), "clusters")
    state.unpersist()
    return found.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def first_by_hash(vectors: DataFrame, seed: str, n: int) -> list[list[int]]:
    """The components of the ``n`` vectors with the smallest SHA-256 of ``seed`` and vec_id; a null id is empty text."""
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [row["components"] for row in vectors.orderBy(digest, "components").limit(n).collect()]


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with the exact spread of each."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), size=64, scale=1024)
    found = cluster_vectors(vectors, first_by_hash(vectors, "3:", 8), rounds=10)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
