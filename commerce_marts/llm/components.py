"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.llm.tables import stored


def _downwards(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every node of ``links`` (a long, b long).

    Each pass ties the neighbours of a node to the smallest of them, first those above
    the node, then those below. The number of passes grows with the logarithm of the
    number of nodes. Every pass is written, so that plans stay short.
    """
    edges, before = stored(_downwards(links), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = _downwards(above)
        least = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(least, "a").select("b", "low").union(least.select("a", "low")).toDF("a", "b")
        edges = stored(_downwards(below), "links")
