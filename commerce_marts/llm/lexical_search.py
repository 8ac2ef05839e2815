"""Ranked lexical search with the roles reversed: documents stream past an index of the queries.

The queries are few and known, the documents many. So the terms of the queries are indexed and
sent to all tasks, and each document's term counts are looked up in that index. Every task keeps
the best documents of each query in a heap of fixed size, and the heaps are merged at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.llm.tables import read_table, stored

#: ASCII letters and digits and all other characters make up terms; A-Z count as a-z.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Weight of a document's length in percent, see ``score``.
LENGTH_SHARE = 75
#: Bytes of a text whose terms are split off at once.
SLICE = 1 << 20


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in ``text`` (UTF-8); a null text has none."""
    text, counts, at = (text or b"").translate(_TERM_BYTES), Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + SLICE)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


class QueryIndex:
    """Terms of some queries and, for each term, the queries that have it and how often."""

    def __init__(self, texts: list[bytes | None]) -> None:
        self.n = len(texts)
        found: dict[bytes, list[tuple[int, int]]] = {}
        for query, text in enumerate(texts):
            for term, times in term_counts(text).items():
                found.setdefault(term, []).append((query, times))
        self.terms = {term: i for i, term in enumerate(found)}
        self.ends = np.cumsum([0, *map(len, found.values())])
        self.queries, self.times = np.array([x for places in found.values() for x in places], np.int64).reshape(-1, 2).T

    def __len__(self) -> int:
        return len(self.queries)

    def known(self, counts: Counter[bytes]) -> tuple[list[int], list[int]]:
        """Numbers and counts of those terms in ``counts`` that a query has."""
        both = counts.keys() & self.terms.keys()
        return [self.terms[t] for t in both], [counts[t] for t in both]

    def scores(self, terms: list[int], gains: np.ndarray) -> np.ndarray:
        """Each query's sum of the ``gains`` of ``terms``, repeated terms counted each time."""
        starts, lengths = self.ends[terms], np.diff(self.ends)[terms]
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        total = np.zeros(self.n, np.int64)
        np.add.at(total, self.queries[at], np.repeat(gains, lengths) * self.times[at])
        return total


def corpus_statistics(docs: DataFrame, index: QueryIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each term of ``index``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value.terms) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts = term_counts(text)
                totals[-2:] += bool(counts), counts.total()
                totals[shared.value.known(counts)[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(totals)], ["term", "n"])

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(len(index.terms) + 2, np.int64)
    for term, n in rows:  # as many as the index has terms
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def best_documents(docs: DataFrame, index: QueryIndex, k: int) -> DataFrame:
    """``query`` (its number in ``index``), rank, doc_id and score of the ``k`` best documents of each query."""
    n_docs, n_terms, holding = corpus_statistics(docs, index)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        heaps: list[list[tuple[int, bool, int]]] = [[] for _ in range(index.n)]
        least = np.ones(index.n, np.int64)  # a score has to reach it
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                counts = term_counts(text)
                terms, times = index.known(counts)
                if not terms:
                    continue
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * counts.total() * n_docs // n_terms
                tf = np.array(times, np.int64)
                scores = index.scores(terms, weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length)))
                for query in np.flatnonzero(scores >= least).tolist():
                    heap, entry = heaps[query], (int(scores[query]), doc_id is not None, -(doc_id or 0))
                    if len(heap) < k:
                        heappush(heap, entry)
                    else:
                        heappushpop(heap, entry)
                    if len(heap) == k:
                        least[query] = max(1, heap[0][0])
        rows = [(query, score, -doc_id if known else None) for query, heap in enumerate(heaps) for score, known, doc_id in heap]
        query, score, doc_id = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(score, pa.int64()), pa.array(doc_id, pa.int64())], ["query", "score", "doc_id"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    heaps = rows.mapInArrow(search, "query int, score long, doc_id long").withColumn("some", F.shiftright(F.spark_partition_id(), 8))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # First the heaps of 256 tasks each are merged, then what is left of them.
    some = heaps.withColumn("rank", F.row_number().over(Window.partitionBy("query", "some").orderBy(*order))).where(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, index_bytes: int = 16 << 20) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id (an integer) and text, ``items`` has item_id and text. A term that d of N
    documents hold, in documents of mean length L, adds log((N + 1) / (d + 1/2)) times a share of
    its occurrences t in the document: t / (t + 0.8 * (1/4 + 3/4 * length / L)), all in whole
    numbers. Only scores above 0 count, and of equal ones the smallest doc_id comes first, a null
    one last. Items without terms get no rows, and repeated items one list each.

    Items are taken in blocks of about ``index_bytes`` of text, and each block's index is sent to all
    tasks that read the documents.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, query int"
    results, block, size = [], [], 0

    def finish() -> None:
        found = best_documents(docs, QueryIndex([item["text"] for item in block]), k)
        names = docs.sparkSession.createDataFrame([(item["item_id"], i) for i, item in enumerate(block)], schema)
        results.append(stored(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "found-documents"))

    for item in items.toLocalIterator():
        block.append(item)
        size += len(item["text"] or b"")
        if size >= index_bytes:
            finish()
            block, size = [], 0
    if block or not results:
        finish()
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
