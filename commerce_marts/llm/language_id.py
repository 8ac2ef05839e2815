"""Language identification by prediction by partial matching.

For every language, a tree of byte contexts of varying length holds how often each byte
followed. A text's code length in a language is the sum of its bytes' costs: a byte that
never followed a context pays for an escape to the next shorter one. The trees are fitted
once and then frozen, so the costs are one table, and the language of the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.tables import ROW_KEY, read_table, with_row_key

UNKNOWN = "und"
_START = b"\n\n\n"


@dataclass
class ContextTrees:
    """Frozen costs: ``bits[row * size + byte]`` holds one cost per language."""

    languages: list[str]
    symbols: np.ndarray  # of each byte value; 0: not seen in training
    size: int  # number of symbols
    short: np.ndarray  # row of the context of two symbols, or of a shorter one
    long: np.ndarray  # row of the context of three symbols, or -1
    bits: np.ndarray

    def code_lengths(self, text: bytes, block: int = 1 << 18) -> np.ndarray:
        """Bits that ``text`` takes in each language."""
        seen = self.symbols[np.frombuffer(_START + text.lower(), np.uint8)]
        total = np.zeros(len(self.languages))
        for i in range(0, len(seen) - 3, block):
            s = seen[i : i + block + 3]
            pairs = s[:-1] * self.size + s[1:]
            rows = self.long[self.short[pairs[:-2]] * self.size + s[2:-1]]
            rows = np.where(rows < 0, self.short[pairs[1:-1]], rows)
            total += self.bits[rows * self.size + s[3:]].sum(axis=0, dtype=float)
        return total


def fit_trees(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray, table_bytes: int) -> ContextTrees:
    """Trees from counts of four-byte runs (big-endian ``grams``) by index of language.

    Contexts of three bytes are kept, most frequent first, while the table of costs stays
    below ``table_bytes``; a context of two or fewer bytes is kept if it occurred.
    """
    parts = grams.astype(">u4").view(np.uint8).reshape(-1, 4)
    symbols = np.zeros(256, np.int64)
    used = np.unique(parts)
    symbols[used] = np.arange(1, len(used) + 1)
    a, b, c, d = symbols[parts].T
    size, n = len(used) + 1, len(languages)

    def followed(context: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """Counts by kept context, next symbol and language."""
        at = np.minimum(np.searchsorted(kept, context), len(kept) - 1)
        ok = kept[at] == context
        return np.bincount((at[ok] * size + d[ok]) * n + language[ok], counts[ok], len(kept) * size * n).reshape(-1, size, n)

    def chances(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Chance of each symbol; an escape weighs as much as the number of different symbols seen."""
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        here = np.where(seen > 0, seen, kinds * shorter) / np.maximum(total + kinds, 1)
        return np.where(total > 0, here, shorter).astype(np.float32)

    none = np.zeros(len(d), np.int64)
    zero = chances(followed(none, np.zeros(1, np.int64)), np.full((1, size, n), 1 / 256, np.float32))
    ones = np.unique(c)
    one = chances(followed(c, ones), zero)
    twos = np.unique(b * size + c)
    two = chances(followed(b * size + c, twos), one[np.searchsorted(ones, twos % size)])
    context = (a * size + b) * size + c
    threes, at = np.unique(context, return_inverse=True)
    often = np.bincount(at, counts)
    room = max(1, table_bytes // (4 * size * n) - len(twos) - len(ones) - 1)
    threes = np.sort(threes[np.argsort(-often, kind="stable")[:room]])
    three = chances(followed(context, threes), two[np.searchsorted(twos, threes % size**2)])
    rows = np.concatenate([zero, one, two, three])
    short = np.zeros((size, size), np.int64)
    short[:, ones] = np.arange(1, len(ones) + 1)
    short.reshape(-1)[twos] = np.arange(len(twos)) + 1 + len(ones)
    long = np.full((1 + len(ones) + len(twos), size), -1, np.int64)
    pair = short.reshape(-1)[threes // size]
    long[pair, threes % size] = np.arange(len(threes)) + 1 + len(ones) + len(twos)
    long[: 1 + len(ones)] = -1
    return ContextTrees(languages, symbols, size, short.reshape(-1), long.reshape(-1), -np.log2(rows).reshape(-1, n))


def train(labelled: DataFrame, texts_per_language: int = 3000, table_bytes: int = 24 << 20) -> ContextTrees | None:
    """Trees fitted on ``labelled`` (doc_id, text, lang); None if it has no rows.

    About ``texts_per_language`` whole texts of each language are used, chosen by a hash of
    doc_id. What reaches the driver is bounded by them, not by the size of the table.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, texts_per_language / sizes[lang])))
    place = F.create_map(*(F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.where(chance < share[F.col("lang")]).select(place[F.col("lang")].alias("language"), F.col("text").cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("language").to_numpy()
            texts = batch.column("text").to_pylist()
            for language in np.unique(languages):
                joined = b"".join(_START + texts[i].lower() for i in np.flatnonzero(languages == language))
                grams, n = np.unique(np.ndarray((len(joined) - 3,), ">u4", joined, strides=(1,)).astype(np.int64), return_counts=True) if len(joined) > 3 else (np.empty(0, np.int64),) * 2
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), language), pa.int32()), pa.array(grams), pa.array(n, pa.int64())], ["language", "gram", "n"])

    counted = chosen.mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not counted.num_rows:
        return None
    return fit_trees(languages, *(counted.column(c).to_numpy() for c in ("language", "gram", "n")), table_bytes)


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """ROW_KEY, doc_id, lang_pred and score (0 to 1) for every row of ``docs``.

    Only ``text`` is looked at. A null text or one without a letter is ``und`` with score 0,
    and so is every text if ``trees`` is None. The score is the language's share of the
    texts' probabilities under all languages; of equally probable ones, the first by name wins.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value
        for batch in batches:
            names, scores = [], []
            for text in (value.as_py() for value in batch.column("text")):
                name, score = UNKNOWN, 0.0
                if text and trees and any(map(str.isalpha, text.decode("utf-8", "replace"))):
                    bits = trees.code_lengths(text)
                    best = int(bits.argmin())
                    name, score = trees.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*ROW_KEY, "doc_id")), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*ROW_KEY, "doc_id", "lang_pred", "score"],
            )

    rows = with_row_key(docs).select(*ROW_KEY, "doc_id", F.col("text").cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, doc_id {id_type}, lang_pred string, score double")


def held_out() -> Column:
    """One document in five, by the checksum of its id; never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of four documents in five."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
