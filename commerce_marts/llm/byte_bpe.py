"""Byte-level BPE: texts to token ids and back.

A pattern cuts a text into words, and the bytes of each word are merged pair by pair, always
the leftmost pair of the lowest rank. Spark's higher-order functions do the merging, once for
every different word: for the most frequent words of all texts first, and for the others in the
block of texts in which they occur.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.tables import read_table, stored

#: Where words start and end; the vocabulary was made for this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merging in Spark takes time with the square of a word's length; longer ones are merged with a heap.
LONGEST = 128
#: Bytes of text that are numbered, and whose rare words are merged, together.
BLOCK = 1 << 22
BUCKETS = 1 << 16
#: Merges are compared by rank * PLACES + place in the word.
PLACES = 1 << 20


ID_LISTS = pa.list_(pa.int32())


def flat(column: pa.ChunkedArray) -> pa.Array:
    """The elements of all lists in ``column``."""
    return pc.list_flatten(column).combine_chunks()


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a vocabulary file and their ranks, which are also their token ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The pieces of ``word``, in time that hardly grows faster than its length."""
    n = len(word)
    after, before = [*range(1, n + 1), n], list(range(-1, n))

    def pair(at: int) -> list[tuple[int, int, int, int]]:
        cut = after[at]
        rank = ranks.get(word[at : after[cut]]) if cut < n else None
        return [] if rank is None else [(rank, at, cut, after[cut])]

    found = [x for at in range(n) for x in pair(at)]
    heapify(found)
    while found:
        _, at, cut, end = heappop(found)
        if after[at] == cut and after[cut] == end:
            after[at], after[cut], before[end] = end, -1, at
            for x in (*(pair(before[at]) if at else ()), *pair(at)):
                heappush(found, x)
    parts, at = [], 0
    while at < n:
        parts.append(word[at : after[at]])
        at = after[at]
    return parts


class WordNumbers(dict):
    """Numbers (32 bits each) of the words in what stands between two spaces, found once each.

    Words have the numbers in ``common``, and those not in it the next ones, in ``own``. A space
    followed by another character than white space starts a word, so texts can be cut there.
    """

    def __init__(self, common: dict[bytes, bytes], ranks: dict[bytes, int]) -> None:
        self.common, self.ranks, self.own = common, ranks, {}
        self.words = regex.compile(PATTERN).findall
        self.rare: list[str] = []

    def start_block(self) -> None:
        """Forget the numbers in ``own``."""
        for part in self.rare:
            self.pop(part, None)
        self.rare, self.own = [], {}
        if len(self) > 1 << 16:
            self.clear()

    def number(self, word: bytes) -> bytes:
        return self.common.get(word) or self.own.setdefault(word, (len(self.common) + len(self.own)).to_bytes(4, "little"))

    def of_words(self, text: str) -> bytes:
        words = [word.encode() for word in self.words(text)]
        if len(text) > LONGEST // 4:
            words = [part for word in words for part in ([word] if len(word) <= LONGEST else merge_with_heap(word, self.ranks))]
        return b"".join(map(self.number, words))

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace():
            raise LookupError
        own, word = len(self.own), part.rstrip(".,")
        if len(part) > LONGEST // 4 or not word.isalpha():
            numbers = self.of_words(" " + part)
        else:  # what the pattern would find, but faster
            numbers = self.number(b" " + word.encode()) + (self.number(part[len(word) :].encode()) if part != word else b"")
        if len(self.own) > own or not self.common:
            self.rare.append(part)
        self[part] = numbers
        return numbers

    def of_text(self, text: str) -> bytes:
        first, *parts = text.split(" ")
        try:
            return self.of_words(first) + b"".join(map(self.__getitem__, parts))
        except LookupError:  # white space after a space
            return self.of_words(text)


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The rows of ``batches`` in runs of about ``size`` bytes of text, and their texts."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        run = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                block = batch.slice(start, end - start)
                yield block, [text or "" for text in block.column("text").to_pylist()]


def rank_table(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """All ranks as one literal: an array of small maps, in which a piece is found by its checksum."""
    pieces = spark.createDataFrame(pa.table({"piece": pa.array(ranks, pa.binary()), "rank": pa.array(ranks.values(), pa.int32())}))
    maps = pieces.groupBy((F.crc32("piece") % BUCKETS).alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("piece", "rank"))).alias("ranks"))
    ordered = F.array_sort(F.collect_list(F.struct("id", "ranks")), lambda a, b: (a["id"] - b["id"]).cast("int"))
    return spark.range(BUCKETS).join(maps, "id", "left").agg(F.transform(ordered, lambda x: x["ranks"]).alias("ranks")).scalar()


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed only once."""
    return F.aggregate(F.array(F.lit(0)), value, lambda kept, _: kept, body)


def token_ids(word: Column, table: Column) -> Column:
    """Ids of ``word`` (binary, not empty) as an array; ``table`` comes from ``rank_table``.

    The fold starts with a cut after every byte and takes out one cut in each step. A cut is a
    number: the rank of what it would join, times PLACES, plus its place in the word.
    """
    length, none = F.length(word), F.lit(1 << 30)

    def rank(start: Column, end: Column) -> Column:
        piece = F.substring(word, start + 1, end - start)
        return F.coalesce(F.element_at(F.get(table, (F.crc32(piece) % BUCKETS).cast("int")), piece), none)

    def cut(start: Column, at: Column, end: Column) -> Column:
        return rank(start, end).cast("long") * PLACES + at

    def place(cuts: Column, i: Column, beyond: Column) -> Column:
        return F.coalesce((F.get(cuts, i) % PLACES).cast("int"), beyond)

    def without(cuts: Column, least: Column) -> Column:
        def kept(c: Column, i: Column) -> Column:
            return (
                F.when(c == least, F.lit(None))
                .when(F.get(cuts, i + 1) == least, cut(place(cuts, i - 1, F.lit(0)), c % PLACES, place(cuts, i + 2, length)))
                .when(F.get(cuts, i - 1) == least, cut(place(cuts, i - 2, F.lit(0)), c % PLACES, place(cuts, i + 1, length)))
                .otherwise(c)
            )

        return F.filter(F.transform(cuts, kept), lambda c: c.isNotNull())

    def merge(cuts: Column, _: Column) -> Column:
        return bound(F.array_min(cuts), lambda least: F.when(least < none.cast("long") * PLACES, without(cuts, least)).otherwise(cuts))

    def pieces(cuts: Column) -> Column:
        ends = F.concat(F.transform(cuts, lambda c: (c % PLACES).cast("int")), F.array(length))
        return bound(ends, lambda ends: F.transform(ends, lambda end, i: rank(F.coalesce(F.get(ends, i - 1), F.lit(0)), end)))

    steps = F.sequence(F.lit(2), length)
    cuts = F.transform(F.sequence(F.lit(1), length - 1), lambda i: cut(i - 1, i, i + 1))
    whole = rank(F.lit(0), length)
    return F.when(whole < none, F.array(whole)).otherwise(bound(F.aggregate(steps, cuts, merge), pieces))


def frequent_words(texts: DataFrame, ranks: dict[bytes, int], most: int) -> DataFrame:
    """The words that occur most often in ``texts`` (text), at most ``most``, in arrays ``own``."""
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordNumbers({}, shared.value)
        for _, texts in blocks(batches, BLOCK):
            found = np.frombuffer(b"".join(map(words.of_text, texts)), "<i4")
            yield pa.RecordBatch.from_arrays([pa.array(words.own, pa.binary()), pa.array(np.bincount(found, minlength=len(words.own)))], ["word", "n"])
            words.start_block()

    counts = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts.select("word", F.floor(8 * F.log2("n")).alias("level")), "word-counts")
    level, room = 1 << 10, most
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):  # some hundred levels
        room -= row["count"]
        if room < 0:
            break
        level = row["level"]
    words = counts.where(F.col("level") >= level).groupBy(F.crc32("word") % 256).agg(F.collect_list("word").alias("own"))
    return words.select("own").repartition(64)  # a number of tasks for the work of merging, not for the bytes


def with_ids(blocks: DataFrame, table: Column) -> DataFrame:
    """``blocks`` with the ids of each word in the array ``own``."""
    # The table is copied for every row, so a row has to hold many words.
    return blocks.withColumn("table", table).withColumn("ids", F.transform("own", lambda word: token_ids(word, F.col("table")))).drop("table")


def pieces_by_id(ranks: dict[bytes, int]) -> pa.Array:
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return pa.array(pieces, pa.binary())


def join_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The bytes that each list of ``ids`` stands for."""
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces.take(ids.flatten())), b"")


def encode(docs: DataFrame, rank_file: str, remembered: int = 1 << 18, decoded: bool = False) -> DataFrame:
    """doc_id and ``ids``, the token ids of the text, for every row of ``docs`` (doc_id, text).

    With ``decoded``, also the bytes that the ids decode to, so that they can be checked at once.

    A null text counts as empty and has no ids. Nothing in a text is taken for a special token.
    Up to ``remembered`` frequent words are merged beforehand; the result doesn't depend on it.
    """
    spark, ranks = docs.sparkSession, read_ranks(rank_file)
    docs, table = docs.select("doc_id", "text"), rank_table(spark, ranks)
    common = with_ids(frequent_words(docs, ranks, remembered), table).toArrow()
    common_words = spark.sparkContext.broadcast(({word: i.to_bytes(4, "little") for i, word in enumerate(flat(common.column("own")).to_pylist())}, ranks))
    common_ids = spark.sparkContext.broadcast((flat(common.column("ids")).cast(ID_LISTS), pieces_by_id(ranks)))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordNumbers(*common_words.value)
        for block, texts in blocks(batches, BLOCK):
            columns = (block.column("doc_id"), pa.array(map(words.of_text, texts), pa.binary()), pa.array(words.own, pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], c) for c in columns], ["doc_id", "numbers", "own"])
            words.start_block()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, pieces = common_ids.value
        for batch in batches:
            for row in range(len(batch)):
                doc_id, numbers, own = (batch.column(c).slice(row, 1).flatten() for c in ("doc_id", "numbers", "ids"))
                of_words = pa.concat_arrays([common, own.cast(ID_LISTS)])
                for start in range(0, len(doc_id), 256):
                    some = numbers.slice(start, 256)
                    found = of_words.take(pa.array(np.frombuffer(b"".join(some.to_pylist()), "<i4")))
                    ends = np.concatenate([[0], np.cumsum(pc.binary_length(some).to_numpy() // 4)])
                    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy())])[ends]
                    ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found.flatten())
                    columns = [doc_id.slice(start, 256), ids, *([join_pieces(ids, pieces)] if decoded else [])]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    numbered = docs.mapInArrow(number, f"doc_id array<{id_type}>, numbers array<binary>, own array<binary>")
    return with_ids(numbered, table).drop("own").mapInArrow(assemble, f"doc_id {id_type}, ids array<int>{', decoded binary' if decoded else ''}")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for in the column ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces_by_id(read_ranks(rank_file)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, join_pieces(batch.column("ids"), shared.value)], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(join, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and checksums of its ids and of what they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = encode(read_table(spark, folder, "documents"), rank_file, decoded=True)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
