"""Packing of tokenised documents into training sequences of fixed length.

Only lengths matter for packing, and there are at most ``capacity`` different ones. So the
number of pieces of each length is counted, and a linear program over configurations (sets
of lengths that fit one sequence) is solved on these counts by multiplicative weights: each
step prices the lengths by how well they are covered so far, and a knapsack dynamic program
finds the configurations of the highest price. The few pieces that fill no sequence any more
are packed best fit, and every piece looks up its place in the plan. Then the token ids are
brought together by sequence.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from commerce_marts.llm.tables import read_table, stored

CAPACITY, END_ID = 4096, 1
#: More than there are pieces of one length.
_RANKS = 1 << 44


def best_values(prices: np.ndarray) -> np.ndarray:
    """For every room up to the capacity, the first length of the best set that fits, 0 to leave a token empty.

    The best set has the highest total of ``prices[length]``; what room it leaves is filled in the same
    way. The last index of ``prices`` is the capacity. A length may be used again and again.
    """
    capacity = len(prices) - 1
    values = np.where(prices > 0, prices, -np.inf).astype(np.float32)
    values[0] = 0  # a token of room left empty is worth nothing
    best, chosen = np.zeros(capacity + 1, np.float32), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = values[1 : room + 1] + best[room - 1 :: -1]
        i = totals.argmax()
        if totals[i] > best[room - 1]:
            best[room], chosen[room] = totals[i], i + 1
        else:
            best[room] = best[room - 1]
    return chosen


def solve_mixture(left: np.ndarray) -> list[tuple[list[int], int]]:
    """Configurations and how often to use each, in whole numbers; lowers ``left`` accordingly.

    A length starts at a price in proportion to it and a little more if it is long, so that long
    pieces, which fit fewer others, are placed first. Each step goes through the lengths, longest
    first, and takes the best configuration with each of them for half of the pieces that it can
    still get, if it leaves no room empty. Then it lowers the prices of what it covered. It ends
    when no such configuration is found any more.
    """
    capacity, need = len(left) - 1, np.maximum(left, 1)
    share = np.arange(len(left)) / len(left)
    prices = share * (1 + share / 5)
    mixture, found = [], True
    while found:
        found, before = False, left.copy()
        chosen = best_values(np.where(left > 0, prices, 0)).tolist()
        for length in np.flatnonzero(left)[::-1].tolist():
            configuration, room = [length], capacity - length
            while room and chosen[room]:
                configuration.append(chosen[room])
                room -= chosen[room]
            uses = Counter(configuration)
            times = 0 if room else -(-min(int(left[x]) // n for x, n in uses.items()) // 2)
            if times:
                found = True
                mixture.append((configuration, times))
                for x, n in uses.items():
                    left[x] -= times * n
        prices *= np.exp(-0.1 * (before - left) / need)
    return mixture


def best_fit(left: np.ndarray, at_once: int = 20_000) -> list[tuple[list[int], int]]:
    """Pack ``left[length]`` pieces, longest first, each where the least room is left.

    Of more than ``at_once`` pieces, equal shares of every length are packed alike, so the
    work depends on the number of lengths only.
    """
    capacity, packed, left = len(left) - 1, [], left.copy()
    while left.any():
        alike = min(max(1, int(left.sum()) // at_once), int(left.max()))
        by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        for length in range(capacity, 0, -1):
            for _ in range(int(left[length]) // alike):
                room = next((r for r in range(length, capacity) if by_room[r]), capacity)
                sequence = by_room[room].pop() if by_room[room] else []
                if not sequence:
                    packed.append((sequence, alike))
                sequence.append(length)
                by_room[room - length].append(sequence)
        left %= alike
    return packed


def packing_plan(counts: np.ndarray, capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go.

    ``counts[length]`` is the number of pieces. Row by row, the pieces of ``length`` with ranks
    from ``first`` on are dealt ``times`` sequences from ``sequence`` on, one each, at ``offset``.
    The plan has some rows per step and length, however many pieces there are.
    """
    left = counts.astype(np.int64).copy()
    mixture = [([capacity], int(left[capacity]))]
    left[capacity] = 0
    mixture += solve_mixture(left)
    mixture += best_fit(left)
    rows, sequence, used = [], 0, np.zeros(capacity + 1, np.int64)
    for configuration, times in mixture:
        offset = 0
        for length in configuration:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of something else than Latin letters and single full stops or commas; words end at ASCII white space.
_ODD_WORD = rf"(?<!\S)((?:[{_LATIN}]++|[.,](?![.,]))*+\S+)"


class TokenIds(dict):
    """Token ids (little-endian, 32 bits each) of texts; the ids of odd words are found once each.

    The tokenizer drops white space, never joins what stands on either side of it, and marks the
    end of every word. Latin words with plain punctuation, which make up most of a text, take a
    short cut: their bytes and a space for the end are merged by the same ranks in one call.
    """

    def __init__(self, definition: str, special: bool, most: int = 1 << 17) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special
        self.most = most
        # In the vocabulary, printable bytes stand for themselves and others for the characters from 256 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        model, ranks = json.loads(definition)["model"], {}
        for piece, i in model["vocab"].items():
            word, end = piece.removesuffix("</w>"), piece.endswith("</w>")
            if set(word) <= byte.keys() and not piece.startswith("<|"):
                ranks[bytes(map(byte.get, word)) + b" " * end] = i
        self.plain = tiktoken.Encoding("words", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})
        self.split = re.compile(_ODD_WORD, re.ASCII).split

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) < 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        found = []
        for i, part in enumerate(self.split(text)):
            if i % 2:
                found.append(self[part])
            elif part and (words := part.lower().replace(".", " . ").replace(",", " , ").split()):
                found.append(array("I", self.plain.encode_ordinary(" ".join(words) + " ")).tobytes())
        return b"".join(found)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, special: bool = True) -> DataFrame:
    """doc_id, piece, start, length, alike and ids of every piece of ``docs`` (doc_id, text).

    A document is its tokens and then END_ID; a null text counts as empty. Documents over
    ``capacity`` tokens are cut into pieces of that length, the last one may be shorter. ``ids``
    holds the token ids (little-endian, 32 bits each), compressed with zstd for moving them, and
    ``alike`` counts the pieces of the same length that came before in the same task. The tokenizer
    must be one that drops white space and marks the ends of words. With ``special``, the names
    of special tokens in a text become these tokens, else ordinary ones.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, seen = TokenIds(definition.value, special), array("I", [END_ID]).tobytes(), [0] * (capacity + 1)
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column("text")):
                tokens = ids.of_text(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[start : start + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, start // 4, length, seen[length]))
                    seen[length] += 1
                    parts.append(pa.compress(part, "zstd", asbytes=True))
            row, piece, *others = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, others), pa.array(parts, pa.binary())],
                ["doc_id", "piece", "start", "length", "alike", "ids"],
            )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(tokenize, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, alike long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """What ``tokenized_pieces`` returns, with the sequence and the offset at which each piece is put.

    Sequences are filled from 0 without gaps. An empty table stays empty. Pieces of one length are
    numbered through all tasks, so each knows its place in the plan and is moved only once, later.
    """
    pieces = stored(pieces.withColumn("task", F.spark_partition_id()), "pieces")
    tallies = pieces.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tallies.withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0).cast("long")))
    starts = stored(starts.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "start"))).alias("starts")), "starts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    plan = packing_plan(counts, capacity)
    # Looked up by length and rank in one number.
    keys = plan["length"].to_numpy() * _RANKS + plan["first"].to_numpy()
    shared = pieces.sparkSession.sparkContext.broadcast((keys, plan["sequence"].to_numpy(), plan["offset"].to_numpy()))
    ranked = pieces.join(starts, "task").withColumn("rank", F.col("alike") + F.element_at("starts", F.col("length")))
    kept = [("doc_id", pieces.schema["doc_id"].dataType.simpleString()), ("piece", "int"), ("start", "long"), ("length", "long"), ("ids", "binary")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequence, offset = shared.value
        for batch in batches:
            own = batch.column("length").to_numpy() * _RANKS + batch.column("rank").to_numpy()
            at = np.searchsorted(keys, own, "right") - 1
            columns = [*(batch.column(name) for name, _ in kept), pa.array(sequence[at] + own - keys[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, [*(name for name, _ in kept), "sequence_id", "offset"])

    return ranked.select(*(name for name, _ in kept), "rank").mapInArrow(place, ", ".join(map(" ".join, kept)) + ", sequence_id long, offset long")


def join_pieces(placed: DataFrame) -> DataFrame:
    """The sequences: sequence_id, ids and pieces, from what ``pack`` returns for ``tokenized_pieces``.

    ``ids`` holds the token ids (little-endian, 32 bits each) of all pieces of a sequence, one after
    another; ``pieces`` tells doc_id, piece, start, length and offset of each.
    """
    fields = ["doc_id", "piece", "start", "length", "offset"]
    schema = placed.select("sequence_id", "ids", F.array(F.struct(*fields)).alias("pieces")).schema
    arrow = to_arrow_schema(schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        sequences = (
            {
                "sequence_id": sequence,
                "ids": b"".join(pa.decompress(p["ids"], 4 * p["length"], "zstd", asbytes=True) for p in pieces),
                "pieces": [{f: p[f] for f in fields} for p in pieces],
            }
            for sequence, group in itertools.groupby(rows, itemgetter("sequence_id"))
            for pieces in (list(group),)
        )
        for some in itertools.batched(sequences, 512):
            yield pa.RecordBatch.from_pylist(list(some), arrow)

    return placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(join, schema)


def packed_sequences(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` (doc_id, text) as written training sequences of CAPACITY tokens, see ``join_pieces``."""
    return stored(join_pieces(pack(tokenized_pieces(docs, tokenizer_file))), "sequences", compression="zstd")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens, and a checksum of the ids found there."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = packed_sequences(read_table(spark, folder, "documents"), tokenizer)
    ids = F.substring("ids", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.piece", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "p.offset"
    )
