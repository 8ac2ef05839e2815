"""Licence notices, found by a positional index of rare words.

The index holds, for each word of a notice, where it stands relative to the notice's key
phrase. Of each notice's words, the one found in the fewest texts is looked up first; only
texts that hold it are compared further. There, all words that point to the same place are
brought together, and a place counts if the key phrase stands there word by word.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.decontaminate import words
from commerce_marts.llm.tables import ROW_KEY, read_table, stored, with_row_key

#: Label, words before the key phrase, key phrase, words after it.
NOTICES = [
    ("cc-by", "licensed under", "cc by", ""),
    ("gpl", "licensed under the gnu", "general public license", "version"),
    ("reserved", "", "all rights reserved", ""),
    ("apache", "licensed under the", "apache license", "version"),
    ("cc-by-nc", "licensed under", "cc by nc", ""),
    ("cc-by-sa", "licensed under", "cc by sa", ""),
    ("lgpl", "licensed under the gnu", "lesser general public license", "version"),
    ("mit", "released under the", "mit license", ""),
    ("mpl", "subject to the terms of the", "mozilla public license", "version"),
]
BASE_LABELS = ("cc-by", "gpl", "reserved")
#: Words too common to tell notices from other text; key phrases keep theirs.
COMMON = {"of", "terms", "the", "to", "under"}


def notice_index() -> list[tuple[str, str, int, bool]]:
    """Word, label, place relative to the key phrase and whether the phrase holds it."""
    index = []
    for label, before, key, after in NOTICES:
        start, length = len(before.split()), len(key.split())
        for place, word in enumerate(f"{before} {key} {after}".split()):
            in_key = start <= place < start + length
            if in_key or word not in COMMON:
                index.append((word, label, place - start, in_key))
    return index


def find_notices(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licence notices in it.

    Returns ROW_KEY, doc_id, n_words and places: an array of label, start (in words from 0) and
    share (of the notice's indexed words that stand in their places), null if there is none.
    """
    index = notice_index()
    vocabulary = sorted({word for word, *_ in index})
    read = with_row_key(docs).select(*ROW_KEY, "doc_id", words(F.col("text")).alias("words"))
    placed = F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("place"))))
    read = stored(read.select(*ROW_KEY, "doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(placed).alias("found")), "licence-words")
    texts = read.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in texts.collect()}  # at most one row per indexed word
    rare = {min((w for w, at, _, in_key in index if at == label and in_key), key=lambda w: frequency.get(w, 0)) for label, *_ in NOTICES}
    holds_rare = reduce(lambda a, b: a | b, (F.array_contains("found.word", word) for word in sorted(rare)))
    postings = docs.sparkSession.createDataFrame(index, "word string, label string, relative int, in_key boolean")
    sizes = [(label, len(key.split()), sum(at == label for _, at, *_ in index)) for label, _, key, _ in NOTICES]
    needed = docs.sparkSession.createDataFrame(sizes, "label string, key_words long, all_words long")
    places = (
        read.where(holds_rare)
        .select(*ROW_KEY, F.explode("found").alias("f"))
        .select(*ROW_KEY, "f.*")
        .join(F.broadcast(postings), "word")
        .groupBy(*ROW_KEY, "label", (F.col("place") - F.col("relative")).alias("start"))
        .agg(F.count_if("in_key").alias("in_key"), F.count("*").alias("matched"))
        .join(F.broadcast(needed), "label")
        .where("in_key = key_words")
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("label", F.col("start").cast("long").alias("start"), (F.col("matched") / F.col("all_words")).alias("share")))).alias("places"))
    )
    return read.drop("found").join(places, list(ROW_KEY), "left")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    found = find_notices(read_table(spark, folder, "documents"))
    none = F.array().cast("array<struct<label: string, start: bigint, share: double>>")
    found = found.withColumn("places", F.coalesce("places", none))
    found = found.withColumn("base", F.filter("places", lambda p: p["label"].isin(*BASE_LABELS)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
    )
