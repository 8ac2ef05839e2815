"""From raw documents to packed training sequences.

Each stage looks at all documents that the one before it kept. All but the last return the
columns of the documents unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.decontaminate import benchmark_overlap
from commerce_marts.llm.exact_dedup import mark_exact_copies
from commerce_marts.llm.language_id import identify_languages, train
from commerce_marts.llm.near_dedup import near_duplicate_groups
from commerce_marts.llm.packing import join_pieces, pack, tokenized_pieces
from commerce_marts.llm.tables import ROW_KEY, read_table, stored, with_row_key, without_rows


#: Languages of the corpus; documents in others go.
LANGUAGES = ("de", "en", "es", "fr")


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't in one of LANGUAGES, as those without text or without a letter.

    If no document has a label to learn from, all stay.
    """
    docs = with_row_key(docs)
    trees = train(docs)
    if trees is None:
        return docs.drop(*ROW_KEY)
    return without_rows(docs, identify_languages(docs, trees).where(~F.col("lang_pred").isin(*LANGUAGES)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs = with_row_key(docs)
    return without_rows(docs, mark_exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    docs = with_row_key(docs)
    return without_rows(docs, near_duplicate_groups(docs).where("not first"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    docs = with_row_key(docs)
    found = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return without_rows(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: their token ids, and which documents they hold."""
    return join_pieces(pack(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))))


STAGES = [
    ("language_id", keep_wanted_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
