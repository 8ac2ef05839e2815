"""Benchmark passages in training documents, found by winnowing.

Each text is reduced to fingerprints: the smallest hash of ``GRAM`` consecutive words in
every window of ``WINDOW`` words. Two texts that share a window share its fingerprint, so
no shared window is missed. Shared fingerprints are then extended word by word. Everything
is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.tables import ROW_KEY, hash_bits, keep_likely, read_table, stored, with_row_key

WINDOW, GRAM = 13, 6
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Whatever isn't a word: ASCII other than digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(text, _UPPER, _UPPER.lower())
    return F.coalesce(F.array_remove(F.split(lowered, _BETWEEN), ""), F.array().cast("array<string>"))


def grams(words: Column, hashes: Column, size: int) -> Column:
    """A hash of each run of ``size`` words, from the hashes of the words."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(size))),
    )
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<long>"))


def with_winnowed(df: DataFrame, grams: str, name: str) -> DataFrame:
    """Add ``name``: the smallest of ``grams`` in every window.

    The minimum of a window comes from those of two overlapping halves, found the same way.
    """
    width, wide = 1, WINDOW - GRAM + 1
    df = df.withColumn(name, F.col(grams))
    while width < wide:
        step = min(width, wide - width)
        df = df.withColumn(name, F.transform(name, lambda h, i: F.least(h, F.get(name, i + step))))
        width += step
    whole = F.slice(name, F.lit(1), F.size(name) - (wide - 1))
    return df.withColumn(name, F.when(F.size(name) >= wide, whole).otherwise(F.array().cast("array<long>")))


def benchmark_marks(items: DataFrame) -> DataFrame:
    """Fingerprints of ``items`` (item, words): size, hash, item and position of each.

    An item shorter than a window has one: the hash of its first words.
    """
    hashed = items.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    long = hashed.where(F.size("words") >= WINDOW).withColumn("grams", grams(F.col("words"), F.col("hashes"), GRAM))
    # Written first: a filter on computed minima would have them computed anew at every step.
    long = stored(with_winnowed(long, "grams", "least"), "item-minima").select("item", "least", F.posexplode("grams").alias("at", "hash"))
    long = long.where(F.array_contains("least", F.col("hash"))).select(F.lit(GRAM).alias("size"), "hash", "item", "at")
    short = hashed.where((F.size("words") > 0) & (F.size("words") < WINDOW))
    first = F.coalesce(*(F.when(F.size("words") >= n, F.xxhash64(*(F.get("hashes", F.lit(j)) for j in range(n)))) for n in range(GRAM, 0, -1)))
    return long.union(short.select(F.least(F.size("words"), F.lit(GRAM)), first, "item", F.lit(0)))


def with_shared_words(laid: DataFrame) -> DataFrame:
    """Add ``hit``: places in ``words`` inside windows that equal ``item_words`` laid at ``shift``."""
    place = F.col("shift")
    need = F.least(F.lit(WINDOW), F.size("item_words"))
    # One letter per item word: y if the document has the same word there.
    same = F.transform("item_words", lambda w, j: F.when(F.get("words", place + j) == w, "y").otherwise("n"))
    whole = F.filter(F.sequence(F.lit(0), F.size("item_words") - need), lambda s: F.substr("same", s + 1, need) == F.repeat(F.lit("y"), need))
    hit = F.flatten(F.transform("starts", lambda s: F.sequence(place + s, place + s + need - 1)))
    return laid.withColumn("same", F.array_join(same, "")).withColumn("starts", whole).withColumn("hit", F.array_distinct(hit))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    A document word is hit if it lies in an occurrence of a window of an item: WINDOW
    consecutive words, or all words of a shorter item. Returns ROW_KEY, doc_id, n_words,
    n_hit, items (ids of the items with occurring windows, sorted as text) and contaminated
    (hit words make up ``least_share`` or more). Null texts have no words; items without an
    id or words match nothing.
    """
    items = stored(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).distinct()
        .withColumn("item", F.monotonically_increasing_id()),
        "items",
    )
    marks = stored(benchmark_marks(items), "marks")
    sizes = sorted(r["size"] for r in marks.select("size").distinct().collect())  # at most GRAM values
    short = sorted(r["n"] for r in items.where((F.size("words") > 0) & (F.size("words") < WINDOW)).select(F.least(F.size("words"), F.lit(GRAM)).alias("n")).distinct().collect())
    hashed = with_row_key(docs).select(*ROW_KEY, "doc_id", words(F.col("text")).alias("words"))
    hashed = hashed.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    prints = with_winnowed(hashed.withColumn("grams", grams(F.col("words"), F.col("hashes"), GRAM)), "grams", "prints")
    if short:
        prints = prints.withColumn("prints", F.concat("prints", *(grams(F.col("words"), F.col("hashes"), n) for n in short)))
    likely = keep_likely(prints.select(*ROW_KEY, "doc_id", "words", "prints"), "prints", marks, "hash")
    read = stored(
        likely.select(*ROW_KEY, "doc_id", F.size("words").cast("long").alias("n_words"), "prints", F.when(F.size("prints") > 0, F.col("words")).alias("words")),
        "fingerprints",
    )
    suspects = read.where(F.size("prints") > 0)
    hashed = suspects.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    places = None
    for size in sizes:
        found = hashed.select(*ROW_KEY, "prints", F.posexplode(grams(F.col("words"), F.col("hashes"), size)).alias("place", "hash"))
        found = found.where(F.array_contains("prints", F.col("hash"))).select(*ROW_KEY, F.lit(size).alias("size"), "hash", "place")
        places = found if places is None else places.union(found)
    if places is None:
        return read.select(*ROW_KEY, "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    laid = places.join(marks, ["size", "hash"]).select(*ROW_KEY, "item", (F.col("place") - F.col("at")).alias("shift")).distinct()
    laid = laid.join(suspects.select(*ROW_KEY, "words"), list(ROW_KEY)).join(items.withColumnRenamed("words", "item_words"), "item")
    extended = (
        with_shared_words(laid).select(*ROW_KEY, "item_id", "hit")
        .groupBy(*ROW_KEY)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("hit"),
            F.sort_array(F.collect_set(F.when(F.size("hit") > 0, F.col("item_id")))).alias("items"),
        )
    )
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return read.join(extended, list(ROW_KEY), "left").select(
        *ROW_KEY,
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(str(least_share)).cast("decimal(10,6)"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
