"""Secrets in texts, scanned once per content.

Every text is a blob known by the digest of its content. A ledger holds the findings of each
blob under each version of the rules. A run scans only blobs that the ledger lacks for the
current rules, one row for each, adds them, and joins the findings to all rows that hold them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.tables import ROW_KEY, only_rows, read_table, stored, with_row_key, without_rows
from commerce_marts.session import scratch_path

#: Raise it with every change to the rules, so that all blobs are scanned anew.
RULES_VERSION = 1
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "repository_token", "signed_token")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: The other kinds: text that must be there, if any, and the pattern.
_OTHERS = {
    "access": ("AKIA", re.compile(r"AKIA[A-Z0-9]{16,}")),
    "hex": ("", re.compile(r"[0-9a-f]{24,}")),
    "private_key": ("-----BEGIN", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----")),
    "repository_token": ("gh", re.compile(r"gh[oprsu]_[A-Za-z0-9]{36,}")),
    "signed_token": ("eyJ", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
}


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, index in KINDS and end of each finding, sorted; in code points."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    for kind, (needed, pattern) in _OTHERS.items():
        if needed in text:
            found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    for batch in batches:
        spans = [[dict(zip(("start", "kind", "end"), s)) for s in find_secrets((t or b"").decode("utf-8", "replace"))] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, pa.list_(span))], ["blob", "spans"])


def blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def scan_for_secrets(docs: DataFrame, ledger: str, rules: int = RULES_VERSION) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` (start, kind as an index of KINDS, end) for every row of ``docs``.

    ``ledger`` is the folder of the ledger; it is made if missing, and only ever added to. A
    null text counts as empty; texts without findings get an empty array.
    """
    spark = docs.sparkSession
    schema = "blob binary, spans array<struct<start: bigint, kind: int, end: bigint>>, rules int"
    docs = with_row_key(docs)
    paths = stored(docs.select(*ROW_KEY, "doc_id", blob_id().alias("blob")), "paths")
    first = paths.groupBy("blob").agg(F.min(F.struct(*ROW_KEY)).alias("row"))
    try:
        known = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == rules)
        first = first.join(known.select("blob"), "blob", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    unseen = stored(first.select("row.*"), "unseen")
    # Either way the same rows are scanned; the shorter list is the cheaper one to look up.
    if 2 * unseen.count() > paths.count():
        new = without_rows(docs, paths.join(unseen, list(ROW_KEY), "left_anti"))
    else:
        new = only_rows(docs, unseen)
    texts = new.select(blob_id().alias("blob"), F.col("text").cast("binary").alias("text"))
    scanned = texts.mapInArrow(_scan, schema.rsplit(",", 1)[0]).withColumn("rules", F.lit(rules))
    scanned.write.mode("append").parquet(ledger)
    found = spark.read.schema(schema).parquet(ledger).where((F.col("rules") == rules) & (F.size("spans") > 0)).drop("rules")
    return paths.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    found = scan_for_secrets(read_table(spark, folder, "documents"), scratch_path(spark, "secret-ledger"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(BASE_KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
