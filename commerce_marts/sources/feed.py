"""Landed product-API payloads: parse the JSON envelope into product rows.

Each landed payload is one row (payload_id, fetched_at, http_status, body).
Parsing is a JVM-side ``from_json`` with a declared schema, so payloads are
read in parallel and never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.sources.schemas import FEED_ENVELOPE, FEED_PRODUCT


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``_envelope`` (NULL when the body is not valid JSON) and ``_readable``.

    A payload is readable when it succeeded (HTTP 200) and its body parses to
    an envelope holding a ``products`` array.
    """
    # As the only element of a list, a body with anything after its end doesn't parse.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(FEED_ENVELOPE), {"mode": "PERMISSIVE"})
    env = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0)))
    parsed = payloads.withColumn("_envelope", env)
    readable = (F.col("http_status") == 200) & F.col("_envelope.products").isNotNull()
    return parsed.withColumn("_readable", F.coalesce(readable, F.lit(False)))


def unreadable_payloads(parsed: DataFrame) -> DataFrame:
    """Failed or unreadable payloads, kept whole with a reason for set-aside."""
    reason = F.when(F.col("http_status") != 200, F.lit("http_status")).otherwise(F.lit("unreadable_body"))
    return parsed.where(~F.col("_readable")).select(
        "payload_id", "fetched_at", "http_status", "body", reason.alias("reason")
    )


def product_snapshots(parsed: DataFrame) -> DataFrame:
    """One row per product element of readable payloads, with its array position."""
    return parsed.where(F.col("_readable")).select(
        "payload_id", "fetched_at", F.posexplode("_envelope.products").alias("position", "p")
    ).select("payload_id", "fetched_at", "position", "p.*")


def read_payload_files(spark, path: str) -> DataFrame:
    """Product rows from landed JSON envelope files (one envelope per file).

    Files that do not parse give no rows; their paths are kept in
    ``_source_file`` for the rows that do.
    """
    envelopes = spark.read.schema(FEED_ENVELOPE).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    return envelopes.select(F.inline("products"), F.input_file_name().alias("_source_file")).select(
        *[f.name for f in FEED_PRODUCT.fields], "_source_file"
    )
