"""Round trips of the sources and sinks: CSV exports, the table store, upserts,
latest-row selection and product-API payloads."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from commerce_marts.operators.relational import keyed_upsert, latest_by_key
from commerce_marts.plans.feed import rated_products
from commerce_marts.plans.ingest import ingest_manifest
from commerce_marts.sources.csv_files import ManifestEntry, load_csv_table
from commerce_marts.sources.feed import parse_payloads, product_snapshots, unreadable_payloads
from commerce_marts.sources.table_store import PUBLISHED_MARKER, TableStore


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")


def write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_quoting_markers_and_types(spark):
    folder = fresh_dir()
    # A made-up export: quoted comma, doubled quotes, a line break, markers.
    write_text(
        os.path.join(folder, "part.csv"),
        'id,zip,amount,note,when\n'
        '1,01037,1.5,"a, ""quoted""\nline",2018-01-01 10:00:00\n'
        '2,NA,,plain,\n'
        '3,2000,2,#N/A,2018-02-30 12:00:00\n'
        '4,5,3, padded ,\n',
    )
    df = load_csv_table(spark, ManifestEntry("t", folder))
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types == {"id": "bigint", "zip": "bigint", "amount": "double", "note": "string", "when": "string"}
    rows = {r.id: r for r in df.collect()}
    assert len(rows) == 4
    assert rows[4].note == " padded "
    assert rows[1].zip == 1037 and rows[1].note == 'a, "quoted"\nline'
    assert rows[2].zip is None and rows[2].amount is None and rows[2].when is None
    assert rows[3].note is None and rows[3].when == "2018-02-30 12:00:00"


def test_manifest_isolates_a_missing_file(spark):
    folder = fresh_dir()
    write_text(os.path.join(folder, "a.csv"), "x,y\n1,a\n2,b\n")
    store = TableStore(spark, os.path.join(fresh_dir(), "raw"))
    manifest = [ManifestEntry("a", os.path.join(folder, "a.csv")),
                ManifestEntry("gone", os.path.join(folder, "missing.csv"))]
    status = {r.table_name: r for r in ingest_manifest(spark, manifest, store).collect()}
    assert (status["a"].status, status["a"].row_count, status["a"].error_message) == ("loaded", 2, None)
    assert status["gone"].status == "failed" and status["gone"].row_count is None
    assert status["gone"].error_message
    assert store.read("a").count() == 2


def test_store_publishes_atomically(spark):
    root = os.path.join(fresh_dir(), "store")
    store = TableStore(spark, root)
    first = store.publish("t", spark.range(3), ["id"])
    # A half-written version has no marker and is never read.
    os.makedirs(os.path.join(root, "t", "v-99999999999999999999-deadbeef"))
    assert store.current_path("t") == first
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    second = store.publish("t", spark.range(5), ["id"])
    assert store.current_path("t") == second
    assert os.path.exists(os.path.join(second, PUBLISHED_MARKER))
    assert store.read("t").count() == 5


def test_store_append_and_batch_replay(spark):
    store = TableStore(spark, os.path.join(fresh_dir(), "store"))
    store.append_batch("a", spark.range(2), 0)
    store.append_batch("a", spark.range(4), 1)
    store.append_batch("a", spark.range(3), 1)  # a replayed batch replaces its earlier attempt
    assert store.read_appended_batches("a").count() == 5
    assert store.read_appended_batches("a", before=1).count() == 2


def test_upsert_keeps_stale_rows(spark):
    target = spark.createDataFrame([("o1", "delivered"), ("o3", "shipped"), ("o4", None)], "order_id string, s string")
    batch = spark.createDataFrame([("o1", "delivered"), ("o4", "delivered"), ("o5", "shipped")],
                                  "order_id string, s string")
    out = {r.order_id: r.s for r in keyed_upsert(target, batch, ["order_id"]).collect()}
    assert out == {"o1": "delivered", "o3": "shipped", "o4": "delivered", "o5": "shipped"}
    assert keyed_upsert(None, batch, ["order_id"]).count() == 3


def test_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    batch = spark.createDataFrame([(None, 9)], "k string, v int")
    assert sorted((r.k or "", r.v) for r in keyed_upsert(target, batch, ["k"]).collect()) == [("", 9), ("a", 2)]


def test_latest_by_key(spark):
    df = spark.createDataFrame(
        [("k", 1, "old"), ("k", 2, "new"), ("j", None, "only-null"), ("j", None, "only-null")],
        "key string, version int, payload string",
    )
    out = {r.key: r.payload for r in latest_by_key(df, ["key"], ["version"]).collect()}
    assert out == {"k": "new", "j": "only-null"}


def test_feed_payloads(spark):
    # Made-up API payloads: a good one, an empty one, a truncated one and a failed call.
    ok = ('{"products":[{"id":1,"title":" crème ","category":"a","price":2.5,"rating":4.0,"stock":3,'
          '"extra":{"x":1}},{"id":2,"title":"b","rating":3.99,"price":1.0,"stock":1},'
          '{"id":3,"title":"c","rating":null,"stock":1},{"id":4,"title":"d","stock":1}],"total":4}')
    rows = [
        (1, 200, ok),
        (2, 200, '{"products":[],"total":0}'),
        (3, 200, '{"products":[{"id":5,'),  # made up: a truncated body
        (4, 500, '{"message":"error"}'),
    ]
    payloads = spark.createDataFrame(rows, "payload_id bigint, http_status bigint, body string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    parsed = parse_payloads(payloads)
    rated = rated_products(product_snapshots(parsed)).collect()
    assert [(r.id_produk, r.nama_produk, r.harga, r.skor_rating) for r in rated] == [(1, " CRÈME ", 2.5, 4.0)]
    assert sorted(r.payload_id for r in unreadable_payloads(parsed).collect()) == [3, 4]


def test_payload_files(spark):
    from commerce_marts.sources.feed import read_payload_files

    folder = fresh_dir()
    write_text(os.path.join(folder, "a.json"),
               '{"products": [{"id": 1, "title": "x", "rating": 4.5, "tags": ["t"]},\n {"id": 2, "title": "y"}],'
               ' "total": 2, "skip": 0, "limit": 2}')
    write_text(os.path.join(folder, "b.json"), '{"products": [], "total": 0}')
    rows = read_payload_files(spark, folder).collect()
    assert sorted((r.id, r.rating) for r in rows) == [(1, 4.5), (2, None)]


def test_partitioned_upsert_rewrites_only_touched_partitions(spark):
    from commerce_marts.sources.partitioned_table import PartitionedTable

    table = PartitionedTable(spark, os.path.join(fresh_dir(), "t"), ["k"], F.col("month"), ["k"])
    schema = "k string, month string, v int"
    table.upsert(spark.createDataFrame([("a", "2018-01", 1), ("b", "2018-02", 1), ("c", "2018-03", 1)], schema), 0)
    before = table.partitions()
    table.upsert(spark.createDataFrame([("b", "2018-02", 2), ("d", "2018-02", 1)], schema), 1)
    after = table.partitions()
    assert after["2018-01"] == before["2018-01"] and after["2018-03"] == before["2018-03"]
    assert after["2018-02"] != before["2018-02"]
    assert sorted(tuple(r) for r in table.read().collect()) == [
        ("a", "2018-01", 1), ("b", "2018-02", 2), ("c", "2018-03", 1), ("d", "2018-02", 1)]
    # Replaying batch 1 gives the same table.
    table.upsert(spark.createDataFrame([("b", "2018-02", 2), ("d", "2018-02", 1)], schema), 1)
    assert table.read().count() == 4
    assert table.partitions(before_batch=1) == before


def test_null_markers_on_typed_columns(spark):
    from commerce_marts.sources.csv_files import null_markers

    df = spark.createDataFrame([(float("nan"), "NA", 1), (2.5, "x", None)], "d double, s string, n int")
    rows = null_markers(df).collect()
    assert [(r.d, r.s, r.n) for r in rows] == [(None, None, 1), (2.5, "x", None)]
