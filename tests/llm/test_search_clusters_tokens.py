"""Clusters, lexical search and byte-level BPE against plain Python. All rows are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from math import floor, log

import pytest

from commerce_marts.llm import byte_bpe, centroid_clusters, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_clusters(vectors, starts, rounds):
    """Each vector's cluster and squared distance, and the centroids."""
    centroids = [list(c) for c in starts]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]
        return [(d.index(min(d)), min(d)) for d in apart]

    for _ in range(rounds):
        clusters = [c for c, _ in assign()]
        for i in range(len(centroids)):
            own = [v for v, c in zip(vectors, clusters) if c == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


@pytest.mark.parametrize("rounds", [0, 1, 7])
def test_clusters(spark, rounds):
    """With repeated vectors, equal distances and a centroid that no vector is near to."""
    draw = random.Random(rounds)
    vectors = [[draw.randint(-50, 50) for _ in range(3)] for _ in range(60)] + [[7, 7, 7]] * 20 + [[0, 0, 0]]
    starts = [[5, 0, 0], [-5, 0, 0], [10**6, 0, 0], vectors[0]]
    rows = spark.createDataFrame([(i if i else None, v, "x") for i, v in enumerate(vectors)], "vec_id long, components array<long>, cluster string")
    found = {r["vec_id"] or 0: r for r in centroid_clusters.cluster_vectors(rows.repartition(5), starts, rounds).collect()}
    assigned, centroids = plain_clusters(vectors, starts, rounds)
    assert [(found[i]["cluster"], found[i]["distance"]) for i in range(len(vectors))] == assigned
    for i, (cluster, _) in enumerate(assigned):
        assert found[i]["centroid"] == centroids[cluster]
        assert found[i]["cluster_inertia"] == sum(d for c, d in assigned if c == cluster)
        assert found[i]["inertia"] == sum(d for _, d in assigned)


def test_usable_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in centroid_clusters.whole_vectors(table, 2, 1024).collect()] == [(1, [512, -2])]
    none = centroid_clusters.whole_vectors(table.limit(0), 2, 1024)
    assert centroid_clusters.cluster_vectors(none, centroid_clusters.first_by_hash(none, "3:", 8), 10).count() == 0


def plain_search(docs, items, k):
    def terms(text):
        return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]

    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for item, text in items:
        scored = []
        for i, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    weight = floor(1000 * log((2 * n_docs + 2) / (2 * sum(t in x for _, x in counts) + 1)))
                    score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * (25 + 75 * c.total() * n_docs // n_terms)))
            if score:
                scored.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("index_bytes", [1, 1 << 20])
def test_search(spark, index_bytes):
    """Ties, equal documents, nulls and a long text; also with one index for each item."""
    draw = random.Random(4)
    words = ["Áb", "aB", "été", "x1", "the", "THE", "q_r", "日本語"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(150)]
    docs += [(200 + i, "the x1; w3") for i in range(20)] + [(None, "w3 w4 the"), (300, None), (301, "... \x1c\n"), (302, "w5 " * 50_000)]
    items = [(1, "The x1 w3 w3"), (2, None), (3, "w5, w6-w7"), (4, "nowhere"), (5, " ".join(words)), (5, "q")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int").repartition(7)
    found = lexical_search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), 5, index_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, 5)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(docs, items).count() == 0
    assert lexical_search.search_documents(docs.union(items), items.limit(0)).count() == 0


TEXTS = [
    "Hello there, it's  a test.\n\n  Indented 12345 lines\t",
    " a  b",
    "",
    None,
    "naïve café — 日本語のテキストです 🙂🙂   x \x1c\x1dy",
    "<|endoftext|> they'll we've 'S",
    "x" * 3000 + " " * 500 + "=" * 700 + "日本" * 300,
    "".join(random.Random(1).choices("abcdefgh", k=5000)),
    "the words of a long text " * 20_000,
]


@pytest.fixture(scope="module")
def rank_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("remembered", [0, 5, 1 << 19])
def test_byte_bpe_equals_tiktoken(spark, rank_file, remembered, monkeypatch):
    import tiktoken

    monkeypatch.setattr(byte_bpe, "BLOCK", 1000)
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_file), special_tokens={})
    docs = spark.createDataFrame([*((i, t, 0) for i, t in enumerate(TEXTS)), (None, "a", 0), (0, TEXTS[0], 1)], "doc_id long, text string, ids int")
    encoded = byte_bpe.encode(docs, rank_file, remembered)
    rows = byte_bpe.decode(encoded, rank_file).collect()
    expected = [*enumerate(TEXTS), (None, "a"), (0, TEXTS[0])]
    assert sorted(((r["doc_id"], r["ids"]) for r in rows), key=str) == sorted(((i, encoding.encode_ordinary(t or "")) for i, t in expected), key=str)
    both = byte_bpe.encode(docs, rank_file, remembered, decoded=True)
    assert sorted(map(tuple, both.collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert sorted(hashlib.sha256(r["decoded"]).digest() for r in rows) == sorted(hashlib.sha256((t or "").encode()).digest() for _, t in expected)


def test_byte_bpe_of_an_empty_table(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file).count() == 0
