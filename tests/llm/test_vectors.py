"""Vector search, clustering and resampling against brute force, odd rows included."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrocast.llm import centroids, importance, vector_search
from hydrocast.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x string, shard string, cluster string"


def embeddings(spark, rows):
    """Vectors with extra columns named like ones the operators use."""
    return spark.createDataFrame([(i, v, 1, "x", "s", "c") for i, v in rows], SCHEMA)


def unusable():
    """Rows that take no part, with ids from 9000 on."""
    return [(9000, None), (9001, [None, 1.0]), (9002, [float("nan"), 0.0]), (9003, [float("inf")]), (None, [0.5] * 8), (9004, [1e9])]


def brute_force(x, queries, k):
    found = {}
    for q in queries:
        scores = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:k]
        found |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(scores)}
    return found


@pytest.mark.parametrize("kind", ["random", "ties", "heavy"])
def test_search_equals_brute_force(spark, kind):
    draw = np.random.default_rng(5)
    x = {"random": lambda: draw.normal(size=(3000, 8)) / 3, "ties": lambda: draw.integers(-1, 2, (400, 8)) / 2,
         "heavy": lambda: draw.normal(size=(3000, 8)) * 2.0 ** draw.integers(-6, 12, (3000, 1))}[kind]().astype(np.float32)
    docs = embeddings(spark, [*enumerate(x.tolist()), *unusable(), (8000, [])])
    vectors = whole_vectors(docs, 256)
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    whole = dict(enumerate(np.floor(x.astype(float) * 256).astype(np.int64))) | {8000: np.zeros(8, np.int64)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == brute_force(whole, [i for i in whole if i % 50 == 0], 5)


def test_search_skips_segments_only_on_proof():
    draw = np.random.default_rng(2)
    x = np.floor(draw.normal(size=(5000, 64)) * 32).astype(np.int64)
    shard = vector_search.Shard(np.arange(5000), x)
    for number, rest in enumerate(shard.rest):
        estimate = x[:9] @ sum(shard.segments[:number + 1])
        assert (abs(x[:9] @ x.T - estimate) <= np.linalg.norm(x[:9], axis=1)[:, None] * (rest + shard.rounding)).all()


def test_search_of_few_or_no_vectors(spark):
    few = whole_vectors(embeddings(spark, [(0, [1.0, 0.5]), (1, [1.0]), (1, [1.0])]), 2)
    found = vector_search.top_k(few, few, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, 1, 1, 4), (0, 2, 1, 4), (1, 1, 0, 4)]
    assert vector_search.top_k(few.limit(0), few, 5).count() == vector_search.top_k(few, few.limit(0), 5).count() == 0


def plain_means(x, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: (sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:k]
    c = x[order].copy()
    for number in range(rounds + 1):
        d = ((x[:, None] - c[None]) ** 2).sum(2)
        own = d.argmin(1)
        for j in range(len(c)) if number < rounds else ():
            if (own == j).any():
                c[j] = x[own == j].sum(0) // (own == j).sum()
    return own, d.min(1), c


@pytest.mark.parametrize(("spread", "rounds"), [(0.05, 6), (1.0, 3), (0.0, 2)])
def test_clusters_equal_plain_means(spark, spread, rounds):
    draw = np.random.default_rng(7)
    x = (draw.integers(-2, 3, (6, 10))[draw.integers(0, 6, 900)] + spread * draw.normal(size=(900, 10))).astype(np.float32)
    members, final = centroids.cluster(whole_vectors(embeddings(spark, [*enumerate(x.tolist()), *unusable()[:4]]), 64), 7, rounds)
    own, distance, expected = plain_means(np.floor(x.astype(float) * 64).astype(np.int64), range(900), 7, rounds)
    found = {r.vec_id: (r.cluster, r.distance) for r in members.collect()}
    assert found == {i: (own[i], distance[i]) for i in range(900)}
    assert (final == expected).all()


def test_clusters_of_few_or_no_vectors(spark):
    few = whole_vectors(embeddings(spark, [(3, [0.0, 1.0]), (3, [0.0, 1.0])]), 1)
    assert [(r.cluster, r.distance) for r in centroids.cluster(few).members.collect()] == [(0, 0)] * 2
    assert centroids.cluster(few.limit(0)).members.count() == 0


def test_stored_distances_spare_work():
    """Vectors far from every border keep the round of their first distances."""
    x = np.repeat([[0, 0], [1000, 0]], 50, axis=0)
    history = np.array([[[10, 0], [900, 0]], [[0, 0], [1000, 0]]])
    squares = centroids.all_distances(x, history[0])
    own, _, seen = centroids.reassign(x, squares.argmin(1), np.sqrt(squares), np.zeros((100, 2), int), history)
    assert own.tolist() == [0] * 50 + [1] * 50 and not seen.any()


TEXTS = ["The ship, THE sea; the ice-edge 42", "", None, " .,\n", "É öl ship sea", "sea " * 30, "ice and ship " * 20, "x"]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, longest):
    texts = [*TEXTS, *(" ".join(f"w{i % 7 * j % 11}" for j in range(15 + i)) for i in range(60))]
    docs = spark.createDataFrame([(i, t, "w", "r") for i, t in enumerate(texts)], "doc_id long, text string, weight string, rank string")
    target = spark.createDataFrame([(1, "The ship at sea"), (2, None)], "item_id long, text string")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 100 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for x in group for b in features(x)[1]) for group in (texts, ["The ship at sea"]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    rows = []
    for i, text in enumerate(texts):
        words, found = features(text)
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n + 1 for n, r in enumerate(able[:30 * len(able) // 100])}
    drawn = importance.resample(docs, target, percent=30, longest=longest, buckets=100).collect()
    assert sorted(tuple(r) for r in drawn if r["rank"] is None) == [(*r, None) for r in rows if r[0] not in ranks]
    assert {r.doc_id: r["rank"] for r in drawn if r["rank"]} == ranks


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (None, "a " * 25), (2, None)], "doc_id long, text string")
    drawn = importance.resample(docs, docs.limit(0), percent=70).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2] and len(drawn) == 4
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert docs.select(importance.noise(F.col("doc_id"), 1).alias("n")).where("n is null").count() == 0
