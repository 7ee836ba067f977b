"""Clustering against a plain version with Python's integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from parlor.llm import clusters


def plain(rows, k, rounds, dims):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(column) // len(vs) for column in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def made_up_rows(seed, dims):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(i % 3, 0.7) for _ in range(dims)]) for i in range(150)]
    rows += [(i, [0.25] * dims) for i in range(200, 260)]  # copies
    return rows + [(300, None), (301, []), (302, [None] * dims), (303, [math.nan] * dims), (304, [-math.inf] * dims), (305, [1.0]), (None, [1.0] * dims), rows[0]]


@pytest.mark.parametrize("k", [1, 5, 16])
def test_matches_plain_version(spark, k):
    rows = [(*r, 7) for r in made_up_rows(k, 4)]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster int")
    exact = [(r.vec_id, r.embedding) for r in docs.collect()]  # as floats hold them
    found, centroids = clusters.cluster(docs, clusters=k, dimensions=4)
    assert (sorted(tuple(r) for r in found.collect()), centroids) == plain(exact, k, 3, 4)


def test_digests_and_inertia(spark, tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    expected, centroids = plain(rows, 16, 3, 64)
    found = clusters.vector_clusters(spark, tables).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
    for r in found:
        assert r.inertia == sum(d for *_, d in expected)
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_no_vectors_and_too_few(spark):
    schema = "vec_id bigint, embedding array<double>"
    found, centroids = clusters.cluster(spark.createDataFrame([], schema))
    assert found.count() == 0 and centroids == []
    found, centroids = clusters.cluster(spark.createDataFrame([(1, [0.5] * 64), (2, [3.0] * 64)], schema))
    assert {r.distance for r in found.collect()} == {0} and len(centroids) == 2
