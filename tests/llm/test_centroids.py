"""Clusters against plain k-means over all pairs; the vectors are made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from curbline.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label string"


def kmeans(rows, count, rounds):
    """Assignment and centroids by comparing every vector with every centroid."""
    vectors = [(i, [math.floor(4 * x) for x in e]) for i, e in rows]
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"1:{v[0]}".encode()).hexdigest(), v[1]))
    means = [v for _, v in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(means))

    for _ in range(rounds):
        groups = [[v for _, v in vectors if nearest(v)[1] == k] for k in range(len(means))]
        means = [[sum(c) // len(g) for c in zip(*g)] if g else m for g, m in zip(groups, means)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in vectors), means


@pytest.mark.parametrize("rows", [0, 3, 400])
def test_clusters_equal_plain_kmeans(spark, rows):
    rng = random.Random(rows)
    good = [(k, [round(rng.gauss(k % 5, 1), 3) for _ in range(6)]) for k in range(rows)]
    good += [(1000 + k, e) for k, (_, e) in enumerate(good[:50])]
    bad = [(1, None), (2, [1.0] * 5), (3, [1.0, None] * 3), (4, [math.nan] + [0.0] * 5), (5, [math.inf] * 6), (6, [1e30] * 6), (7, [])]
    table = spark.createDataFrame([(*r, "x") for r in good + bad], SCHEMA).repartition(3)
    assigned, means = centroids.clusters(spark, table, size=6, scale=4, count=8)
    expected, expected_means = kmeans(good, 8, 3)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert means.tolist() == expected_means


def test_equal_vectors_join_the_first_of_equal_centroids(spark):
    table = spark.createDataFrame([(k, [0.5, -0.5], None) for k in range(5)], SCHEMA)
    assigned, _ = centroids.clusters(spark, table, size=2, count=3)
    assert {(r.cluster, r.distance) for r in assigned.collect()} == {(0, 0)}


def test_bounds_never_exclude_the_nearest_centroid():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-(1 << 27), 1 << 27, (500, 4))
    means, pivots = vectors[:20] + rng.integers(-3, 4, (20, 4)), vectors[20:23]
    to_pivots = np.stack([centroids.distances(vectors, p) for p in pivots], axis=1)
    cluster, best = centroids.nearest_centroids(vectors, to_pivots, pivots, means)
    every = np.stack([centroids.distances(vectors, m) for m in means], axis=1)
    assert (cluster == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()


def test_report_sums_distances_per_cluster(spark, data_root):
    rows = centroids.vector_clusters(spark, f"{data_root}/sf0.001").collect()
    total = sum(r.distance for r in rows)
    assert rows and {r.inertia for r in rows} == {total}
    assert sum({r.cluster: r.cluster_inertia for r in rows}.values()) == total
    assert len({(r.cluster, r.centroid_sha256) for r in rows}) == len({r.cluster for r in rows})
