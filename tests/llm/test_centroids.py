"""Clustering against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np

from yieldstar.llm.centroids import approximate, cluster_vectors, nearest_centroid


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(900, 7)) * 0.3 + rng.integers(0, 2, (900, 1))).tolist()
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0], 1) for i in range(50)] + [(5, vectors[5], 1)]
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None, 1), (2001, [1.0] * 6, 1), (2002, [nan] * 7, 1), (2003, [None] * 7, 1), (2004, [inf] * 7, 1), (2005, [1e9] * 7, 1), (None, [1.0] * 7, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(3)
    found, centroids = cluster_vectors(frame, clusters=4, rounds=5, dimensions=7)

    data = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(int)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    want = data[order[:4]]
    for _ in range(5):
        nearest = ((data[:, None] - want) ** 2).sum(2).argmin(1)
        want = np.array([data[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else want[c] for c in range(4)])
    distance = ((data[:, None] - want) ** 2).sum(2)
    assert centroids.tolist() == want.tolist()
    assert sorted(map(tuple, found.collect())) == sorted(zip([i for i, _, _ in rows], distance.argmin(1).tolist(), distance.min(1).tolist()))


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(frame, dimensions=2)
    assert len(centroids) == 2 and sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 0)]
    found, centroids = cluster_vectors(frame.limit(0), dimensions=2)
    assert found.count() == 0 and len(centroids) == 0


def test_cells_leave_only_close_calls_to_full_vectors():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-900, -500, (500, 8)), rng.integers(500, 900, (500, 8))])
    edges, cells = approximate(vectors)
    centroids = np.array([[-700] * 8, [700] * 8])
    # Without the full vectors the answer is the same: no interval overlaps.
    assert nearest_centroid(centroids, edges, cells, np.zeros_like(vectors)).tolist() == [0] * 500 + [1] * 500
