"""Centroid clustering over a vector approximation file.

Every component of a vector is kept twice: in full, and as one of sixteen cells
between the smallest and largest value of its block.  Per centroid, lookup tables
give the least and the greatest squared distance that a cell allows.  Where the
intervals of two centroids overlap, the full vector decides; all others are
assigned by their cells alone.  Sums of clusters change by the vectors that moved,
so these are the only other ones read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from yieldstar.llm.graph import stored

CELLS = 16
BLOCK = 4096  # vectors that share a grid
LARGEST = 2**17  # components up to this size have exact distances in 64 bits
_BLOCKS = "ids binary, edges binary, cells binary, vectors binary"


def _usable(vector: Column, dimensions: int) -> Column:
    """The stated number of components, none null, missing, infinite or too large."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & (F.size(vector) == dimensions) & fits


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell edges per dimension (rows) and packed cells, two to a byte."""
    low = vectors.min(0)
    span = vectors.max(0) - low + 1
    edges = low[:, None] + np.arange(CELLS + 1) * span[:, None] // CELLS
    cells = np.stack([np.searchsorted(e, x, "right") - 1 for e, x in zip(edges, vectors.T)], 1).astype(np.uint8)
    if cells.shape[1] % 2:
        cells = np.pad(cells, ((0, 0), (0, 1)))
    return edges, cells[:, ::2] << 4 | cells[:, 1::2]


def nearest_centroid(centroids: np.ndarray, edges: np.ndarray, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Number of each vector's nearest centroid; the smaller number among equally near ones."""
    cells = np.stack([cells >> 4, cells & 15], 2).reshape(len(cells), -1)[:, :len(edges)]
    first, last = edges[:, :-1], edges[:, 1:] - 1
    least, most = (np.empty((len(centroids), len(cells)), np.int64) for _ in range(2))
    for i, centroid in enumerate(centroids[:, :, None]):
        gap = np.maximum(np.maximum(first - centroid, centroid - last), 0)
        reach = np.maximum(np.abs(first - centroid), np.abs(last - centroid))
        dimension = np.arange(len(edges))
        least[i], most[i] = ((table**2)[dimension, cells].sum(1) for table in (gap, reach))
    possible = least <= most.min(0)
    chosen = possible.argmax(0)
    open_rows = np.flatnonzero(possible.sum(0) > 1)
    distance = np.stack([((vectors[open_rows] - c) ** 2).sum(1) for c in centroids])
    chosen[open_rows] = distance.argmin(0)
    return chosen


def _pack(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                vectors = np.floor(scale * values).astype(np.int64).reshape(len(part), -1)
                held = [part.column(0).to_numpy(zero_copy_only=False).astype(np.int64), *approximate(vectors), vectors.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in held], ["ids", "edges", "cells", "vectors"])

    return run


def _unpack(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for ids, edges, cells, vectors in zip(*batch.columns):
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        yield (ids, np.frombuffer(edges.as_buffer(), np.int64).reshape(dimensions, -1),
               np.frombuffer(cells.as_buffer(), np.uint8).reshape(len(ids), -1), np.frombuffer(vectors.as_buffer(), np.int32).reshape(len(ids), -1))


def _changes(before: np.ndarray | None, now: np.ndarray):
    """What the step from the ``before`` to the ``now`` centroids adds to each cluster's count and sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, dimensions = now.shape
        change = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            for _, edges, cells, vectors in _unpack(batch, dimensions):
                new = nearest_centroid(now, edges, cells, vectors)
                old = np.full(len(new), -1) if before is None else nearest_centroid(before, edges, cells, vectors)
                moved = np.flatnonzero(new != old)
                full = np.concatenate([np.ones((len(moved), 1), np.int64), vectors[moved]], 1)
                for cluster in range(clusters):
                    change[cluster] += full[new[moved] == cluster].sum(0) - full[old[moved] == cluster].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(change.size)), pa.array(change.ravel())], ["at", "change"])

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, edges, cells, vectors in _unpack(batch, centroids.shape[1]):
                cluster = nearest_centroid(centroids, edges, cells, vectors)
                distance = ((vectors - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, embedding) by k-means on whole numbers.

    Components become floor(scale * x), so results do not depend on the order of
    additions.  Vectors with another number of components, or with null, non-finite or
    huge ones (2**17 and more), are left out, as are rows without a vec_id; repeated rows
    each count.  The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``.  Every round assigns all vectors and moves each centroid to the floor
    of its vectors' mean; empty ones stay.

    Returns (vec_id, cluster, distance) for every vector, with squared distances, and
    the final centroids, of which there are fewer than ``clusters`` if vectors are fewer.
    """
    kept = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"), dimensions)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vec"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    now = np.floor(scale * np.array([r.vec for r in kept.orderBy(hashed, "vec").limit(clusters).collect()], np.float64)).astype(np.int64)
    if not len(now):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, dimensions), np.int64)
    blocks = stored(kept.mapInArrow(_pack(scale), _BLOCKS), "vector-cells")
    before, sums = None, np.zeros((len(now), dimensions + 1), np.int64)
    for _ in range(rounds):
        changes = blocks.mapInArrow(_changes(before, now), "at long, change long").groupBy("at").agg(F.sum("change"))
        for at, change in changes.collect():  # one row per centroid and dimension
            sums.flat[at] += change
        before, now = now, np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), now)
    return blocks.mapInArrow(_assign(now), "vec_id long, cluster int, distance long"), now
