"""Nearest vectors by inner product, through a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest
first.  Vectors near each other see them in similar orders.  The index is cut
into blocks; a block has, for each pivot, an inverted file with the pivot's place
in the order of every vector.  A query adds up, pivot by pivot, how far the places
differ from its own (the footrule distance), and the vectors with the smallest
sums are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from yieldstar.llm.graph import stored

PIVOTS = 128
PIVOT_SAMPLE = 4096  # vectors among which pivots are chosen
INDEX_BLOCK, QUERY_BLOCK = 8192, 1024


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or missing components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of each pivot (rows) in every vector's order (columns), 0 for the nearest."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.uint8)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.uint8)[None, :], axis=1)
    return np.ascontiguousarray(places.T)


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Different vectors spread over a bounded sample: each is far from those before it."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vec").collect()
    if not sample:
        return np.zeros((0, 1))
    found = np.unique(np.array([r.vec for r in sample], np.float64), axis=0)
    found = found[np.random.default_rng(0).permutation(len(found))]
    return found[:PIVOTS]


def _blocks(pivots: np.ndarray, size: int):
    """Pack vectors into blocks: ids, components and the pivots' inverted files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []

        def close() -> Iterator[pa.RecordBatch]:
            if not ids:
                return
            every, rows = np.concatenate(ids), np.concatenate(vectors)
            order = np.argsort(every, kind="stable")
            for i in range(0, len(order), size):
                part = order[i:i + size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(every[part[0]])]), pa.array([len(part)], pa.int32()), pa.array([every[part].tobytes()], pa.binary()),
                     pa.array([rows[part].tobytes()], pa.binary()), pa.array([pivot_places(rows[part], pivots).tobytes()], pa.binary())],
                    ["first_id", "n", "ids", "vectors", "places"])
            ids.clear()
            vectors.clear()

        for batch in batches:
            if len(batch):
                ids.append(batch.column(0).to_numpy(zero_copy_only=False))
                vectors.append(_matrix(batch.column(1)))
            if sum(map(len, ids)) >= size:
                yield from close()
        yield from close()

    return run


def _compare(k: int, share: float, pivots: int):
    """Best ``k`` of an index block for each query of a query block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["q_vectors"]).reshape(len(asked), -1)
                files = np.frombuffer(row["places"], np.uint8).reshape(pivots, len(ids))
                own = np.frombuffer(row["q_places"], np.uint8).reshape(pivots, len(asked))
                count = max(int(share * len(ids)), 50 * k)
                found = []
                for i, query in enumerate(queries):
                    mine = own[:, i:i + 1]
                    footrule = (np.maximum(files, mine) - np.minimum(files, mine)).sum(0, dtype=np.uint16)
                    near = np.argsort(footrule, kind="stable")[:count] if count < len(ids) else np.arange(len(ids))
                    near = near[ids[near] != asked[i]]
                    score = (vectors[near] * query).sum(1)
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(best), asked[i]), ids[near][best], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.1) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have vec_id (long) and embedding (array of numbers, one length).
    The ``share`` of an index block with the smallest footrule distances, at least
    50 k vectors, is compared exactly, in double precision; raise it for higher recall.  Returns
    query_id, rank from 1, vec_id and score, nearest first, ties to the smaller
    vec_id, never the query's own id.  Vectors that are null or zero, or hold null
    or non-finite components, take no part; nor do rows without an id.  Repeated
    ids are taken as one row.  Other columns are ignored.
    """

    def clean(table: DataFrame) -> DataFrame:
        return table.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vec")).dropDuplicates(["vec_id"])

    vectors, queries = clean(vectors), clean(queries)
    pivots = choose_pivots(vectors)
    packed = "first_id long, n int, ids binary, vectors binary, places binary"
    index = stored(vectors.mapInArrow(_blocks(pivots, INDEX_BLOCK), packed), "vector-index")
    asked = stored(queries.mapInArrow(_blocks(pivots, QUERY_BLOCK), packed), "vector-queries")
    # The stated queries meet every index block, block by block.
    numbers = [r.first_id for r in index.select("first_id").collect()]
    asked = asked.select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("places").alias("q_places"),
                         F.explode(F.array(*[F.lit(n) for n in numbers]).cast("array<bigint>")).alias("first_id"))
    pairs = asked.repartition("first_id", "q_ids").join(index, "first_id")
    found = pairs.select("ids", "vectors", "places", "q_ids", "q_vectors", "q_places").mapInArrow(
        _compare(k, share, len(pivots)), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("order"), "vec_id", "score"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), F.col("b.score").alias("score"))
