"""Removal of word passages that already occur earlier in the corpus.

Super-k-mer partitioning: every window of consecutive words has a minimiser,
the smallest hash of its short word runs.  Consecutive windows that share one
travel as a single packed string to the minimiser's bucket, where sorting the
windows shows which occur more than once.  Windows that repeat inside one batch
are settled there and only their first occurrence travels, so a passage found
everywhere reaches its bucket once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yieldstar.llm.words import Chunk, chunks, windows, words

RUN_WORDS = 5  # words hashed together as candidates for a minimiser
_RANGE = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest hash of the word runs within each window of ``width`` words."""
    run = min(RUN_WORDS, width)
    low, span, wanted = windows(hashes, run), 1, width - run + 1
    while span < wanted:
        step = min(span, wanted - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return low


def repeats(hashes: np.ndarray, lows: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks windows whose words also start earlier: in a smaller doc_id, or before in the same one."""
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order[1:]] == hashes[order[:-1]]
    several = order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])] if len(order) else order
    several = several[np.lexsort((starts[several], docs[several], lows[several], hashes[several]))]
    fresh = np.ones(len(several), bool)
    fresh[1:] = (hashes[several[1:]] != hashes[several[:-1]]) | (lows[several[1:]] != lows[several[:-1]])
    first = several[fresh][np.cumsum(fresh) - 1] if len(several) else several
    later = (docs[several] != docs[first]) | (starts[several] != starts[first])
    marked = np.zeros(len(hashes), bool)
    marked[several[later]] = True
    return marked


def _runs(chosen: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the runs of chosen windows that agree in ``same``."""
    at = np.flatnonzero(chosen)
    if not len(at):
        return at, at
    new = np.diff(at) != 1
    for values in same:
        new |= values[at[1:]] != values[at[:-1]]
    new = np.concatenate([[True], new, [True]])
    return at[new[:-1]], at[new[1:]]


def _pack(width: int, buckets: int):
    """Per chunk: ranges of windows that repeat inside it, and one packed string per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                found = words(chunk)
                count = len(found.hashes) - width + 1
                if count <= 0:
                    continue
                row = np.repeat(np.arange(chunk.rows), np.diff(found.rows))
                whole = row[:count] == row[width - 1:]
                docs = ids[chunk.first:chunk.first + chunk.rows][row[:count]]
                starts = np.arange(count) - found.rows[row[:count]]
                low = minimisers(found.hashes, width)
                at = np.flatnonzero(whole)
                settled = np.zeros(count, bool)
                settled[at] = repeats(windows(found.hashes, width)[at], low[at], docs[at], starts[at])
                first, last = _runs(settled, docs)
                first_row, last_row = _runs(whole & ~settled, low, row[:count])
                bucket = (low[first_row] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                text = chunk.data.tobytes()
                begins, ends = found.starts[first_row], found.ends[last_row + width - 1]
                out = [(int(cuts[-1]) % buckets, len(first), np.concatenate(
                    [docs[first], starts[first], starts[last]]).astype(np.int64).tobytes(), None)] if len(first) else []
                for b, (s, e) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if e > s:
                        own = order[s:e]
                        facts = np.concatenate([docs[first_row[own]], starts[first_row[own]], ends[own] - begins[own]])
                        packed = b"".join([text[i:j] for i, j in zip(begins[own].tolist(), ends[own].tolist())])
                        out.append((b, len(own), pa.compress(facts.astype(np.int64).tobytes(), "zstd", asbytes=True),
                                    len(packed).to_bytes(8, "little") + pa.compress(packed, "zstd", asbytes=True)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                        ["bucket", "runs", "facts", "packed"])

    return run


def _count(width: int):
    """Per bucket: unpack all windows and return the ranges of those that start earlier elsewhere."""

    def ranges(docs, first, last) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                                          schema=_RANGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for runs, facts, packed in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if packed is None:
                    yield ranges(*np.frombuffer(facts, np.int64).reshape(3, runs))
                    continue
                facts = pa.decompress(facts, runs * 24, "zstd", asbytes=True)
                docs, starts, sizes = np.frombuffer(facts, np.int64).reshape(3, runs)
                data = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), np.uint8)
                found = words(Chunk(0, data, np.concatenate([[0], np.cumsum(sizes)])))
                row = np.repeat(np.arange(runs), np.diff(found.rows))
                count = len(row) - width + 1
                whole = np.flatnonzero(row[:count] == row[width - 1:])
                own = row[whole]
                parts.append((windows(found.hashes, width)[whole], minimisers(found.hashes, width)[whole],
                              docs[own], (starts[own] + whole - found.rows[own]).astype(np.int32)))
        if parts:
            hashes, lows, docs, starts = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            at = np.flatnonzero(repeats(hashes, lows, docs, starts))
            at = at[np.lexsort((starts[at], docs[at]))]
            docs, starts = docs[at], starts[at].astype(np.int64)
            new = np.ones(len(at) + 1, bool)
            new[1:-1] = (docs[1:] != docs[:-1]) | (starts[1:] - starts[:-1] > 1)
            yield ranges(docs[new[:-1]], starts[new[:-1]], starts[new[1:]])

    return run


def _kept(width: int):
    """Texts without the words that the ranges' windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = (text or "").encode("utf-8", "surrogatepass").split()
                total.append(len(found))
                if spans:
                    keep = np.zeros(len(found) + 1, np.int64)
                    np.add.at(keep, [s["first"] for s in spans], 1)
                    np.add.at(keep, [s["last"] + width for s in spans], -1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(keep)[:-1] == 0)]
                removed.append(total[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Every document without the words of passages seen earlier.

    ``docs`` has doc_id (long) and text.  A word goes when a window of ``width``
    consecutive words covers it whose words also start at an earlier place: in a
    smaller doc_id, or before it in the same text.  Windows are judged on the
    texts as given.  Returns doc_id, n_words, n_removed and text (kept words
    joined by one space).  A null text counts as empty; rows without a doc_id are
    left out; repeated rows of one document are the same place and do not count
    as earlier.  Other columns are ignored.
    """
    buckets = 2 * max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = texts.mapInArrow(_pack(width, buckets), "bucket int, runs int, facts binary, packed binary")
    found = packed.repartition(buckets, "bucket").mapInArrow(_count(width), "doc_id long, first int, last int")
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _kept(width), "doc_id long, n_words long, n_removed long, text string")
