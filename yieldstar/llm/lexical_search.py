"""Ranked search over words, term at a time with a limited set of accumulators.

The index is cut into blocks of documents, each with the postings of its terms.
For every query a block adds up scores term by term, the rarest first.  A document
gets an accumulator when a term first finds it.  Once the most that the remaining
terms can add is below the k-th partial score, no further document can win, and
the common terms only update the accumulators there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from yieldstar.llm.graph import stored
from yieldstar.llm.words import chunks, word_hashes

BLOCK_BYTES = 8 << 20  # text in one block of the index; one longer document is taken whole
QUERY_BLOCK = 1000  # queries that one pass over the index answers

_IN_TERM = np.ones(256, bool)  # digits, letters and all that is not ASCII
_IN_TERM[[b for b in range(128) if not chr(b).isalnum()]] = False
_POSTINGS = "n_docs long, n_terms long, ids binary, sizes binary, terms binary, starts binary, places binary, counts binary"


def _terms(chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every term of a chunk, the row it is in, and each row's number of terms."""
    found = word_hashes(chunk, _IN_TERM[chunk.data], fold_case=True)
    sizes = np.diff(found.rows)
    return found.hashes, np.repeat(np.arange(chunk.rows), sizes), sizes


def _counted(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (term, row) once, in order, with how often it occurs; ``rows`` ascend."""
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    fresh = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[:len(hashes)])
    return hashes[fresh], rows[fresh], np.diff(np.append(fresh, len(hashes)))


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column(1), BLOCK_BYTES):
            hashes, rows, sizes = _terms(chunk)
            terms, places, counts = _counted(hashes, rows)
            starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[:len(terms)])
            held = [ids[chunk.first:chunk.first + chunk.rows].astype(np.int64), sizes.astype(np.int64), terms[starts],
                    np.append(starts, len(terms)).astype(np.int64), places.astype(np.int32), counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]), *[pa.array([x.tobytes()], pa.binary()) for x in held]],
                [c.split()[0] for c in _POSTINGS.split(", ")])


def index_documents(docs: DataFrame) -> DataFrame:
    """Index blocks of ``docs`` (doc_id, text), written to the shared checkpoint folder.

    Terms are runs of digits, letters and non-ASCII characters, with only A-Z folded.
    A null text has no terms.  Rows without a doc_id are left out; each repeated row
    counts as a document of its own.  Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.mapInArrow(_index_blocks, _POSTINGS), "word-index")


def _query_block(rows: pa.Table) -> pa.Table:
    """Pack queries: their distinct terms, and per query its terms' places and counts."""
    chunk = next(chunks(rows["text"], 1 << 62))
    hashes, owners, _ = _terms(chunk)
    terms, owners, counts = _counted(hashes, owners)
    distinct, places = np.unique(terms, return_inverse=True)
    order = np.argsort(owners, kind="stable")
    starts = np.searchsorted(owners[order], np.arange(chunk.rows + 1))
    held = [rows["query_id"].to_numpy().astype(np.int64), starts.astype(np.int64), distinct, places[order].astype(np.int64), counts[order].astype(np.int64)]
    return pa.table([rows["block"].slice(0, 1), *[pa.array([x.tobytes()], pa.binary()) for x in held]],
                    names=["block", "query_ids", "query_starts", "query_terms", "query_places", "query_counts"])


def _matches(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query terms that a block of documents holds, and where their postings start and end."""
    asked, terms, starts = np.frombuffer(row["query_terms"], np.uint64), np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["starts"], np.int64)
    at = np.minimum(np.searchsorted(terms, asked), max(len(terms) - 1, 0))
    held = np.flatnonzero(terms[at] == asked) if len(terms) else np.empty(0, np.int64)
    return held, starts[at[held]], starts[at[held] + 1] if len(held) else held


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            held, start, end = _matches(row)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), row["block"], np.int32)), pa.array(held.astype(np.int64)),
                                              pa.array((end - start).astype(np.int64))], ["block", "place", "df"])


def best_documents(postings: list[tuple[np.ndarray, np.ndarray, int]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Accumulators and scores of a query over one block.

    ``postings`` has (documents, added score, most it adds to one document) per term,
    the rarest first.  Holds at least the ``k`` best documents, and all that tie with them.
    """
    score = np.zeros(documents, np.int64)
    remaining, open_to_all = sum(most for _, _, most in postings), True
    for places, added, most in postings:
        remaining -= most
        if not open_to_all:
            known = score[places] > 0
            places, added = places[known], added[known]
        score[places] += added
        if open_to_all and documents >= k and remaining < np.partition(score, documents - k)[documents - k]:
            open_to_all = False
    found = np.flatnonzero(score)
    return found, score[found]


def _search(k: int, documents: int, terms: int):
    """Best ``k`` documents of each index block for each query of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
                places, counts = np.frombuffer(row["places"], np.int32), np.frombuffer(row["counts"], np.int32)
                length = 25 + 75 * sizes * documents // max(terms, 1)
                held, start, end = _matches(row)
                df = dict(zip(row["df_places"], row["df"]))
                postings = {}
                for term, s, e in zip(held.tolist(), start.tolist(), end.tolist()):
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df[term] + 1)))
                    tf, where = counts[s:e].astype(np.int64), places[s:e]
                    added = weight * (1_000_000_000 * tf // (1000 * tf + 8 * length[where]))
                    postings[term] = (df[term], where, added, int(added.max()))
                starts = np.frombuffer(row["query_starts"], np.int64).tolist()
                query_places, query_counts = (np.frombuffer(row[c], np.int64).tolist() for c in ("query_places", "query_counts"))
                out = []
                for query, s, e in zip(np.frombuffer(row["query_ids"], np.int64).tolist(), starts, starts[1:]):
                    own = [(*postings[t], n) for t, n in zip(query_places[s:e], query_counts[s:e]) if t in postings]
                    own.sort(key=lambda p: p[0])
                    found, score = best_documents([(where, n * added, n * most) for _, where, added, most, n in own], len(ids), k)
                    best = np.lexsort((ids[found], -score))[:k]
                    out.append((np.full(len(best), query), ids[found][best], score[best]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)], ["query_id", "doc_id", "score"])

    return run


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of an index that score highest for each query.

    ``queries`` has query_id (long) and text.  A term that n of N documents hold weighs
    floor(1000 ln((2N + 2) / (2n + 1))); repeats in a document count less and less, and
    long documents count less than short ones.  Returns query_id, rank from 1, doc_id and
    score; equal scores go by doc_id, and documents without a score above 0 are left out.
    Queries that are null or without terms find nothing; of repeated query ids the
    smallest text counts.  Queries are answered in blocks, each in one pass over the index.
    """
    documents, terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = queries.where("query_id is not null").groupBy(F.col("query_id").cast("long").alias("query_id")).agg(F.min("text").alias("text"))
    blocks = -(-asked.count() // QUERY_BLOCK)
    if not blocks or not documents:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    packed = stored(asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).groupBy("block").applyInArrow(
        _query_block, "block int, query_ids binary, query_starts binary, query_terms binary, query_places binary, query_counts binary"), "queries")
    turns = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    counted = turns.select("block", "terms", "starts").join(packed.select("block", "query_terms"), "block").mapInArrow(
        _document_counts, "block int, place long, df long")
    counted = counted.groupBy("block", "place").agg(F.sum("df").alias("df")).groupBy("block").agg(F.collect_list(F.struct("place", "df")).alias("held"))
    packed = stored(packed.join(counted, "block").select(packed["*"], F.col("held.place").alias("df_places"), F.col("held.df").alias("df")), "queries")
    found = turns.drop("n_docs", "n_terms").join(packed, "block").mapInArrow(_search(k, documents, terms), "query_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("query_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
