"""Document quality from a conditional random field over lines.

A linear-chain model labels every line good or bad from its own characters and
words, those of the lines beside it, and the label before it.  A document's
score is the share of its text in good lines, by forward-backward marginals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yieldstar.llm.words import Chunk, chunks, words

_CLASSES = np.zeros((5, 256), np.int32)  # letters, capitals, digits, signs, punctuation
_CLASSES[0, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_CLASSES[1, 0x41:0x5B] = 1
_CLASSES[2, 0x30:0x3A] = 1
_CLASSES[3, [ord(c) for c in "#$%&*@~^|<>{}[]\\=_+`"]] = 1
_CLASSES[4, [ord(c) for c in "!?.,;:'\"()-/"]] = 1
OWN_FEATURES = 8


def line_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of a chunk's lines with words, their lengths, and each row's range of lines."""
    feed = np.flatnonzero(chunk.data == 0x0A)
    edges = np.unique(np.concatenate([chunk.offsets, feed]))
    found = words(chunk)
    first = np.searchsorted(found.starts, edges)
    count = np.diff(first)
    held = count > 0
    starts, ends, count, first = edges[:-1][held], edges[1:][held], count[held], first[:-1][held]
    length = (ends - starts).astype(np.float64)
    sums = []
    for values in _CLASSES:
        total = np.concatenate([[0], np.cumsum(values[chunk.data])])
        sums.append(total[ends] - total[starts])
    letters, capitals, digits, signs, stops = sums
    same = np.concatenate([[0, 0], np.cumsum(found.hashes[1:] == found.hashes[:-1])])[:len(found.hashes) + 1]
    repeated = same[first + count] - same[np.minimum(first + 1, first + count)]
    own = np.stack([letters / length, capitals / np.maximum(letters, 1), digits / length, signs / length,
                    stops / length, np.minimum(letters / count, 30) / 30, repeated / count, np.log1p(length) / 10], 1)
    rows = np.searchsorted(starts, chunk.offsets)
    rows[-1] = len(starts)
    return own.astype(np.float32), length, rows


def with_neighbours(own: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each line's features, the previous and the next line's, and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[rows[:-1][np.diff(rows) > 0]] = 0
    after[rows[1:][np.diff(rows) > 0] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], 1)


@dataclass
class LineModel:
    """Weights of the features for a good line, log weights of label pairs, and the share of good documents."""

    weights: np.ndarray
    pairs: np.ndarray
    prior: float


def marginals(model: LineModel, features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of label pairs."""
    evidence = np.clip(features @ model.weights, -30, 30)
    fit = np.stack([1 / (1 + np.exp(evidence)), 1 / (1 + np.exp(-evidence))], 1)
    change = np.exp(model.pairs)
    lengths = np.diff(rows)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = rows[:-1][order], lengths[order]
    forward, backward = fit / fit.sum(1, keepdims=True), np.full_like(fit, 0.5)
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(1, longest + 1), "right")  # documents with more than t lines
    for t in range(1, longest):
        at = starts[:active[t]] + t
        step = (forward[at - 1] @ change) * fit[at]
        forward[at] = step / step.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[:active[t]] + t
        step = (backward[at] * fit[at]) @ change.T
        backward[at - 1] = step / step.sum(1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(fit), bool)
    inner[rows[:-1][np.diff(rows) > 0]] = False
    at = np.flatnonzero(inner)
    joint = forward[at - 1][:, :, None] * change * (backward[at] * fit[at])[:, None, :]
    joint /= joint.sum((1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), joint.sum(0)


def fit_line_model(own: list[np.ndarray], labels: np.ndarray, rounds: int = 150) -> LineModel:
    """Fit by gradient ascent on the likelihood; every line carries its document's label."""
    held = [(x, y) for x, y in zip(own, labels) if len(x)]
    width = 3 * OWN_FEATURES + 1
    model = LineModel(np.zeros(width), np.zeros((2, 2)), float(np.mean(labels)) if len(labels) else 0.5)
    if not held:
        return model
    rows = np.concatenate([[0], np.cumsum([len(x) for x, _ in held])])
    features = with_neighbours(np.concatenate([x for x, _ in held]), rows).astype(np.float64)
    label = np.repeat(np.array([y for _, y in held], float), np.diff(rows))
    steps = np.diff(rows) - 1
    good = np.array([y for _, y in held]) == 1
    seen = np.diag([steps[~good].sum(), steps[good].sum()]).astype(float)
    # Long documents would outweigh the rest, so each counts by the root of its lines.
    theta, speed, size = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for turn in range(1, rounds + 1):
        model.weights, model.pairs = theta[:width], theta[width:].reshape(2, 2)
        chance, pairs = marginals(model, features, rows)
        slope = np.concatenate([features.T @ (label - chance), (seen - pairs).ravel()]) / len(label) - 1e-4 * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta = theta + 0.2 * (speed / (1 - 0.9**turn)) / (np.sqrt(size / (1 - 0.99**turn)) + 1e-8)
    model.weights, model.pairs = theta[:width], theta[width:].reshape(2, 2)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> DataFrame:
    """Texts of at most ``max_documents`` rows of ``labels`` (doc_id, quality), for training.

    The ids are chosen before any text is read: those in ``docs`` with the smallest hash.
    Rows without a label or doc_id are left out; repeated rows count once.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # no more rows than the limit
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality"))


def train_quality(labelled: DataFrame, max_documents: int = 4000) -> LineModel:
    """Fit on at most ``max_documents`` rows of ``labelled`` (doc_id, text, quality 0 or 1).

    The rows with the smallest hash of doc_id are taken.  Rows without a label or
    doc_id are left out.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in chunks(batch.column(0)):
                own, _, rows = line_features(chunk)
                found += [own[s:e].tobytes() for s, e in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["own", "quality"])

    sample = labelled.where("doc_id is not null and quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = sample.select("text", F.col("quality").cast("int")).mapInArrow(features, "own binary, quality int").collect()
    return fit_line_model([np.frombuffer(r.own, np.float32).reshape(-1, OWN_FEATURES) for r in rows],
                          np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Score of every row of ``docs`` (doc_id, text): doc_id and score, from 0 to 1.

    Texts without words, nulls among them, get the share of good documents seen in
    training.  Repeated rows are each scored; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for chunk in chunks(batch.column(1)):
                own, length, rows = line_features(chunk)
                score = np.full(chunk.rows, model.prior)
                if len(own):
                    good, _ = marginals(model, with_neighbours(own, rows), rows)
                    row = np.repeat(np.arange(chunk.rows), np.diff(rows))
                    total = np.bincount(row, length, chunk.rows)
                    share = np.bincount(row, length * good, chunk.rows)
                    score[total > 0] = np.clip(share[total > 0] / total[total > 0], 0, 1)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
