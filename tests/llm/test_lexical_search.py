"""Search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from yieldstar.llm import lexical_search
from yieldstar.llm.lexical_search import best_documents, index_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, queries, k):
    tf = {i: _terms(t) for i, t in docs}
    size = {i: sum(c.values()) for i, c in tf.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    df = Counter(t for c in tf.values() for t in c)
    for query, text in queries:
        scores = []
        for i, c in tf.items():
            m = 25 + 75 * size[i] * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in _terms(text).items() if t in c)
            scores += [(-score, i)] if score else []
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


def test_ranking_equals_plain_scores(spark, monkeypatch):
    rng = random.Random(7)
    words = ["the", "The", "é", "Éa", "x1", "_y_", "don't"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(15)] + [(400, None), (401, ""), (402, "- ."), (403, "the " * 20_000), (404, "z" * 100_000)]
    queries = [(i, text(12)) for i in range(20)] + [(50, None), (51, "?!"), (52, "unheard"), (53, docs[5][1]), (54, "w3 w3 w3")]
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 10)
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs] + [(None, "w1", 1, 2)], "doc_id long, text string, n_docs int, block int").repartition(4)
    asked = spark.createDataFrame([(i, t, 1) for i, t in [*queries, queries[0]]], "query_id long, text string, doc_id int")
    got = sorted(tuple(r) for r in search(index_documents(frame), asked, k=10).collect())
    assert got == sorted(_ranked(docs, queries, 10)) and len({q for q, *_ in got}) == 22
    assert search(index_documents(frame), asked.limit(0)).count() == 0
    assert search(index_documents(frame.limit(0)), asked).count() == 0


def test_common_terms_open_no_accumulators():
    rare, common = (np.array([3, 4]), np.array([90, 80]), 90), (np.arange(100), np.full(100, 5), 5)
    found, score = best_documents([rare, common], 100, k=2)
    assert found.tolist() == [3, 4] and score.tolist() == [95, 85]
    assert len(best_documents([rare, common], 100, k=3)[0]) == 100
