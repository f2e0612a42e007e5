"""Groups of the near-duplicate join: every similar pair shares one, and shared passages make none."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from yieldstar.llm.near_duplicates import _key_rows, _prefix_groups, _shared_keys
from yieldstar.llm.words import chunks, shingle_sets, words


def groups_of(texts: list[str], width: int, threshold: int) -> tuple[list[set[int]], list[set[int]]]:
    """Each text's shingles and the groups that its prefix is in."""
    column = pa.array(texts, pa.string())
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), column], ["doc_id", "text"])
    found = _prefix_groups(threshold)(_shared_keys(1)(_key_rows(width, threshold, 1)(iter([batch]))))
    prints, groups = {}, defaultdict(set)
    for kind, a, b, c in (row.values() for part in found for row in part.to_pylist()):
        if kind == 0:
            prints[a] = c
        else:
            groups[b].add(a)
    sets = []
    for chunk in chunks(column):
        tokens, offsets = shingle_sets(words(chunk, fold_case=True), width)
        sets += [set(part.tolist()) for part in np.split(tokens, offsets[1:-1])]
    return sets, [groups[prints[i]] for i in range(len(texts))]


def prose(rng: random.Random, size: int) -> list[str]:
    return [str(rng.randrange(10**6)) for _ in range(size)]


@pytest.mark.parametrize("width, threshold", [(5, 80), (3, 90), (1, 50), (2, 95)])
def test_every_similar_pair_shares_a_group(width, threshold):
    rng = random.Random(threshold)
    texts = []
    for size in [1, 2, 3, 4, 5, 6, 8, 9, 12, 20, 33, 60, 130, 400]:
        base = prose(rng, size)
        texts.append(" ".join(base))
        for _ in range(24):
            copy = list(base)
            for _ in range(rng.randint(0, max(size // 20, 1))):
                at = rng.randrange(len(copy) + 1)
                copy[at:at + rng.randint(0, 2)] = prose(rng, rng.randint(0, 2))
            start = rng.randint(0, size // 8)
            texts.append(" ".join(copy[start:] or base))
    sets, groups = groups_of(texts, width, threshold)
    similar = 0
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[a] != sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            similar += 1
            assert groups[a] & groups[b]
    assert similar > 20


def test_documents_that_share_a_passage_are_not_grouped():
    rng = random.Random(1)
    passage = prose(rng, 60)
    texts = [" ".join(prose(rng, rng.randint(60, 120)) + passage + prose(rng, 30)) for _ in range(500)]
    _, groups = groups_of(texts, 5, 80)
    assert sum(map(bool, groups)) == 0
