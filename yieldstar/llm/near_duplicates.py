"""Similarity join of documents by the Jaccard index of their word n-grams.

A grouped prefix join in which ranges of hash values take the place of single words.
Every set is cut into the shingles of each range, and the content of a range is one
key.  Sets that reach the threshold differ in at most ``d`` shingles, so at least all
but ``d`` of their keys are equal.  Keys are ordered from rare to common, and a set's
prefix is its first ``d + 1`` keys: two similar sets have one in common.  Sets with
the same key in their prefixes form a group; only the group is passed on, not its
pairs.  A set with more than ``d`` keys of its own is in no group, so documents that
only share a passage are never compared, however many they are.  Groups that overlap
are joined to cells, whose members are expanded and verified with their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yieldstar.llm.graph import components, stored
from yieldstar.llm.words import chunks, mix, shingle_sets, words

CELL_DOCUMENTS, CELL_SHINGLES = 1024, 1_000_000  # a larger cell is cut into blocks
KEY_BYTES = 5  # of a key's hash that are sent beside its bucket; keys that clash only bring more to verify
_PACKED = "bucket int, kind int, a binary, b binary"
_ROWS = "kind int, a long, b long, c long"
_FACTS, _KEYS = 0, 1


def size_classes(threshold: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower size bounds of the classes, and the number of hash ranges of each.

    Linked sets fall in one class or in neighbouring ones.  There are about twice as
    many ranges as linked sets of a class can differ in, so half of their keys are equal.
    """
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // threshold + 1)
    low = np.array(bounds, np.int64)
    return low, 2 * ((low[1:] - 1) * (100 - threshold) // threshold) + 1


def prefix_lengths(sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Keys in the prefix of each set, in its own class and in the one below: one more
    than the shingles in which a linked set of that class can differ."""
    low, _ = size_classes(threshold, int(sizes.max(initial=1)))
    below = low[np.maximum(np.searchsorted(low, sizes, "right") - 1, 0)] - 1  # largest size of the class below
    apart = 100 - threshold
    return np.stack([sizes * apart // threshold, np.minimum(below * apart // threshold, (sizes + below) * apart // (100 + threshold))]) + 1


def range_keys(tokens: np.ndarray, offsets: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of (size class, hash range, shingles in it), the place 2 * row + step that each
    belongs to, and the number of keys per step and row.

    Step 0 is the set's own size class, step 1 the class below.  Empty ranges are equal in
    many sets and end the order, so only sets whose prefix reaches them have keys for
    these; their lowest bit is set.
    """
    sizes = np.diff(offsets)
    low, ranges = size_classes(threshold, int(sizes.max(initial=1)))
    own = np.searchsorted(low, sizes, "right") - 1
    lengths = prefix_lengths(sizes, threshold)
    keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    held = np.zeros((2, len(sizes)), np.int64)
    spread, owner = mix(tokens), np.repeat(np.arange(len(sizes)), sizes)
    for step in (0, 1):
        level = own - step
        takes_part = (sizes > 0) & (level >= 0)
        count = np.where(takes_part, ranges[np.maximum(level, 0)], 0)
        inside = takes_part[owner]
        row = owner[inside]
        if not len(row):
            continue
        part = ((tokens[inside] >> np.uint64(32)) * count[row].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (row[1:] != row[:-1])]))
        label = (level[row[first]].astype(np.uint64) << np.uint64(40)) + part[first]
        keys.append(mix(np.add.reduceat(spread[inside], first) + mix(label + np.uint64(1))) & ~np.uint64(1))
        places.append(2 * row[first] + step)
        held[step] = np.bincount(row[first], minlength=len(sizes))
        for r in np.flatnonzero(takes_part & (held[step] < lengths[step])):
            own_parts = slice(*np.searchsorted(row[first], (r, r + 1)))
            empty = np.setdiff1d(np.arange(count[r]), part[first[own_parts]].astype(np.int64))
            keys.append(mix(mix((np.uint64(level[r]) << np.uint64(40)) + empty.astype(np.uint64) + np.uint64(1))) | np.uint64(1))
            places.append(np.full(len(empty), 2 * r + step))
            held[step, r] += len(empty)
    return np.concatenate(keys), np.concatenate(places), held


def _pack(bucket: np.ndarray, buckets: int, values: np.ndarray, slots: np.ndarray, width: int) -> Iterator[tuple]:
    """One row per bucket: the lowest ``width`` bytes of its values, and its slots with their run lengths."""
    order = np.lexsort((slots, bucket))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    values, slots = values[order].view(np.uint8).reshape(-1, 8)[:, :width], slots[order]
    for b in np.flatnonzero(np.diff(cuts)):
        s, e = cuts[b], cuts[b + 1]
        runs = np.flatnonzero(np.concatenate([[True], slots[s + 1:e] != slots[s:e - 1]]))
        lengths = np.diff(np.append(runs, e - s)).astype(np.uint64)
        yield int(b), _KEYS, values[s:e].tobytes(), np.stack([slots[s:e][runs], lengths]).tobytes()


def _unpack(a: bytes, b: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    cut = np.frombuffer(a, np.uint8).reshape(-1, width)
    values = np.zeros((len(cut), 8), np.uint8)
    values[:, :width] = cut
    slots, lengths = np.frombuffer(b, np.uint64).reshape(2, -1)
    return values.view(np.uint64).ravel(), np.repeat(slots, lengths.astype(np.int64))


def _packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["bucket", "kind", "a", "b"])


def _key_rows(width: int, threshold: int, buckets: int):
    """Per Arrow batch: facts of its documents by fingerprint of their set, and the keys of its sets by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            facts, keys, slots = [], [], []
            for chunk in chunks(batch.column(1)):
                tokens, offsets = shingle_sets(words(chunk, fold_case=True), width)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
                prints = mix(sums[offsets[1:]] - sums[offsets[:-1]]) >> np.uint64(1)
                found, places, held = range_keys(tokens, offsets, threshold)
                facts.append(np.stack([ids[chunk.first:chunk.first + chunk.rows], np.diff(offsets), prints.view(np.int64), *held]))
                alone = np.zeros(chunk.rows, bool)  # equal sets of a chunk send their keys once
                alone[np.unique(prints, return_index=True)[1]] = True
                sent = alone[places // 2]
                keys.append(found[sent])
                slots.append(2 * prints[places[sent] // 2] + (places[sent] % 2).astype(np.uint64))
            if not facts:
                continue
            fact, key = np.concatenate(facts, 1), np.concatenate(keys)
            home = fact[2] % buckets
            out = [(int(b), _FACTS, fact[:, home == b].tobytes(), b"") for b in np.unique(home)]
            out += _pack((key >> np.uint64(8 * KEY_BYTES)) % np.uint64(buckets), buckets, key, np.concatenate(slots), KEY_BYTES)
            yield _packed_batch(out)

    return run


def _shared_keys(buckets: int):
    """Per bucket of keys: tell the sets of every key that others have too how common it is.

    The answer orders keys from rare to common.  Below the count it holds a hash of the
    key's sets, so keys of the same sets count as one group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, slots = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for batch in batches:
            passed = []
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if row[1] == _FACTS:
                    passed.append(row)
                else:
                    key, slot = _unpack(row[2], row[3], KEY_BYTES)
                    keys.append(key)
                    slots.append(slot)
            if passed:
                yield _packed_batch(passed)
        key, slot = np.concatenate(keys), np.concatenate(slots)
        del keys, slots
        if not len(key):
            return
        order = np.lexsort((slot, key))
        key, slot = key[order], slot[order]
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (slot[1:] != slot[:-1])])
        key, slot = key[fresh], slot[fresh]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(first, len(key)))
        empty = key[first] & np.uint64(1)
        rank = (empty << np.uint64(63)) | (np.minimum(count, 2**15 - 1).astype(np.uint64) << np.uint64(48))
        rank |= np.add.reduceat(mix(slot), first) >> np.uint64(16)
        told = np.repeat((count > 1) | (empty > 0), count)
        rank, slot = np.repeat(rank, count)[told], slot[told]
        if len(slot):
            yield _packed_batch(list(_pack((slot >> np.uint64(1)) % np.uint64(buckets), buckets, rank, slot, 8)))

    return run


def _prefix_groups(threshold: int):
    """Per bucket of sets: pass document facts on, and the groups in the prefix of each set."""

    def rows(kind: int, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(a), kind, np.int32)), pa.array(a), pa.array(b), pa.array(c)],
                                          ["kind", "a", "b", "c"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts, ranks, slots = [], [], []
        for batch in batches:
            for kind, a, b in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if kind == _FACTS:
                    fact = np.frombuffer(a, np.int64).reshape(5, -1)
                    yield rows(_FACTS, *fact[:3])
                    facts.append(fact[1:])
                else:
                    rank, slot = _unpack(a, b, 8)
                    ranks.append(rank)
                    slots.append(slot)
        if not ranks:
            return
        sizes, prints, *held = np.concatenate(facts, 1)
        prints, once = np.unique(prints, return_index=True)
        alone = prefix_lengths(sizes[once], threshold) - np.stack(held)[:, once]
        rank, slot = np.concatenate(ranks), np.concatenate(slots)
        order = np.lexsort((rank, slot))
        rank, slot = rank[order], slot[order]
        first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        count = np.diff(np.append(first, len(slot)))
        at = np.searchsorted(prints, (slot[first] >> np.uint64(1)).view(np.int64))
        # Keys that no other set has come first in the order and take up their part of the prefix.
        room = alone[(slot[first] & np.uint64(1)).astype(np.int64), at] + count
        inside = np.arange(len(slot)) - np.repeat(first, count) < np.repeat(room, count)
        groups = np.unique(np.stack([rank[inside].view(np.int64), (slot[inside] >> np.uint64(1)).view(np.int64)]), axis=1)
        yield rows(_KEYS, groups[0], groups[1], groups[1])

    return run


def verified_links(ids: np.ndarray, sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Links from documents to the smallest document of their class, by exact comparison.

    Shingles found in one set only cannot be shared, so just the others enter the
    intersection counts, a block of columns at a time.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    kept = counts[column] > 1
    row = np.repeat(np.arange(len(sets)), sizes)[kept]
    column = shared[column[kept]]
    common = np.zeros((len(sets), len(sets)), np.float64 if sizes.max() > 2**23 else np.float32)
    step = max(1, 4_000_000 // len(sets))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        s, e = np.searchsorted(column, (start, start + step))
        table = np.zeros((len(sets), step), np.float32)
        table[row[s:e], column[s:e] - start] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100.0 * common >= threshold * union.astype(np.float64)
    found, unseen = [], np.ones(len(sets), bool)
    for i in np.argsort(ids, kind="stable"):
        if not unseen[i]:
            continue
        unseen[i] = False
        frontier = np.array([i])
        while len(frontier):  # everything reachable from the smallest document left
            frontier = np.flatnonzero(linked[frontier].any(0) & unseen)
            unseen[frontier] = False
            found += [(int(ids[j]), int(ids[i])) for j in frontier]
    return found


def _verify(width: int, threshold: int):
    """Compare the members of each cell; rows arrive sorted by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []
        out: list[tuple[int, int]] = []

        def close() -> None:
            if len(sets) > 1:
                out.extend(verified_links(np.array(ids), sets, threshold))
            ids.clear()
            sets.clear()

        for batch in batches:
            cells = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            own = batch.column(2).to_pylist()
            for chunk in chunks(batch.column(3)):
                tokens, offsets = shingle_sets(words(chunk, fold_case=True), width)
                for i in range(chunk.rows):
                    if cells[chunk.first + i] != cell:
                        close()
                        cell = cells[chunk.first + i]
                    ids.append(own[chunk.first + i])
                    sets.append(tokens[offsets[i]:offsets[i + 1]].copy())
        close()
        links = np.array(out, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Classes of documents linked by similar word n-grams.

    ``docs`` has doc_id (long) and text.  Words are compared without the case of
    A-Z; two documents link when the Jaccard index of their sets of distinct
    ``width``-word shingles is at least ``threshold`` per cent.  A shorter text
    is one shingle; a null or wordless text has none and links with nothing.

    Returns one row per doc_id: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links).  Rows without a doc_id are left out; repeated
    rows of one document count once; where texts under one doc_id differ, links of
    each count and the smallest set is reported.  Other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = texts.mapInArrow(_key_rows(width, threshold, buckets), _PACKED)
    # A task holds its buckets in memory, so each gets one; hashing their numbers would give some tasks many.
    shared = packed.repartitionById(buckets, "bucket").mapInArrow(_shared_keys(buckets), _PACKED)
    rows = stored(shared.repartitionById(buckets, "bucket").mapInArrow(_prefix_groups(threshold), _ROWS), "prefix-groups")

    facts = rows.where("kind = 0").groupBy(F.col("a").alias("doc_id")).agg(F.min(F.struct("b", "c")).alias("s"))
    facts = facts.select("doc_id", F.col("s.b").alias("n_shingles"), F.col("s.c").alias("print"))
    # Equal sets are linked already; one document stands for all of them.
    chosen = facts.where("n_shingles > 0").groupBy("n_shingles", "print").agg(F.min("doc_id").alias("stands"))
    same = stored(facts.join(chosen, ["n_shingles", "print"]).select("doc_id", "stands", "n_shingles"), "equal-sets")

    groups = rows.where("kind = 1").select(F.col("a").alias("group"), F.col("b").alias("print"))
    heads = groups.groupBy("group").agg(F.min("print").alias("head"), F.max("print").alias("last")).where("head != last")
    pairs = groups.join(heads, "group").where("print != head").select("print", "head").distinct()
    stands = chosen.select("print", "stands")
    grouped = pairs.join(stands.toDF("print", "a"), "print").join(stands.toDF("head", "b"), "head").select("a", "b")
    children = components(grouped)
    cells = children.union(children.select("component", "component").distinct()).toDF("doc_id", "cell")
    cells = cells.join(same.select("doc_id", "n_shingles"), "doc_id")
    sizes = cells.groupBy("cell").agg(F.greatest(F.ceil(F.count("*") / CELL_DOCUMENTS),
                                                 F.ceil(F.sum("n_shingles") / CELL_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    places = cells.join(sizes, "cell").withColumn("own", block).select(
        "doc_id", "cell", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other:
            F.least("own", other) * F.col("blocks") + F.greatest("own", other))).alias("block"))
    members = texts.join(places.hint("shuffle_hash"), "doc_id").select("cell", "block", "doc_id", "text")
    found = members.repartition("cell", "block").sortWithinPartitions("cell", "block").mapInArrow(
        _verify(width, threshold), "a long, b long")
    links = found.union(same.where("doc_id != stands").select("doc_id", "stands"))
    classes = components(links).toDF("doc_id", "component_id")
    return facts.join(classes, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
