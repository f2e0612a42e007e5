"""Token ids of documents as raw binary blocks with a constant-time index.

A store is a folder of Parquet files whose rows are blocks.  A block holds the
ids of consecutive documents as one little-endian payload, and an index from
document key to its place in the payload: a minimal perfect hash numbers the
keys without storing them, and each number's slot has a fingerprint of the key,
which tells a stranger from a member, beside the offset and length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from yieldstar.llm.words import mix

BLOCK_DOCUMENTS, BLOCK_IDS = 4096, 4_000_000
PART_BYTES = 4 << 20  # text encoded at once; one longer document is taken whole
MEMO_BYTES = 24 << 20  # encoded words kept at hand, in each of two generations
_ENTRY_BYTES = 160  # what Python adds to an entry's own bytes
BATCH_ROWS, _BATCH_SETTING = 1500, "spark.sql.execution.arrow.maxRecordsPerBatch"  # texts on their way to a task's encoder
_SLOT = np.dtype([("print", "<u4"), ("offset", "<u4"), ("count", "<u4")])
_BLOCK = "shard int, start long, n_ids long, first_key long, last_key long, id_bytes int, payload binary, levels binary, slots binary, keys binary"


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) * np.uint64(2 * level + 3) + np.uint64(level)) % np.uint64(size)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit levels of a minimal perfect hash over distinct keys.

    A key owns the first level in which no other remaining key has its place.
    """
    levels, left = [], keys
    while len(left):
        size = max(8, 2 * len(left))
        places = _places(left, len(levels), size).astype(np.int64)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[places]]
    return levels


def slot_numbers(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Number of each key, 0 to n - 1 for members; -1 where no level has a place for it."""
    numbers, before = np.full(len(keys), -1), 0
    for level, taken in enumerate(levels):
        open_keys = np.flatnonzero(numbers < 0)
        places = _places(keys[open_keys], level, len(taken)).astype(np.int64)
        ranks = np.cumsum(taken) - 1 + before
        hit = taken[places]
        numbers[open_keys[hit]] = ranks[places[hit]]
        before += int(taken.sum())
    return numbers


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0x5DEECE66D)) >> np.uint64(32)).astype(np.uint32)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer must treat white space as a border that leaves no trace, which
    holds for vocabularies with word-end marks.  Only ASCII white space is cut
    here; the tokenizer sees any other.  Where it also parts letters from
    punctuation, or ignores case, words that differ in those alone are encoded
    once.
    """

    MARK = "\x00"
    TAIL = ".,!?;:#$%&*|"

    def __init__(self, model: str, id_type: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(model)
        self.id_type = id_type
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.mark = ids(self.MARK)
        self.parts_tail = ids("word.,") == ids("word") + ids(".,")
        self.folds_case = ids("WORD Word") == ids("word word")
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0  # bytes in ``recent``

    def _keep(self, word: bytes, ids: bytes) -> None:
        self.recent[word] = ids
        self.held += len(word) + len(ids) + _ENTRY_BYTES

    def _learn(self, missing: list[bytes]) -> None:
        plain = [w for w in missing if b"\x00" not in w] if len(self.mark) == 1 else []
        for i in range(0, len(plain), 500):
            part = plain[i:i + 500]
            joined = f" {self.MARK} ".join([w.decode() for w in part])
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int64)
            cuts = np.flatnonzero(ids == self.mark[0])
            ids, size = ids.astype(self.id_type).tobytes(), np.dtype(self.id_type).itemsize
            starts = [0, *((cuts + 1) * size).tolist()]
            for w, s, e in zip(part, starts, [*(cuts * size).tolist(), len(ids)]):
                self._keep(w, ids[s:e])
        for w in missing if not plain else [w for w in missing if b"\x00" in w]:
            ids = self.tokenizer.encode(w.decode(), add_special_tokens=False).ids
            self._keep(w, np.array(ids, self.id_type).tobytes())

    def _bodies_and_tails(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Part each word from the punctuation after its last letter or digit, if the tokenizer does."""
        trimmed = pc.ascii_rtrim(words, characters=self.TAIL)
        parted = pc.match_substring_regex(trimmed, r"[\pL\pN]$") if self.parts_tail else pa.repeat(pa.scalar(False), len(words))
        bodies = pc.if_else(parted, trimmed, words)
        tails = pc.if_else(parted, pc.replace_substring_regex(words, r"^.*[\pL\pN]", ""), "")
        return pc.ascii_lower(bodies) if self.folds_case else bodies, tails

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, as bytes of ``id_type``; a null text has none."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        bodies, tails = self._bodies_and_tails(words.dictionary)
        parts = pa.concat_arrays([bodies, tails]).dictionary_encode()
        distinct = parts.dictionary.cast(pa.large_binary()).to_pylist()
        if self.held > MEMO_BYTES:
            self.older, self.recent, self.held = self.recent, {}, 0
        missing = []
        for part in distinct:
            if part not in self.recent:
                known = self.older.get(part)
                if known is None:
                    missing.append(part)
                else:
                    self._keep(part, known)
        self._learn(missing)
        encoded = pa.array([self.recent[part] for part in distinct], pa.large_binary()).take(parts.indices)
        encoded = pc.binary_join_element_wise(encoded.slice(0, len(bodies)), encoded.slice(len(bodies)), pa.scalar(b"", pa.large_binary()))
        # The ids of all words in a row lie in one buffer, which is cut where texts end.
        ids = encoded.take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[ids.offset:ids.offset + len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        data = memoryview(data) if data is not None else b""
        return [bytes(data[s:e]) for s, e in zip(cuts, cuts[1:])]


def _encode_blocks(model: str, end_id: int, id_type: str):
    def block(shard: int, start: int, keys: list[int], texts: list[bytes]) -> dict:
        size = np.dtype(id_type).itemsize
        counts = np.array([len(t) // size for t in texts])
        key = np.array(keys, np.int64)
        levels = build_hash(key)
        slots = np.zeros(len(key), _SLOT)
        at = slot_numbers(levels, key)
        slots["print"][at], slots["count"][at] = _fingerprints(key), counts
        slots["offset"][at] = np.cumsum(counts) - counts
        bits = b"".join(len(x).to_bytes(4, "little") + np.packbits(x).tobytes() for x in levels)
        return {"shard": shard, "start": start, "n_ids": int(counts.sum()), "first_key": keys[0], "last_key": keys[-1],
                "id_bytes": size, "payload": b"".join(texts), "levels": bits, "slots": slots.tobytes(), "keys": key.tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model, id_type)
        end = np.array([end_id], id_type).tobytes()
        shard, start, keys, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal start, keys, texts, held
            row = block(shard, start, keys, texts)
            start, keys, texts, held = start + row["n_ids"], [], [], 0
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _BLOCK.split(", "))]))

        last = None
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)) // PART_BYTES
            for i, j in pairwise([0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]):
                part = batch.slice(i, j - i)
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    if key == last:
                        continue
                    if len(keys) == BLOCK_DOCUMENTS or held > BLOCK_IDS:
                        yield close()
                    last = key
                    keys.append(key)
                    texts.append(ids + end)
                    held += len(texts[-1]) // len(end)
        if keys:
            yield close()
        del encoder, texts
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return run


def write_token_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode every text and write a store in ascending doc_id order.

    ``end_id`` closes each document.  A null text has the end id alone.  Rows
    without a doc_id are left out, and repeated rows of one doc_id are written
    once, the smallest text of them.  Other columns are ignored.
    """
    import json
    with open(tokenizer_file, encoding="utf-8") as source:
        model = source.read()
    parsed = json.loads(model)
    top = max([end_id, *parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])])
    # Few, large shards: a task encodes each distinct word once.
    spark = docs.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // 2, spark.sparkContext.defaultParallelism)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(_encode_blocks(model, end_id, "<u2" if top < 2**16 else "<u4"), _BLOCK)
    rows = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        blocks.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_BATCH_SETTING, rows)


def _find(wanted: np.ndarray, row: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """(key, offset in the block, ids) of the wanted keys that a block holds."""
    levels, bits, at = [], row["levels"], 0
    while at < len(bits):
        size = int.from_bytes(bits[at:at + 4], "little")
        levels.append(np.unpackbits(np.frombuffer(bits, np.uint8, (size + 7) // 8, at + 4), count=size).astype(bool))
        at += 4 + (size + 7) // 8
    slots, payload = np.frombuffer(row["slots"], _SLOT), np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
    numbers = slot_numbers(levels, wanted)
    known = (numbers >= 0) & (slots["print"][numbers] == _fingerprints(wanted))
    for key, slot in zip(wanted[known].tolist(), slots[numbers[known]].tolist()):
        yield key, slot[1], payload[slot[1]:slot[1] + slot[2]]


def _read(wanted: list[int] | None, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):  # binary values stay where they are
                row = {name: memoryview(v.as_buffer()) if pa.types.is_binary(v.type) else v.as_py() for name, v in zip(batch.schema.names, values)}
                keys = np.frombuffer(row["keys"], np.int64) if wanted is None else np.array(
                    [k for k in wanted if row["first_key"] <= k <= row["last_key"]], np.int64)
                out = [(key, row["shard"], row["start"] + offset, len(ids), zlib.crc32(ids.astype("<u4").tobytes()),
                        ids.tolist() if with_ids else None) for key, offset, ids in _find(keys, row)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                        ["doc_id", "shard", "at", "n_tokens", "ids_crc32", "ids"])

    return run


def read_token_store(spark: SparkSession, folder: str, keys: list[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of a store: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` counts the ids of all documents before it.  ``keys`` asks for some
    documents only; blocks outside their range are not read.  Keys that the
    store lacks return nothing.  The checksum is over 32-bit little-endian ids.
    """
    blocks = spark.read.parquet(folder)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    sizes = sorted((r.shard, r.n) for r in shards.collect())  # one row per written file
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    bases = spark.createDataFrame([(s, b) for (s, _), b in zip(sizes, before)], "shard int, base long")
    if keys is not None:
        blocks = blocks.where(F.col("first_key") <= max(keys, default=0)).where(F.col("last_key") >= min(keys, default=0))
    found = blocks.mapInArrow(_read(keys, with_ids), "doc_id long, shard int, at long, n_tokens long, ids_crc32 long, ids array<int>")
    found = found.join(bases, "shard").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "ids")
    return found if with_ids else found.drop("ids")
