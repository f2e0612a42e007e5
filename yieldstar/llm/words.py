"""Vectorised word and shingle hashing over Arrow text columns.

Words are maximal runs of bytes outside space and \\x09-\\x0D.  Every word gets a
64-bit polynomial hash from prefix sums over the byte buffer, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20  # text handled at once; one longer document is taken whole

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15


def _power(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Chunk:
    """Consecutive rows of a text column: ``first`` row, raw bytes, row offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a chunk: byte ranges, hashes, and each row's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray  # row r holds words rows[r]:rows[r + 1]


def words(chunk: Chunk, fold_case: bool = False) -> Words:
    """Find and hash the words of a chunk; ``fold_case`` ignores the case of A-Z."""
    return word_hashes(chunk, _IS_WORD[chunk.data], fold_case)


def word_hashes(chunk: Chunk, is_word: np.ndarray, fold_case: bool = False) -> Words:
    """Hash the runs of bytes marked by ``is_word``; runs end where a row does."""
    data, size = chunk.data, len(chunk.data)
    edge = np.zeros(size + 1, bool)
    edge[chunk.offsets] = True
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = is_word
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _power(_BASE, size), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 2**64), size + 1)[starts]
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, chunk.offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values, ignoring row borders."""
    count = max(len(hashes) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[i:i + count]
    return mix(out)


def shingle_sets(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``width``-word shingles, as sorted hashes and row offsets.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    lengths = np.diff(found.rows)
    every = windows(found.hashes, width)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    hashes = np.zeros(offsets[-1], np.uint64)
    full = lengths >= width
    take = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - found.rows[:-1], counts)
    in_full = np.repeat(full, counts)
    hashes[in_full] = every[take[in_full]]
    for length in range(1, width):
        short = np.flatnonzero(lengths == length)
        value = np.full(len(short), length, np.uint64)
        for i in range(length):
            value = value * np.uint64(0xD6E8FEB86659FD93) + found.hashes[found.rows[short] + i]
        hashes[offsets[short]] = mix(value)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start > 1:
            hashes[start:end].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[offsets[:-1][counts > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]
