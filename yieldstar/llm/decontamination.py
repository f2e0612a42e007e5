"""Benchmark questions in a corpus, also with other numbers, names and units.

Texts become templates: numbers, names and units of measure are replaced by
typed placeholders.  Windows of template words are looked up by hash among the
benchmark's, and a match counts where the placeholders are filled consistently:
the same filler in the benchmark stands for the same one in the document.  Two
numbers may become equal, but two names stay apart.
Capitals tell names from other words, so texts in upper case or title case are
also compared word by word without regard to case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from yieldstar.llm.words import Chunk, Words, chunks, windows, word_hashes

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
         "ton tons tonne tonnes ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
         "week weeks month months year years cent cents dollar dollars euro euros percent").split()
SLICE_WINDOWS = 2_000_000  # benchmark windows held by a task at once; more are taken in turns
MIN_WORDS = 4  # words in a window that are no placeholders

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:\n"]] = True
_APART = ~_LETTER  # what ends a run of name words
_APART[[ord(c) for c in " \t\r'-"]] = False
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 22, 33))


@dataclass
class Tokens:
    """Words of a chunk as they are compared: hashes, what fills them, and which are placeholders or names."""

    hashes: np.ndarray
    fillers: np.ndarray
    slots: np.ndarray
    names: np.ndarray
    rows: np.ndarray  # row r holds tokens rows[r]:rows[r + 1]


def _words(chunk: Chunk) -> Words:
    data = chunk.data
    inside = _LETTER[data]
    if len(data) > 2:
        digit = _DIGIT[data]
        inside[1:-1] |= digit[:-2] & digit[2:] & ((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C))
    return word_hashes(chunk, inside, fold_case=True)


def verbatim(chunk: Chunk) -> Tokens:
    """Words of letters and digits as they are, none a placeholder."""
    found = _words(chunk)
    none = np.zeros(len(found.hashes), bool)
    return Tokens(found.hashes, found.hashes, none, none, found.rows)


def template(chunk: Chunk) -> Tokens:
    """Words of letters and digits, with placeholders for numbers, names and units.

    A name is a run of words with a capital that do not begin a sentence, so a
    first name and a full name are alike.  Points and commas inside a number
    belong to it.
    """
    data = chunk.data
    found = _words(chunk)
    hashes = found.hashes.copy()
    if not len(hashes):
        return Tokens(hashes, hashes, np.zeros(0, bool), np.zeros(0, bool), found.rows)
    digits, stops, parts = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_DIGIT, _STOP, _APART))
    first = data[found.starts]
    number = (digits[found.ends] > digits[found.starts]) & _DIGIT[first]
    opens = np.ones(len(hashes), bool)
    opens[1:] = stops[found.starts[1:]] > stops[found.ends[:-1]]
    opens[found.rows[:-1][np.diff(found.rows) > 0]] = True
    unit = np.isin(hashes, _unit_hashes())
    name = (first >= 0x41) & (first <= 0x5A) & ~opens & ~unit
    hashes[name], hashes[number], hashes[unit] = _NAME, _NUMBER, _UNIT
    begins = np.ones(len(hashes), bool)
    begins[1:] = ~(name[1:] & name[:-1] & (parts[found.starts[1:]] == parts[found.ends[:-1]]))
    kept = np.flatnonzero(begins)
    step = np.arange(len(hashes)) - kept[np.cumsum(begins) - 1]
    fillers = np.add.reduceat(found.hashes * (2 * step + 1).astype(np.uint64), kept)
    return Tokens(hashes[kept], fillers, (name | number | unit)[kept], name[kept], np.searchsorted(kept, found.rows))


def _unit_hashes() -> np.ndarray:
    chunk = next(chunks(pa.array(UNITS)))
    return word_hashes(chunk, _LETTER[chunk.data], fold_case=True).hashes


def _readings(texts: pa.Array) -> list[tuple[Callable[[Chunk], Tokens], pa.Array]]:
    """The ways in which texts are compared: as templates, and word by word in lower case."""
    lower = pc.utf8_lower(texts)
    for upper, same in (("\u00df", "ss"), ("\u03c2", "\u03c3")):  # letters with two lower-case forms
        lower = pc.replace_substring(lower, upper, same)
    return [(template, texts), (verbatim, lower)]


def _windows(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, position and row of the windows of a chunk's tokens."""
    count = max(len(tokens.hashes) - width + 1, 0)
    row = np.repeat(np.arange(len(tokens.rows) - 1), np.diff(tokens.rows))
    plain = np.concatenate([[0], np.cumsum(~tokens.slots)])
    good = np.flatnonzero((row[:count] == row[len(row) - count:]) & (plain[width:][:count] - plain[:count] >= min(MIN_WORDS, width)))
    return windows(tokens.hashes, width)[good], good, row[good]


def _aligned(shifts: np.ndarray, places: np.ndarray, size: int, width: int) -> np.ndarray:
    """Document position of each of an item's ``size`` words, -1 where no window has it.

    A word that several shifts claim goes to the one with most windows.
    """
    _, group, count = np.unique(shifts, return_inverse=True, return_counts=True)
    order = np.argsort(count[group], kind="stable")  # the last to write stays
    covered = places[order][:, None] + np.arange(width)
    found = np.full(size, -1)
    found[covered.ravel()] = (covered + shifts[order][:, None]).ravel()
    return found


def _whole(found: np.ndarray, width: int) -> np.ndarray:
    """Which windows of an item have all their words in the document, in order."""
    lost = np.concatenate([[0], np.cumsum(found < 0)])
    back = np.concatenate([[0], np.cumsum(found[1:] <= found[:-1])])
    return (lost[width:] == lost[:-width]) & (back[width - 1:] == back[:len(back) - width + 1])


def consistent(ours: np.ndarray, theirs: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which of the placeholders are filled in agreement with the others.

    A benchmark filler (``theirs``) stands for the document filler (``ours``) that
    it has most often, or for itself if that is as frequent.  Where several names
    have become one, only an unchanged one agrees.
    """
    if not len(ours):
        return np.zeros(0, bool)
    pairs, first, which, count = np.unique(np.stack([theirs, ours], 1), axis=0, return_index=True, return_inverse=True, return_counts=True)
    same = pairs[:, 0] == pairs[:, 1]
    order = np.lexsort([same, count, pairs[:, 0]])
    best = order[np.append(pairs[order[1:], 0] != pairs[order[:-1], 0], True)]
    agrees = np.zeros(len(pairs), bool)
    agrees[best] = True
    people = best[names[first[best]]]
    _, new, sharers = np.unique(pairs[people, 1], return_inverse=True, return_counts=True)
    agrees[people[(sharers[new] > 1) & ~same[people]]] = False
    return agrees[which.ravel()]


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 8, min_share: float = 0.3) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  An item counts
    as held when at least ``min_share`` of its windows of ``width`` template words
    occur in one place of the document, in order and with consistent fillers
    (windows over a filler that disagrees with the others do not count), or
    as many windows of its plain words, whatever their case.
    Words may be added or missing between stretches of ``width`` words or more.
    Returns doc_id, item_id, share and reworded (whether any filler differs), one
    row per pair.
    Null texts count as empty; items with fewer than ``width`` words are too short
    to recognise; rows without an id are left out and repeated rows count once.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    turns = total // (4 * SLICE_WINDOWS) + 1  # a window begins at every word, and few words are shorter
    found = None
    for turn in range(turns):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).dropDuplicates(["item_id"]).orderBy("item_id").collect()
        pairs = _search(docs, [r.item_id for r in part], [r.text for r in part], width, min_share)
        found = pairs if found is None else found.union(pairs)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("reworded").alias("reworded"))


def _index(read: Callable[[Chunk], Tokens], texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list, np.ndarray]:
    """Sorted window hashes of benchmark texts with item and place, each item's tokens and windows, and its reach."""
    keys, owners, places, items = [np.empty(0, np.uint64)], [np.empty(0, int)], [np.empty(0, int)], []
    for chunk in chunks(texts):
        tokens = read(chunk)
        hashes, at, row = _windows(tokens, width)
        keys.append(hashes)
        owners.append(row + chunk.first)
        places.append(at - tokens.rows[row])
        ends = np.searchsorted(row, np.arange(chunk.rows + 1))
        for r in range(chunk.rows):
            own = slice(tokens.rows[r], tokens.rows[r + 1])
            items.append((tokens.fillers[own], tokens.slots[own], tokens.names[own], places[-1][ends[r]:ends[r + 1]]))
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    # Copies of an item lie at least its length apart, so shifts up to half of it belong to one copy.
    reach = np.array([max(width, len(fillers) // 2) for fillers, *_ in items], int)
    return key[order], np.concatenate(owners)[order], np.concatenate(places)[order], items, reach


def _held(tokens: Tokens, index: tuple, width: int, min_share: float) -> Iterator[tuple[int, int, float, bool]]:
    """Row, item, share and whether it is reworded, for each copy of an item in a chunk."""
    key, owner, place, items, reach = index
    hashes, at, row = _windows(tokens, width)
    low = np.searchsorted(key, hashes)
    count = np.searchsorted(key, hashes, "right") - low
    hit = np.flatnonzero(count)
    if not len(hit):
        return
    entry = np.repeat(low[hit] - np.cumsum(count[hit]) + count[hit], count[hit]) + np.arange(count[hit].sum())
    # The shift is the distance between document and item positions.
    facts = np.stack([np.repeat(row[hit], count[hit]), owner[entry], np.repeat(at[hit], count[hit]) - place[entry], place[entry]], 1)
    facts = facts[np.lexsort(facts.T[::-1])]
    apart = (facts[1:, :2] != facts[:-1, :2]).any(1) | (np.diff(facts[:, 2]) > reach[facts[1:, 1]])
    new = np.flatnonzero(np.concatenate([[True], apart, [True]]))
    for s, e in zip(new[:-1], new[1:]):
        r, item = facts[s, :2].tolist()
        theirs, slots, names, good = items[item]
        if (e - s - 1) * width + 1 < min_share * len(good):
            continue  # too few words for the share
        found = _aligned(facts[s:e, 2], facts[s:e, 3], len(theirs), width)
        filled = np.flatnonzero((found >= 0) & slots)
        ours = tokens.fillers[found[filled]]
        found[filled[~consistent(ours, theirs[filled], names[filled])]] = -1
        share = _whole(found, width)[good].mean()
        if share >= min_share:
            yield r, item, float(share), bool((ours != theirs[filled]).any())


def _search(docs: DataFrame, ids: list[int], texts: list[str], width: int, min_share: float) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        (ids, [_index(read, column, width) for read, column in _readings(pa.array(texts, pa.string()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, indexes = index.value
        for batch in batches:
            doc_ids, out = batch.column(0).to_numpy(zero_copy_only=False), []
            for (read, column), known in zip(_readings(batch.column(1)), indexes):
                for chunk in chunks(column):
                    out += [(int(doc_ids[chunk.first + r]), ids[item], share, reworded)
                            for r, item, share, reworded in _held(read(chunk), known, width, min_share)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.bool_()))],
                ["doc_id", "item_id", "share", "reworded"])

    texts_only = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts_only.mapInArrow(run, "doc_id long, item_id long, share double, reworded boolean")
