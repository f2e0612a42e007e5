"""Byte-pair encoding with a compiled automaton instead of repeated merging.

The automaton reads tokens and accepts just the sequences that the merges would
produce.  It starts with one state in which every byte may follow every byte.
Each merge (u, v) then adds a gadget: the state that u leads to is split off and
loses its arc v, and wherever u could be read, the merged token can be read too
and leads to the state that v led to.

A sequence is accepted when every neighbouring pair is, so each prefix of a word
has exactly one last token.  Encoding walks the bytes of a word once, notes the
last token of every prefix, and reads the tokens back from the end.  Decoding
emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

PART_BYTES = 4 << 20  # text encoded at once; one longer document is taken whole
LONG_PIECE = 256  # bytes from which a piece is walked on its own
_IDS = "doc_id long, n_tokens long, ids binary"


def merge_gadgets(merges: list[tuple[int, int, int]], tokens: int, closing: set[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add a gadget for each merge (left, right, merged), in order.

    Returns the bits of the arcs that each state has, the state that each token leads
    to, and each token's column among the arcs.  Tokens share a state or a column
    until a merge tells them apart.  Nothing follows the ``closing`` tokens, so their
    states are not kept.  State 0 is the start, where any token may be read.
    """
    made = {merged for _, _, merged in merges}
    state, arc = [1] * tokens, [0] * tokens
    users, shown = [1, tokens - len(made) + 1], [tokens - len(made) + 1]
    table = np.ones((1024, 1024), bool)
    for left, right, merged in merges:
        if merged not in closing:
            state[merged] = state[right]
            users[state[right]] += 1
        if users[state[left]] > 1:
            if len(users) == len(table):
                table = np.concatenate([table, np.ones_like(table)])
            table[len(users)] = table[state[left]]
            users[state[left]] -= 1
            state[left] = len(users)
            users.append(1)
        if shown[arc[right]] > 1:
            if len(shown) == table.shape[1]:
                table = np.concatenate([table, np.ones((len(table), 1024), bool)], axis=1)
            table[:, len(shown)] = table[:, arc[right]]
            shown[arc[right]] -= 1
            arc[right] = len(shown)
            shown.append(1)
        table[state[left], arc[right]] = False
        arc[merged] = arc[left]
        shown[arc[left]] += 1
    return np.packbits(table[:len(users), :len(shown)], axis=1), np.array(state, np.int32), np.array(arc, np.int32)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@dataclass
class Automaton:
    """Compiled tables, and how the vocabulary cuts texts into pieces.

    ``steps`` holds the (node, byte) pairs of the tree of token texts in order; the
    pair at place i leads to node i + 1.  ``inner`` and ``final`` are the tokens that
    end at a node inside a piece and at its end, -1 for none.
    """

    allowed: np.ndarray
    state: np.ndarray
    arc: np.ndarray
    size: np.ndarray
    steps: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    pattern: str
    added: dict[str, int]


def compile_automaton(tokenizer_file: str) -> Automaton:
    """Compile a tokenizer file with a byte-level BPE model whose words have an end mark."""
    with open(tokenizer_file, encoding="utf-8") as source:
        parsed = json.load(source)
    model = parsed["model"]
    vocab, mark = model["vocab"], model["end_of_word_suffix"]
    parts = [s["type"] for s in (*parsed["normalizer"]["normalizers"], *parsed["pre_tokenizer"]["pretokenizers"])]
    if parts != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or not mark:
        raise ValueError("the tokenizer must fold case, split by a pattern and mark where words end")
    added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    closing = {i for t, i in vocab.items() if t.endswith(mark)}
    merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
    tokens = max([*vocab.values(), *added.values()]) + 1
    allowed, state, arc = merge_gadgets(merges, tokens, closing)

    value = {letter: b for b, letter in enumerate(_byte_letters())}
    texts = {i: bytes(value[c] for c in (t[:-len(mark)] if i in closing else t)) for t, i in vocab.items() if t not in added}
    # Numbering the tree level by level puts its (node, byte) pairs in order.
    size, node_of, level, steps = np.ones(tokens, np.int64), {b"": 0}, [b""], []
    prefixes = {t[:n] for t in texts.values() for n in range(1, len(t) + 1)}
    for prefix in sorted(prefixes, key=lambda p: (len(p), p)):
        steps.append(node_of[prefix[:-1]] << 8 | prefix[-1])
        node_of[prefix] = len(steps)
    inner, final = np.full(len(steps) + 1, -1, np.int32), np.full(len(steps) + 1, -1, np.int32)
    for i, text in texts.items():
        size[i] = len(text)
        (final if i in closing else inner)[node_of[text]] = i
    split = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    return Automaton(allowed, state, arc, size, np.array(steps, np.int64), inner, final, split, added)


def _long_piece(a: Automaton, piece: bytes) -> list[int]:
    """Tokens of one piece, byte by byte."""
    last, end = [-1] * (len(piece) + 1), len(piece)
    for at in range(end):
        row, node, to = a.allowed[a.state[last[at]] if at else 0], 0, at
        while to < end:
            step = node << 8 | piece[to]
            found = int(a.steps.searchsorted(step))
            if found == len(a.steps) or a.steps[found] != step:
                break
            node, to = found + 1, to + 1
            token = int((a.final if to == end else a.inner)[node])
            if token >= 0 and row[a.arc[token] >> 3] >> (7 - (a.arc[token] & 7)) & 1:
                last[to] = token
    tokens = []
    while end:
        tokens.append(last[end])
        end -= int(a.size[last[end]])
    return tokens[::-1]


def encode_pieces(a: Automaton, pieces: pa.Array) -> pa.ListArray:
    """Tokens of each piece of a text (large_binary, none empty or null), all pieces in step."""
    lengths = pc.binary_length(pieces).to_numpy()
    order = np.argsort(-lengths, kind="stable")
    order = order[np.searchsorted(-lengths[order], -LONG_PIECE, "left"):]  # the short ones, longest first
    _, offsets, data = pieces.buffers()
    offsets = np.frombuffer(offsets, np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start, end = offsets[:-1][order], offsets[1:][order]
    longest = int(lengths[order[0]]) if len(order) else 0
    base = np.concatenate([[0], np.cumsum(end - start + 1)])[:-1]  # where a piece's prefixes start in ``last``
    last = np.full(int((end - start + 1).sum()), -1, np.int32)
    for at in range(longest):
        rows = np.arange(np.searchsorted(start - end, -at, "left"))
        states = a.state[last[base[rows] + at]] if at else np.zeros(len(rows), np.int32)
        to, nodes = start[rows] + at, np.zeros(len(rows), np.int64)
        while len(rows):
            step = nodes << 8 | data[to]
            found = np.minimum(a.steps.searchsorted(step), len(a.steps) - 1)
            goes_on = np.flatnonzero(a.steps[found] == step)
            rows, states, to, nodes = rows[goes_on], states[goes_on], to[goes_on] + 1, found[goes_on] + 1
            closes = to == end[rows]
            token = np.where(closes, a.final[nodes], a.inner[nodes])
            arc = a.arc[token]
            fits = np.flatnonzero((token >= 0) & (a.allowed[states, arc >> 3] >> (7 - (arc & 7)) & 1 == 1))
            last[base[rows[fits]] + to[fits] - start[rows[fits]]] = token[fits]
            more = np.flatnonzero(~closes)
            rows, states, to, nodes = rows[more], states[more], to[more], nodes[more]
    found, place, left = [], [], end - start  # read back from the end, one token of every piece a turn
    rows = np.arange(len(order))
    while len(rows):
        token = last[base[rows] + left[rows]]
        found.append(token)
        place.append(order[rows])
        left[rows] -= a.size[token]
        rows = rows[left[rows] > 0]
    for i in np.flatnonzero(lengths >= LONG_PIECE):
        tokens = np.array(_long_piece(a, data[offsets[i]:offsets[i + 1]].tobytes()), np.int32)[::-1]
        found.append(tokens)
        place.append(np.full(len(tokens), i))
    found, place = (np.concatenate(x)[::-1] if x else np.empty(0, np.int64) for x in (found, place))
    by_piece = np.argsort(place, kind="stable")
    counts = np.bincount(place, minlength=len(pieces))
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), pa.array(found[by_piece].astype(np.int32)))


class TextEncoder:
    """Cuts texts into pieces as the vocabulary does and encodes each distinct piece once.

    Added tokens count where they stand in a text exactly as written.
    """

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        # White space never enters a piece, so it can mark borders and added tokens.
        self.marks = {text: "\r" * i + "\t" for i, text in enumerate(automaton.added, 1)}
        self.added = regex.compile("|".join(map(re.escape, self.marks))) if self.marks else None
        self.pieces = regex.compile(rf"\n|\r+\t|{automaton.pattern}")

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Token ids of each text; a null text has none."""
        a = self.automaton
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        joined = "".join(f"{w}\n" for w in words.dictionary.to_pylist())
        if self.added:
            joined = self.added.sub(lambda m: self.marks[m[0]], joined)
        # A capital sigma becomes the same letter everywhere, whereas lower() looks at its place.
        normal = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        pieces = pa.array(self.pieces.findall(normal), pa.large_string()).dictionary_encode()
        distinct = pieces.dictionary
        plain = np.array([p[0] not in "\r\n" for p in distinct.to_pylist()], bool)
        encoded = encode_pieces(a, distinct.filter(pa.array(plain)).cast(pa.large_binary()))
        marks = {mark: i for mark, i in zip(self.marks.values(), a.added.values())}
        others = pa.array([[marks[p]] if p in marks else [] for p in distinct.filter(pa.array(~plain)).to_pylist()], encoded.type)
        place = np.empty(len(distinct), np.int64)
        place[np.flatnonzero(plain)] = np.arange(len(encoded))
        place[np.flatnonzero(~plain)] = len(encoded) + np.arange(len(others))
        every = pa.concat_arrays([encoded, others]).take(pa.array(place)).take(pieces.indices)
        ends = np.flatnonzero(pc.equal(pieces, "\n").to_numpy(zero_copy_only=False)) if len(pieces) else np.empty(0, np.int64)
        of_word = pa.LargeListArray.from_arrays(np.concatenate([[0], every.offsets.to_numpy()[ends + 1]]), every.values)
        in_order = of_word.take(words.indices)
        return pa.LargeListArray.from_arrays(in_order.offsets.to_numpy()[split.offsets.to_numpy()], in_order.values)


def _parts(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about PART_BYTES of text."""
    sizes = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)) // PART_BYTES
    return pairwise([0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(column)] if len(column) else [])


def _encode(automaton: Automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(automaton)
        for batch in batches:
            for first, end in _parts(batch.column(1)):
                ids = encoder.encode(batch.column(1).slice(first, end - first))
                offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
                packed = [values[s:e].tobytes() for s, e in pairwise(offsets.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(np.diff(offsets)),
                                                  pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return run


def _decode(tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as source:
        parsed = json.load(source)
    number = parsed["model"]["vocab"] | {t["content"]: t["id"] for t in parsed["added_tokens"]}
    labels = [""] * (max(number.values()) + 1)
    for text, i in number.items():
        labels[i] = text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = pa.array(labels, pa.string())
        for batch in batches:
            for first, end in _parts(batch.column(2)):
                part = batch.slice(first, end - first)
                ids = part.column(2).fill_null(b"")
                offsets = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy() // 4)]).astype(np.int32)
                values = np.frombuffer(b"".join(ids.to_pylist()), "<u4").astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, label.take(pa.array(values))), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "n_tokens", "ids", "text"])

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens and ids, which holds little-endian 32-bit numbers.  A null
    or empty text has no tokens.  Repeated rows and rows without a doc_id are encoded
    like any other; further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_encode(compile_automaton(tokenizer_file)), _IDS)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with a column ``text``: the tokens' labels, joined by a space.

    Null ids give an empty text.
    """
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(_decode(tokenizer_file), f"{_IDS}, text string")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """What :func:`decode_ids` gives for :func:`encode_texts`, in one step of the same workers."""
    encode, decode = _encode(compile_automaton(tokenizer_file)), _decode(tokenizer_file)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(lambda batches: decode(encode(batches)), f"{_IDS}, text string")
