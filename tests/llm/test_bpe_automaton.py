"""The compiled automaton gives what the tokenizers library gives."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from yieldstar.llm.bpe_automaton import TextEncoder, compile_automaton, decode_ids, encode_and_decode, encode_texts, merge_gadgets

# Made up for the test: odd letters, white space that is not ASCII, added tokens, very long words.
TEXTS = ["It's a test. It's a TEST, 10.5% sure!!", "a\x00b \x00 c\x00.", "É. É, x́, Σας ΟΔΟΣ İ ﬁ", "　a\x1cb\x85c ...", None, "", " \n ",
         "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "word " * 3000, "x" * 50_000, "aba" * 3000 + "!" * 700]


def _file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_labels_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(_file())
    want = {}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[i] = (len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)
    got = decode_ids(encode_texts(docs.union(docs.limit(2)), _file()), _file()).collect()
    assert {r.doc_id: (r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got} == want and len(got) == len(TEXTS) + 2
    assert {tuple(r) for r in encode_and_decode(docs, _file()).collect()} == {tuple(r) for r in got}
    assert encode_texts(docs.limit(0), _file()).count() == 0


def test_random_words_equal_the_library():
    rng = random.Random(4)
    words = ["".join(rng.choice("etaoinshrdlu'é9.") for _ in range(rng.randint(1, 300 if i % 50 == 0 else 25))) for i in range(20_000)]
    got = TextEncoder(compile_automaton(_file())).encode(pa.array(words)).to_pylist()
    assert got == [e.ids for e in Tokenizer.from_file(_file()).encode_batch(words, add_special_tokens=False)]


@pytest.mark.parametrize("merges", [[(0, 0, 2), (2, 0, 3), (0, 1, 4), (3, 1, 5)], [(0, 1, 2), (1, 0, 3), (2, 2, 4), (0, 2, 5)]])
def test_arcs_are_the_pairs_that_merging_leaves(merges):
    def merged(sequence):
        for left, right, new in merges:
            out = []
            for token in sequence:
                out[-1:] = [new] if out and (out[-1], token) == (left, right) else [*out[-1:], token]
            sequence = out
        return sequence

    letters = {0: [0], 1: [1]}
    for left, right, new in merges:
        letters[new] = letters[left] + letters[right]
    allowed, state, arc = merge_gadgets(merges, 6, set())
    bits = np.unpackbits(allowed, axis=1)
    for a in range(6):
        for b in range(6):
            assert bits[state[a], arc[b]] == (merged(letters[a] + letters[b]) == [a, b]), (a, b)
