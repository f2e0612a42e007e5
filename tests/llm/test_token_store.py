"""The token store returns what the tokenizer gives, by scan and by key."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from yieldstar.llm.token_store import WordEncoder, build_hash, read_token_store, slot_numbers, write_token_store

TEXTS = ["It's a test. It's a TEST, 10.5% sure!!", "a\x00b \x00 c\x00.", "É. É, x́, Σας", "　a\x1cb\x85c ...", "”. a”.", None, "", "word " * 3000]


def _file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_store_round_trip(spark, scratch):
    tokenizer = Tokenizer.from_file(_file())
    want, at = {}, 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[10 * i - 20] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        at += len(ids)
    rows = [(key, text, 1) for key, text in zip(want, TEXTS)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", 1)], "doc_id long, text string, start int").repartition(5)
    write_token_store(docs, scratch, _file())
    assert {r.doc_id: tuple(r)[1:] for r in read_token_store(spark, scratch).collect()} == want
    assert {r.doc_id: r.ids for r in read_token_store(spark, scratch, keys=[0, 10, 11, 999]).collect()} == {k: want[k][3] for k in (0, 10)}


def test_store_without_documents(spark, scratch):
    write_token_store(spark.createDataFrame([], "doc_id long, text string"), scratch, _file())
    assert read_token_store(spark, scratch).count() == 0


def test_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(2).integers(-2**62, 2**62, 5000)
    assert sorted(slot_numbers(build_hash(keys), keys)) == list(range(5000))


def test_other_vocabularies_keep_their_borders():
    with open(_file(), encoding="utf-8") as source:
        encoder = WordEncoder(source.read(), "<u4")
    encoder.parts_tail = encoder.folds_case = False
    for text, ids in zip(TEXTS, encoder.encode(pa.array(TEXTS))):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
