"""Entropy of strings against a plain count of every window, long strings included."""

from __future__ import annotations

import math
import random
import string
import time
from collections import Counter

from pyspark.sql import functions as F

from yieldstar.llm.secrets import PIECE, WINDOW, highest_entropy, scan_secrets


def entropy(window: str) -> float:
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def test_highest_entropy_equals_a_count_of_every_window(spark):
    rng = random.Random(5)
    lengths = [WINDOW, WINDOW + 1, PIECE, PIECE + 1, PIECE + WINDOW - 1, PIECE + WINDOW, 2 * PIECE, 700]
    texts = ["".join(rng.choice("ab01Z" * 3 + string.ascii_letters[:k]) for _ in range(n)) for n in lengths for k in (0, 20, 52)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", highest_entropy(F.col("text")).alias("bits"))
    for r in rows.collect():
        assert abs(r.bits - max(entropy(r.text[i:i + WINDOW]) for i in range(len(r.text) - WINDOW + 1))) < 1e-9


def test_a_very_long_random_string_takes_seconds(spark):
    rng = random.Random(6)  # made up for the test, like an embedded picture
    text = "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    docs = spark.createDataFrame([(1, "picture " + text), (2, "a-b" * 100_000 + "7")], "doc_id long, text string")
    began = time.monotonic()
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(docs).collect()}
    assert found == {1: [("entropy", 8, 1_000_008)], 2: []}
    assert time.monotonic() - began < 120
