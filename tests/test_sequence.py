"""Positional look-backs stay exact when one series dominates the data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from yieldstar.operators.keys import assign_ids
from yieldstar.operators.sequence import with_previous


def test_previous_values_of_a_hot_series_match_brute_force(spark):
    rnd = random.Random(5)
    # One series holds most rows; values repeat so ties are exercised.
    rows = [("hot", rnd.randint(1, 300), float(rnd.randint(0, 20))) for _ in range(3000)]
    rows += [(f"s{i}", rnd.randint(1, 50), None if i % 7 == 0 else float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "s string, t int, v double").repartition(8)
    got = with_previous(df, ["s"], [F.col("t"), F.col("v").asc_nulls_last()], "v", back=2)
    got = sorted((r["s"], r["t"], r["v"], r["prev1_v"], r["prev2_v"]) for r in got.collect())

    def key(r):
        return (r[0], r[1], r[2] is None, r[2] if r[2] is not None else 0.0)

    expected = []
    ordered = sorted(rows, key=key)
    for i, (s, t, v) in enumerate(ordered):
        p1 = ordered[i - 1][2] if i >= 1 and ordered[i - 1][0] == s else None
        p2 = ordered[i - 2][2] if i >= 2 and ordered[i - 2][0] == s else None
        expected.append((s, t, v, p1, p2))
    assert got == sorted(expected)


def test_assign_ids_spreads_a_hot_key_over_partitions(spark):
    df = spark.createDataFrame([("hot", i) for i in range(4000)] + [("cold", 1)], "k string, i int")
    numbered = assign_ids(df, ["k", "i"], 0, "id", partitions=8)
    per_task = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) < 4000
    assert sorted(r["id"] for r in numbered.collect()) == list(range(1, 4002))
