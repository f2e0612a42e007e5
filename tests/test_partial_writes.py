"""Writes that add to a stored table or replace some of its partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from yieldstar.plans import build
from yieldstar.sources.sinks import TableStore


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_append_and_partition_replacement_keep_other_folders(spark, scratch):
    store = TableStore(spark, scratch)
    table = lambda *rows: spark.createDataFrame(rows, "id int, year int")
    first = store.write(table((1, 2023), (2, 2024)), "t", ("year",))
    second = store.append(table((3, 2024)), "t", ("year",))
    assert set(first["folders"]) < set(second["folders"])
    assert sorted(map(tuple, store.read("t").collect())) == [(1, 2023), (2, 2024), (3, 2024)]
    store.write(table((9, 2024)), "t", ("year",), keep=[f for f in second["folders"] if f.endswith("2023")])
    assert sorted(map(tuple, store.read("t").collect())) == [(1, 2023), (9, 2024)]
    assert store.read_record(second).count() == 3
    store.write(table(), "t", ("year",))
    assert store.read("t").count() == 0


def test_reload_replaces_only_the_given_years(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    stored = build.reload_yield_years(spark, sf0001, years=(), out=scratch)
    before = store.current("fact_yield")["folders"]
    got = build.reload_yield_years(spark, sf0001, years=(2023,), out=scratch)
    after = store.current("fact_yield")["folders"]
    assert {f for f in before if not f.endswith("2023")} == set(before) & set(after)
    full = build.ingest_yield_reports(spark, sf0001, out=f"{scratch}/full")
    inside = F.col("date_id").between(20230000, 20239999)
    assert _same(got, stored.filter(~inside).union(full.filter(inside)))
    assert _same(got, build.reload_yield_years(spark, sf0001, years=(2023,), out=scratch))


def test_deliveries_equal_one_load_and_may_repeat(spark, sf0001, scratch):
    full = build.ingest_input_usage(spark, sf0001, out=f"{scratch}/full")
    assert _same(build.append_input_usage(spark, sf0001, out=scratch), full)
    store = TableStore(spark, scratch)
    rejected = store.read("quarantine_fact_inputs").count()
    assert _same(build.append_input_usage(spark, sf0001, cuts=("2023-05-01 00:00:00",), out=scratch), full)
    assert store.read("quarantine_fact_inputs").count() == rejected == TableStore(spark, f"{scratch}/full").read("quarantine_fact_inputs").count()
