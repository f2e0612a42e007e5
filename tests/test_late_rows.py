"""Rows that reach the stored facts outside the regular load: uploads without ids and replayed quarantine."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from yieldstar.plans import build
from yieldstar.sources.sinks import TableStore
from yieldstar.sources.tables import read_raw

from .rows import D


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_uploads_get_ids_of_their_own(spark, sf0001, scratch):
    farm, crop = (read_raw(spark, sf0001, t).agg(F.min(f"{t}_id")).first()[0] for t in ("farm", "crop"))
    rows = [(20240101, farm, crop, "MONTHLY", D(30), D(10), D(40), None), (20240101, farm, crop, "MONTHLY", D(30), D(10), D(40), None),
            (20240201, farm, crop, "MONTHLY", D(-5), None, D(0), True), (20240230, farm, crop, "MONTHLY", D(1), None, None, None),
            (20240201, -1, crop, "MONTHLY", D(1), None, None, None), (20240201, farm, crop, "monthly", D(1), None, None, None),
            (20240201, farm, crop, "MONTHLY", None, None, None, None)]
    upload = spark.createDataFrame(rows, "date_id int, farm_id long, crop_id int, period_type string, yield_mt decimal(10,2), "
                                         "area_harvested_ha decimal(8,2), target_yield_mt decimal(10,2), is_verified boolean")
    got = build.load_upload(spark, sf0001, upload, out=scratch).collect()
    assert sorted((r.date_id, r.yield_mt, r.yield_per_ha, r.attainment_pct, r.is_verified, r.notes) for r in got) == [
        (20240101, D(30), D(3), D(75), False, None)] * 2 + [(20240201, D(-5), None, None, True, None)]
    assert {r.created_at for r in got} == {r.updated_at for r in got} == {dt.datetime(2026, 1, 1)}

    store = TableStore(spark, scratch)
    before = store.read("fact_yield").count()
    with ThreadPoolExecutor(3) as jobs:  # three uploads at once
        list(jobs.map(lambda _: build.load_upload(spark, sf0001, upload, out=scratch), range(3)))
    facts = store.read("fact_yield")
    assert facts.count() == before + 9 and facts.select("yield_id").distinct().count() == facts.count()
    assert facts.join(read_raw(spark, sf0001, "yield_report"), "yield_id", "left_semi").count() == before - 3
    reasons = store.read("quarantine_upload").groupBy("reject_reason").count().collect()
    assert {tuple(r) for r in reasons} == {(r, 4) for r in ("date_invalid", "farm_unknown", "period_type_invalid", "yield_null")}


def test_replay_completes_the_first_load_once(spark, sf0001, scratch):
    full = build.ingest_yield_reports(spark, sf0001, out=f"{scratch}/full")
    farm = read_raw(spark, sf0001, "farm")
    known_at = farm.agg(F.percentile_approx("created_at", 0.5).cast("string")).first()[0]
    replayed = build.replay_quarantine(spark, sf0001, known_at, out=scratch)
    late = farm.where(F.col("created_at") >= known_at).select("farm_id")
    assert _same(replayed, full.join(late, "farm_id", "left_semi").select(*full.columns)) and not replayed.isEmpty()
    store = TableStore(spark, scratch)
    assert _same(store.read("fact_yield").select(*full.columns), full)
    rejected = TableStore(spark, f"{scratch}/full").read("quarantine_fact_yield")
    assert _same(store.read("quarantine_fact_yield").select(*rejected.columns), rejected)
    assert build.replay_quarantine(spark, sf0001, known_at, out=scratch).isEmpty()
    assert store.read("fact_yield").count() == full.count() and store.read("quarantine_fact_yield").count() == rejected.count()


def test_every_delivery_keeps_its_rejected_rows(spark, sf0001, scratch):
    feed = read_raw(spark, sf0001, "yield_report").where("updated_at is null and yield_id % 20 = 0")
    for name in ("farm", "crop"):
        read_raw(spark, sf0001, name).write.parquet(f"{scratch}/feed/{name}.parquet")
    for part in range(3):
        feed.where(F.pmod("yield_id", F.lit(3)) == part).withColumn("period_type", F.lit(f"batch {part}")).write.mode("append").parquet(f"{scratch}/feed/yield_report.parquet")
        build.incremental_yield_load(spark, f"{scratch}/feed", watermark="2019-01-01 00:00:00", out=scratch)
    held = TableStore(spark, scratch).read("quarantine_fact_yield").where("reject_reason != 'superseded'")
    assert held.select("yield_id").distinct().count() == feed.select("yield_id").distinct().count()
