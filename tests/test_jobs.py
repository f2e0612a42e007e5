"""Writing jobs: upserts, ids, exports, incremental merge and rebuilds."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from yieldstar.operators import keys
from yieldstar.plans import analysis, build
from yieldstar.sources.sinks import read_single_csv, write_single_csv

from .compare import compare
from .rows import D, crops, farms, frame, report


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_assign_ids_are_consecutive_in_key_order(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(97, -1, -1)], "k string")
    got = keys.assign_ids(df, ["k"], 1000, "id", partitions=4).orderBy("k").collect()
    assert [r["id"] for r in got] == list(range(1001, 1099))


def test_incremental_load_equals_full_load_for_any_watermark(spark, sf0001, tmp_path):
    full = build.ingest_yield_reports(spark, sf0001, out=str(tmp_path / "full"))
    want = _rows(full)
    for i, w in enumerate(["2019-01-01 00:00:00", "2023-06-15 12:00:00", "2025-07-01 00:00:00",
                           "2028-01-01 00:00:00"]):
        out = str(tmp_path / f"inc{i}")
        got = build.incremental_yield_load(spark, sf0001, watermark=w, out=out)
        assert not compare(_rows(got), want, got.columns), w
        again = build.incremental_yield_load(spark, sf0001, watermark=w, out=out)
        assert not compare(_rows(again), want, again.columns), w


def test_build_warehouse_rerun_and_views(spark, sf0001, tmp_path):
    a = {r["table_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in
         build.build_warehouse(spark, sf0001, out=str(tmp_path / "w")).collect()}
    b = {r["table_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in
         build.build_warehouse(spark, sf0001, out=str(tmp_path / "w")).collect()}
    assert a == b and a["calendar"] == (2922, 0)
    raw_yield = spark.read.parquet(f"{sf0001}/yield_report.parquet").count()
    assert sum(a["yield_fact"]) == raw_yield
    assert spark.sql("SELECT count(*) FROM vw_monthly_yield").first()[0] > 0
    assert spark.sql("SELECT count(*) FROM vw_input_utilisation").first()[0] > 0


def test_ingest_writes_partitioned_fact_and_quarantine(spark, sf0001, tmp_path):
    out = tmp_path / "ingest"
    facts = build.ingest_yield_reports(spark, sf0001, out=str(out))
    parts = glob.glob(str(out / "fact_yield" / "versions" / "*" / "period_type=*" / "year=*"))
    assert parts and facts.count() > 0
    quarantine = spark.read.parquet(glob.glob(str(out / "quarantine_fact_yield" / "versions" / "*"))[0])
    assert quarantine.filter(F.col("reject_reason").isNull()).count() == 0
    assert quarantine.count() + facts.count() == spark.read.parquet(f"{sf0001}/yield_report.parquet").count()


def test_monthly_kpi_csv_round_trip(spark, sf0001, tmp_path):
    back = analysis.export_monthly_kpi(spark, sf0001, out=str(tmp_path / "csv"))
    files = glob.glob(str(tmp_path / "csv" / "monthly_kpi_export" / "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        reader = csv.reader(fh)
        header = next(reader)
        keys = [(r[0], r[1], r[2]) for r in reader]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1].encode(), k[2].encode()))
    assert header == ["date", "farm", "crop", "yield_mt", "yield_per_ha", "attainment_pct",
                      "fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm"]
    direct = analysis.monthly_kpi(spark, sf0001)
    assert not compare(_rows(back), _rows(direct), back.columns)


def test_trend_forecast_csv_round_trip(spark, sf0001, tmp_path):
    back = analysis.export_trend_forecast(spark, sf0001, out=str(tmp_path / "csv"))
    direct = analysis.trend_forecast(spark, sf0001).select(
        "farm", "crop", "month_label", "forecast_mt", "ci_lower", "ci_upper")
    assert not compare(_rows(back), _rows(direct), back.columns)


def _deliver(spark, root, name, rows, part=0):
    """Write made-up rows as one more file of a raw table."""
    folder = root / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    df = rows if hasattr(rows, "toArrow") else frame(spark, name, rows)
    pq.write_table(df.toArrow(), folder / f"part-{part}.parquet", store_decimal_as_integer=False)


def test_incremental_load_takes_every_later_delivery(spark, tmp_path):
    _deliver(spark, tmp_path, "farm", farms(spark))
    _deliver(spark, tmp_path, "crop", crops(spark))
    parts = [[report(1, 20250101, y=10, created="2025-01-05 00:00:00"), report(2, 20250101, y=20, created="2025-08-05 00:00:00")],
             # an older version of report 2, an early arrival delivered late, and a correction that is invalid
             [report(2, 20250101, y=19, created="2025-02-05 00:00:00"), report(3, 20250201, y=30, created="2025-01-05 00:00:00"),
              report(1, 20250101, y=None, created="2025-01-05 00:00:00", updated="2025-09-01 00:00:00")],
             # the version of report 1 between the two above must not come back
             [report(1, 20250101, y=11, created="2025-01-05 00:00:00", updated="2025-03-01 00:00:00"), report(4, 20250301, y=40)]]
    for i, (rows, mark) in enumerate(zip(parts, ["2025-07-01 00:00:00", "2025-07-01 00:00:00", "2026-01-01 00:00:00"])):
        _deliver(spark, tmp_path, "yield_report", rows, i)
        got = build.incremental_yield_load(spark, str(tmp_path), watermark=mark, out=str(tmp_path / "inc"))
        want = build.ingest_yield_reports(spark, str(tmp_path), out=str(tmp_path / f"full{i}"))
        assert not compare(_rows(got), _rows(want), got.columns), i
    assert {r["yield_id"]: r["yield_mt"] for r in got.collect()} == {2: D(20), 3: D(30), 4: D(40)}


def test_csv_text_survives(spark, tmp_path):
    texts = [" edge ", "", None, 'a "b", c', "back\\slash", '\\"', "two\nlines"]
    path = write_single_csv(spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1), str(tmp_path), "texts")
    assert [r.t for r in read_single_csv(spark, path, "i int, t string").orderBy("i").collect()] == texts
    with open(path, newline="", encoding="utf-8") as fh:
        assert [row[1] for row in csv.reader(fh)][1:] == [t or "" for t in texts]
