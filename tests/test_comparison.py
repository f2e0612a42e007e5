"""Reports that compare the feeds with something else, on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from yieldstar.operators import comparison
from yieldstar.operators.extract import observation_extract
from yieldstar.plans import analysis, build

from .rows import D, crops, farms, frame, report

INPUT_FACT = "input_usage_id bigint, date_id int, farm_id bigint, crop_id int, input_id int, planned_qty decimal(12,2), " \
             "actual_qty decimal(12,2), unit_cost_ngn decimal(10,2), total_cost_ngn decimal(14,2)"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_benchmark_gap_counts_a_twelfth_per_report(spark):
    facts = frame(spark, "yield_report", [
        report(1, 20240101, crop_id=2, y=2, harvested=6), report(2, 20240201, crop_id=2, y=3, harvested=9),
        report(3, 20240301, crop_id=2, y=50, harvested=0),  # no planted area: counts on neither side
        report(4, 20250101, crop_id=2, y="0.01", harvested="0.15"), report(5, 20240101, farm_id=2, crop_id=1, y=100, harvested=12)])
    prices = frame(spark, "crop_price", [{"crop_id": 2, "price_year": 2024, "price_ngn_per_mt": D(1000)}] * 2
                   + [{"crop_id": 2, "price_year": 2025, "price_ngn_per_mt": D("100.5")}])
    got = _rows(comparison.benchmark_yield_gap(facts, farms(spark), crops(spark), prices))
    assert got == [
        (1, "Alpha Estate", 2, "Maize", 2024, 2, D("5.00"), D("4.00"), D("-1.00"), D("-1000.00")),
        (1, "Alpha Estate", 2, "Maize", 2025, 1, D("0.01"), D("0.04"), D("0.03"), D("3.02")),  # 0.03 t times 100.5 is 3.015
        (2, "Beta Farms", 1, "Oil Palm", 2024, 1, D("100.00"), D("18.50"), D("-81.50"), None)]


def test_double_entries_agree_in_nulls_too(spark):
    rows = [(7, 20240101, 1, 1, 1, D(5), None, D(2), None), (3, 20240101, 1, 1, 1, D(5), None, D(2), None),
            (4, 20240101, 1, 1, 1, D(5), D(-4), D(2), D(-8)), (5, 20240101, 1, 1, 1, D(5), D(-4), D(2), D(-8)),
            (6, 20240101, 1, 1, 1, D(5), D(-4), D(2), D(-8)), (8, 20240101, 1, 1, 2, D(5), D(-4), D(2), D(-8))]
    got = _rows(comparison.double_entered_inputs(spark.createDataFrame(rows, INPUT_FACT)))
    assert got == [(3, 20240101, 1, 1, 1, 2, None), (4, 20240101, 1, 1, 1, 3, D("-16.00"))]


def test_weekly_summary_statuses(spark):
    monday = dt.date(2025, 1, 6)
    stored = frame(spark, "weekly_kpi_summary", [
        {"summary_id": i, "week_start_date": monday, "farm_name": farm, "crop_name": "Maize", "week_yield_mt": D(y), "week_target_mt": D(t)}
        for i, (farm, y, t) in enumerate([("current", 5, None), ("stale", 5, 5), ("repeated", 1, 1), ("repeated", 1, 1), ("unsupported", 1, 1),
                                          (None, 5, None)])])
    weekly = spark.createDataFrame(
        [(dt.date(2025, 1, 6 + i), farm, "Maize", D(y), None) for i, (farm, y) in enumerate(
            [("current", 2), ("current", 3), ("stale", 5), ("repeated", 2), ("missing", 1), (None, 5)])],
        "_day date, farm_name string, crop_name string, yield_mt decimal(10,2), target_yield_mt decimal(10,2)")
    got = {r["farm_name"]: (r["stored_rows"], r["actual_yield_mt"], r["status"]) for r in
           comparison.reconcile_weekly_summary(stored, weekly).collect()}
    assert got == {"current": (1, D(5), "current"), "stale": (1, D(5), "stale"), "repeated": (2, D(2), "repeated"),
                   "unsupported": (1, None, "unsupported"), "missing": (0, D(1), "missing"), None: (1, D(5), "current")}


def test_extract_gives_inputs_per_hectare(spark):
    facts = frame(spark, "yield_report", [
        report(1, 20240101, y="1.25", harvested=3, t=None), report(2, 20240115, y=1, harvested=4, t=None, rainfall_mm=D("100.5")),
        report(3, 20240201, y=1, harvested=0)])
    kinds = frame(spark, "input_type", [
        {"input_id": 1, "unit": "kg", "category": "Fertilizer"}, {"input_id": 2, "unit": "man-days", "category": "Labour"},
        {"input_id": 3, "unit": "litre", "category": "Fertilizer"}])
    used = [(1, 20240120, 1, 1, 1, None, D(7), None, None), (2, 20240101, 1, 1, 1, None, D("-7.875"), None, None),
            (3, 20240101, 1, 1, 2, None, None, None, None), (4, 20240101, 1, 1, 3, None, D(99), None, None),
            (5, 20240201, 1, 1, 1, None, D(7), None, None)]
    got = _rows(observation_extract(facts, spark.createDataFrame(used, INPUT_FACT), farms(spark), crops(spark), kinds).drop("farm", "crop"))
    # January: mean area 3.5 ha; (7 - 7.88) / 3.5 = -0.25 rounds away from zero; mean rainfall 100.25
    assert got == [(1, 1, dt.date(2024, 1, 1), 2.3, -0.3, None, 100.3, 4, None), (1, 1, dt.date(2024, 2, 1), 1.0, None, None, 100.0, 0, 100.0)]


def test_analysis_reads_the_extract(spark, sf0001, scratch):
    folder = f"{scratch}/extract"
    extract = build.build_observation_extract(spark, sf0001, out=folder)
    assert analysis.observation_profile(spark, folder).first()[0] == extract.count() > 0
