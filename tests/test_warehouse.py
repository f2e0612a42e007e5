"""Loading rules on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from yieldstar.operators import quality, views, warehouse as wh
from yieldstar.sources.calendar import calendar_dimension

from .rows import D, crops, farms, frame, report, ts


def test_calendar_days_and_edges(spark):
    cal = {r["full_date"]: r for r in calendar_dimension(spark, "2021-12-30", "2024-03-01").collect()}
    new_year = cal[dt.date(2022, 1, 1)]
    assert (new_year["week_num"], new_year["day_of_week"], new_year["is_weekend"]) == (52, 6, True)
    assert new_year["quarter_str"] == "Q1 2022" and new_year["month_name"] == "January"
    assert dt.date(2024, 2, 29) in cal
    assert len(cal) == (dt.date(2024, 3, 1) - dt.date(2021, 12, 30)).days + 1


def test_latest_version_rules(spark):
    raw = frame(spark, "yield_report", [
        report(1, 20250101, y=100, created="2025-01-05 00:00:00"),
        report(1, 20250101, y=90, created="2025-01-05 00:00:00", updated="2025-02-01 00:00:00"),
        report(2, 20250101, y=50, created="2025-01-05 00:00:00"),
        report(2, 20250101, y=70, created="2025-01-05 00:00:00"),
        report(2, 20250101, y=None, created="2025-01-05 00:00:00"),
        # A re-sent copy with blanked fields loses to the complete one.
        report(3, 20250101, y=10, data_source="app", notes="full"),
        report(3, 20250101, y=10),
    ])
    got = {r["yield_id"]: r for r in wh.latest_versions(raw).collect()}
    assert got[1]["yield_mt"] == Decimal("90.00")
    assert got[2]["yield_mt"] == Decimal("70.00")
    assert got[3]["notes"] == "full"


def test_validation_reasons_and_derived_values(spark):
    cal = calendar_dimension(spark)
    raw = frame(spark, "yield_report", [
        report(1, 20250101, y="1642.5", t="1560", harvested="515"),
        report(2, 20250101, period="monthly"),
        report(3, 20250231),
        report(4, 20250101, farm_id=99),
        report(5, 20250101, y=None),
        report(6, 20250101, y=1000000, t=1, harvested=1000),
        report(7, 20250101, y=-5, t=0, harvested=0),
    ])
    kept, rejected = wh.yield_load(raw, cal, farms(spark), crops(spark))
    reasons = {r["yield_id"]: r["reject_reason"] for r in rejected.collect()}
    assert reasons == {2: "period_type_invalid", 3: "date_invalid", 4: "farm_unknown", 5: "yield_null",
                       6: "attainment_overflow"}
    facts = {r["yield_id"]: r for r in kept.collect()}
    assert facts[1]["yield_per_ha"] == Decimal("3.189") and facts[1]["attainment_pct"] == Decimal("105.29")
    assert facts[7]["yield_per_ha"] is None and facts[7]["attainment_pct"] is None
    assert facts[1]["is_verified"] is False and facts[1]["updated_at"] == facts[1]["created_at"]


def test_monthly_flag_tests_two_decimal_value(spark):
    cal = calendar_dimension(spark)
    raw = frame(spark, "yield_report", [
        report(1, 20250101, y="94.96", t="100"),
        report(2, 20250101, y="95", t="100"),
        report(3, 20250101, y="50", t=None),
    ])
    facts = wh.yield_facts(raw, cal, farms(spark), crops(spark))
    view = {r["yield_id"]: r for r in views.monthly_yield_view(facts, cal, farms(spark), crops(spark)).collect()}
    assert (view[1]["attainment_pct"], view[1]["performance_flag"]) == (Decimal("95.0"), "At Risk")
    assert view[2]["performance_flag"] == "On Track"
    assert view[3]["performance_flag"] == "Below Target"


def test_farm_conformance(spark):
    raw = frame(spark, "farm", [
        {"farm_id": 1, "farm_code": "F1", "farm_name": "  Spaced  Name ", "state": "x", "is_active": None},
        {"farm_id": 2, "farm_code": "F2-TOO-LONG", "farm_name": "n", "state": "x"},
        {"farm_id": 3, "farm_code": "F3", "farm_name": "é" * 100, "state": "x", "is_active": False},
    ])
    kept, rejected = wh.conform_farms(raw, "2025-12-31 00:00:00")
    rows = {r["farm_id"]: r for r in kept.collect()}
    assert set(rows) == {1, 3} and [r["farm_id"] for r in rejected.collect()] == [2]
    assert rows[1]["is_active"] is True and rows[1]["farm_name"] == "  Spaced  Name "
    assert rows[1]["created_at"] == dt.datetime(2025, 12, 31)


def test_completeness_counts_duplicates_and_ignores_mid_month(spark):
    cal = calendar_dimension(spark)
    raw = frame(spark, "yield_report", [
        report(1, 20230101, y=10, is_verified=True),
        report(2, 20230101, y=-1),
        report(3, 20230215, y=10),
    ])
    facts = wh.yield_facts(raw, cal, farms(spark), crops(spark))
    kept_farms = wh.conform_farms(farms(spark), "2025-12-31 00:00:00")[0]
    expected = quality.expected_reports(kept_farms, crops(spark))
    matched = quality.match_expected(expected, facts.filter(F.col("period_type") == "MONTHLY"))
    rows = {(r["farm_name"], r["crop_name"]): r for r in quality.reporting_completeness(matched).collect()}
    alpha = rows[("Alpha Estate", "Oil Palm")]
    assert (alpha["expected_records"], alpha["records_submitted"], alpha["missing_records"]) == (37, 2, 35)
    assert (alpha["verified_records"], alpha["negative_yield_flags"]) == (1, 1)
    # The inactive farm of the same name contributes nothing.
    assert rows[("Beta Farms", "Maize")]["expected_records"] == 36
    assert len(rows) == 6


def test_constraint_audit_and_orphans(spark):
    cal = calendar_dimension(spark)
    y = frame(spark, "yield_report", [report(1, 20250101), report(1, 20250101, period="QUARTERLY"),
                                      report(2, 20250132, farm_id=7, y=-3)])
    u = frame(spark, "input_usage", [
        {"input_usage_id": 1, "date_id": 20250101, "farm_id": 1, "crop_id": 1, "input_id": 9,
         "planned_qty": D(1), "actual_qty": D(200), "created_at": ts("2025-01-02 00:00:00")}])
    it = frame(spark, "input_type", [{"input_id": 1, "input_code": "NPK", "input_name": "n", "category": "c"}])
    audit = {(r["table_name"], r["rule"]): r["violations"] for r in quality.constraint_audit(
        {"farm": farms(spark), "crop": crops(spark), "input_type": it, "yield_report": y, "input_usage": u}).collect()}
    assert audit[("yield_report", "key_repeat")] == 1
    assert audit[("yield_report", "period_type_invalid")] == 1
    assert audit[("yield_report", "negative_yield")] == 1
    assert audit[("input_usage", "utilisation_overflow")] == 1
    assert audit[("farm", "code_repeat")] == 0 and audit[("farm", "width")] == 0
    orphans = {(r["table_name"], r["key_column"], r["key_value"]): r["rows"] for r in quality.orphan_keys(
        {"yield_report": y, "input_usage": u}, {"farm": farms(spark), "crop": crops(spark), "input_type": it},
        cal).collect()}
    assert orphans == {("yield_report", "farm_id", 7): 1, ("yield_report", "date_id", 20250132): 1,
                       ("input_usage", "input_id", 9): 1}


def test_farm_data_quality_corrections(spark):
    raw = frame(spark, "yield_report", [
        report(1, 20250101, y=10), report(1, 20250101, y=10),
        report(2, 20250101, y=10), report(2, 20250101, y=11, updated="2025-03-01 00:00:00"),
        report(3, 20250101, farm_id=9, created="2025-03-01 00:00:01"),
    ])
    rows = {r["farm_id"]: r for r in quality.farm_data_quality(raw, farms(spark)).collect()}
    assert (rows[1]["reports"], rows[1]["distinct_reports"], rows[1]["corrected_ids"]) == (4, 2, 1)
    assert rows[9]["late_reports"] == 1 and rows[9]["known_farm"] is False
    assert rows[2]["reports"] == 0 and rows[2]["known_farm"] is True


def test_copies_and_corrections_are_all_accounted_for(spark):
    cal = calendar_dimension(spark)
    raw = frame(spark, "yield_report",
                [report(1, 20250101, y=10) for _ in range(5)]
                + [report(1, 20250101, y=12, updated="2025-02-01 00:00:00") for _ in range(3)]
                + [report(2, 20250101, y=7, period="QUARTERLY")])
    kept, rejected = wh.yield_load(raw, cal, farms(spark), crops(spark))
    assert [(r["yield_id"], r["yield_mt"]) for r in kept.collect()] == [(1, Decimal("12.00"))]
    reasons = sorted((r["yield_id"], r["reject_reason"], str(r["yield_mt"])) for r in rejected.collect())
    assert reasons == [(1, "superseded", "10.00")] * 5 + [(1, "superseded", "12.00")] * 2 \
        + [(2, "period_type_invalid", "7.00")]


def test_date_functions_on_report_keys(spark):
    from yieldstar.operators import scalars
    raw = frame(spark, "yield_report", [report(1, 20220101), report(2, 20250231), report(3, 20251222)])
    got = {r["date_id"]: r for r in scalars.date_functions(raw, "2025-12-31 00:00:00").collect()}
    first = got[20220101]
    assert (first["iso_week"], first["day_of_week"], first["is_weekend"]) == (52, 6, True)
    assert (first["month_label"], first["quarter_str"], first["week_start"]) == ("Jan 2022", "Q1 2022", dt.date(2021, 12, 27))
    assert got[20250231]["report_date"] is None
    assert got[20251222]["in_look_back"] is True and first["in_look_back"] is False


def test_string_functions_short_names(spark):
    from yieldstar.operators import scalars
    cal = calendar_dimension(spark)
    f = frame(spark, "farm", [{"farm_id": 1, "farm_code": "F1", "farm_name": "North Agro — Main  Estate", "state": "s"}])
    facts = wh.yield_facts(frame(spark, "yield_report", [report(1, 20250101, y="12847", t="13000")]), cal, f, crops(spark))
    monthly = views.monthly_yield_view(facts, cal, f, crops(spark))
    row = scalars.string_functions(f, monthly).first()
    assert row["short_name"] == "North Agro" and row["label"] == "F1: North Agro — Main Estate"
    assert row["crops_reported"] == "Oil Palm" and row["total_yield_label"] == "12,847"


def test_yield_anomalies_against_brute_force(spark):
    import math

    cal = calendar_dimension(spark)
    values = [10, 11, 9, 10, 12, 10, 11, 40, 10, 9, 1]
    raw = frame(spark, "yield_report", [report(i + 1, 20240101 + 100 * i if i < 9 else 20241001 + 100 * (i - 9),
                                               y=v, harvested=1) for i, v in enumerate(values)])
    facts = wh.yield_facts(raw, cal, farms(spark), crops(spark))
    monthly = views.monthly_yield_view(facts, cal, farms(spark), crops(spark))
    got = {r["yield_id"]: r["robust_z"] for r in quality.yield_anomalies(monthly).collect()}

    def lower_median(xs):
        xs = sorted(xs)
        return xs[math.ceil(0.5 * len(xs)) - 1]

    med = lower_median(values)
    mad = lower_median([abs(v - med) for v in values])
    expected = {i + 1: 0.6745 * (v - med) / mad for i, v in enumerate(values) if abs(0.6745 * (v - med) / mad) > 3.5}
    assert set(got) == set(expected) and all(math.isclose(got[k], expected[k]) for k in got)


def test_conform_table_casts_and_fills_defaults(spark):
    from yieldstar.sources.tables import conform_table
    df = spark.createDataFrame([(5, "F5", "Name", "State", None, "extra")],
                               "farm_id int, farm_code string, farm_name string, state string, is_active boolean, junk string")
    out = conform_table(df, "farm", {"is_active": True, "created_at": F.lit("2025-12-31 00:00:00").cast("timestamp")})
    row = out.first()
    assert out.columns[0] == "farm_id" and "junk" not in out.columns
    assert dict(out.dtypes)["farm_id"] == "bigint" and dict(out.dtypes)["area_ha"] == "decimal(8,2)"
    assert row["is_active"] is True and row["created_at"] == dt.datetime(2025, 12, 31) and row["region"] is None
