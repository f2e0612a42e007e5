"""Warehouse report and audit queries, each a function of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import comparison, quality, reports, scalars, views, weekly
from ..sources.calendar import calendar_dimension as _calendar
from .warehouse import Warehouse, open_warehouse

# Each report reads the raw feeds under ``root``; given ``warehouse`` (a folder
# written by a warehouse build) it reads the committed tables there instead.

DEFAULT_AS_OF_DATE = "2025-12-31"


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The reporting calendar, 2019-01-01 to 2026-12-31."""
    return _calendar(spark)


def monthly_yield_view(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The monthly yield view, also published for SQL as ``vw_monthly_yield``."""
    monthly = open_warehouse(spark, root, warehouse).monthly
    monthly.createOrReplaceTempView("vw_monthly_yield")
    return monthly


def input_utilisation_view(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The input utilisation view, also published for SQL as ``vw_input_utilisation``."""
    w = open_warehouse(spark, root, warehouse)
    view = views.input_utilisation_view(w.input_facts, w.calendar, w.farms, w.crops, w.input_types)
    view.createOrReplaceTempView("vw_input_utilisation")
    return view


def slice_monthly_yield(spark: SparkSession, root: str, crops: list[str] | None = None,
                        farms: list[str] | None = None, first_year: int | None = None,
                        last_year: int | None = None, verified_only: bool = False,
                        warehouse: str | None = None) -> DataFrame:
    """The monthly view restricted by crop names, farm codes, a year range and
    verification; an omitted argument restricts nothing."""
    m = open_warehouse(spark, root, warehouse).monthly
    if crops is not None:
        m = m.filter(F.col("crop_name").isin(*crops))
    if farms is not None:
        m = m.filter(F.col("farm_code").isin(*farms))
    if first_year is not None:
        m = m.filter(F.col("year") >= first_year)
    if last_year is not None:
        m = m.filter(F.col("year") <= last_year)
    if verified_only:
        m = m.filter(F.col("is_verified"))
    return m


def dashboard_slice(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The dashboard's default selection: three main crops, 2023–2025, verified only."""
    return slice_monthly_yield(spark, root, crops=["Oil Palm", "Maize", "Cassava"],
                               first_year=2023, last_year=2025, verified_only=True, warehouse=warehouse)


def quarterly_scorecard(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return reports.quarterly_scorecard(open_warehouse(spark, root, warehouse).monthly)


def yield_trend(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return reports.yield_trend(open_warehouse(spark, root, warehouse).monthly)


def farm_quarter_ranking(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return reports.farm_quarter_ranking(open_warehouse(spark, root, warehouse).monthly)


def seasonal_profile(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return reports.seasonal_profile(open_warehouse(spark, root, warehouse).monthly)


def crop_yoy_growth(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_DATE,
                    warehouse: str | None = None) -> DataFrame:
    return reports.crop_yoy_growth(open_warehouse(spark, root, warehouse).monthly, as_of)


def seasonal_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_DATE,
                      warehouse: str | None = None) -> DataFrame:
    return reports.seasonal_forecast(open_warehouse(spark, root, warehouse).monthly, as_of)


def input_yield_correlation(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    w = open_warehouse(spark, root, warehouse)
    return reports.input_yield_correlation(
        w.input_rows, w.yield_facts.filter(F.col("period_type") == "MONTHLY"))


def input_cost_per_tonne(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    w = open_warehouse(spark, root, warehouse)
    return reports.input_cost_per_tonne(w.input_rows, w.monthly)


def farm_input_efficiency(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Yield per unit of each input category per farm, crop and season, beside all farms' figure."""
    w = open_warehouse(spark, root, warehouse)
    return reports.farm_input_efficiency(w.yield_facts.filter(F.col("period_type") == "MONTHLY"), w.input_facts,
                                         w.calendar, w.raw.farm, w.crops, w.input_types)


def benchmark_yield_gap(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Yield gap per farm, crop and year against the crop's benchmark, in tonnes and naira."""
    w = open_warehouse(spark, root, warehouse)
    return comparison.benchmark_yield_gap(w.yield_facts.filter(F.col("period_type") == "MONTHLY"), w.raw.farm, w.crops, w.raw.crop_price)


def double_entered_inputs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Input usage entered more than once under different ids, with the excess cost."""
    return comparison.double_entered_inputs(open_warehouse(spark, root, warehouse).input_facts)


def reconcile_weekly_summary(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The stored weekly summary against the totals of all weekly reports."""
    w = open_warehouse(spark, root, warehouse)
    return comparison.reconcile_weekly_summary(
        w.raw.weekly_kpi_summary, weekly.weekly_facts(w.yield_facts, w.calendar, w.raw.farm, w.crops))


def matched_reports(w: Warehouse, crops=quality.AUDIT_CROPS, years=quality.AUDIT_YEARS) -> DataFrame:
    """Expected monthly reports of ``crops`` in the first to last of ``years``, with the facts that arrived."""
    expected = quality.expected_reports(w.farms, w.crops, crops, years)
    return quality.match_expected(expected, w.yield_facts.filter(F.col("period_type") == "MONTHLY"))


def reporting_completeness(spark: SparkSession, root: str, warehouse: str | None = None,
                           crops=quality.AUDIT_CROPS, years=quality.AUDIT_YEARS) -> DataFrame:
    """Expected against submitted monthly reports per farm and crop, for chosen crops and years."""
    return quality.reporting_completeness(matched_reports(open_warehouse(spark, root, warehouse), crops, years))


def missing_reports(spark: SparkSession, root: str, warehouse: str | None = None,
                    crops=quality.AUDIT_CROPS, years=quality.AUDIT_YEARS) -> DataFrame:
    """Expected monthly reports that never arrived, for chosen crops and years."""
    w = open_warehouse(spark, root, warehouse)
    return quality.missing_reports(quality.expected_reports(w.farms, w.crops, crops, years),
                                   w.yield_facts.filter(F.col("period_type") == "MONTHLY"))


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = Warehouse(spark, root).raw
    return quality.constraint_audit({t: getattr(raw, t) for t in
                                     ("farm", "crop", "input_type", "yield_report", "input_usage")})


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.orphan_keys({"yield_report": w.raw.yield_report, "input_usage": w.raw.input_usage},
                               {"farm": w.raw.farm, "crop": w.crops, "input_type": w.input_types},
                               w.calendar)


def farm_data_quality(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.farm_data_quality(w.raw.yield_report, w.raw.farm)


def report_lateness(spark: SparkSession, root: str) -> DataFrame:
    return quality.report_lateness(Warehouse(spark, root).raw.yield_report)


def date_functions(spark: SparkSession, root: str) -> DataFrame:
    """Date parts of every report date key in the yield feed."""
    w = Warehouse(spark, root)
    return scalars.date_functions(w.raw.yield_report, w.as_of)


def string_functions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Farm name helpers: short names, labels, crop lists and formatted totals."""
    w = open_warehouse(spark, root, warehouse)
    return scalars.string_functions(w.farms, w.monthly)


def numeric_functions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rounding rules, guarded ratios, defaults and casts over the yield facts."""
    return scalars.numeric_functions(open_warehouse(spark, root, warehouse).yield_facts)


def yield_anomalies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Monthly reports far outside their farm-crop's usual yield per hectare."""
    return quality.yield_anomalies(open_warehouse(spark, root, warehouse).monthly)
