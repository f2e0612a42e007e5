"""Dashboard datasets as queries of (spark, tables folder), and one refresh job
that rebuilds all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dashboard as db, forecast, quality, views
from ..session import checkpoint_root, run_folder
from .reports import matched_reports
from .warehouse import Warehouse, open_warehouse


def _yield_kpi(w: Warehouse) -> DataFrame:
    return db.yield_kpi_card(w.monthly)


def _revenue_kpi(w: Warehouse) -> DataFrame:
    return db.revenue_kpi_card(w.monthly_with("crop_id"), w.raw.crop_price)


def _input_quarters(w: Warehouse) -> DataFrame:
    return views.input_calendar_rows(w.input_facts, w.calendar, w.input_types)


def _utilisation_kpi(w: Warehouse) -> DataFrame:
    return db.utilisation_kpi_card(_input_quarters(w))


def _completeness_kpi(w: Warehouse, crops=quality.AUDIT_CROPS, years=quality.AUDIT_YEARS) -> DataFrame:
    return db.completeness_kpi_card(matched_reports(w, crops, years))


def _crop_mix(w: Warehouse) -> DataFrame:
    return db.crop_mix(w.monthly)


def _input_plan(w: Warehouse) -> DataFrame:
    return db.input_plan_status(_input_quarters(w))


def _scorecard(w: Warehouse, year: int | None = None, quarter: int | None = None) -> DataFrame:
    return db.farm_scorecard(w.monthly, year, quarter)


def _crop_forecast(w: Warehouse) -> DataFrame:
    return forecast.crop_forecast(w.monthly)


def _actual_forecast_target(w: Warehouse) -> DataFrame:
    return forecast.actual_forecast_target(w.monthly)


def yield_kpi_card(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _yield_kpi(open_warehouse(spark, root, warehouse))


def revenue_kpi_card(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _revenue_kpi(open_warehouse(spark, root, warehouse))


def utilisation_kpi_card(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _utilisation_kpi(open_warehouse(spark, root, warehouse))


def completeness_kpi_card(spark: SparkSession, root: str, warehouse: str | None = None,
                          crops=quality.AUDIT_CROPS, years=quality.AUDIT_YEARS) -> DataFrame:
    return _completeness_kpi(open_warehouse(spark, root, warehouse), crops, years)


def crop_mix(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _crop_mix(open_warehouse(spark, root, warehouse))


def input_plan_status(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _input_plan(open_warehouse(spark, root, warehouse))


def farm_scorecard(spark: SparkSession, root: str, year: int | None = None,
                   quarter: int | None = None, warehouse: str | None = None) -> DataFrame:
    return _scorecard(open_warehouse(spark, root, warehouse), year, quarter)


def crop_forecast(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _crop_forecast(open_warehouse(spark, root, warehouse))


def actual_forecast_target(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _actual_forecast_target(open_warehouse(spark, root, warehouse))


def approx_reporting_farms(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return db.approx_reporting_farms(open_warehouse(spark, root, warehouse).monthly)


DASHBOARD_DATASETS = {
    "yield_kpi_card": _yield_kpi, "revenue_kpi_card": _revenue_kpi,
    "utilisation_kpi_card": _utilisation_kpi, "completeness_kpi_card": _completeness_kpi,
    "actual_forecast_target": _actual_forecast_target, "crop_mix": _crop_mix,
    "farm_scorecard": _scorecard, "input_plan_status": _input_plan, "crop_forecast": _crop_forecast,
}


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """Rebuild every dashboard dataset under ``out`` (one Parquet folder each)
    and return one row per dataset with its row count and location.

    From the raw feeds, the yield and input facts are derived once and
    checkpointed to the session's checkpoint folder, so the nine datasets
    share one load instead of repeating it; from a published ``warehouse``
    they are read as committed.
    """
    folder = out or run_folder(spark, "dashboard_refresh")
    checkpoint_root(spark)
    w = open_warehouse(spark, root, warehouse)
    if not warehouse:
        w.__dict__.update({"yield_facts": w.yield_facts.checkpoint(eager=True),
                           "input_facts": w.input_facts.checkpoint(eager=True)})
    rows = []
    for name, build in DASHBOARD_DATASETS.items():
        path = f"{folder}/{name}"
        build(w).write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "dataset string, rows bigint, location string")
