"""The analysis extract: monthly observations per farm and crop, from the warehouse facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month(date_id: Column) -> Column:
    """First day of a date key's month."""
    return F.make_date(F.floor(date_id / 10000).cast("int"), F.floor(date_id / 100).cast("int") % 100, F.lit(1))


def _rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Exact quotient of two decimal columns, rounded half away from zero; NULL
    unless the denominator is above zero."""
    scale = 10 ** digits
    whole = F.expr(f"(abs({numerator}) * {2 * scale} + {denominator}) div (nullif({denominator}, 0) * 2)")
    value = F.when(F.col(numerator) < 0, -whole).otherwise(whole) / F.lit(float(scale))
    return F.when(F.col(denominator) > 0, value)


def observation_extract(monthly: DataFrame, inputs: DataFrame, farms: DataFrame, crops: DataFrame,
                        input_types: DataFrame) -> DataFrame:
    """One observation per farm, crop and month with a monthly report.

    Yield and target are summed over the month's reports, rainfall and planted
    area averaged; fertiliser (kg) and labour (man-days) used in the month are
    given per hectare of the unrounded area.  Both feeds are aggregated before
    they meet, so inputs never multiply yields.
    """
    keys = ["farm_id", "crop_id", "obs_date"]
    grown = monthly.groupBy("farm_id", "crop_id", _month(F.col("date_id")).alias("obs_date")).agg(
        F.sum("yield_mt").alias("_y"), F.sum("target_yield_mt").alias("_t"),
        F.sum("rainfall_mm").alias("_rain"), F.count("rainfall_mm").alias("_n_rain"),
        F.sum("area_planted_ha").alias("_area"), F.count("area_planted_ha").alias("_n_area"))
    kind = (F.when((F.col("category") == "Fertilizer") & (F.col("unit") == "kg"), "_fert")
            .when((F.col("category") == "Labour") & (F.col("unit") == "man-days"), "_labour"))
    kinds = input_types.select("input_id", kind.alias("_kind")).filter(F.col("_kind").isNotNull())
    used = inputs.select("farm_id", "crop_id", _month(F.col("date_id")).alias("obs_date"), "input_id", "actual_qty").join(kinds, "input_id")
    used = used.groupBy(*keys).agg(*[F.sum(F.when(F.col("_kind") == k, F.col("actual_qty"))).alias(k) for k in ("_fert", "_labour")])
    # quantity / (area sum / area count) = quantity * area count / area sum
    rows = grown.join(used, keys, "left")
    for k in ("_fert", "_labour"):
        rows = rows.withColumn(k, F.col(k) * F.col("_n_area").cast("decimal(10,0)"))
    rows = rows.join(farms.select("farm_id", F.col("farm_name").alias("farm")), "farm_id").join(
        crops.select("crop_id", F.col("crop_name").alias("crop")), "crop_id")
    return rows.select(
        *keys, "farm", "crop", F.round("_y", 1).cast("double").alias("yield_mt"),
        _rounded_ratio("_fert", "_area", 1).alias("fertilizer_kg_ha"), _rounded_ratio("_labour", "_area", 1).alias("labour_mandays_ha"),
        _rounded_ratio("_rain", "_n_rain", 1).alias("rainfall_mm"),
        _rounded_ratio("_area", "_n_area", 0).cast("bigint").alias("area_planted_ha"),
        F.round("_t", 1).cast("double").alias("target_yield_mt"))
