"""Scalar helper datasets: the date, text and numeric functions the reports use,
applied to the feeds so each can be inspected on real keys and values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import (date_from_id, date_to_id, month_label, month_start, quarter_label,
                               week_start)
from ..functions.numeric import guarded_ratio, half_even, half_up, ratio_pct


def date_functions(raw_reports: DataFrame, as_of: str, days_back: int = 14) -> DataFrame:
    """Per distinct report date key: the parsed day and every derived date part."""
    keys = raw_reports.select("date_id").distinct()
    day = date_from_id(F.col("date_id"))
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days_back} DAYS")
    return keys.select(
        "date_id", day.alias("report_date"),
        F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"), (F.dayofweek(day) - 1).alias("day_of_week"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
        date_to_id(day).alias("date_key"), F.date_format(day, "MMMM").alias("month_name"),
        month_label(day).alias("month_label"), quarter_label(day).alias("quarter_str"),
        month_start(day).alias("month_start"), week_start(day).alias("week_start"),
        (day.cast("timestamp") >= cutoff).alias("in_look_back"),
        F.add_months(month_start(day), 1).alias("next_month_start"))


def string_functions(farms: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per farm: short name, display label, the crops it reports and its total
    yield formatted with thousands separators."""
    per_farm = monthly.groupBy("farm_code").agg(
        F.array_join(F.array_sort(F.collect_set("crop_name")), ", ").alias("crops_reported"),
        F.sum("yield_mt").alias("_y"))
    return farms.join(per_farm, "farm_code", "left").select(
        "farm_id", "farm_code", "farm_name",
        F.trim(F.substring_index("farm_name", " — ", 1)).alias("short_name"),
        F.concat(F.col("farm_code"), F.lit(": "), F.regexp_replace(F.trim("farm_name"), " +", " "))
        .alias("label"),
        F.char_length("farm_name").alias("name_length"),
        "crops_reported",
        F.format_number(F.coalesce(F.col("_y"), F.lit(0)).cast("double"), 0).alias("total_yield_label"))


def numeric_functions(facts: DataFrame) -> DataFrame:
    """Per yield fact: the two rounding rules, guarded ratios, defaults and casts."""
    ratio = ratio_pct(F.col("yield_mt"), F.col("target_yield_mt"))
    return facts.select(
        "yield_id", "yield_mt", "target_yield_mt",
        half_up(ratio, 1, 20).alias("attainment_half_up"),
        half_even(ratio.cast("double"), 1).alias("attainment_half_even"),
        guarded_ratio(F.col("yield_mt"), F.col("area_harvested_ha")).cast("double").alias("yield_per_ha"),
        F.coalesce(F.col("target_yield_mt"), F.lit(0)).cast("decimal(10,2)").alias("target_or_zero"),
        F.col("yield_mt").cast("bigint").alias("yield_whole_mt"),
        F.abs("yield_mt").alias("abs_yield_mt"),
        F.sqrt(F.col("area_planted_ha").cast("double")).alias("sqrt_planted_ha"))
