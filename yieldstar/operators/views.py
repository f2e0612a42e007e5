"""The two published views: monthly yield and input utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import flag_from_pct

MONTHLY_VIEW_COLUMNS = [
    "yield_id", "report_month", "year", "quarter_str", "farm_code", "farm_name", "state",
    "crop_name", "crop_type", "area_planted_ha", "area_harvested_ha", "yield_mt",
    "target_yield_mt", "yield_per_ha", "attainment_pct", "rainfall_mm", "is_verified",
    "performance_flag", "data_source",
]


def monthly_yield_view(facts: DataFrame, calendar: DataFrame, farms: DataFrame,
                       crops: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each MONTHLY fact joined to its calendar day, farm and crop.

    ``report_month`` is the fact's own date; attainment is the stored
    2-decimal value rounded again to 1 decimal, while the flag tests the
    2-decimal value (94.96 shows as 95.0 and 'At Risk').  ``keep`` names
    extra fact columns to carry along (such as ``crop_id``).
    """
    cal = F.broadcast(calendar.select("date_id", F.col("full_date").alias("report_month"),
                                      "year", "quarter_str"))
    f = facts.filter(F.col("period_type") == "MONTHLY")
    joined = (f.join(cal, "date_id")
              .join(farms.select("farm_id", "farm_code", "farm_name", "state"), "farm_id")
              .join(F.broadcast(crops.select("crop_id", "crop_name", "crop_type")), "crop_id"))
    return joined.select(
        "yield_id", "report_month", "year", "quarter_str", "farm_code", "farm_name", "state",
        "crop_name", "crop_type", "area_planted_ha", "area_harvested_ha", "yield_mt",
        "target_yield_mt", "yield_per_ha",
        F.round("attainment_pct", 1).cast("decimal(6,1)").alias("attainment_pct"),
        "rainfall_mm", "is_verified",
        flag_from_pct(F.col("attainment_pct")).alias("performance_flag"),
        "data_source", *keep)


def input_rows(facts: DataFrame, calendar: DataFrame, farms: DataFrame, crops: DataFrame,
               input_types: DataFrame) -> DataFrame:
    """Input facts joined to calendar, farm, crop and input type."""
    cal = F.broadcast(calendar.select("date_id", "full_date", "year", "quarter", "quarter_str"))
    return (facts.join(cal, "date_id")
            .join(farms.select("farm_id", "farm_code", "farm_name", "state"), "farm_id")
            .join(F.broadcast(crops.select("crop_id", "crop_name")), "crop_id")
            .join(F.broadcast(input_types.select("input_id", "input_code", "input_name", "unit",
                                                 F.col("category").alias("input_category"))),
                  "input_id"))


def input_calendar_rows(facts: DataFrame, calendar: DataFrame, input_types: DataFrame) -> DataFrame:
    """Input facts with their calendar quarter and input category only."""
    cal = F.broadcast(calendar.select("date_id", "year", "quarter", "quarter_str"))
    it = F.broadcast(input_types.select("input_id", "input_code",
                                        F.col("category").alias("input_category")))
    return facts.join(cal, "date_id").join(it, "input_id")


UTILISATION_KEYS = ["year", "quarter_str", "farm_name", "crop_name", "input_name",
                    "input_category", "unit"]


def utilisation_from_sums(grouped: DataFrame) -> DataFrame:
    """Finish utilisation rows from summed planned, actual and cost."""
    return grouped.select(
        *UTILISATION_KEYS,
        F.col("total_planned").cast("decimal(22,2)").alias("total_planned"),
        F.col("total_actual").cast("decimal(22,2)").alias("total_actual"),
        F.when(F.col("total_planned") != 0,
               F.round(F.col("total_actual") * F.lit(100) / F.col("total_planned"), 1))
        .cast("decimal(20,1)").alias("utilisation_pct"),
        F.col("total_cost_ngn").cast("decimal(24,2)").alias("total_cost_ngn"))


def utilisation_sums() -> list:
    return [F.sum("planned_qty").alias("total_planned"),
            F.sum("actual_qty").alias("total_actual"),
            F.sum("total_cost_ngn").alias("total_cost_ngn")]


def input_utilisation_view(facts: DataFrame, calendar: DataFrame, farms: DataFrame,
                           crops: DataFrame, input_types: DataFrame) -> DataFrame:
    """Planned against actual quantity and cost per year, quarter, farm, crop and input."""
    rows = input_rows(facts, calendar, farms, crops, input_types)
    return utilisation_from_sums(rows.groupBy(*UTILISATION_KEYS).agg(*utilisation_sums()))
