"""Reports that hold the feeds against something else: a crop's benchmark, other
entries of the same input usage, or the stored weekly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import week_start
from .weekly import WEEK_KEYS


def benchmark_yield_gap(monthly: DataFrame, farms: DataFrame, crops: DataFrame, prices: DataFrame) -> DataFrame:
    """Tonnes and naira that each farm's crop fell short of the crop's benchmark in a year.

    ``monthly`` are MONTHLY yield facts; those without a planted area count on
    neither side.  The benchmark is per hectare and year, so each report stands
    for a twelfth of it.  Facts are summed first, so the joins see one row per
    farm, crop and year.
    """
    keys = ["farm_id", "crop_id", "year"]
    sums = monthly.filter(F.col("area_planted_ha") > 0).groupBy(
        "farm_id", "crop_id", F.floor(F.col("date_id") / 10000).cast("smallint").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"), F.coalesce(F.sum("yield_mt"), F.lit(0)).cast("decimal(18,2)").alias("_y"),
        F.sum("area_planted_ha").cast("decimal(16,2)").alias("_area"))
    price = prices.dropDuplicates(["crop_id", "price_year"]).select(
        F.col("crop_id").alias("_crop"), F.col("price_year").alias("_year"), "price_ngn_per_mt")
    rows = (sums.join(crops.select("crop_id", "crop_name", "target_yield_mt_ha"), "crop_id")
            .join(price, (F.col("crop_id") == F.col("_crop")) & (F.col("year") == F.col("_year")), "left")
            .join(farms.select("farm_id", "farm_name"), "farm_id"))
    # Twelve times the benchmark and the gap are exact; each is divided and rounded once.
    yearly = F.col("_area") * F.col("target_yield_mt_ha")
    gap = (yearly - F.col("_y") * 12).cast("decimal(24,4)")
    in_naira = (gap * F.col("price_ngn_per_mt")).cast("decimal(28,6)")
    return rows.select(
        "farm_id", "farm_name", "crop_id", "crop_name", "year", "reports", F.col("_y").cast("decimal(22,2)").alias("yield_mt"),
        F.round(yearly / 12, 2).cast("decimal(22,2)").alias("benchmark_mt"), F.round(gap / 12, 2).cast("decimal(22,2)").alias("gap_mt"),
        F.round(in_naira / 12, 2).cast("decimal(34,2)").alias("gap_ngn"))


def double_entered_inputs(inputs: DataFrame) -> DataFrame:
    """Input usage entered more than once under different ids, and the cost counted too often.

    Entries are the same usage if date, farm, crop, input, quantities and unit
    cost agree, NULL with NULL.
    """
    shared = ["date_id", "farm_id", "crop_id", "input_id"]
    sets = inputs.groupBy(*shared, "planned_qty", "actual_qty", "unit_cost_ngn").agg(
        F.min("input_usage_id").alias("first_usage_id"), F.count(F.lit(1)).alias("entries"), F.max("total_cost_ngn").alias("_cost"))
    return sets.filter(F.col("entries") > 1).select(
        "first_usage_id", *shared, "entries", (F.col("_cost") * (F.col("entries") - 1)).cast("decimal(24,2)").alias("excess_cost_ngn"))


def reconcile_weekly_summary(summary: DataFrame, weekly: DataFrame) -> DataFrame:
    """The stored weekly summary beside the totals of all weekly reports, with a status.

    ``weekly`` are WEEKLY facts with day and names.  Status is the first that
    applies: ``missing`` (not in the summary), ``unsupported`` (no report),
    ``repeated`` (several summary rows), ``stale`` (other totals), ``current``.
    Both sides go through one aggregation, so NULL keys meet and a hot key is
    summed before the shuffle.
    """
    nothing = F.lit(None).cast("decimal(10,2)")
    stored = summary.select(*WEEK_KEYS, F.lit(1).alias("_s"), F.lit(0).alias("_a"), F.col("week_yield_mt").alias("_sy"),
                            F.col("week_target_mt").alias("_st"), nothing.alias("_ay"), nothing.alias("_at"))
    actual = weekly.select(week_start(F.col("_day")).alias("week_start_date"), "farm_name", "crop_name", F.lit(0), F.lit(1),
                           nothing, nothing, "yield_mt", "target_yield_mt")
    total = lambda name, alias: F.sum(name).cast("decimal(22,2)").alias(alias)
    both = stored.union(actual).groupBy(*WEEK_KEYS).agg(
        F.sum("_s").alias("stored_rows"), F.sum("_a").alias("_facts"), total("_sy", "stored_yield_mt"), total("_st", "stored_target_mt"),
        total("_ay", "actual_yield_mt"), total("_at", "actual_target_mt"))
    same = (F.col("stored_yield_mt").eqNullSafe(F.col("actual_yield_mt"))
            & F.col("stored_target_mt").eqNullSafe(F.col("actual_target_mt")))
    status = (F.when(F.col("stored_rows") == 0, "missing").when(F.col("_facts") == 0, "unsupported")
              .when(F.col("stored_rows") > 1, "repeated").when(~same, "stale").otherwise("current"))
    return both.withColumn("status", status).drop("_facts")
