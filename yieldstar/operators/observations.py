"""Roll-ups and series statistics of the field observation extract.

The extract marks missing doubles with NaN; :func:`clean_observations` maps
them to NULL once, so every aggregate skips them.  Its rounding follows the
analysis convention: binary doubles, half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import double_ratio, half_even, missing_to_null
from ..functions.stats import dagostino_k2
from .sequence import with_previous

OBS_DOUBLES = ("yield_mt", "fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm", "target_yield_mt")
SERIES = ("farm", "crop")


def clean_observations(obs: DataFrame) -> DataFrame:
    """NaN to NULL, plus per-row attainment (1 dp) and yield per planted hectare (2 dp)."""
    out = obs.select(*[missing_to_null(F.col(c)).alias(c) if c in OBS_DOUBLES else F.col(c)
                       for c in obs.columns])
    return out.withColumns({
        "year": F.year("obs_date"), "month": F.month("obs_date"), "quarter": F.quarter("obs_date"),
        "attainment_pct": half_even(double_ratio(F.col("yield_mt"), F.col("target_yield_mt")) * 100, 1),
        "yield_per_ha": half_even(double_ratio(F.col("yield_mt"), F.col("area_planted_ha")), 2),
    })


def observation_profile(obs: DataFrame) -> DataFrame:
    """One row: size, date range, distinct farms, sorted crop list, total yield, missing cells."""
    raw_cols = ["obs_date", "farm", "crop", *OBS_DOUBLES[:4], "area_planted_ha", "target_yield_mt"]
    missing = sum((F.count_if(F.col(c).isNull()) for c in raw_cols), F.lit(0))
    return obs.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.count_distinct("farm").alias("farms"),
        F.array_join(F.array_sort(F.collect_set("crop")), ", ").alias("crops"),
        F.sum("yield_mt").alias("total_yield_mt"),
        missing.cast("bigint").alias("missing_cells"))


def exact_sum(name: str) -> Column:
    """Sum of doubles by way of decimals, so that the order of rows cannot matter."""
    return F.sum(F.col(name).cast("decimal(28,10)")).cast("double")


def exact_mean(name: str) -> Column:
    return exact_sum(name) / F.nullif(F.count(name), F.lit(0))


def quarterly_summary(obs: DataFrame) -> DataFrame:
    """Per year, quarter, farm and crop: total yield and mean KPIs."""
    g = obs.groupBy("year", "quarter", "farm", "crop").agg(
        F.coalesce(exact_sum("yield_mt"), F.lit(0.0)).alias("_y"),
        exact_mean("yield_per_ha").alias("_h"), exact_mean("attainment_pct").alias("_a"),
        F.avg("fertilizer_kg_ha").alias("avg_fertilizer_kg_ha"),
        F.avg("rainfall_mm").alias("avg_rainfall_mm"))
    return g.select(F.col("year").cast("int"), F.col("quarter").cast("int"), "farm", "crop",
                    half_even(F.col("_y"), 0).alias("total_yield_mt"),
                    half_even(F.col("_h"), 2).alias("avg_yield_per_ha"),
                    half_even(F.col("_a"), 1).alias("avg_attainment_pct"),
                    "avg_fertilizer_kg_ha", "avg_rainfall_mm")


def annual_crop_summary(obs: DataFrame) -> DataFrame:
    """Per year and crop: total yield and mean row attainment, unrounded."""
    return obs.groupBy(F.col("year").cast("int").alias("year"), "crop").agg(
        F.coalesce(F.sum("yield_mt"), F.lit(0.0)).alias("total_yield_mt"),
        F.avg("attainment_pct").alias("avg_attainment_pct"))


def monthly_kpi(obs: DataFrame) -> DataFrame:
    """Per date, farm and crop: summed yield and unrounded mean KPIs (the CSV layout)."""
    return obs.groupBy(F.col("obs_date").alias("date"), "farm", "crop").agg(
        F.coalesce(F.sum("yield_mt"), F.lit(0.0)).alias("yield_mt"),
        F.avg("yield_per_ha").alias("yield_per_ha"),
        F.avg("attainment_pct").alias("attainment_pct"),
        F.avg("fertilizer_kg_ha").alias("fertilizer_kg_ha"),
        F.avg("labour_mandays_ha").alias("labour_mandays_ha"),
        F.avg("rainfall_mm").alias("rainfall_mm"))


# Right-closed rainfall bands (lower, upper] in mm, in display order.
RAINFALL_BANDS = [("<60mm", 0, 60), ("60-90", 60, 90), ("90-120", 90, 120),
                  ("120-160", 120, 160), ("160-200", 160, 200), ("200+", 200, 350)]


def rainfall_band(col: Column) -> Column:
    """Band label of a rainfall value; NULL at or below 0, above 350 or missing."""
    out = F.lit(None).cast("string")
    for label, lo, hi in reversed(RAINFALL_BANDS):
        out = F.when((col > lo) & (col <= hi), F.lit(label)).otherwise(out)
    return out


def rainfall_band_stats(spark: SparkSession, obs: DataFrame) -> DataFrame:
    """Mean, sample deviation and count of yields per rainfall band; empty bands kept."""
    bands = spark.createDataFrame([(i + 1, b[0]) for i, b in enumerate(RAINFALL_BANDS)],
                                  "band_order int, rainfall_band string")
    stats = (obs.withColumn("rainfall_band", rainfall_band(F.col("rainfall_mm")))
             .filter(F.col("rainfall_band").isNotNull())
             .groupBy("rainfall_band")
             .agg(exact_mean("yield_mt").alias("_m"), F.stddev_samp("yield_mt").alias("_s"),
                  F.count("yield_mt").alias("rows")))
    return (F.broadcast(bands).join(stats, "rainfall_band", "left")
            .select("band_order", "rainfall_band",
                    half_even(F.col("_m"), 1).alias("mean_yield_mt"),
                    half_even(F.col("_s"), 1).alias("std_yield_mt"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def series_stats(obs: DataFrame, keys=SERIES, value: str = "yield_mt", date: str = "obs_date") -> DataFrame:
    """Length, mean, sample deviation, range and dated span of each series."""
    v = F.col(value)
    return obs.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias(f"mean_{value}"),
        F.stddev_samp(v).alias(f"std_{value}"), F.min(v).alias(f"min_{value}"),
        F.max(v).alias(f"max_{value}"),
        F.min(F.when(v.isNotNull(), F.col(date))).alias("first_date"),
        F.max(F.when(v.isNotNull(), F.col(date))).alias("last_date"))


def first_difference(obs: DataFrame, keys=SERIES, value: str = "yield_mt",
                     date: str = "obs_date") -> DataFrame:
    """Value minus the previous row's value per series; rows without both drop.

    A missing value stays in place in the order, so it removes two differences.
    The previous row comes from its global position, not a per-series window.
    """
    rows = with_previous(obs.select(*keys, date, value), list(keys),
                         [F.col(date), F.col(value).asc_nulls_last()], value)
    out = rows.withColumnRenamed(f"prev1_{value}", f"prev_{value}")
    return (out.filter(F.col(value).isNotNull() & F.col(f"prev_{value}").isNotNull())
            .select(*keys, date, value, f"prev_{value}")
            .withColumn("diff", F.col(value) - F.col(f"prev_{value}")))


def normality_test(diffs: DataFrame, keys=SERIES, value: str = "diff") -> DataFrame:
    """D'Agostino–Pearson K² and its chi-square p per series; NULL below 8
    values or for constant values."""
    g = diffs.groupBy(*keys).agg(F.count(value).alias("n"), F.skewness(value).alias("_g1"),
                                 F.kurtosis(value).alias("_k"), F.stddev_pop(value).alias("_sd"))
    ok = (F.col("n") >= 8) & (F.col("_sd") > 0)
    k2 = F.when(ok, dagostino_k2(F.col("n"), F.col("_g1"), F.col("_k") + 3))
    return g.select(*keys, "n", k2.alias("k2")).withColumn("p_value", F.exp(-F.col("k2") / 2))
