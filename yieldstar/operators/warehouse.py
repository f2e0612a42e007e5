"""Loading the warehouse: conform dimensions, validate and derive fact rows.

Every loader returns the rows it keeps and the rows it rejects, each rejected
row with a reason, so jobs can write the fact table and its quarantine from
one classification.  Key checks are joins: the calendar and crop and input
dimensions have sizes fixed by the calendar range and the catalogue, so they
are broadcast; the farm dimension grows with the data, so its join is left to
adaptive execution, which broadcasts it when its runtime size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import fits_decimal

# Reporting periods a yield report may declare, matched exactly (case and blanks count).
VALID_PERIODS = ("DAILY", "WEEKLY", "MONTHLY")

YIELD_FACT_COLUMNS = [
    "yield_id", "date_id", "farm_id", "crop_id", "period_type", "area_planted_ha",
    "area_harvested_ha", "yield_mt", "target_yield_mt", "yield_per_ha", "attainment_pct",
    "rainfall_mm", "avg_temp_c", "data_source", "is_verified", "notes", "created_at",
    "updated_at",
]

INPUT_FACT_COLUMNS = [
    "input_usage_id", "date_id", "farm_id", "crop_id", "input_id", "planned_qty",
    "actual_qty", "unit_cost_ngn", "total_cost_ngn", "utilisation_pct", "created_at",
]

FARM_COLUMNS = [
    "farm_id", "farm_code", "farm_name", "state", "region", "area_ha", "gis_lat", "gis_lng",
    "established_yr", "is_active", "created_at",
]

# Column width limits of the dimension tables, in Unicode code points.
WIDTH_LIMITS = {
    "farm": {"farm_code": 10, "farm_name": 100, "state": 50},
    "crop": {"crop_code": 10, "crop_name": 60},
    "input_type": {"input_code": 10, "input_name": 80},
}


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def width_failure(df: DataFrame, table: str) -> Column:
    """True when any limited column of ``table`` is wider than its limit."""
    cond = F.lit(False)
    for column, limit in WIDTH_LIMITS[table].items():
        cond = cond | F.coalesce(F.char_length(column) > limit, F.lit(False))
    return cond


def conform_farms(farm: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Farm dimension rows and the rows rejected for breaking width limits.

    NULL ``is_active`` means the default, active; a NULL ``created_at`` takes
    ``as_of``.  Names and states are kept exactly as given.
    """
    failed = width_failure(farm, "farm")
    kept = (farm.filter(~failed)
            .withColumn("is_active", F.coalesce("is_active", F.lit(True)))
            .withColumn("created_at", F.coalesce("created_at", F.lit(as_of).cast("timestamp")))
            .select(*FARM_COLUMNS))
    rejected = farm.filter(failed).withColumn("reject_reason", F.lit("width"))
    return kept, rejected


def arrival_time() -> Column:
    """When a raw yield row arrived: its update stamp, else its creation stamp."""
    return F.coalesce(F.col("updated_at"), F.col("created_at"))


def rank_versions(raw: DataFrame) -> DataFrame:
    """Number the versions of each yield_id, 1 being the one that counts.

    The latest arrival wins; on a tie the greater yield_mt (NULL lowest); then
    the more complete row (a re-sent copy may arrive with fields blanked);
    then each column in table order, greater first and NULL last, which
    makes the choice total and the same in any engine.
    """
    filled = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in raw.columns), F.lit(0))
    w = Window.partitionBy("yield_id").orderBy(
        arrival_time().desc_nulls_last(), F.col("yield_mt").desc_nulls_last(), filled.desc(),
        *[F.col(c).desc_nulls_last() for c in raw.columns if c != "yield_id"])
    return raw.withColumn("_version", F.row_number().over(w))


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per yield_id: its winning version (the rank filter lets Spark
    keep only each partition's best row before the shuffle)."""
    return rank_versions(raw).filter(F.col("_version") == 1).drop("_version")


def _key_flags(df: DataFrame, calendar: DataFrame, farm: DataFrame, crop: DataFrame,
               input_type: DataFrame | None = None) -> DataFrame:
    cal = F.broadcast(calendar.select("date_id", F.col("year").alias("_year"),
                                      F.lit(True).alias("_date_ok")))
    # Each dimension's key is unique, so these left joins never multiply rows.
    out = df.join(cal, "date_id", "left")
    out = out.join(farm.select("farm_id", F.lit(True).alias("_farm_ok")), "farm_id", "left")
    out = out.join(F.broadcast(crop.select("crop_id", F.lit(True).alias("_crop_ok"))), "crop_id", "left")
    if input_type is not None:
        out = out.join(F.broadcast(input_type.select("input_id", F.lit(True).alias("_input_ok"))),
                       "input_id", "left")
    return out


def classify_yield_versions(winners: DataFrame, calendar: DataFrame, farm: DataFrame,
                            crop: DataFrame) -> DataFrame:
    """Winning versions with derived measures and a ``reject_reason`` (NULL = kept)."""
    df = _key_flags(winners, calendar, farm, crop)
    per_ha = F.when(F.col("area_harvested_ha") > 0,
                    F.round(F.col("yield_mt") / F.col("area_harvested_ha"), 3))
    attain = F.when(F.col("target_yield_mt") > 0,
                    F.round(F.col("yield_mt") * F.lit(100) / F.col("target_yield_mt"), 2))
    df = df.withColumn("_per_ha", per_ha).withColumn("_attain", attain)
    reason = _first_failure([
        (F.col("yield_mt").isNull(), "yield_null"),
        (~F.coalesce(F.col("period_type").isin(*VALID_PERIODS), F.lit(False)), "period_type_invalid"),
        (F.col("_date_ok").isNull(), "date_invalid"),
        (F.col("_farm_ok").isNull(), "farm_unknown"),
        (F.col("_crop_ok").isNull(), "crop_unknown"),
        (~fits_decimal(F.col("_per_ha"), 8, 3), "yield_per_ha_overflow"),
        (~fits_decimal(F.col("_attain"), 6, 2), "attainment_overflow"),
    ])
    return df.withColumn("reject_reason", reason)


def yield_fact_rows(classified: DataFrame) -> DataFrame:
    """Kept yield facts in the fact-table layout, plus ``year`` for partitioning."""
    kept = classified.filter(F.col("reject_reason").isNull())
    return kept.select(
        "yield_id", "date_id", "farm_id", "crop_id", "period_type", "area_planted_ha",
        "area_harvested_ha", "yield_mt", "target_yield_mt",
        F.col("_per_ha").try_cast("decimal(8,3)").alias("yield_per_ha"),
        F.col("_attain").try_cast("decimal(6,2)").alias("attainment_pct"),
        "rainfall_mm", "avg_temp_c", "data_source",
        F.coalesce("is_verified", F.lit(False)).alias("is_verified"),
        "notes", "created_at",
        F.coalesce("updated_at", "created_at").alias("updated_at"),
        F.col("_year").alias("year"),
    )


def yield_facts(raw: DataFrame, calendar: DataFrame, farm: DataFrame,
                crop: DataFrame) -> DataFrame:
    """The yield fact table: latest valid version per report (lazy)."""
    return yield_fact_rows(classify_yield_versions(latest_versions(raw), calendar, farm, crop)) \
        .select(*YIELD_FACT_COLUMNS)


def superseded_rows(raw: DataFrame, winners: DataFrame) -> DataFrame:
    """Every raw row except one instance of its report's winning version.

    Rows are compared with their winner by a join on yield_id (adaptive
    execution splits a hot id across tasks); rows whose content differs are
    superseded, and of the k exact copies of a winner, k − 1 are regenerated
    from a per-id count.  No id's versions are ever ranked inside one task.
    """
    # Struct equality treats NULL fields as equal, as copies require.
    w = winners.select("yield_id", F.struct(*raw.columns).alias("_win"))
    j = raw.select("yield_id", F.struct(*raw.columns).alias("_row")).join(w, "yield_id")
    j = j.withColumn("_same", F.col("_row") == F.col("_win"))
    differing = j.filter(~F.col("_same")).select("_row.*")
    copies = j.filter(F.col("_same")).groupBy("yield_id").agg(F.count(F.lit(1)).alias("_k"))
    extra = (winners.join(copies.filter(F.col("_k") > 1), "yield_id")
             .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_k"))))
             .select(*raw.columns))
    return differing.unionByName(extra).withColumn("reject_reason", F.lit("superseded"))


def yield_load(raw: DataFrame, calendar: DataFrame, farm: DataFrame,
               crop: DataFrame, winners: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Kept facts (with ``year``) and quarantined raw rows with a reason.

    Superseded versions and surplus exact copies are quarantined as
    'superseded', so kept plus quarantined rows account for every raw row.
    ``winners`` may be given when the caller has already staged them.
    """
    winners = latest_versions(raw) if winners is None else winners
    classified = classify_yield_versions(winners, calendar, farm, crop)
    kept = yield_fact_rows(classified)
    rejected = (classified.filter(F.col("reject_reason").isNotNull())
                .select(*raw.columns, "reject_reason")
                .unionByName(superseded_rows(raw, winners)))
    return kept, rejected


def classify_input_rows(raw: DataFrame, calendar: DataFrame, farm: DataFrame, crop: DataFrame,
                        input_type: DataFrame) -> DataFrame:
    """Input usage rows with derived cost and utilisation and a ``reject_reason``."""
    df = _key_flags(raw, calendar, farm, crop, input_type)
    cost = F.round(F.col("actual_qty") * F.col("unit_cost_ngn"), 2)
    util = F.when(F.col("planned_qty") > 0,
                  F.round(F.col("actual_qty") * F.lit(100) / F.col("planned_qty"), 2))
    df = df.withColumn("_cost", cost).withColumn("_util", util)
    reason = _first_failure([
        (F.col("_date_ok").isNull(), "date_invalid"),
        (F.col("_farm_ok").isNull(), "farm_unknown"),
        (F.col("_crop_ok").isNull(), "crop_unknown"),
        (F.col("_input_ok").isNull(), "input_unknown"),
        (~fits_decimal(F.col("_cost"), 14, 2), "total_cost_overflow"),
        (~fits_decimal(F.col("_util"), 6, 2), "utilisation_overflow"),
    ])
    return df.withColumn("reject_reason", reason)


def input_fact_rows(classified: DataFrame) -> DataFrame:
    """Kept input facts in the fact-table layout, plus ``year`` for partitioning."""
    return classified.filter(F.col("reject_reason").isNull()).select(
        "input_usage_id", "date_id", "farm_id", "crop_id", "input_id", "planned_qty",
        "actual_qty", "unit_cost_ngn",
        F.col("_cost").try_cast("decimal(14,2)").alias("total_cost_ngn"),
        F.col("_util").try_cast("decimal(6,2)").alias("utilisation_pct"),
        "created_at", F.col("_year").alias("year"))


def input_facts(raw: DataFrame, calendar: DataFrame, farm: DataFrame, crop: DataFrame,
                input_type: DataFrame) -> DataFrame:
    """The input fact table (lazy): every valid usage row with cost and utilisation."""
    return input_fact_rows(classify_input_rows(raw, calendar, farm, crop, input_type)) \
        .select(*INPUT_FACT_COLUMNS)


def input_load(raw: DataFrame, calendar: DataFrame, farm: DataFrame, crop: DataFrame,
               input_type: DataFrame, stage=None) -> tuple[DataFrame, DataFrame]:
    """Kept input facts (with ``year``) and rejected raw rows with a reason.

    ``stage`` (such as ``DataFrame.checkpoint``) is applied to the classified
    rows that both outputs are cut from.
    """
    classified = classify_input_rows(raw, calendar, farm, crop, input_type)
    if stage is not None:
        classified = stage(classified)
    rejected = classified.filter(F.col("reject_reason").isNotNull()).select(*raw.columns, "reject_reason")
    return input_fact_rows(classified), rejected
