"""Data-quality audits: reporting completeness, rule violations, orphan keys,
per-farm feed quality and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import arrived_late, date_from_id, date_to_id, days_late
from .warehouse import VALID_PERIODS, WIDTH_LIMITS, width_failure

# Crops and years (first and last) the completeness audit expects monthly reports for.
AUDIT_CROPS = ("Oil Palm", "Maize", "Cassava")
AUDIT_YEARS = (2023, 2025)


def expected_reports(farms: DataFrame, crops: DataFrame, crop_names=AUDIT_CROPS,
                     years=AUDIT_YEARS) -> DataFrame:
    """Every active farm × each listed crop × the first day of each month of the years.

    The crop × month grid is a fixed, small list (crops named by the caller,
    months of the audit years) read from the crop catalogue; each farm row is
    expanded by a generator over it, so the work is linear in farms.
    """
    grid = (crops.filter(F.col("crop_name").isin(*crop_names))
            .select("crop_id", "crop_name").collect())
    months = F.sequence(F.make_date(F.lit(years[0]), F.lit(1), F.lit(1)),
                        F.make_date(F.lit(years[1]), F.lit(12), F.lit(1)),
                        F.expr("INTERVAL 1 MONTH"))
    crop_arr = F.array(*[F.struct(F.lit(r["crop_id"]).cast("int").alias("crop_id"),
                                  F.lit(r["crop_name"]).alias("crop_name")) for r in grid]) \
        if grid else F.array().cast("array<struct<crop_id:int,crop_name:string>>")
    active = farms.filter(F.coalesce(F.col("is_active"), F.lit(True)))
    return (active.select("farm_id", "farm_code", "farm_name",
                          F.explode(crop_arr).alias("_c"))
            .select("farm_id", "farm_code", "farm_name", "_c.crop_id", "_c.crop_name",
                    F.explode(months).alias("report_month"))
            .withColumn("date_id", date_to_id(F.col("report_month"))))


def match_expected(expected: DataFrame, monthly_facts: DataFrame) -> DataFrame:
    """Left join of expected reports to MONTHLY facts on farm, crop and date key.

    The facts are narrowed to the expected crops and dates before the join.
    """
    f = monthly_facts.select("farm_id", "crop_id", "date_id", "yield_id", "is_verified", "yield_mt")
    return expected.join(f, ["farm_id", "crop_id", "date_id"], "left")


def reporting_completeness(matched: DataFrame) -> DataFrame:
    """Per farm name and crop: expected, submitted and missing reports,
    completeness percent, verified and negative-yield counts."""
    hit = F.col("yield_id").isNotNull()
    g = matched.groupBy("farm_name", "crop_name").agg(
        F.count(F.lit(1)).alias("expected_records"),
        F.count_if(hit).alias("records_submitted"),
        F.count_if(hit & F.coalesce(F.col("is_verified"), F.lit(False))).alias("verified_records"),
        F.count_if(hit & (F.col("yield_mt") < 0)).alias("negative_yield_flags"))
    return g.select(
        "farm_name", "crop_name", "expected_records", "records_submitted",
        (F.col("expected_records") - F.col("records_submitted")).alias("missing_records"),
        F.round(F.col("records_submitted").cast("decimal(20,0)") * F.lit(100)
                / F.col("expected_records"), 1).cast("decimal(6,1)").alias("completeness_pct"),
        "verified_records", "negative_yield_flags")


def missing_reports(expected: DataFrame, monthly_facts: DataFrame) -> DataFrame:
    """Expected monthly reports that never arrived."""
    f = monthly_facts.select("farm_id", "crop_id", "date_id")
    return (expected.join(f, ["farm_id", "crop_id", "date_id"], "left_anti")
            .select("farm_id", "farm_code", "farm_name", "crop_id", "crop_name", "report_month"))


def _row_hash(df: DataFrame):
    """Hash of a row's values and of which are NULL, since hashing skips NULLs."""
    cols = [F.col(c) for c in df.columns]
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(*[c.isNull() for c in cols]).alias("b"))


def farm_data_quality(raw: DataFrame, farm: DataFrame) -> DataFrame:
    """Per farm id in the feed or the farm table: raw volume, distinct and
    corrected report ids, late arrivals, unverified and negative rows.

    Rows are first folded to (farm, report id) with partial aggregation; a
    report id counts as corrected when its rows carry different contents
    (compared by row hashes), judged across all its rows.
    """
    day = date_from_id(F.col("date_id"))
    per_id = raw.groupBy("farm_id", "yield_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(arrived_late(day, F.col("created_at"))).alias("_late"),
        F.count_if(~F.coalesce(F.col("is_verified"), F.lit(False))).alias("_unver"),
        F.count_if(F.col("yield_mt") < 0).alias("_neg"),
        F.min(_row_hash(raw)).alias("_hmin"), F.max(_row_hash(raw)).alias("_hmax"))
    w = Window.partitionBy("yield_id")
    per_id = per_id.withColumn("_corrected", F.min("_hmin").over(w) != F.max("_hmax").over(w))
    per_farm = per_id.groupBy("farm_id").agg(
        F.sum("_rows").alias("reports"),
        F.count("yield_id").alias("distinct_reports"),
        F.count_if("_corrected").alias("corrected_ids"),
        F.sum("_late").alias("late_reports"),
        F.sum("_unver").alias("unverified_reports"),
        F.sum("_neg").alias("negative_yields"))
    known = farm.select("farm_id", F.lit(True).alias("known_farm")).dropDuplicates(["farm_id"])
    j = per_farm.join(known, "farm_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "farm_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in
          ("reports", "distinct_reports", "corrected_ids", "late_reports",
           "unverified_reports", "negative_yields")],
        F.coalesce("known_farm", F.lit(False)).alias("known_farm"))


# Arrival-lag buckets in days, in display order.
LATENESS_BUCKETS = ("0-1", "2-7", "8-14", "15-30", "31-90", "91+")


def report_lateness(raw: DataFrame) -> DataFrame:
    """How long reports take to arrive, per period type and lag bucket."""
    lag = days_late(date_from_id(F.col("date_id")), F.col("created_at"))
    bucket = (F.when(date_from_id(F.col("date_id")).isNull(), "invalid_date")
              .when(lag < 2, "0-1").when(lag <= 7, "2-7").when(lag <= 14, "8-14")
              .when(lag <= 30, "15-30").when(lag <= 90, "31-90").otherwise("91+"))
    g = raw.groupBy("period_type", bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("period_type")
    return g.select("period_type", "lag_bucket", "rows",
                    (F.col("rows") / F.sum("rows").over(w)).alias("share"))


def _repeats(column: str):
    """Rows beyond the first per value of ``column``, NULL counting as one value."""
    c = F.col(column)
    return (F.count(F.lit(1)) - F.count_distinct(c)
            - F.max(F.when(c.isNull(), 1).otherwise(0)))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the warehouse's declared rules, one row per table and rule.

    ``tables`` maps 'farm', 'crop', 'input_type', 'yield_report' and
    'input_usage' to their raw rows.  Each table is read in one aggregation
    pass (distinct counts for the uniqueness rules); zero counts are kept.
    """
    parts: list[DataFrame] = []

    def emit(table: str, rule_counts: DataFrame):
        cols = rule_counts.columns
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(rule_counts.select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(cols)}, {stack}) as (rule, violations)")))

    firsts = {"farm": "farm_id", "crop": "crop_id", "input_type": "input_id",
              "yield_report": "yield_id", "input_usage": "input_usage_id"}
    codes = {"farm": "farm_code", "crop": "crop_code", "input_type": "input_code"}
    for table, key in firsts.items():
        df = tables[table]
        checks = [F.count_if(F.col(key).isNull()).alias("key_null")]
        if table in WIDTH_LIMITS:
            checks.append(F.count_if(width_failure(df, table)).alias("width"))
        if table == "yield_report":
            y, t, h = F.col("yield_mt"), F.col("target_yield_mt"), F.col("area_harvested_ha")
            checks += [
                F.count_if(y.isNull()).alias("yield_null"),
                F.count_if(~F.coalesce(F.col("period_type").isin(*VALID_PERIODS), F.lit(False)))
                .alias("period_type_invalid"),
                F.count_if((t > 0) & (F.abs(y * F.lit(100) / t) >= F.lit(9999.995).cast("decimal(8,3)")))
                .alias("attainment_overflow"),
                F.count_if((h > 0) & (F.abs(y / h) >= F.lit(99999.9995).cast("decimal(10,4)")))
                .alias("yield_per_ha_overflow"),
                F.count_if(y < 0).alias("negative_yield")]
        if table == "input_usage":
            a, p = F.col("actual_qty"), F.col("planned_qty")
            checks.append(F.count_if((p > 0) & (F.abs(a * F.lit(100) / p) >=
                                                F.lit(9999.995).cast("decimal(8,3)")))
                          .alias("utilisation_overflow"))
        checks.append(_repeats(key).alias("key_repeat"))
        if table in codes:
            checks.append(_repeats(codes[table]).alias("code_repeat"))
        counts = df.agg(*checks)
        emit(table, counts.select(*[F.col(c).cast("bigint").alias(c) for c in counts.columns]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(facts: dict[str, DataFrame], dims: dict[str, DataFrame],
                calendar: DataFrame) -> DataFrame:
    """Fact key values with no dimension row or calendar day, and how many raw
    rows carry each.  Keys are counted per value first (partial aggregation),
    then anti-joined to the dimension keys."""
    key_dims = {"farm_id": "farm", "crop_id": "crop", "input_id": "input_type"}
    parts = []
    for table, df in facts.items():
        for column in ("farm_id", "crop_id", "input_id", "date_id"):
            if column not in df.columns:
                continue
            counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
                      .agg(F.count(F.lit(1)).alias("rows")))
            if column == "date_id":
                ref = F.broadcast(calendar.select("date_id"))
            elif column == "farm_id":
                ref = dims["farm"].select("farm_id")
            else:
                ref = F.broadcast(dims[key_dims[column]].select(column))
            orphans = counts.join(ref, column, "left_anti")
            parts.append(orphans.select(F.lit(table).alias("table_name"),
                                        F.lit(column).alias("key_column"),
                                        F.col(column).cast("bigint").alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def yield_anomalies(monthly: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Monthly reports whose yield per hectare lies far from their farm-crop's
    own history: robust z = 0.6745 × (value − median) / MAD above ``threshold``.

    Median and median absolute deviation come from ``percentile_approx``, a
    mergeable sketch, so a series of any size is summarised without gathering
    its values in one task.  Series with a zero MAD flag nothing.
    """
    keys = ["farm_code", "crop_name"]
    rows = (monthly.filter(F.col("yield_per_ha").isNotNull())
            .select("yield_id", "report_month", *keys, "farm_name",
                    F.col("yield_per_ha").cast("double").alias("_v")))
    med = rows.groupBy(*keys).agg(F.percentile_approx("_v", 0.5, accuracy).alias("median_per_ha"),
                                  F.count(F.lit(1)).alias("reports_in_series"))
    dev = rows.join(med, keys).withColumn("_d", F.abs(F.col("_v") - F.col("median_per_ha")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_d", 0.5, accuracy).alias("mad_per_ha"))
    out = dev.join(mad, keys).withColumn(
        "robust_z", F.when(F.col("mad_per_ha") > 0,
                           F.lit(0.6745) * (F.col("_v") - F.col("median_per_ha")) / F.col("mad_per_ha")))
    return out.filter(F.abs(F.col("robust_z")) > threshold).select(
        "yield_id", "report_month", *keys, "farm_name", F.col("_v").alias("yield_per_ha"),
        "median_per_ha", "mad_per_ha", "robust_z", "reports_in_series")
