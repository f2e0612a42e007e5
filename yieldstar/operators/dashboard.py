"""Dashboard datasets: KPI cards, crop mix, farm scorecard and input plan status.

Quarter-over-quarter changes join each quarter's aggregate to the previous
calendar quarter by a quarter index, so a quarter without rows leaves the
next change NULL rather than comparing with an older quarter.  All inputs
are aggregated to quarter grain first; only those small results are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .forecast import fit_last_points, monthly_totals


def _quarter_index(year, quarter):
    return year.cast("int") * 4 + quarter.cast("int") - 1


def _with_previous(df: DataFrame, measures: list[str]) -> DataFrame:
    """Attach each measure of the previous calendar quarter as ``prev_<m>``."""
    prev = df.select((F.col("_qi") + 1).alias("_qi"), *[F.col(m).alias(f"prev_{m}") for m in measures])
    return df.join(prev, "_qi", "left")


def yield_kpi_card(monthly: DataFrame) -> DataFrame:
    """Per year and quarter: yield and target, attainment, change on the previous
    quarter and distinct farms reporting."""
    q = monthly.groupBy("year", F.quarter("report_month").alias("quarter")).agg(
        F.sum("yield_mt").alias("_y"), F.sum("target_yield_mt").alias("_t"),
        F.count_distinct("farm_code").alias("farms_reporting"))
    q = _with_previous(q.withColumn("_qi", _quarter_index(F.col("year"), F.col("quarter"))), ["_y"])
    return q.select(
        "year", F.col("quarter").cast("int").alias("quarter"),
        F.col("_y").cast("decimal(22,2)").alias("total_yield_mt"),
        F.col("_t").cast("decimal(22,2)").alias("total_target_mt"),
        F.when(F.col("_t") != 0, F.round(F.col("_y") * F.lit(100) / F.col("_t"), 1))
        .cast("decimal(20,1)").alias("attainment_pct"),
        F.when(F.col("prev__y") != 0,
               F.round((F.col("_y") - F.col("prev__y")) * F.lit(100) / F.col("prev__y"), 1))
        .cast("decimal(20,1)").alias("change_pct"),
        F.col("farms_reporting").cast("bigint"))


def revenue_kpi_card(monthly_with_crop: DataFrame, prices: DataFrame) -> DataFrame:
    """Per year and quarter: yield valued at the crop's price for the year, in
    millions of naira, with its change on the previous quarter and the count
    of rows without a price.  The price list has one row per crop and year, so
    it is broadcast."""
    p = prices.dropDuplicates(["crop_id", "price_year"]).select(
        "crop_id", F.col("price_year").cast("int").alias("_py"), "price_ngn_per_mt")
    j = monthly_with_crop.withColumn("_py", F.col("year").cast("int")) \
        .join(F.broadcast(p), ["crop_id", "_py"], "left")
    rev = F.col("yield_mt") * F.col("price_ngn_per_mt")
    q = j.groupBy("year", F.quarter("report_month").alias("quarter")).agg(
        F.coalesce(F.sum(rev), F.lit(0)).alias("_r"),
        F.count_if(F.col("price_ngn_per_mt").isNull()).alias("unpriced_rows"))
    q = _with_previous(q.withColumn("_qi", _quarter_index(F.col("year"), F.col("quarter"))), ["_r"])
    return q.select(
        "year", F.col("quarter").cast("int").alias("quarter"),
        F.round(F.col("_r") / F.lit(1_000_000), 2).cast("decimal(24,2)").alias("revenue_ngn_m"),
        F.when(F.col("prev__r") != 0,
               F.round((F.col("_r") - F.col("prev__r")) * F.lit(100) / F.col("prev__r"), 1))
        .cast("decimal(20,1)").alias("change_pct"),
        F.col("unpriced_rows").cast("bigint"))


def utilisation_kpi_card(inputs: DataFrame) -> DataFrame:
    """Per year and quarter: cost-weighted utilisation and points off plan."""
    rows = inputs.filter(F.col("planned_qty").isNotNull() & F.col("actual_qty").isNotNull()
                         & F.col("unit_cost_ngn").isNotNull())
    q = rows.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.sum(F.col("actual_qty") * F.col("unit_cost_ngn")).alias("_a"),
        F.sum(F.col("planned_qty") * F.col("unit_cost_ngn")).alias("_p"))
    util = F.when(F.col("_p") > 0, F.round(F.col("_a") * F.lit(100) / F.col("_p"), 1)).cast("decimal(20,1)")
    return q.select("year", F.col("quarter").cast("int").alias("quarter"), "rows_used",
                    util.alias("utilisation_pct"),
                    (util - F.lit(100)).cast("decimal(20,1)").alias("points_off_plan"))


def completeness_kpi_card(matched: DataFrame) -> DataFrame:
    """Per year and quarter of the expected month: expected and submitted
    reports, completeness and its change in points on the previous quarter."""
    q = matched.groupBy(F.year("report_month").alias("year"),
                        F.quarter("report_month").alias("quarter")).agg(
        F.count(F.lit(1)).alias("expected_records"),
        F.count("yield_id").alias("records_submitted"))
    q = q.withColumn("completeness_pct",
                     F.round(F.col("records_submitted").cast("decimal(20,0)") * F.lit(100)
                             / F.col("expected_records"), 1).cast("decimal(6,1)"))
    q = _with_previous(q.withColumn("_qi", _quarter_index(F.col("year"), F.col("quarter"))),
                       ["completeness_pct"])
    return q.select(F.col("year").cast("int"), F.col("quarter").cast("int"), "expected_records",
                    "records_submitted", "completeness_pct",
                    (F.col("completeness_pct") - F.col("prev_completeness_pct"))
                    .cast("decimal(6,1)").alias("change_pts"))


def crop_mix(monthly: DataFrame) -> DataFrame:
    """Each crop's share of its quarter's total yield."""
    g = monthly.groupBy("year", "quarter_str", "crop_name").agg(F.sum("yield_mt").alias("_y"))
    w = Window.partitionBy("year", "quarter_str")
    total = F.sum("_y").over(w)
    return g.select("year", "quarter_str", "crop_name",
                    F.col("_y").cast("decimal(22,2)").alias("crop_yield_mt"),
                    F.when(total != 0, F.col("_y").cast("double") * 100 / total.cast("double"))
                    .alias("share_pct"))


def input_plan_status(inputs: DataFrame) -> DataFrame:
    """Per year, quarter and input category: utilisation, shortfall, the
    largest-shortfall mark and a colour band."""
    rows = inputs.filter(F.col("planned_qty").isNotNull() & F.col("actual_qty").isNotNull())
    g = rows.groupBy("year", "quarter_str", F.col("input_category").alias("category")).agg(
        F.sum("actual_qty").alias("_a"), F.sum("planned_qty").alias("_p"))
    util = F.when(F.col("_p") > 0, F.round(F.col("_a") * F.lit(100) / F.col("_p"), 1)).cast("decimal(20,1)")
    g = g.select("year", "quarter_str", "category", util.alias("utilisation_pct"))
    g = g.withColumn("shortfall_pts", (F.lit(100) - F.col("utilisation_pct")).cast("decimal(20,1)"))
    w = Window.partitionBy("year", "quarter_str")
    band = (F.when(F.col("utilisation_pct") < 80, "below 80")
            .when(F.col("utilisation_pct") < 90, "80-90")
            .when(F.col("utilisation_pct") <= 100, "90-100")
            .when(F.col("utilisation_pct").isNotNull(), "over 100"))
    return g.select("year", "quarter_str", "category", "utilisation_pct", "shortfall_pts",
                    F.coalesce(F.col("shortfall_pts") == F.max("shortfall_pts").over(w), F.lit(False))
                    .alias("largest_shortfall"),
                    band.alias("band"))


def latest_quarter(monthly: DataFrame) -> tuple[int, int] | None:
    """The latest year and quarter with rows (one aggregated value)."""
    row = monthly.agg(F.max(F.col("year").cast("int") * 10 + F.quarter("report_month"))).first()[0]
    return None if row is None else (row // 10, row % 10)


def farm_scorecard(monthly: DataFrame, year: int | None = None, quarter: int | None = None,
                   window: int = 6) -> DataFrame:
    """Per farm and crop in one quarter: yield, attainment and status, with the
    next quarter's trend forecast as a percent change on this quarter."""
    if year is None or quarter is None:
        found = latest_quarter(monthly)
        if found is None:
            year, quarter = 0, 0
        else:
            year, quarter = found
    keys = ["farm_name", "crop_name"]
    in_q = monthly.filter((F.col("year") == year) & (F.quarter("report_month") == quarter))
    g = in_q.groupBy(*keys).agg(F.sum("yield_mt").alias("_y"), F.sum("target_yield_mt").alias("_t"))
    att = F.when(F.col("_t") != 0, F.round(F.col("_y") * F.lit(100) / F.col("_t"), 1)).cast("decimal(20,1)")
    g = g.select(*keys, "_y", F.round("_y", 0).cast("decimal(20,0)").alias("total_yield_mt"),
                 att.alias("attainment_pct"))
    quarter_end = F.add_months(F.make_date(F.lit(year), F.lit(quarter * 3 - 2), F.lit(1)), 3)
    history = monthly_totals(monthly.filter(F.col("report_month") < quarter_end), keys)
    fits = fit_last_points(history.join(g.select(*keys), keys, "left_semi"), keys, [], "total",
                           "month", window)
    nxt = fits.select(*keys, (F.lit(3.0) * F.col("intercept")
                              + F.lit(float(window * 3 + 3)) * F.col("slope")).alias("_next"))
    out = g.join(nxt, keys, "left")
    status = (F.when(F.col("attainment_pct") >= 95, "On Track")
              .when(F.col("attainment_pct") >= 80, "At Risk").otherwise("Below Target"))
    change = F.when(F.col("_y") > 0, F.round((F.col("_next") / F.col("_y").cast("double") - 1) * 100, 1))
    return out.select(*keys, "total_yield_mt", "attainment_pct", status.alias("status"),
                      change.alias("next_quarter_change_pct"))


def approx_reporting_farms(monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year and quarter: a HyperLogLog++ estimate of distinct farms and the
    exact row count.  The sketch merges partially on every partition, so the
    estimate never needs the distinct farms of a quarter in one place."""
    return monthly.groupBy("year", "quarter_str").agg(
        F.approx_count_distinct("farm_code", rsd).cast("bigint").alias("approx_farms"),
        F.count(F.lit(1)).alias("exact_rows"))
