"""Straight-line trend forecasts for many series at once.

Each series keeps only its last ``window`` points (a per-series top-n that
Spark limits before the shuffle), the points are gathered per series into a
bounded array, and the line, residual spread and future steps are computed
with array expressions in the same row.  No series is ever larger than the
window, however long its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import half_even
from .keys import assign_ids


def last_n(df: DataFrame, keys: list[str], order: list[Column], n: int = 6) -> DataFrame:
    """The latest ``n`` rows of each series, ``order`` given latest first; adds
    ``_rn`` (1 = latest).  The rank filter lets Spark keep only each
    partition's top rows per series before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)


def fit_line(g: DataFrame, window: int) -> DataFrame:
    """Add slope, intercept and population residual deviation of the line through
    the ``window`` values in ``_vals``, at x = 0…window−1."""
    xs_mean = (window - 1) / 2.0
    sxx = sum((i - xs_mean) ** 2 for i in range(window))
    vals = F.col("_vals")
    mean = F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / F.lit(float(window))
    sxy = F.aggregate(F.arrays_zip(F.sequence(F.lit(0), F.lit(window - 1)).alias("x"), vals.alias("v")),
                      F.lit(0.0), lambda a, e: a + (e["x"] - F.lit(xs_mean)) * (e["v"] - mean))
    g = g.withColumn("_mean", mean).withColumn("slope", sxy / F.lit(sxx))
    g = g.withColumn("intercept", F.col("_mean") - F.col("slope") * F.lit(xs_mean))
    resid = F.aggregate(F.arrays_zip(F.sequence(F.lit(0), F.lit(window - 1)).alias("x"),
                                     F.col("_vals").alias("v")),
                        F.lit(0.0), lambda a, e: a + F.pow(e["v"] - (F.col("intercept") + F.col("slope") * e["x"]), 2))
    g = g.withColumn("resid_sd", F.sqrt(resid / F.lit(float(window))))
    return g


def fit_last_points(df: DataFrame, keys: list[str], order: list[Column], value: str, date: str,
                    window: int = 6) -> DataFrame:
    """Per series with at least ``window`` values: slope, intercept and population
    residual deviation of the line through the last ``window`` values at
    x = 0…window−1, and the date of the last value used."""
    ranked = last_n(df, keys, [F.col(date).desc(), *order], window)
    g = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max(date).alias("last_date"),
        F.sort_array(F.collect_list(F.struct(F.col("_rn"), F.col(value).cast("double").alias("v"))),
                     asc=False).alias("_pts"))
    g = g.filter(F.col("_n") == window)
    g = fit_line(g.withColumn("_vals", F.transform("_pts", lambda p: p["v"])), window)
    return g.select(*keys, "last_date", "slope", "intercept", "resid_sd")


def project(fits: DataFrame, keys: list[str], window: int, horizon: int, z: float,
            rounding: str = "half_up") -> DataFrame:
    """Future steps 1…horizon: month after the last one, point and band."""
    steps = fits.select(*keys, "last_date", "slope", "intercept", "resid_sd",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    x = F.lit(float(window - 1)) + F.col("step")
    point = F.col("intercept") + F.col("slope") * x
    half = F.lit(z) * F.col("resid_sd")
    rnd = (lambda c: half_even(c, 1)) if rounding == "half_even" else (lambda c: F.round(c, 1))
    return steps.select(*keys, F.col("step").cast("int").alias("step"),
                        F.add_months(F.trunc("last_date", "month"), F.col("step")).alias("month"),
                        rnd(point).alias("forecast_mt"), rnd(point - half).alias("ci_lower"),
                        rnd(point + half).alias("ci_upper"))


def trend_forecast(obs: DataFrame, keys=("farm", "crop"), window: int = 6, horizon: int = 6,
                   z: float = 1.96) -> DataFrame:
    """Six-month line forecast for every farm-crop series of non-missing yields,
    ordered by date then yield; rounded half to even."""
    pts = obs.filter(F.col("yield_mt").isNotNull())
    fits = fit_last_points(pts, list(keys), [F.col("yield_mt").desc()], "yield_mt", "obs_date", window)
    out = project(fits, list(keys), window, horizon, z, rounding="half_even")
    return out.select(*keys, "step", "month", F.date_format("month", "MMM yyyy").alias("month_label"),
                      "forecast_mt", "ci_lower", "ci_upper")


def history_with_forecast(obs: DataFrame, forecast: DataFrame, keys=("farm", "crop")) -> DataFrame:
    """Actual rows of each forecast series and its forecast steps on one timeline."""
    series = forecast.select(*keys).distinct()
    actual = (obs.filter(F.col("yield_mt").isNotNull()).join(series, list(keys), "left_semi")
              .select(*keys, F.col("obs_date").alias("month"), F.lit("actual").alias("kind"),
                      F.col("yield_mt").alias("value"), F.lit(None).cast("double").alias("ci_lower"),
                      F.lit(None).cast("double").alias("ci_upper")))
    future = forecast.select(*keys, "month", F.lit("forecast").alias("kind"),
                             F.col("forecast_mt").alias("value"), "ci_lower", "ci_upper")
    return actual.unionByName(future)


def monthly_totals(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of yield per series and month start of the report date."""
    return monthly.groupBy(*keys, F.trunc("report_month", "month").alias("month")) \
        .agg(F.sum("yield_mt").alias("total"), F.sum("target_yield_mt").alias("target"))


def crop_forecast(monthly: DataFrame, window: int = 6, horizon: int = 3, z: float = 1.96) -> DataFrame:
    """Next ``horizon`` months' forecast per crop from its monthly totals."""
    totals = monthly_totals(monthly, ["crop_name"])
    fits = fit_last_points(totals, ["crop_name"], [], "total", "month", window)
    return project(fits, ["crop_name"], window, horizon, z) \
        .select("crop_name", "step", "month", "forecast_mt", "ci_lower", "ci_upper")


def actual_forecast_target(monthly: DataFrame, window: int = 6, horizon: int = 3,
                           z: float = 1.96) -> DataFrame:
    """All-crop monthly actual and target, with forecast = actual in the past and
    ``horizon`` forecast months (actual and target NULL) after the last."""
    totals = monthly_totals(monthly, []).withColumn("_all", F.lit(1))
    past = totals.select("month", F.col("total").cast("double").alias("actual_mt"),
                         F.col("target").cast("double").alias("target_mt"),
                         F.col("total").cast("double").alias("forecast_mt"),
                         F.lit(None).cast("double").alias("ci_lower"),
                         F.lit(None).cast("double").alias("ci_upper"))
    fits = fit_last_points(totals, ["_all"], [], "total", "month", window)
    future = project(fits, ["_all"], window, horizon, z).select(
        "month", F.lit(None).cast("double").alias("actual_mt"),
        F.lit(None).cast("double").alias("target_mt"), "forecast_mt", "ci_lower", "ci_upper")
    return past.unionByName(future)


def forecast_origins(obs: DataFrame, keys: tuple[str, ...], window: int) -> DataFrame:
    """The line fitted at the end of every month in which a series has a value.

    Rows get global positions, and each value is sent to the ``window`` positions
    whose fit uses it, so a long series is spread over tasks and never joined to
    itself.  It is also sent to the position before it, which so learns whether it
    is the last of its month.
    """
    points = obs.filter(F.col("yield_mt").isNotNull()).select(*keys, "obs_date", "yield_mt")
    order = [F.col(c).asc_nulls_first() for c in (*keys, "obs_date", "yield_mt")]
    placed = assign_ids(points, order, 0, "_seq").withColumn("_month", F.trunc("obs_date", "month"))
    sent = placed.withColumn("_ahead", F.explode(F.sequence(F.lit(-1), F.lit(window - 1))))
    is_used = F.col("_ahead") >= 0
    fits = sent.groupBy(*keys, (F.col("_seq") + F.col("_ahead")).alias("_at")).agg(
        F.sort_array(F.collect_list(F.when(is_used, F.struct("_seq", "yield_mt")))).alias("_used"),
        F.max(F.when(F.col("_ahead") == 0, F.col("_month"))).alias("origin"),
        F.max(F.when(~is_used, F.col("_month"))).alias("_next"))
    ends_month = F.col("_next").isNull() | (F.col("_next") > F.col("origin"))
    fits = fits.filter(F.col("origin").isNotNull() & ends_month & (F.size("_used") == window))
    fits = fit_line(fits.withColumn("_vals", F.transform("_used", lambda p: p["yield_mt"])), window)
    return fits.select(*keys, "origin", F.element_at("_vals", -1).alias("last_value"), "slope", "intercept", "resid_sd")


def forecast_backtest(obs: DataFrame, keys: tuple[str, ...] = ("farm", "crop"), window: int = 6, horizon: int = 6,
                      z: float = 1.96, tolerance: float = 0.001) -> DataFrame:
    """Errors of the trend forecast on history, per crop and step.

    Every series is forecast from the end of each month in which it has a value, from
    the values known by then, and each step is compared with the values that the
    forecast month later brought.  Beside the mean error stands that of repeating the
    last value, and the share of values inside the band.
    """
    steps = forecast_origins(obs, keys, window).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = steps.withColumn("month", F.add_months("origin", F.col("step")))
    actual = obs.filter(F.col("yield_mt").isNotNull()).select(*keys, F.trunc("obs_date", "month").alias("month"), F.col("yield_mt").alias("actual"))
    error = F.col("intercept") + F.col("slope") * (F.col("step") + F.lit(window - 1.0)) - F.col("actual")
    pairs = steps.join(actual, [*keys, "month"]).withColumn("error", error)
    inside = F.abs("error") <= F.lit(z) * F.col("resid_sd") + F.lit(tolerance)
    return pairs.groupBy("crop", F.col("step").cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("naive_mae"),
        (F.avg(inside.cast("double")) * 100).alias("coverage_pct"))
