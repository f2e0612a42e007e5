"""Dashboard and model summaries checked against exact or brute-force values."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from yieldstar.operators import dashboard as db, forecast
from yieldstar.plans import analysis
from yieldstar.plans.warehouse import Warehouse


def test_approximate_farm_count_within_five_percent(spark, sf001):
    monthly = Warehouse(spark, sf001).monthly
    approx = {(r["year"], r["quarter_str"]): r for r in db.approx_reporting_farms(monthly).collect()}
    exact = {(r["year"], r["quarter_str"]): (r["n"], r["rows"]) for r in monthly.groupBy("year", "quarter_str")
             .agg(F.count_distinct("farm_code").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(approx) == set(exact)
    for k, (n, rows) in exact.items():
        assert abs(approx[k]["approx_farms"] - n) <= 0.05 * n and approx[k]["exact_rows"] == rows


def test_regression_metrics_against_numpy(spark, sf001):
    model = analysis.YieldModel(spark, sf001)
    pdf = model.predictions().toPandas()
    err = pdf["actual"] - pdf["predicted"]
    m = model.metrics().first()
    assert m["n_test"] == len(pdf) and m["n_train"] == model.n_train
    assert math.isclose(m["mae"], float(np.abs(err).mean()), rel_tol=1e-9)
    assert math.isclose(m["rmse"], float(np.sqrt((err ** 2).mean())), rel_tol=1e-9)
    r2 = 1 - (err ** 2).sum() / ((pdf["actual"] - pdf["actual"].mean()) ** 2).sum()
    assert math.isclose(m["r2"], float(r2), rel_tol=1e-9)


def test_crop_mix_shares_sum_to_one_hundred(spark, sf001):
    mix = db.crop_mix(Warehouse(spark, sf001).monthly)
    sums = mix.filter(F.col("share_pct").isNotNull()).groupBy("year", "quarter_str").agg(F.sum("share_pct").alias("s"))
    assert all(abs(r["s"] - 100) < 1e-9 for r in sums.collect())


def test_history_and_forecast_share_series(spark, sf001):
    obs = analysis.observations(spark, sf001)
    fc = forecast.trend_forecast(obs)
    hist = forecast.history_with_forecast(obs, fc)
    kinds = {(r["farm"], r["crop"], r["kind"]) for r in hist.select("farm", "crop", "kind").distinct().collect()}
    series = {(r["farm"], r["crop"]) for r in fc.select("farm", "crop").distinct().collect()}
    assert {(f, c) for f, c, _ in kinds} == series
    assert hist.filter("kind = 'forecast'").count() == fc.count()
