"""Statistics, model and forecasts against NumPy and worked values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from yieldstar.operators import forecast, model, observations as ob, statistics as st

from .rows import frame

NAN = float("nan")


def obs_rows(spark, values, farm="Farm A — Main", crop="Oil Palm", start=dt.date(2024, 7, 1), **cols):
    rows = []
    for i, v in enumerate(values):
        month = dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
        row = {"obs_date": month, "farm": farm, "crop": crop, "yield_mt": v, "area_planted_ha": 500}
        row.update({k: (c[i] if isinstance(c, list) else c) for k, c in cols.items()})
        rows.append(row)
    return frame(spark, "field_observation", rows)


def test_trend_forecast_worked_example(spark):
    values = [1766.3, 1597.6, 1622.6, 1611.4, 1668.3, 1649.7]
    got = forecast.trend_forecast(ob.clean_observations(obs_rows(spark, values))).orderBy("step").collect()
    expected = [("Jan 2025", 1614.4, 1511.0, 1717.9), ("Feb 2025", 1603.5, 1500.1, 1707.0),
                ("Mar 2025", 1592.6, 1489.1, 1696.1), ("Apr 2025", 1581.7, 1478.2, 1685.2),
                ("May 2025", 1570.8, 1467.3, 1674.2), ("Jun 2025", 1559.9, 1456.4, 1663.3)]
    assert [(r["month_label"], r["forecast_mt"], r["ci_lower"], r["ci_upper"]) for r in got] == expected
    assert got[0]["month"] == dt.date(2025, 1, 1)


def test_trend_forecast_uses_last_six_and_skips_short_series(spark):
    long = obs_rows(spark, [5.0, NAN, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    short = obs_rows(spark, [1.0, 2.0, 3.0, 4.0, 5.0], farm="Short")
    got = forecast.trend_forecast(ob.clean_observations(long.unionByName(short))).collect()
    assert {r["farm"] for r in got} == {"Farm A — Main"}
    step1 = [r for r in got if r["step"] == 1][0]
    assert step1["forecast_mt"] == 7.0 and step1["ci_lower"] == 7.0


def _t_two_sided_by_integration(t: float, df: int) -> float:
    """1 − 2∫₀ᵗ f(x) dx for Student's t density f, by the trapezoid rule."""
    xs = np.linspace(0.0, t, 200_001)
    const = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    f = const * (1 + xs * xs / df) ** (-(df + 1) / 2)
    return 1.0 - 2.0 * float(np.sum((f[1:] + f[:-1]) * np.diff(xs)) / 2)


def test_pearson_and_linear_trend_against_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(150, 20, 60)
    y = 3 * x + rng.normal(0, 40, 60)
    y[3] = NAN
    df = ob.clean_observations(obs_rows(spark, [float(v) for v in y], fertilizer_kg_ha=[float(v) for v in x]))
    keep = ~np.isnan(y)
    r = np.corrcoef(x[keep], y[keep])[0, 1]
    slope, intercept = np.polyfit(x[keep], y[keep], 1)
    p = st.pearson_test(df).first()
    assert p["n"] == 59 and math.isclose(p["r"], r, rel_tol=1e-9)
    assert p["significant"] and p["positive"] and p["p_value"] < 1e-6
    lt = st.linear_trend(df).first()
    assert math.isclose(lt["slope"], slope, rel_tol=1e-9) and math.isclose(lt["intercept"], intercept, rel_tol=1e-9)
    resid = y[keep] - (slope * x[keep] + intercept)
    se = math.sqrt((resid ** 2).sum() / (59 - 2)) / math.sqrt(((x[keep] - x[keep].mean()) ** 2).sum())
    assert math.isclose(lt["slope_stderr"], se, rel_tol=1e-9)
    line = st.trend_line(st.linear_trend(df)).orderBy("point").collect()
    assert len(line) == 100 and line[0]["x"] == pytest.approx(x[keep].min())
    assert line[99]["x"] == pytest.approx(x[keep].max())


def test_constant_side_gives_null_correlation(spark):
    df = ob.clean_observations(obs_rows(spark, [1.0, 2.0, 3.0], fertilizer_kg_ha=5.0))
    p = st.pearson_test(df).first()
    assert p["r"] is None and p["p_value"] is None
    assert st.linear_trend(df).first()["slope"] is None
    assert st.trend_line(st.linear_trend(df)).count() == 0


def _k2_numpy(d):
    """D'Agostino–Pearson K² written out from the published formulas."""
    n = len(d)
    m = d - d.mean()
    m2, m3, m4 = (m ** 2).mean(), (m ** 3).mean(), (m ** 4).mean()
    g1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (beta2 - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(0.5 * math.log(w2))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (b2 - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    ratio = (1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4)))
    z2 = (1 - 2 / (9 * a) - math.copysign(abs(ratio) ** (1 / 3), ratio)) / math.sqrt(2 / (9 * a))
    return z1 * z1 + z2 * z2


def test_normality_matches_formula_and_needs_eight(spark):
    rng = np.random.default_rng(3)
    values = [float(v) for v in np.cumsum(rng.exponential(5, 25))]
    df = ob.clean_observations(obs_rows(spark, values).unionByName(obs_rows(spark, values[:8], farm="Tiny")))
    res = {r["farm"]: r for r in ob.normality_test(ob.first_difference(df)).collect()}
    diffs = np.diff(np.array(values))
    assert res["Farm A — Main"]["n"] == 24
    assert math.isclose(res["Farm A — Main"]["k2"], _k2_numpy(diffs), rel_tol=1e-9)
    assert math.isclose(res["Farm A — Main"]["p_value"], math.exp(-_k2_numpy(diffs) / 2), rel_tol=1e-9)
    assert res["Tiny"]["n"] == 7 and res["Tiny"]["k2"] is None


def test_missing_yield_removes_two_differences(spark):
    df = ob.clean_observations(obs_rows(spark, [1.0, 2.0, NAN, 4.0, 7.0]))
    diffs = [r["diff"] for r in ob.first_difference(df).orderBy("obs_date").collect()]
    assert diffs == [1.0, 3.0]


def test_rainfall_bands_are_right_closed_and_kept_when_empty(spark):
    rain = [0.0, 60.0, 60.1, 350.0, 350.1, NAN]
    df = ob.clean_observations(obs_rows(spark, [10.0, 20.0, 30.0, 40.0, 50.0, 60.0], rainfall_mm=rain))
    got = {r["rainfall_band"]: r for r in ob.rainfall_band_stats(spark, df).collect()}
    assert [got[b]["rows"] for b in ("<60mm", "60-90", "90-120", "120-160", "160-200", "200+")] == [1, 1, 0, 0, 0, 1]
    assert got["<60mm"]["mean_yield_mt"] == 20.0 and got["<60mm"]["std_yield_mt"] is None
    assert got["90-120"]["mean_yield_mt"] is None


def test_half_even_rounding_of_observation_metrics(spark):
    df = ob.clean_observations(obs_rows(spark, [1.25, 0.5], target_yield_mt=[1.0, 0.0], area_planted_ha=500))
    rows = df.orderBy("obs_date").collect()
    assert rows[0]["attainment_pct"] == 125.0 and rows[1]["attainment_pct"] is None
    assert rows[0]["yield_per_ha"] == 0.0


def _model_frame(spark, n=400):
    rng = np.random.default_rng(11)
    crops = np.array(["Maize", "Cassava", "Oil Palm"])[rng.integers(0, 3, n)]
    fert, lab, rain = rng.normal(150, 20, n), rng.normal(40, 5, n), rng.normal(120, 30, n)
    y = 2 * fert + 3 * lab + 0.5 * rain + np.where(crops == "Maize", 50, 0) + rng.normal(0, 10, n)
    rows = [{"obs_date": dt.date(2020 + i // 12 % 5, i % 12 + 1, 1), "farm": f"F{i}", "crop": c,
             "yield_mt": float(a), "fertilizer_kg_ha": float(b), "labour_mandays_ha": float(l),
             "rainfall_mm": float(r), "area_planted_ha": 100}
            for i, (c, a, b, l, r) in enumerate(zip(crops, y, fert, lab, rain))]
    return ob.clean_observations(frame(spark, "field_observation", rows))


def test_ols_residuals_are_orthogonal(spark):
    wide, features = model.design_matrix(_model_frame(spark))
    assert features[:4] == ["fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm", "month"]
    assert features[4:] == ["crop_Maize", "crop_Oil Palm"]
    beta, n = model.fit_ols(wide, features)
    pdf = wide.toPandas()
    X = pdf[features].to_numpy()
    resid = pdf["yield_mt"].to_numpy() - (beta[0] + X @ beta[1:])
    scale = np.abs(pdf["yield_mt"].to_numpy()[:, None] * X).sum()
    assert n == 400 and abs(resid.sum()) < 1e-6 * scale
    assert np.all(np.abs(resid @ X) < 1e-6 * scale)
    top = model.top_coefficients(model.coefficients_frame(spark, beta, features, n)).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5, 6]
    assert [r["feature"] for r in top][0] == "fertilizer_kg_ha"


def test_holdout_split_is_repeatable_and_near_one_fifth(spark):
    rows = [{"obs_date": dt.date(2019 + i % 7, i % 12 + 1, 1), "farm": f"F{i // 84}", "crop": "Maize",
             "yield_mt": 1.0, "fertilizer_kg_ha": 1.0, "labour_mandays_ha": 1.0, "rainfall_mm": 1.0,
             "area_planted_ha": 1} for i in range(6000)]
    wide, _ = model.design_matrix(ob.clean_observations(frame(spark, "field_observation", rows)))
    a = {r["split"]: (r["rows"], r["share"]) for r in model.holdout_split(wide).collect()}
    b = {r["split"]: (r["rows"], r["share"]) for r in model.holdout_split(wide.repartition(3)).collect()}
    assert a == b and a["test"][0] + a["train"][0] == 6000
    assert abs(a["test"][1] - 0.2) < 0.01 and abs(a["train"][1] - 0.8) < 0.04


def test_grouped_pearson_test_per_farm(spark):
    rng = np.random.default_rng(21)
    frames, expected = [], {}
    for farm, slope in (("North", 2.0), ("South", -1.0)):
        x = rng.normal(100, 10, 40)
        y = slope * x + rng.normal(0, 5, 40)
        frames.append(obs_rows(spark, [float(v) for v in y], farm=farm, fertilizer_kg_ha=[float(v) for v in x]))
        expected[farm] = np.corrcoef(x, y)[0, 1]
    df = ob.clean_observations(frames[0].unionByName(frames[1]))
    got = {r["farm"]: r for r in st.pearson_test(df, keys=("farm",)).collect()}
    for farm, r in expected.items():
        assert math.isclose(got[farm]["r"], r, rel_tol=1e-9) and got[farm]["positive"] == (r > 0)
    trend = {r["farm"]: r["slope"] for r in st.linear_trend(df, keys=("farm",)).collect()}
    assert trend["North"] > 0 > trend["South"]


def test_quarterly_totals_do_not_depend_on_row_order(spark):
    import random
    from yieldstar.operators import observations as ob
    amounts = [0.1, 0.2, 5000.3, 900.7, 7.2]  # 5908.5 exactly, which rounds to the even 5908
    for seed in range(4):
        random.Random(seed).shuffle(amounts)
        obs = spark.createDataFrame([(2025, 1, "A", "Maize", y, y, y, 1.0, 1.0) for y in amounts],
                                    "year int, quarter int, farm string, crop string, yield_mt double, yield_per_ha double, "
                                    "attainment_pct double, fertilizer_kg_ha double, rainfall_mm double").coalesce(1)
        assert ob.quarterly_summary(obs).first()["total_yield_mt"] == 5908.0


def test_value_moved_between_empty_columns_is_a_correction(spark):
    from yieldstar.operators import quality
    from .rows import D, farms, frame, report
    rows = [report(1, 20250101, area_planted_ha=D(5), area_harvested_ha=None),
            report(1, 20250101, area_planted_ha=None, area_harvested_ha=D(5))]
    got = {r["farm_id"]: r["corrected_ids"] for r in
           quality.farm_data_quality(frame(spark, "yield_report", rows), farms(spark)).collect()}
    assert got[1] == 1
