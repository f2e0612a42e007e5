"""The forecast tested on history, against a plain loop over every series and month."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from yieldstar.operators.forecast import forecast_backtest


def _looped(rows):
    series = defaultdict(list)
    for date, farm, crop, value in rows:
        if value is not None:
            series[farm, crop].append((date, value))
    errors = defaultdict(list)
    for (_, crop), points in series.items():
        points.sort()
        months = [d.year * 12 + d.month for d, _ in points]
        for origin in sorted(set(months)):
            used = [v for m, (_, v) in zip(months, points) if m <= origin][-6:]
            if len(used) < 6:
                continue
            mean = sum(used) / 6
            slope = sum((x - 2.5) * (v - mean) for x, v in enumerate(used)) / 17.5
            line = lambda x: mean + slope * (x - 2.5)
            spread = math.sqrt(sum((v - line(x)) ** 2 for x, v in enumerate(used)) / 6)
            for step in range(1, 7):
                for month, (_, actual) in zip(months, points):
                    if month == origin + step:
                        error = line(5 + step) - actual
                        errors[crop, step].append((abs(error), error, abs(used[-1] - actual), 100.0 * (abs(error) <= 1.96 * spread + 0.001)))
    return {k: (len(e), *(sum(c) / len(e) for c in zip(*e))) for k, e in errors.items()}


def test_backtest_equals_a_loop(spark):
    rng = random.Random(2)
    rows = []
    for farm in ("a", "b", " b", None):
        for crop in ("Maize", "Cassava"):
            for month in range(40):
                for _ in range(rng.choice([0, 1, 1, 1, 3])):  # gaps, and several values in a month
                    rows.append((dt.date(2020 + month // 12, month % 12 + 1, rng.choice([1, 1, 15])), farm or "c", crop,
                                 None if rng.random() < 0.1 else round(100 + month * 2 + rng.gauss(0, 9), 1)))
    rows += [(dt.date(2024, m, 1), "steady", "Palm", 50.0 + m) for m in range(1, 10)] + [(dt.date(2024, m, 1), "short", "Rice", 1.0) for m in range(1, 6)]
    obs = spark.createDataFrame(rows, "obs_date date, farm string, crop string, yield_mt double")
    got = {(r.crop, r.step): tuple(r)[2:] for r in forecast_backtest(obs).collect()}
    want = _looped(rows)
    assert got.keys() == want.keys() and ("Palm", 3) in got and ("Palm", 4) not in got
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9), key
    assert forecast_backtest(obs.limit(0)).isEmpty()
