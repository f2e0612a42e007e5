"""Correlation of inputs and yields from per-key sums, against all joined pairs."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from yieldstar.operators import model


def _mean(values):
    values = [v for v in values if v is not None]
    return (sum(values) / len(values)).quantize(Decimal("0.1"), ROUND_HALF_UP) if values else None


@pytest.mark.parametrize("crops", [1, 2, 9])
def test_model_from_sums_per_crop_equals_least_squares(spark, crops):
    rng = np.random.default_rng(crops)
    crop = rng.integers(0, crops, 300)
    names = [*model.BASE_FEATURES[:2], *[f"crop_{c}" for c in range(1, crops)], *model.BASE_FEATURES[2:]]
    columns = {n: rng.normal(size=300) if n in model.BASE_FEATURES else (crop == int(n[5:])) * 1.7 - 0.4 for n in names}
    matrix = np.column_stack([np.ones(300), *columns.values()])
    target = matrix @ np.arange(1, len(names) + 2) + rng.normal(size=300)
    frame = spark.createDataFrame([(f"c{c}", float(t), *map(float, m[1:])) for c, t, m in zip(crop, target, matrix)], ["crop", "yield_mt", *names])
    beta, n = model.fit_ols(frame, names)
    assert n == 300 and np.allclose(beta, np.linalg.lstsq(matrix, target, rcond=None)[0])
    assert np.isnan(model.fit_ols(frame.limit(0), names)[0]).all()
