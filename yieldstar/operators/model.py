"""The yield regression model: design matrix, repeatable split, OLS fit and scoring.

The fit is distributed the way MLlib's normal-equation solver is: one Spark
aggregation builds the sums behind XᵀX and Xᵀy (a fixed number per crop), and only
these reach the driver, where a least-squares solve
that tolerates collinear features gives the coefficients.  Category levels
and per-feature means and deviations are the only other values collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Numeric model features, in model order, and the name of the intercept row.
BASE_FEATURES = ("fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm", "month")
INTERCEPT = "(intercept)"


def model_rows(obs: DataFrame) -> DataFrame:
    """Observations with yield and all three drivers present (NaN already NULL)."""
    needed = ["yield_mt", "fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm"]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return obs.filter(cond).select("obs_date", "farm", "crop", "yield_mt", *needed[1:],
                                   F.month("obs_date").cast("double").alias("month"))


def crop_levels(rows: DataFrame) -> list[str]:
    """Distinct crops in code-point order (a catalogue-sized list)."""
    return sorted(r[0] for r in rows.select("crop").distinct().collect())


def feature_names(levels: list[str]) -> list[str]:
    """Model features: the drivers, month, and one indicator per crop but the first."""
    return [*BASE_FEATURES, *[f"crop_{c}" for c in levels[1:]]]


def encode_dummies(col: str, levels: list[str], prefix: str | None = None) -> list[Column]:
    """One 0/1 double column per level but the first (code-point order), named
    ``<prefix>_<level>``; the first level is the baseline."""
    prefix = prefix or col
    return [(F.col(col) == F.lit(v)).cast("double").alias(f"{prefix}_{v}") for v in sorted(levels)[1:]]


def raw_features(rows: DataFrame, levels: list[str]) -> DataFrame:
    """Rows with one column per feature (crop indicators as 0/1 doubles)."""
    cols = [F.col(c).cast("double").alias(c) for c in BASE_FEATURES]
    return rows.select("obs_date", "farm", "crop", "yield_mt", *cols, *encode_dummies("crop", levels))


def standardize(df: DataFrame, features: list[str]) -> DataFrame:
    """Z-score each feature by its population deviation; a constant feature becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                   *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)]).first()
    cols = []
    for i, c in enumerate(features):
        mean, sd = stats[f"m_{i}"], stats[f"s_{i}"]
        if mean is None or not sd:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select("obs_date", "farm", "crop", "yield_mt", *cols)


def design_matrix(obs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Wide standardised design matrix and its feature names."""
    rows = model_rows(obs)
    levels = crop_levels(rows)
    features = feature_names(levels)
    return standardize(raw_features(rows, levels), features), features


def long_features(wide: DataFrame, features: list[str]) -> DataFrame:
    """One row per observation and feature: obs_date, farm, crop, yield_mt, feature, value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])
    return wide.select("obs_date", "farm", "crop", "yield_mt", F.explode(pairs).alias("_f")) \
        .select("obs_date", "farm", "crop", "yield_mt", "_f.feature", "_f.value")


def split_label(test_share: float = 0.2, seed: int = 42) -> Column:
    """'test' or 'train' from a hash of date, farm, crop and seed: equal rows
    land together, reruns agree and row order plays no part."""
    h = F.xxhash64(F.col("obs_date"), F.col("farm"), F.col("crop"), F.lit(seed))
    u = F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)
    return F.when(u < F.lit(test_share), "test").otherwise("train")


def holdout_split(wide: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows and share per side of the split."""
    g = wide.groupBy(split_label(test_share, seed).alias("split")).agg(F.count(F.lit(1)).alias("rows"))
    total = wide.agg(F.count(F.lit(1))).first()[0]
    return g.select("split", "rows", (F.col("rows") / F.lit(float(total or 1))).alias("share"))


def fit_ols(train: DataFrame, features: list[str], target: str = "yield_mt") -> tuple[np.ndarray, int]:
    """Coefficients [intercept, *features] of OLS with intercept, and the row count.

    Crop indicators are the same in all rows of a crop.  So the products of the other
    columns, summed per crop, give every entry of the normal equations: their number
    does not depend on how many crops there are.
    """
    shared = [f for f in features if f in BASE_FEATURES]
    own = [f for f in features if f not in BASE_FEATURES]
    cols = [F.lit(1.0), *[F.col(f) for f in shared], F.col(target).cast("double")]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    indicators = F.array(*[F.col(f) for f in own]) if own else F.array().cast("array<double>")
    crops = train.groupBy("crop").agg(F.max(indicators).alias("own"), *[F.sum(cols[i] * cols[j]).alias(f"p_{i}_{j}") for i, j in pairs]).collect()
    k = len(features) + 1
    if not crops:
        return np.full(k, np.nan), 0
    xtx, xty, n, s = np.zeros((k, k)), np.zeros(k), 0, len(shared) + 1
    for row in crops:  # one per crop of the catalogue
        products = np.zeros((s + 1, s + 1))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"p_{i}_{j}"]
        own_values = np.array(row["own"], float)
        xtx[:s, :s] += products[:s, :s]
        xtx[:s, s:] += np.outer(products[0, :s], own_values)
        xtx[s:, s:] += products[0, 0] * np.outer(own_values, own_values)
        xty += np.concatenate([products[:s, s], products[0, s] * own_values])
        n += round(products[0, 0])
    xtx[s:, :s] = xtx[:s, s:].T
    order = [0, *[1 + (shared + own).index(f) for f in features]]
    beta, *_ = np.linalg.lstsq(xtx[np.ix_(order, order)], xty[order], rcond=None)
    return beta, n


def coefficients_frame(spark: SparkSession, beta: np.ndarray, features: list[str], n_train: int) -> DataFrame:
    """The fitted model as rows: feature, coefficient, n_train."""
    names = [INTERCEPT, *features]
    data = [(f, float(b) if np.isfinite(b) else None, n_train) for f, b in zip(names, beta)]
    return spark.createDataFrame(data, "feature string, coefficient double, n_train bigint")


def predict(rows: DataFrame, beta: np.ndarray, features: list[str]) -> DataFrame:
    """Actual and predicted yield per row."""
    pred = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], features):
        pred = pred + F.lit(float(b)) * F.col(f)
    return rows.select("obs_date", "farm", "crop", F.col("yield_mt").alias("actual"),
                       pred.alias("predicted"))


def regression_metrics(scored: DataFrame, n_train: int) -> DataFrame:
    """n_train, n_test, MAE, RMSE and R² about the test mean."""
    err = F.col("actual") - F.col("predicted")
    g = scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
                   F.avg(err * err).alias("_mse"), F.sum(err * err).alias("_sse"),
                   F.var_pop("actual").alias("_var"))
    return g.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test",
                    F.when(F.col("n_test") > 0, F.col("mae")).alias("mae"),
                    F.sqrt("_mse").alias("rmse"),
                    F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n_test")))
                    .alias("r2"))


def top_coefficients(coefs: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` features with the largest |coefficient|, ties by name."""
    c = coefs.filter(F.col("feature") != INTERCEPT) \
        .select("feature", "coefficient", F.abs("coefficient").alias("abs_coefficient"))
    top = c.orderBy(F.col("abs_coefficient").desc_nulls_last(), "feature").limit(k)
    w = Window.orderBy(F.col("abs_coefficient").desc_nulls_last(), "feature")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature",
                      "coefficient", "abs_coefficient")
