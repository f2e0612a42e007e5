"""Correlation, significance and simple regression over the observation extract.

Each statistic is one aggregation pass of count and centred co-moments
(``regr_*``), merged across partitions by Spark; the formulas then run on the
single aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import half_even
from ..functions.stats import pearson_from_moments, student_t_two_sided_p

# Observation columns of the correlation matrix, in display order.
CORRELATION_COLUMNS = ("yield_mt", "fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm",
                       "area_planted_ha")


def correlation_matrix(obs: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson r (3 decimals) for every ordered pair of ``cols``."""
    aggs, names = [], {}
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"p{len(names)}"
            names[(a, b)] = tag
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(y, x).alias(f"{tag}_n"), F.regr_sxy(y, x).alias(f"{tag}_sxy"),
                     F.regr_sxx(y, x).alias(f"{tag}_sxx"), F.regr_syy(y, x).alias(f"{tag}_syy")]
    m = obs.agg(*aggs)
    rows = []
    for a in cols:
        for b in cols:
            tag = names.get((a, b)) or names[(b, a)]
            n = F.col(f"{tag}_n")
            sxx, syy = F.col(f"{tag}_sxx"), F.col(f"{tag}_syy")
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if a == b else half_even(
                pearson_from_moments(F.col(f"{tag}_sxy"), sxx, syy), 3)
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                 n.cast("bigint").alias("pairs"),
                                 F.when(defined, r).alias("r")))
    return m.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _moments(obs: DataFrame, x: str, y: str, keys: tuple[str, ...] = ()) -> DataFrame:
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    both = xv.isNotNull() & yv.isNotNull()
    return obs.groupBy(*keys).agg(
        F.regr_count(yv, xv).alias("n"), F.regr_sxy(yv, xv).alias("sxy"),
        F.regr_sxx(yv, xv).alias("sxx"), F.regr_syy(yv, xv).alias("syy"),
        F.regr_slope(yv, xv).alias("slope"), F.regr_intercept(yv, xv).alias("intercept"),
        F.min(F.when(both, xv)).alias("x_min"), F.max(F.when(both, xv)).alias("x_max"))


def _p_value(r, n):
    """Two-sided p for r under no correlation (Student's t, n − 2 df)."""
    df = (n - 2).cast("double")
    one_minus = 1 - r * r
    t = F.when(one_minus > 0, r * F.sqrt(df / one_minus))
    return F.when(one_minus <= 0, F.lit(0.0)).otherwise(student_t_two_sided_p(t, df))


def pearson_test(obs: DataFrame, x: str = "fertilizer_kg_ha", y: str = "yield_mt",
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """n, r, two-sided p, significance at 5 % and the sign of r (per ``keys`` group)."""
    m = _moments(obs, x, y, keys)
    r = F.when(F.col("n") >= 2, pearson_from_moments(F.col("sxy"), F.col("sxx"), F.col("syy")))
    m = m.select(*keys, F.col("n").cast("bigint").alias("n"), r.alias("r"))
    testable = F.col("r").isNotNull() & (F.col("n") >= 3)
    m = m.withColumn("p_value", F.when(testable, _p_value(F.col("r"), F.col("n"))))
    return m.select(*keys, "n", "r", "p_value",
                    F.when(testable, F.col("p_value") < 0.05).alias("significant"),
                    F.when(testable, F.col("r") > 0).alias("positive"))


def linear_trend(obs: DataFrame, x: str = "fertilizer_kg_ha", y: str = "yield_mt",
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with r, p and the slope's standard
    error (per ``keys`` group).  All NULL when ``x`` is constant or fewer than
    three rows have both.
    """
    m = _moments(obs, x, y, keys)
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    r = F.when(F.col("syy") > 0, pearson_from_moments(F.col("sxy"), F.col("sxx"), F.col("syy"))) \
        .otherwise(F.lit(0.0))
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    stderr = F.sqrt(sse / (F.col("n") - 2)) / F.sqrt(F.col("sxx"))
    out = m.select(*keys, F.col("n").cast("bigint").alias("n"),
                   F.when(ok, F.col("slope")).alias("slope"),
                   F.when(ok, F.col("intercept")).alias("intercept"),
                   F.when(ok, r).alias("r"), F.when(ok, stderr).alias("slope_stderr"),
                   F.when(ok, F.col("x_min")).alias("x_min"), F.when(ok, F.col("x_max")).alias("x_max"))
    out = out.withColumn("p_value", F.when(F.col("r").isNotNull(), _p_value(F.col("r"), F.col("n"))))
    return out.select(*keys, "n", "slope", "intercept", "r", "p_value", "slope_stderr", "x_min", "x_max")


def trend_line(fit: DataFrame, points: int = 100) -> DataFrame:
    """``points`` evenly spaced points of the fitted line from the minimum to the
    maximum x; no rows when the line is undefined."""
    f = fit.filter(F.col("slope").isNotNull())
    p = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    out = f.select("slope", "intercept", "x_min", "x_max", p)
    x = F.col("x_min") + F.col("point") * (F.col("x_max") - F.col("x_min")) / F.lit(points - 1)
    return out.select(F.col("point").cast("int").alias("point"), x.alias("x"),
                      (F.col("intercept") + F.col("slope") * x).alias("y"))
