"""Rounding and guarded arithmetic.

Two rounding rules live side by side.  Warehouse reports round exact decimals
half away from zero (Spark's ``round`` on DECIMAL).  The observation analysis
rounds binary doubles half to even the way NumPy does: scale, round to the
nearest even integer, scale back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column, digits: int, precision: int | None = None) -> Column:
    """Round an exact decimal half away from zero, optionally casting the result."""
    out = F.round(col, digits)
    if precision is not None:
        out = out.cast(f"decimal({precision},{max(digits, 0)})")
    return out


def half_even(col: Column, digits: int) -> Column:
    """Round a double half to even on its scaled binary value (NumPy rule)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def missing_to_null(col: Column) -> Column:
    """NaN means missing in the observation extract: map it to NULL."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` when the denominator is above zero, else NULL.

    The multiplication comes first so the decimal quotient keeps its scale.
    """
    return F.when(denominator > 0, F.try_divide(numerator * F.lit(100), denominator))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is above zero, else NULL."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def double_ratio(numerator: Column, denominator: Column) -> Column:
    """Double quotient; NULL when an operand is missing or the divisor is 0."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, num / den)


def flag_from_pct(pct: Column, on_track: float = 95, at_risk: float = 80) -> Column:
    """'On Track' at or above ``on_track``, 'At Risk' at or above ``at_risk``,
    anything else, NULL included, 'Below Target'."""
    return (F.when(pct >= on_track, "On Track")
            .when(pct >= at_risk, "At Risk")
            .otherwise("Below Target"))


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when a non-NULL ``col`` rounded to ``scale`` fits DECIMAL(precision, scale)."""
    limit = 10 ** (precision - scale) - 0.5 * 10 ** (-scale)
    return col.isNull() | (F.abs(col) < F.lit(limit))
