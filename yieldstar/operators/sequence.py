"""Positional look-backs (previous rows of a series) without a per-series window.

A window partitioned by series puts each whole series in one task, so one hot
series (say, a farm reporting a third of all rows) would stall a job.  Here
each row gets its global position in (series, order) by range partitioning
(:func:`~yieldstar.operators.keys.assign_ids`), which splits a large series
across tasks; the previous rows are then fetched by equi-joins on position, a
unique key that shuffles evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import assign_ids


def with_previous(df: DataFrame, series: list[str], order: list[Column], value: str,
                  back: int = 1) -> DataFrame:
    """Add ``prev1_<value>`` … ``prev<back>_<value>``: the value of the row 1…back
    places earlier in the same series (NULL when there is no such row)."""
    ordered = assign_ids(df, [*[F.col(s).asc_nulls_first() for s in series], *order], 0, "_seq")
    out = ordered
    for k in range(1, back + 1):
        shifted = ordered.select((F.col("_seq") + k).alias("_seq"),
                                 *[F.col(s).alias(f"_s{k}_{s}") for s in series],
                                 F.col(value).alias(f"_v{k}"))
        out = out.join(shifted, "_seq", "left")
        same = F.lit(True)
        for s in series:
            same = same & out[s].eqNullSafe(out[f"_s{k}_{s}"])
        out = out.withColumn(f"prev{k}_{value}", F.when(same, F.col(f"_v{k}"))) \
            .drop(f"_v{k}", *[f"_s{k}_{s}" for s in series])
    return out.drop("_seq")
