"""The calendar dimension, generated on the cluster from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reporting calendar used by the warehouse loaders, both ends included.
DEFAULT_START = "2019-01-01"
DEFAULT_END = "2026-12-31"


def calendar_dimension(spark: SparkSession, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns: date_id (YYYYMMDD), full_date, year, quarter, quarter_str
    ('Q1 2025'), month_num, month_name (full English name, unpadded),
    week_num (ISO week, beside the calendar year), day_of_week (Sunday = 0)
    and is_weekend.  The row count is fixed by the range, never by the data,
    so joins may broadcast it.
    """
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(0, max(days, 0), numPartitions=1).select(d.alias("full_date"))
    return base.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_id"),
        "full_date",
        F.year("full_date").cast("smallint").alias("year"),
        F.quarter("full_date").cast("smallint").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("full_date").cast("string"), F.lit(" "),
                 F.year("full_date").cast("string")).alias("quarter_str"),
        F.month("full_date").cast("smallint").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").cast("smallint").alias("week_num"),
        (F.dayofweek("full_date") - 1).cast("smallint").alias("day_of_week"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )
