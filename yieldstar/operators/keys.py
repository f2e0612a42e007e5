"""Surrogate keys for new rows without a global single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def assign_ids(rows: DataFrame, order: list, start: int, column: str,
               partitions: int | None = None) -> DataFrame:
    """Number ``rows`` consecutively from ``start`` + 1 in ``order`` (column
    names or sort-order columns).

    Rows are range-partitioned and sorted on ``order``; each row's number is
    its position inside its partition plus the row count of all earlier
    partitions.  Only the per-partition counts (one row per partition) are
    ordered globally, so no task ever holds all rows.  The numbered rows are
    checkpointed to the session's checkpoint folder so that both uses see the
    same partitioning.
    """
    checkpoint_root(rows.sparkSession)
    n = partitions or rows.sparkSession.sparkContext.defaultParallelism
    local = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id()))
    local = local.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(column, (F.lit(start) + F.col("_off") + F.col("_pos") + 1).cast("bigint")) \
        .drop("_pid", "_pos", "_off")
