"""Monitor arrivals of the yield report stream per arrival day and period type.

A stateful streaming count per (UTC arrival day, period type), with no
watermark so a file delivered out of order still counts; the state holds one
row per day and period type.  Each micro-batch's changed day counts are
upserted into the running table with the batch id, so a restart neither loses
nor double-counts rows.  A day counts as closed once arrivals have reached a
later day plus ``grace_days``; each micro-batch appends to the monitoring folder
``closed_days`` what closed days have gained since earlier batches (one folder per
batch, rewritten if the batch is replayed), so its sums per closed day equal the
running table however late a file is delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import arrived_late, date_from_id
from ..session import prepare_session, run_folder
from ..sources.sinks import TableStore
from ..sources.tables import stream_raw

KEYS = ["arrival_date", "period_type"]
COUNTS = ["rows", "late_rows"]
CLOSED_SCHEMA = "arrival_date date, period_type string, rows bigint, late_rows bigint"


class ArrivalUpsert:
    """``foreachBatch`` upsert of changed day counts and append of closed days."""

    def __init__(self, store: TableStore, grace_days: int = 1):
        self.store = store
        self.grace_days = grace_days

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        current = self.store.current("arrivals")
        if current is not None and current.get("batch_id", -1) >= batch_id:
            return
        fresh = changed.select(*KEYS, F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"))
        if current is None:
            table = fresh
        else:
            old = self.store.read_record(current)
            table = old.join(fresh, [old[k].eqNullSafe(fresh[k]) for k in KEYS], "left_anti").unionByName(fresh)
        latest = table.agg(F.max("arrival_date")).first()[0]
        if latest is not None:
            cutoff = latest - dt.timedelta(days=self.grace_days + 1)
            closing = table.filter(F.col("arrival_date") <= F.lit(cutoff)).select(*KEYS, *COUNTS)
            appended = self._appended_before(batch_id)
            if appended is not None:
                negative = appended.select(*KEYS, *[(-F.col(c)).alias(c) for c in COUNTS])
                closing = closing.unionByName(negative).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])
            closing.filter("rows != 0 or late_rows != 0").write.mode("overwrite").parquet(
                f"{self.store.root}/closed_days/batch={batch_id}")
        self.store.write(table, "arrivals", meta={"batch_id": batch_id})

    def _appended_before(self, batch_id: int) -> DataFrame | None:
        """Counts that earlier batches appended to the monitoring folder."""
        spark, folder = self.store.spark, f"{self.store.root}/closed_days"
        earlier = [f"{folder}/{n}" for n in self.store.folders("closed_days") if int(n.partition("=")[2]) < batch_id]
        return spark.read.schema(CLOSED_SCHEMA).parquet(*earlier) if earlier else None


def arrival_counts(raw: DataFrame) -> DataFrame:
    """Rows and late rows (over 30 days after the report date) per arrival day."""
    late = arrived_late(date_from_id(F.col("date_id")), F.col("created_at"))
    return raw.groupBy(F.to_date("created_at").alias("arrival_date"), "period_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))


def late_arrival_stream(spark: SparkSession, root: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Run the arrival monitor over every file available now and return the table."""
    prepare_session(spark)
    out = out or run_folder(spark, "late_arrival_stream")
    store = TableStore(spark, out)
    counts = arrival_counts(stream_raw(spark, root, "yield_report", max_files))
    query = (counts.writeStream.outputMode("update").foreachBatch(ArrivalUpsert(store))
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not store.exists("arrivals"):
        return spark.createDataFrame([], "arrival_date date, period_type string, rows bigint, late_rows bigint")
    return store.read("arrivals")
