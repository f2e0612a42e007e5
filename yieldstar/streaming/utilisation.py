"""Maintain the input utilisation view from the input usage stream.

Rows are validated on arrival against the static dimensions (a stream-static
join) and rejected rows stream to a quarantine folder through the exactly-once
file sink.  Kept rows feed a stateful streaming aggregation over the view's
keys with no watermark, because usage may arrive months late and must still
count.  In update mode each micro-batch emits the groups it changed, with
their running sums, and ``foreachBatch`` upserts them into the utilisation
table; the stream checkpoint (offsets and aggregation state) makes a restart
neither lose nor double-count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import views, warehouse as wh
from ..plans.warehouse import Warehouse
from ..session import run_folder
from ..sources.sinks import TableStore
from ..sources.tables import stream_raw

KEYS = views.UTILISATION_KEYS


class UtilisationUpsert:
    """``foreachBatch`` upsert of changed utilisation groups."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        current = self.store.current("input_utilisation")
        if current is not None and current.get("batch_id", -1) >= batch_id:
            return
        fresh = views.utilisation_from_sums(changed)
        if current is None:
            table = fresh
        else:
            old = self.store.read_record(current)
            cond = [old[k].eqNullSafe(fresh[k]) for k in KEYS]
            table = old.join(fresh, cond, "left_anti").unionByName(fresh)
        self.store.write(table, "input_utilisation", meta={"batch_id": batch_id})


def input_utilisation_stream(spark: SparkSession, root: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Run the utilisation stream over every file available now and return the table."""
    out = out or run_folder(spark, "input_utilisation_stream")
    w = Warehouse(spark, root)
    store = TableStore(spark, out)
    raw = stream_raw(spark, root, "input_usage", max_files)
    classified = wh.classify_input_rows(raw, w.calendar, w.raw.farm, w.crops, w.input_types)
    rejects = (classified.filter(F.col("reject_reason").isNotNull())
               .select(*raw.columns, "reject_reason").writeStream.format("parquet")
               .option("path", f"{out}/quarantine").option("checkpointLocation", f"{out}/_checkpoint_quarantine")
               .trigger(availableNow=True).start())
    kept = wh.input_fact_rows(classified).drop("year")
    rows = views.input_rows(kept, w.calendar, w.farms, w.crops, w.input_types)
    sums = rows.groupBy(*KEYS).agg(*views.utilisation_sums())
    agg = (sums.writeStream.outputMode("update").foreachBatch(UtilisationUpsert(store))
           .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    agg.awaitTermination()
    rejects.awaitTermination()
    if not store.exists("input_utilisation"):
        return views.input_utilisation_view(w.input_facts.limit(0), w.calendar, w.farms, w.crops, w.input_types)
    return store.read("input_utilisation")
