"""Warehouse build jobs: conform the farm dimension, load both fact feeds with
quarantine, build the whole warehouse, and merge late yield reports.

Every job writes through :class:`~yieldstar.sources.sinks.TableStore`, so a
table becomes visible only once fully written and a rerun after a stop simply
commits a fresh version.  Each job returns the committed table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import warehouse as wh
from ..operators.extract import observation_extract
from ..operators.keys import assign_ids
from ..session import checkpoint_root, run_folder
from ..sources.sinks import TableStore, partition_values
from ..sources.tables import conform_table
from .versions import StoredVersions
from .warehouse import DEFAULT_AS_OF, Warehouse

# Default watermark of the incremental load: reports arriving from here on
# form the new batch.
DEFAULT_WATERMARK = "2025-07-01 00:00:00"


def _store(spark: SparkSession, out: str | None, job: str) -> TableStore:
    checkpoint_root(spark)
    return TableStore(spark, out or run_folder(spark, job))


def _staged_yield_load(w: Warehouse, raw: DataFrame):
    """The yield load with its winning versions checkpointed once, so the fact
    table and the quarantine are both cut from one ranking."""
    winners = wh.latest_versions(raw).checkpoint(eager=True)
    return wh.yield_load(raw, w.calendar, w.raw.farm, w.crops, winners=winners)


def _staged_input_load(w: Warehouse, raw: DataFrame):
    return wh.input_load(raw, w.calendar, w.raw.farm, w.crops, w.input_types,
                         stage=lambda df: df.checkpoint(eager=True))


def load_farm_dimension(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        out: str | None = None) -> DataFrame:
    """Write the conformed farm dimension (replacing the previous version) and
    its quarantine; return the dimension."""
    w = Warehouse(spark, root, as_of=as_of)
    store = _store(spark, out, "load_farm_dimension")
    kept, rejected = wh.conform_farms(w.raw.farm, as_of)
    store.write(kept, "dim_farm")
    store.write(rejected, "quarantine_farm")
    return store.read("dim_farm")


def _write_split(store: TableStore, kept: DataFrame, rejected: DataFrame, name: str,
                 partition_by: tuple[str, ...]) -> tuple[int, int]:
    """Write kept rows and the quarantine, counting both while writing."""
    ok, bad = Observation(f"{name}_kept"), Observation(f"{name}_rejected")
    store.write(kept.observe(ok, F.count(F.lit(1)).alias("n")), name, partition_by)
    store.write(rejected.observe(bad, F.count(F.lit(1)).alias("n")), f"quarantine_{name}")
    return int(ok.get["n"]), int(bad.get["n"])


def ingest_yield_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the yield feed: latest valid version per report, partitioned by
    period type and year; rejected and superseded rows go to quarantine with a
    reason.  Returns the fact table."""
    w = Warehouse(spark, root)
    store = _store(spark, out, "ingest_yield_reports")
    kept, rejected = _staged_yield_load(w, w.raw.yield_report)
    _write_split(store, kept, rejected, "fact_yield", ("period_type", "year"))
    return store.read("fact_yield").select(*wh.YIELD_FACT_COLUMNS)


def ingest_input_usage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the input feed with cost and utilisation, partitioned by year;
    rows with unknown keys, dates or overflowing values go to quarantine."""
    w = Warehouse(spark, root)
    store = _store(spark, out, "ingest_input_usage")
    kept, rejected = _staged_input_load(w, w.raw.input_usage)
    _write_split(store, kept, rejected, "fact_inputs", ("year",))
    return store.read("fact_inputs").select(*wh.INPUT_FACT_COLUMNS)


def build_warehouse(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    out: str | None = None) -> DataFrame:
    """Rebuild every warehouse table from scratch, publish the views, and report
    rows loaded and rejected per table."""
    w = Warehouse(spark, root, as_of=as_of)
    store = _store(spark, out, "build_warehouse")
    counts = []
    farms, farm_rej = wh.conform_farms(w.raw.farm, as_of)
    counts.append(("farm", *_write_split(store, farms, farm_rej, "dim_farm", ())))
    for name, df in (("crop", w.crops), ("input_type", w.input_types)):
        ok = Observation(name)
        store.write(df.observe(ok, F.count(F.lit(1)).alias("n")), f"dim_{name}")
        counts.append((name, int(ok.get["n"]), 0))
    cal = Observation("calendar")
    store.write(w.calendar.observe(cal, F.count(F.lit(1)).alias("n")), "dim_date")
    counts.append(("calendar", int(cal.get["n"]), 0))
    y_kept, y_rej = _staged_yield_load(w, w.raw.yield_report)
    counts.append(("yield_fact", *_write_split(store, y_kept, y_rej, "fact_yield", ("period_type", "year"))))
    i_kept, i_rej = _staged_input_load(w, w.raw.input_usage)
    counts.append(("input_fact", *_write_split(store, i_kept, i_rej, "fact_inputs", ("year",))))
    Warehouse.published(spark, root, store.root, as_of=as_of).register_views()
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint, rows_rejected bigint")


def build_observation_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the analysis extract as ``field_observation`` of a new tables folder
    ``out``, which the analysis queries then take as their tables folder."""
    w = Warehouse(spark, root)
    folder = f"{out or run_folder(spark, 'observation_extract')}/field_observation.parquet"
    extract = observation_extract(w.yield_facts.filter(F.col("period_type") == "MONTHLY"), w.input_facts, w.raw.farm, w.crops, w.input_types)
    extract.select("farm_id", "crop_id", "obs_date", "farm", "crop", "yield_mt", "fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm",
                   "area_planted_ha", "target_yield_mt").write.parquet(folder)
    return spark.read.schema(extract.schema).parquet(folder).select(
        "farm_id", "crop_id", "obs_date", "farm", "crop", "yield_mt", "fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm",
        "area_planted_ha", "target_yield_mt")


def _arrival_marks(raw: DataFrame) -> DataFrame:
    """What the feed holds per arrival day: row count and a checksum."""
    content = F.xxhash64("yield_id", "created_at", "updated_at", "yield_mt").cast("decimal(20,0)")
    return raw.groupBy(F.to_date(wh.arrival_time()).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(content).alias("checksum"))


def _merge_unmerged(store: TableStore, w: Warehouse, raw: DataFrame) -> None:
    """Merge into the stored facts every arrival day of ``raw`` that differs from
    what the last commit had merged.

    ``yield_latest`` keeps each report's winning version, rejected ones
    included, so an older version delivered later never comes back.  The facts
    are committed last; after a stop before that, the same days are read again
    and merging them again changes nothing.
    """
    current = store.current("fact_yield")
    marks = store.write(_arrival_marks(raw), "merged_arrivals")
    batch, facts = raw, None
    if current is not None:
        days = store.read_record(marks).exceptAll(store.read_record(current["merged"])).select("arrival_day")
        if days.isEmpty():
            return
        batch = raw.join(days, F.to_date(wh.arrival_time()) == days["arrival_day"], "left_semi")
        facts = store.read_record(current)
    ids = batch.select("yield_id").distinct()
    versions = StoredVersions(store, store.current("yield_latest"), ids)
    stored = versions.of_delivery()
    pool = batch if stored is None else stored.select(*raw.columns).unionByName(batch)
    winners = wh.latest_versions(pool).checkpoint(eager=True)
    kept, rejected = wh.yield_load(batch, w.calendar, w.raw.farm, w.crops, winners=winners)
    # Every batch keeps its own rejected rows; a batch that is run again replaces them.
    number = current["seq"] + 1 if current else 1
    earlier = [f for f in (store.current("quarantine_fact_yield") or {"folders": []})["folders"] if partition_values(f).get("batch") != str(number)]
    store.write(rejected.withColumn("batch", F.lit(number)), "quarantine_fact_yield", ("batch",), keep=earlier)
    versions.write(winners)
    merged, keep = kept, []
    if facts is not None:
        # Only partitions that lose or gain a report are written again; there are a few per year.
        part = ["period_type", "year"]
        touched = {(r[0], str(r[1])) for r in facts.join(ids, "yield_id", "left_semi").select(*part).union(kept.select(*part)).distinct().collect()}
        keep = [f for f in current["folders"] if tuple(partition_values(f).values()) not in touched]
        changed = F.concat_ws("/", *part).isin(["/".join(t) for t in touched])
        merged = facts.filter(changed).join(ids, "yield_id", "left_anti").select(*kept.columns).unionByName(kept)
    store.write(merged, "fact_yield", ("period_type", "year"), meta={"merged": marks}, keep=keep)


def incremental_yield_load(spark: SparkSession, root: str, watermark: str = DEFAULT_WATERMARK,
                           out: str | None = None) -> DataFrame:
    """Merge newly arrived reports into the fact table by report id.

    The first run loads the reports that arrived before ``watermark`` and then
    merges the rest.  Later runs merge whatever the feed has gained since the
    last commit, early and late arrivals alike, whichever watermark is passed.
    """
    w = Warehouse(spark, root)
    store = _store(spark, out, "incremental_yield_load")
    raw = w.raw.yield_report
    if not store.exists("fact_yield"):
        _merge_unmerged(store, w, raw.filter(wh.arrival_time() < F.lit(watermark).cast("timestamp")))
    _merge_unmerged(store, w, raw)
    return store.read("fact_yield").select(*wh.YIELD_FACT_COLUMNS)


def reload_yield_years(spark: SparkSession, root: str, years: tuple[int, ...] = (2023, 2024),
                       stored_at: str = "2025-01-01 00:00:00", out: str | None = None) -> DataFrame:
    """Load some years of the yield facts again from the feed; other years stay as stored.

    Without a stored table under ``out``, one is first loaded from the reports
    that had arrived before ``stored_at``.  A year is that of a fact's date, so
    a report that a correction moved between years follows the reloaded ones.
    """
    w = Warehouse(spark, root)
    store, raw = _store(spark, out, "reload_yield_years"), w.raw.yield_report
    if not store.exists("fact_yield"):
        known = raw.filter(wh.arrival_time() < F.lit(stored_at).cast("timestamp"))
        _write_split(store, *_staged_yield_load(w, known), "fact_yield", ("period_type", "year"))
    if years:
        kept, rejected = _staged_yield_load(w, raw)
        store.write(rejected.filter(F.floor(F.col("date_id") / 10000).isin(*years)), "quarantine_reload")
        others = [f for f in store.current("fact_yield")["folders"] if int(partition_values(f)["year"]) not in years]
        store.write(kept.filter(F.col("year").isin(*years)), "fact_yield", ("period_type", "year"), keep=others)
    return store.read("fact_yield").select(*wh.YIELD_FACT_COLUMNS)


def _append_delivery(store: TableStore, w: Warehouse, delivery: DataFrame) -> None:
    """Append the rows of a delivery whose ids are not stored yet.

    Rejected rows are quarantined first, each id once, so a delivery that
    stopped in between can be run again.
    """
    def unseen(rows: DataFrame, table: str) -> DataFrame:
        return rows.join(store.read(table).select("input_usage_id"), "input_usage_id", "left_anti").select(*rows.columns) \
            if store.exists(table) else rows

    fresh = unseen(delivery.dropDuplicates(["input_usage_id"]), "fact_inputs")
    kept, rejected = _staged_input_load(w, fresh)
    store.append(unseen(rejected, "quarantine_fact_inputs"), "quarantine_fact_inputs")
    store.append(kept, "fact_inputs", ("year",))


def append_input_usage(spark: SparkSession, root: str, cuts: tuple[str, ...] = ("2022-01-01 00:00:00", "2024-01-01 00:00:00"),
                       out: str | None = None) -> DataFrame:
    """Append input usage to the stored facts delivery by delivery.

    ``cuts`` part the feed into deliveries by creation time; a row stamped at a
    cut belongs to the later one.  Stored rows are never written again, and
    sending a delivery twice adds nothing.
    """
    w = Warehouse(spark, root)
    store, created = _store(spark, out, "append_input_usage"), F.col("created_at")
    times = [F.lit(c).cast("timestamp") for c in sorted(cuts)]
    for first, end in zip([None, *times], [*times, None]):
        since = F.lit(True) if first is None else created >= first
        until = F.lit(True) if end is None else created < end
        _append_delivery(store, w, w.raw.input_usage.filter(since & until))
    return store.read("fact_inputs").select(*wh.INPUT_FACT_COLUMNS)


def load_upload(spark: SparkSession, root: str, upload: DataFrame, as_of: str = "2026-01-01 00:00:00",
                out: str | None = None) -> DataFrame:
    """Add uploaded yield reports, which come without ids, notes and stamps, to the stored facts.

    Every row is a report of its own, repeated rows included, and gets ``as_of`` as its
    stamps.  Its new id is negative and counted down from a reservation in the store,
    so uploads never share an id, and ids that the feed gives later never meet one.
    Rejected rows are appended to ``quarantine_upload`` with a reason.  Without a stored
    fact table under ``out``, the feed is loaded first.  Returns the facts that were added.
    """
    w = Warehouse(spark, root)
    store, feed = _store(spark, out, "load_upload"), w.raw.yield_report
    if not store.exists("fact_yield"):
        _write_split(store, *_staged_yield_load(w, feed), "fact_yield", ("period_type", "year"))
    stamp = F.lit(as_of).cast("timestamp")
    rows = conform_table(upload, "yield_report", {"is_verified": False, "created_at": stamp, "updated_at": stamp}).drop("yield_id")
    lowest = feed.agg(F.min("yield_id")).first()[0] or 0
    before = store.reserve_numbers("fact_yield", rows.count(), above=max(0, -lowest))
    numbered = assign_ids(rows, ["date_id", "farm_id", "crop_id"], before, "number").withColumn("yield_id", -F.col("number"))
    classified = wh.classify_yield_versions(numbered.select(*feed.columns), w.calendar, w.raw.farm, w.crops)
    store.append(classified.filter("reject_reason is not null").select(*feed.columns, "reject_reason"), "quarantine_upload")
    added = store.append(wh.yield_fact_rows(classified), "fact_yield", ("period_type", "year"))
    return store.read_added(added).select(*wh.YIELD_FACT_COLUMNS)


def replay_unknown_farms(store: TableStore, w: Warehouse) -> DataFrame:
    """Add quarantined reports whose farm has been registered since to the stored facts.

    Only reports that waited for their farm are read and checked again; those that
    fail another rule now carry that reason.  The facts are committed before the
    quarantine, and reports already among them are left out, so a replay that stopped
    in between can be run again.  Returns the facts that were added.
    """
    quarantine = store.current("quarantine_fact_yield")
    waits = {f for f in quarantine["folders"] if partition_values(f)["reject_reason"] == "farm_unknown"}
    waiting = store.read_record({**quarantine, "folders": sorted(waits)})
    columns = [c for c in waiting.columns if c != "reject_reason"]
    classified = wh.classify_yield_versions(waiting.select(*columns), w.calendar, w.raw.farm, w.crops).checkpoint(eager=True)
    known = store.read("fact_yield").select("yield_id")
    added = store.append(wh.yield_fact_rows(classified).join(known, "yield_id", "left_anti"), "fact_yield", ("period_type", "year"))
    store.write(classified.filter("reject_reason is not null").select(*columns, "reject_reason"), "quarantine_fact_yield",
                ("reject_reason",), keep=[f for f in quarantine["folders"] if f not in waits])
    return store.read_added(added).select(*wh.YIELD_FACT_COLUMNS)


def replay_quarantine(spark: SparkSession, root: str, known_at: str = "2022-01-01 00:00:00", out: str | None = None) -> DataFrame:
    """Replay quarantined yield reports once their farms are registered.

    Without a stored fact table under ``out``, the feed is first loaded as of
    ``known_at``, when farms created later were still unknown; their reports wait in
    quarantine.  Returns the facts that the replay adds.
    """
    w = Warehouse(spark, root)
    store = _store(spark, out, "replay_quarantine")
    if not store.exists("fact_yield"):
        created = F.col("created_at")
        farms = w.raw.farm.filter(created.isNull() | (created < F.lit(known_at).cast("timestamp")))
        winners = wh.latest_versions(w.raw.yield_report).checkpoint(eager=True)
        kept, rejected = wh.yield_load(w.raw.yield_report, w.calendar, farms, w.crops, winners=winners)
        store.write(rejected, "quarantine_fact_yield", ("reject_reason",))
        store.write(kept, "fact_yield", ("period_type", "year"))
    return replay_unknown_farms(store, w)
