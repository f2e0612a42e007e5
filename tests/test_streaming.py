"""Streams fed in several files, stopped and resumed, end where batch jobs do."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from yieldstar.plans import reports
from yieldstar.streaming import arrivals, utilisation

from .compare import compare

DIMENSIONS = ("farm", "crop", "input_type", "crop_price", "weekly_kpi_summary", "field_observation")


def split_feed(src: str, dst, table: str, parts: int) -> None:
    """Copy the dimensions and split ``table`` into ``parts`` files, in row order."""
    for name in DIMENSIONS + (("yield_report",) if table != "yield_report" else ()) + \
            (("input_usage",) if table != "input_usage" else ()):
        shutil.copy(f"{src}/{name}.parquet", dst / f"{name}.parquet")
    rows = pq.read_table(f"{src}/{table}.parquet")
    folder = dst / f"{table}.parquet"
    folder.mkdir()
    step = -(-rows.num_rows // parts)
    return [(folder / f"part-{i:03d}.parquet", rows.slice(i * step, step)) for i in range(parts)]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_utilisation_stream_resumes_and_matches_view(spark, sf001, tmp_path):
    files = split_feed(sf001, tmp_path, "input_usage", 3)
    pq.write_table(files[0][1], files[0][0])
    out = str(tmp_path / "state")
    utilisation.input_utilisation_stream(spark, str(tmp_path), out=out, max_files=1)
    for path, rows in files[1:]:
        pq.write_table(rows, path)
    final = utilisation.input_utilisation_stream(spark, str(tmp_path), out=out, max_files=1)
    expected = reports.input_utilisation_view(spark, sf001)
    assert not compare(_rows(final), _rows(expected), final.columns)


def test_arrival_stream_counts_each_row_once(spark, sf001, tmp_path):
    files = split_feed(sf001, tmp_path, "yield_report", 3)
    pq.write_table(files[0][1], files[0][0])
    out = str(tmp_path / "state")
    arrivals.late_arrival_stream(spark, str(tmp_path), out=out)
    for path, rows in files[1:]:
        pq.write_table(rows, path)
    final = arrivals.late_arrival_stream(spark, str(tmp_path), out=out, max_files=1)
    total = final.agg({"rows": "sum"}).first()[0]
    assert total == pq.read_metadata(f"{sf001}/yield_report.parquet").num_rows


def test_utilisation_stream_quarantines_what_the_loader_rejects(spark, sf001, tmp_path):
    from yieldstar.operators import warehouse as wh
    from yieldstar.plans.warehouse import Warehouse

    out = tmp_path / "state"
    utilisation.input_utilisation_stream(spark, sf001, out=str(out))
    quarantined = spark.read.parquet(str(out / "quarantine"))
    w = Warehouse(spark, sf001)
    _, rejected = wh.input_load(w.raw.input_usage, w.calendar, w.raw.farm, w.crops, w.input_types)
    assert not compare(_rows(quarantined.select(*rejected.columns)), _rows(rejected), rejected.columns)


def test_closed_days_add_up_however_late_rows_come(spark, tmp_path):
    from .rows import frame, report

    folder = tmp_path / "yield_report.parquet"
    folder.mkdir()
    out = tmp_path / "state"
    deliveries = [["2025-01-05", "2025-01-06", "2025-01-09"], ["2099-06-01"], ["2025-01-05", "2025-02-01"], ["2025-02-02"]]
    for i, days in enumerate(deliveries):
        rows = [report(10 * i + k, 20250101, created=f"{day} 10:00:00") for k, day in enumerate(days)]
        pq.write_table(frame(spark, "yield_report", rows).toArrow(), folder / f"part-{i}.parquet", store_decimal_as_integer=False)
        final = arrivals.late_arrival_stream(spark, str(tmp_path), out=str(out), max_files=1)
        closed = spark.read.parquet(str(out / "closed_days")).groupBy("arrival_date").sum("rows", "late_rows")
        last = max(r["arrival_date"] for r in final.collect())
        want = {r["arrival_date"]: (r["rows"], r["late_rows"]) for r in final.collect() if (last - r["arrival_date"]).days > 1}
        assert {r[0]: tuple(r)[1:] for r in closed.collect()} == want
