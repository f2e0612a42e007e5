"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("farm", "crop", "input_type", "crop_price", "yield_report", "input_usage",
              "field_observation", "weekly_kpi_summary")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, Decimal):
            out.append((1, f"{float(v):.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_rows: list, duck_rows: list, columns: list[str]) -> list[str]:
    """Differences between two row sets (order ignored); empty when equal."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        bad = [c for c, x, y in zip(columns, a, b) if not _close(x, y)]
        if bad:
            problems.append(f"row {i}: {bad}: spark={a} duckdb={b}")
            if len(problems) > 8:
                break
    return problems
