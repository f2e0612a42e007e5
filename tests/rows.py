"""Builders for small hand-made input tables (all values made up for tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from yieldstar.sources.tables import RAW_SCHEMAS


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s raw schema; omitted columns are NULL."""
    names = [c.split(" ")[0] for c in RAW_SCHEMAS[table].split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[table])


def farms(spark):
    return frame(spark, "farm", [
        {"farm_id": 1, "farm_code": "FA", "farm_name": "Alpha Estate", "state": "North", "is_active": None},
        {"farm_id": 2, "farm_code": "FB", "farm_name": "Beta Farms", "state": "South", "is_active": True},
        {"farm_id": 3, "farm_code": "FC", "farm_name": "Beta Farms", "state": "South", "is_active": False},
    ])


def crops(spark):
    return frame(spark, "crop", [
        {"crop_id": 1, "crop_code": "PALM", "crop_name": "Oil Palm", "crop_type": "Perennial", "target_yield_mt_ha": D("18.5")},
        {"crop_id": 2, "crop_code": "MAIZ", "crop_name": "Maize", "crop_type": "Annual", "target_yield_mt_ha": D("3.2")},
        {"crop_id": 3, "crop_code": "CASS", "crop_name": "Cassava", "crop_type": "Annual", "target_yield_mt_ha": D("22.0")},
    ])


def report(yield_id, date_id, farm_id=1, crop_id=1, period="MONTHLY", y=100, t=100, harvested=10,
           created="2025-01-05 00:00:00", updated=None, **extra):
    row = {"yield_id": yield_id, "date_id": date_id, "farm_id": farm_id, "crop_id": crop_id,
           "period_type": period, "area_planted_ha": D(harvested), "area_harvested_ha": D(harvested),
           "yield_mt": D(y), "target_yield_mt": D(t), "rainfall_mm": D("100"), "created_at": ts(created),
           "updated_at": ts(updated) if updated else None}
    row.update(extra)
    return row
