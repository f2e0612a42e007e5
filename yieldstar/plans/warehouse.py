"""The lazy warehouse: dimensions, facts and views derived from the raw tables.

:class:`Warehouse` wires the loaders and views together for one folder of raw
tables.  Nothing is computed until a job runs an action; Catalyst then prunes
columns and pushes filters (such as ``period_type = 'MONTHLY'``) into the
Parquet scans of the raw feeds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import views, warehouse as wh
from ..session import prepare_session
from ..sources.calendar import DEFAULT_END, DEFAULT_START, calendar_dimension
from ..sources.tables import RawTables

# Default reporting parameters: the close of the reporting span.
DEFAULT_AS_OF = "2025-12-31 00:00:00"


class Warehouse:
    """Dimensions, facts and views over the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 start: str = DEFAULT_START, end: str = DEFAULT_END):
        self.spark = prepare_session(spark)
        self.root = root
        self.as_of = as_of
        self.start = start
        self.end = end
        self.raw = RawTables(spark, root)

    @classmethod
    def published(cls, spark: SparkSession, root: str, warehouse_dir: str,
                  as_of: str = DEFAULT_AS_OF) -> "Warehouse":
        """A warehouse whose dimensions and facts are the tables committed by a
        warehouse build under ``warehouse_dir``.

        Reports then read the written fact tables, partitioned by period type
        and year, so the MONTHLY and date filters prune whole partitions
        instead of re-deriving facts from the raw feeds.
        """
        from ..operators.warehouse import INPUT_FACT_COLUMNS, YIELD_FACT_COLUMNS
        from ..sources.sinks import TableStore
        store = TableStore(spark, warehouse_dir)
        w = cls(spark, root, as_of=as_of)
        w.__dict__.update({
            "farms": store.read("dim_farm"), "calendar": store.read("dim_date"),
            "crops": store.read("dim_crop"), "input_types": store.read("dim_input_type"),
            "yield_facts": store.read("fact_yield").select(*YIELD_FACT_COLUMNS),
            "input_facts": store.read("fact_inputs").select(*INPUT_FACT_COLUMNS)})
        return w

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar_dimension(self.spark, self.start, self.end)

    @cached_property
    def farms(self) -> DataFrame:
        return wh.conform_farms(self.raw.farm, self.as_of)[0]

    @cached_property
    def crops(self) -> DataFrame:
        return self.raw.crop

    @cached_property
    def input_types(self) -> DataFrame:
        return self.raw.input_type

    @cached_property
    def yield_facts(self) -> DataFrame:
        return wh.yield_facts(self.raw.yield_report, self.calendar, self.raw.farm, self.crops)

    @cached_property
    def input_facts(self) -> DataFrame:
        return wh.input_facts(self.raw.input_usage, self.calendar, self.raw.farm, self.crops,
                              self.input_types)

    @cached_property
    def monthly(self) -> DataFrame:
        return views.monthly_yield_view(self.yield_facts, self.calendar, self.farms, self.crops)

    def monthly_with(self, *keep: str) -> DataFrame:
        """The monthly view carrying extra fact columns such as ``crop_id``."""
        return views.monthly_yield_view(self.yield_facts, self.calendar, self.farms, self.crops,
                                        keep=keep)

    @cached_property
    def input_rows(self) -> DataFrame:
        return views.input_rows(self.input_facts, self.calendar, self.farms, self.crops,
                                self.input_types)

    def view(self, name: str) -> DataFrame:
        """A publishable table or view by its SQL name."""
        builders = {
            "dim_farm": lambda: self.farms, "dim_crop": lambda: self.crops,
            "dim_date": lambda: self.calendar, "dim_input_type": lambda: self.input_types,
            "fact_yield": lambda: self.yield_facts, "fact_inputs": lambda: self.input_facts,
            "vw_monthly_yield": lambda: self.monthly,
            "vw_input_utilisation": lambda: views.input_utilisation_view(
                self.input_facts, self.calendar, self.farms, self.crops, self.input_types),
        }
        return builders[name]()

    VIEW_NAMES = ("dim_farm", "dim_crop", "dim_date", "dim_input_type", "fact_yield",
                  "fact_inputs", "vw_monthly_yield", "vw_input_utilisation")

    def register_views(self, names: tuple[str, ...] = VIEW_NAMES) -> list[str]:
        """Publish tables and views (all by default) as temporary views for SQL."""
        for name in names:
            self.view(name).createOrReplaceTempView(name)
        return sorted(names)


def open_warehouse(spark: SparkSession, root: str, warehouse: str | None = None,
                   as_of: str = DEFAULT_AS_OF) -> Warehouse:
    """The warehouse over ``root``: derived lazily from the raw feeds, or, when
    ``warehouse`` names a folder written by a warehouse build, read from the
    committed tables there (partition-pruned)."""
    if warehouse:
        return Warehouse.published(spark, root, warehouse, as_of=as_of)
    return Warehouse(spark, root, as_of=as_of)
