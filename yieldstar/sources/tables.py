"""Declared schemas of the raw feeds and a reader that enforces them.

Schemas are DDL strings, accepted by both batch and stream readers.  Raw
files are always read with these schemas, never with inference, so a
feed that drifts in type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS: dict[str, str] = {
    "farm": (
        "farm_id BIGINT, farm_code STRING, farm_name STRING, state STRING, region STRING, "
        "area_ha DECIMAL(8,2), gis_lat DECIMAL(9,6), gis_lng DECIMAL(9,6), "
        "established_yr SMALLINT, is_active BOOLEAN, created_at TIMESTAMP"),
    "crop": (
        "crop_id INT, crop_code STRING, crop_name STRING, crop_type STRING, "
        "avg_maturity_days SMALLINT, target_yield_mt_ha DECIMAL(6,2), notes STRING"),
    "input_type": (
        "input_id INT, input_code STRING, input_name STRING, unit STRING, category STRING"),
    "crop_price": (
        "crop_id INT, price_year SMALLINT, price_ngn_per_mt DECIMAL(12,2)"),
    "yield_report": (
        "yield_id BIGINT, date_id INT, farm_id BIGINT, crop_id INT, period_type STRING, "
        "area_planted_ha DECIMAL(8,2), area_harvested_ha DECIMAL(8,2), yield_mt DECIMAL(10,2), "
        "target_yield_mt DECIMAL(10,2), rainfall_mm DECIMAL(7,2), avg_temp_c DECIMAL(5,2), "
        "data_source STRING, is_verified BOOLEAN, notes STRING, created_at TIMESTAMP, "
        "updated_at TIMESTAMP"),
    "input_usage": (
        "input_usage_id BIGINT, date_id INT, farm_id BIGINT, crop_id INT, input_id INT, "
        "planned_qty DECIMAL(12,2), actual_qty DECIMAL(12,2), unit_cost_ngn DECIMAL(10,2), "
        "created_at TIMESTAMP"),
    "field_observation": (
        "obs_date DATE, farm STRING, crop STRING, yield_mt DOUBLE, fertilizer_kg_ha DOUBLE, "
        "labour_mandays_ha DOUBLE, rainfall_mm DOUBLE, area_planted_ha BIGINT, "
        "target_yield_mt DOUBLE"),
    "weekly_kpi_summary": (
        "summary_id BIGINT, week_start_date DATE, farm_name STRING, crop_name STRING, "
        "week_yield_mt DECIMAL(10,2), week_target_mt DECIMAL(10,2), attainment_pct DECIMAL(6,2), "
        "performance_flag STRING, refreshed_at TIMESTAMP"),
}


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def stream_raw(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream with its declared schema.

    The table may be one file or a folder of files; new files appearing under
    it are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(root, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(jvm_path).isDirectory():
        # The file source wants a folder or a glob; a one-file glob names the file.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


class RawTables:
    """Lazy access to the raw tables under one folder, one scan per use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)


def conform_table(df: DataFrame, name: str, defaults: dict | None = None) -> DataFrame:
    """Shape ``df`` to table ``name``'s declared schema: present columns are cast
    to their declared types, missing ones are filled from ``defaults`` (a
    literal or a Column per column name) or NULL, and extra columns drop."""
    from pyspark.sql import functions as F

    defaults = defaults or {}
    cols = []
    for field in RAW_SCHEMAS[name].split(", "):
        column, dtype = field.split(" ", 1)
        if column in df.columns:
            value = F.col(column)
            if column in defaults:
                fill = defaults[column]
                value = F.coalesce(value, fill if hasattr(fill, "alias") else F.lit(fill))
        elif column in defaults:
            fill = defaults[column]
            value = fill if hasattr(fill, "alias") else F.lit(fill)
        else:
            value = F.lit(None)
        cols.append(value.cast(dtype.lower()).alias(column))
    return df.select(*cols)
