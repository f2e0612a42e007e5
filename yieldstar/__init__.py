"""yieldstar: crop-yield and farm-input analytics on Apache Spark.

The package models a farm-reporting star schema (farm, crop, input type and
calendar dimensions; yield and input-usage facts) and the reports, audits,
statistics, forecasts and dashboard datasets built on it.  Every operator is a
lazy ``DataFrame -> DataFrame`` function; jobs in :mod:`yieldstar.plans` read
the raw tables, run the operators and write results.
"""

__version__ = "0.1.0"
