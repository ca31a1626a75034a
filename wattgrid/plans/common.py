"""Input loading shared by the jobs in ``wattgrid.plans``.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattgrid import config
from wattgrid.operators.timeline import clean_load, timeline
from wattgrid.sources.tables import input_version, read_table


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_history")


def slots_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_slots")


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean load: one row per (area, ts)."""
    return clean_load(load_raw(spark, data_dir))


_LINES: dict[tuple, DataFrame] = {}


def line(spark: SparkSession, data_dir: str, cutoff: str = config.CUTOFF_UTC) -> DataFrame:
    """The materialised timeline of history and horizon instants.

    It is checkpointed once and reused by every step of a job, instead of
    rescanning the load for each step, for as long as the input files are the same.
    """
    version = input_version(spark, data_dir, "load_history", "forecast_slots")
    key = (spark.sparkContext.applicationId, data_dir, cutoff, version)
    if key not in _LINES:
        _LINES[key] = timeline(load_raw(spark, data_dir), slots_raw(spark, data_dir), cutoff)
    return _LINES[key]


# DuckDB building blocks for the reference SQL of the jobs. Times are compared
# as instants; calendar parts are taken from the UTC wall clock.
SQL_CLEAN_LOAD = """
parsed_load AS (
  SELECT area, load, date,
         TRY_CAST(replace(date, ' ', 'T') AS TIMESTAMPTZ) AS ts
  FROM load_history
),
clean_load AS (
  SELECT area, ts, max(load) AS load, count(*) AS n_rows
  FROM parsed_load WHERE ts IS NOT NULL GROUP BY area, ts
),
timeline AS (
  SELECT ts FROM clean_load
  UNION
  SELECT TRY_CAST(replace(date, ' ', 'T') AS TIMESTAMPTZ) AS ts FROM forecast_slots
)"""

SQL_CUTOFF = "TIMESTAMPTZ '2021-12-31 22:30:00+00:00'"


def sql_with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)
