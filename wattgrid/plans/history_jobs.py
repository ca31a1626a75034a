"""Jobs over the long load series: the load history and the years before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.timefn import seasonal_key
from wattgrid.operators import history as hs
from wattgrid.operators.timeline import densify, slot_line
from wattgrid.plans.common import load_raw, slots_raw, sql_with
from wattgrid.sources.headed_csv import read_wide_series
from wattgrid.sources.tables import read_table

KEYS = ["week", "day", "hour", "minute"]


def with_wide_archive(spark: SparkSession, data_dir: str, archive_csv: str) -> DataFrame:
    """The load history joined with earlier years from a wide CSV file, one column per area.

    The areas are those that the file's header names; see ``joined_series``.
    """
    return hs.joined_series(load_raw(spark, data_dir), read_wide_series(spark, archive_csv))


def long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load history joined with the ``load_archive`` table."""
    return hs.joined_series(load_raw(spark, data_dir), read_table(spark, data_dir, "load_archive"))


SQL_LONG_SERIES = """
parsed AS (
  SELECT area, TRY_CAST(replace(date, ' ', 'T') AS TIMESTAMPTZ) AS ts, load, 'history' AS source FROM load_history
  UNION ALL
  SELECT area, TRY_CAST(replace(date, ' ', 'T') AS TIMESTAMPTZ), load, 'archive' FROM load_archive
),
series AS (
  SELECT area, ts, max(load) AS load, source FROM parsed WHERE ts IS NOT NULL GROUP BY area, ts, source
  QUALIFY source = max(source) OVER (PARTITION BY area, ts)
),
known AS (
  SELECT area, ts, load, date_trunc('month', timezone('UTC', ts)) AS month, weekofyear(timezone('UTC', ts)) AS week,
         isodow(timezone('UTC', ts)) AS day, hour(timezone('UTC', ts)) AS hour, minute(timezone('UTC', ts)) AS minute
  FROM series WHERE load IS NOT NULL
)"""

# Each load with the loads of earlier months that share its seasonal key.
SQL_SCORED = """
scored AS (
  SELECT k.area, k.ts, k.month, k.hour, any_value(k.load) AS load, avg(e.load) AS forecast
  FROM known k LEFT JOIN known e
    ON e.area = k.area AND e.week = k.week AND e.day = k.day AND e.hour = k.hour AND e.minute = k.minute AND e.month < k.month
  GROUP BY k.area, k.ts, k.month, k.hour
)"""


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the seasonal-mean forecast in each past month, knowing only earlier months."""
    return hs.forecast_errors(hs.as_of_forecasts(long_series(spark, data_dir)))


BASELINE_BACKTEST_SQL = sql_with(SQL_LONG_SERIES, SQL_SCORED) + """
SELECT area, CAST(month AS DATE) AS month, count(*) AS n_loads, count(forecast) AS n_scored,
       avg(forecast - load) AS bias, avg(abs(forecast - load)) AS mae, sqrt(avg((forecast - load) ** 2)) AS rmse
FROM scored GROUP BY ALL
"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-mean forecast of every horizon slot with the range of nine in ten past errors at its hour."""
    series = long_series(spark, data_dir)
    means = series.withColumns(seasonal_key("ts")).groupBy("area", *KEYS).agg(F.avg("load").alias("forecast"))
    slots = densify(series.select("area").distinct(), slot_line(slots_raw(spark, data_dir)))
    rows = slots.withColumns(seasonal_key("ts")).join(means, ["area", *KEYS], "left")
    rows = rows.join(hs.error_bounds(hs.as_of_forecasts(series)), ["area", "hour"], "left")
    return rows.select(
        "area", "ts", "forecast", F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"),
        (F.col("forecast") + F.col("low")).alias("low"), (F.col("forecast") + F.col("high")).alias("high"),
    )


FORECAST_INTERVALS_SQL = sql_with(SQL_LONG_SERIES, SQL_SCORED) + """
, placed AS (
  SELECT area, hour, load - forecast AS error, row_number() OVER (PARTITION BY area, hour ORDER BY load - forecast) AS place,
         count(*) OVER (PARTITION BY area, hour) AS n
  FROM scored WHERE forecast IS NOT NULL
),
bounds AS (
  SELECT area, hour, max(n) AS n, max(error) FILTER (WHERE place = (n + 9) // 10) AS low,
         max(error) FILTER (WHERE place = (9 * n + 9) // 10) AS high
  FROM placed GROUP BY ALL
),
means AS (SELECT area, week, day, hour, minute, avg(load) AS forecast FROM known GROUP BY ALL),
slots AS (SELECT DISTINCT TRY_CAST(replace(date, ' ', 'T') AS TIMESTAMPTZ) AS ts FROM forecast_slots)
SELECT a.area, s.ts, m.forecast, coalesce(b.n, 0) AS n_errors, m.forecast + b.low AS low, m.forecast + b.high AS high
FROM (SELECT DISTINCT area FROM series) a CROSS JOIN slots s
LEFT JOIN means m ON m.area = a.area AND m.week = weekofyear(timezone('UTC', s.ts)) AND m.day = isodow(timezone('UTC', s.ts))
  AND m.hour = hour(timezone('UTC', s.ts)) AND m.minute = minute(timezone('UTC', s.ts))
LEFT JOIN bounds b ON b.area = a.area AND b.hour = hour(timezone('UTC', s.ts))
WHERE s.ts IS NOT NULL
"""
