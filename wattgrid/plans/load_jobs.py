"""Jobs over the load history, the timeline and the calendar.

Each job is ``f(spark, data_dir) -> DataFrame``. Where a job's result can be
stated in SQL, a DuckDB reference query over the same tables sits beside it
(``<JOB>_SQL``); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid import config
from wattgrid.functions.joins import broadcast_if_small
from wattgrid.functions.text import area_kind, is_metro, nfc
from wattgrid.functions.timefn import (
    calendar_columns, is_history, local_day, parse_offset_time,
)
from wattgrid.operators import baseline as bl
from wattgrid.operators.national import national_total
from wattgrid.operators.timeline import densify, load_quarantine, parse_load, slot_line
from wattgrid.plans.common import (
    SQL_CLEAN_LOAD, SQL_CUTOFF, line, load, load_raw, slots_raw, sql_with,
)
from wattgrid.session import run_folder
from wattgrid.sources.tables import read_table, school_holidays

KEYS4 = ["week", "day", "hour", "minute"]

# UTC wall clock of an instant in DuckDB.
_U = "timezone('UTC', {})"


def _sql_key(ts: str) -> str:
    u = _U.format(ts)
    return (f"weekofyear({u}) AS week, isodow({u}) AS day, "
            f"hour({u}) AS hour, minute({u}) AS minute")


# --------------------------------------------------------------------------- timeline

def timeline_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half-hour timeline every series is aligned to, with positions."""
    return line(spark, data_dir).select("ts", "is_history", "position")


TIMELINE_SLOTS_SQL = sql_with(SQL_CLEAN_LOAD) + f"""
SELECT ts, ts <= {SQL_CUTOFF} AS is_history,
       row_number() OVER (ORDER BY ts) AS position
FROM timeline WHERE ts IS NOT NULL
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and sine encodings of each timeline instant (UTC clock)."""
    return line(spark, data_dir).select("ts", *[c.alias(k) for k, c in calendar_columns("ts").items()])


_CAL = _U.format("ts")
CALENDAR_FEATURES_SQL = sql_with(SQL_CLEAN_LOAD) + f"""
SELECT ts, year({_CAL}) AS year, month({_CAL}) AS month, isodow({_CAL}) AS day,
       weekofyear({_CAL}) AS week, hour({_CAL}) AS hour, minute({_CAL}) AS minute,
       sin(2 * pi() * hour({_CAL}) / 24) AS cyclic_hour,
       sin(2 * pi() * isodow({_CAL}) / 7) AS cyclic_day,
       sin(2 * pi() * weekofyear({_CAL}) / 52) AS cyclic_week,
       sin(2 * pi() * month({_CAL}) / 12) AS cyclic_month,
       isodow({_CAL}) = 6 AS isSaturday, isodow({_CAL}) = 7 AS isSunday,
       month({_CAL}) >= 11 OR month({_CAL}) <= 4 AS heureHiver
FROM timeline WHERE ts IS NOT NULL
"""


def holiday_calendar(spark: SparkSession, data_dir: str,
                     start: str = config.HOLIDAY_START) -> DataFrame:
    """School-holiday flags by day, from ``start`` on, ready to join by day."""
    return school_holidays(spark, data_dir).filter(F.col("date") >= F.lit(start).cast("date")).select(
        F.col("date").alias("_day"), "vacances_zone_a", "vacances_zone_b", "vacances_zone_c"
    )


def attach_holidays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join the three zone flags by the UTC day of ``ts``."""
    out = df.withColumn("_day", F.to_date("ts")).join(broadcast_if_small(calendar), "_day", "left")
    return out.drop("_day")


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """School-holiday flags of the three zones for every timeline instant."""
    out = attach_holidays(line(spark, data_dir).select("ts"), holiday_calendar(spark, data_dir))
    return out.select("ts", "vacances_zone_a", "vacances_zone_b", "vacances_zone_c")


HOLIDAY_FLAGS_SQL = sql_with(SQL_CLEAN_LOAD) + f"""
SELECT t.ts, h.vacances_zone_a, h.vacances_zone_b, h.vacances_zone_c
FROM timeline t
LEFT JOIN (SELECT * FROM school_holidays WHERE date >= DATE '2017-02-13') h
  ON h.date = CAST({_U.format('t.ts')} AS DATE)
WHERE t.ts IS NOT NULL
"""


def history_horizon_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area's load on the full timeline, with history and horizon marked."""
    ld = load(spark, data_dir)
    grid = bl.area_grid(ld, line(spark, data_dir))
    return grid.select(
        "area", "ts", F.when(F.col("is_history"), F.col("load")).alias("load"), "is_history"
    )


SQL_AREA_GRID = f"""
areas AS (SELECT DISTINCT area FROM clean_load),
grid AS (
  SELECT a.area, t.ts, CASE WHEN t.ts <= {SQL_CUTOFF} THEN l.load END AS load,
         t.ts <= {SQL_CUTOFF} AS is_history, {_sql_key('t.ts')}
  FROM areas a CROSS JOIN (SELECT ts FROM timeline WHERE ts IS NOT NULL) t
  LEFT JOIN clean_load l ON l.area = a.area AND l.ts = t.ts
)"""

HISTORY_HORIZON_SPLIT_SQL = sql_with(SQL_CLEAN_LOAD, SQL_AREA_GRID) + """
SELECT area, ts, load, is_history FROM grid
"""


# --------------------------------------------------------------------------- load quality

def load_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Load rows parsed to UTC instants, one row per (area, ts).

    Rows whose time text does not parse are written to a quarantine table
    (under ``quarantine_dir``, or a new run folder) instead of being dropped
    silently.
    """
    raw = load_raw(spark, data_dir)
    target = quarantine_dir or run_folder(spark, "load_quarantine")
    load_quarantine(raw).write.mode("errorifexists").parquet(target)
    return load(spark, data_dir).select("area", "ts", "load", "n_rows")


LOAD_INGEST_SQL = sql_with(SQL_CLEAN_LOAD) + """
SELECT area, ts, load, n_rows FROM clean_load
"""


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: history half-hours with a load, a null load, or no row."""
    ld = load(spark, data_dir)
    tl = line(spark, data_dir)
    n_hist = tl.filter("is_history").select(F.count(F.lit(1))).scalar()
    hist = is_history("ts")
    per = ld.groupBy("area").agg(
        F.count(F.when(hist & F.col("load").isNotNull(), 1)).alias("n_loaded"),
        F.count(F.when(hist & F.col("load").isNull(), 1)).alias("n_null"),
        F.sum(F.col("n_rows") - 1).alias("n_repeated"),
    )
    return per.select(
        "area", n_hist.alias("n_history_slots"), "n_loaded", "n_null",
        (n_hist - F.col("n_loaded") - F.col("n_null")).alias("n_absent"),
        F.col("n_repeated").cast("bigint").alias("n_repeated"),
    )


LOAD_COMPLETENESS_SQL = sql_with(SQL_CLEAN_LOAD) + f"""
, h AS (SELECT count(*) AS n FROM timeline WHERE ts <= {SQL_CUTOFF}),
per AS (
  SELECT area,
         count(*) FILTER (WHERE ts <= {SQL_CUTOFF} AND load IS NOT NULL) AS n_loaded,
         count(*) FILTER (WHERE ts <= {SQL_CUTOFF} AND load IS NULL) AS n_null,
         sum(n_rows - 1) AS n_repeated
  FROM clean_load GROUP BY area
)
SELECT area, h.n AS n_history_slots, n_loaded, n_null, h.n - n_loaded - n_null AS n_absent,
       CAST(n_repeated AS BIGINT) AS n_repeated
FROM per, h
"""


def expected_local_slots(day) -> F.Column:
    """Half-hours in a Paris calendar day: 46 when clocks go forward, 50 back."""
    last_sunday = (F.weekday(day) == 6) & (F.dayofmonth(day) > 24)
    return (
        F.when(last_sunday & (F.month(day) == 3), F.lit(46))
        .when(last_sunday & (F.month(day) == 10), F.lit(50))
        .otherwise(F.lit(48))
    )


def local_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load slots per area and Paris day, against the day's expected count."""
    rows = parse_load(load_raw(spark, data_dir)).filter(F.col("ts").isNotNull() & is_history("ts"))
    out = rows.groupBy("area", local_day("date").alias("local_day")).agg(
        F.count_distinct("ts").alias("n_slots")
    )
    out = out.withColumn("expected_slots", expected_local_slots(F.col("local_day")))
    return out.withColumn("complete", F.col("n_slots") == F.col("expected_slots"))


LOCAL_CLOCK_CHECK_SQL = sql_with(SQL_CLEAN_LOAD) + f"""
, d AS (
  SELECT area, CAST(substr(date, 1, 10) AS DATE) AS local_day, count(DISTINCT ts) AS n_slots
  FROM parsed_load WHERE ts IS NOT NULL AND ts <= {SQL_CUTOFF} GROUP BY 1, 2
)
SELECT area, local_day, n_slots,
       CASE WHEN isodow(local_day) = 7 AND day(local_day) > 24 AND month(local_day) = 3 THEN 46
            WHEN isodow(local_day) = 7 AND day(local_day) > 24 AND month(local_day) = 10 THEN 50
            ELSE 48 END AS expected_slots,
       n_slots = (CASE WHEN isodow(local_day) = 7 AND day(local_day) > 24 AND month(local_day) = 3 THEN 46
            WHEN isodow(local_day) = 7 AND day(local_day) > 24 AND month(local_day) = 10 THEN 50
            ELSE 48 END) AS complete
FROM d
"""


def entity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load area: region or metro, its forecast column, and where it is listed."""
    areas = load_raw(spark, data_dir).select("area").distinct()
    regs = read_table(spark, data_dir, "regions").select(nfc("REG").alias("_reg")).distinct()
    metros = read_table(spark, data_dir, "metro_stations").select(F.col("metro").alias("_metro")).distinct()
    out = (
        areas.withColumn("_nfc", nfc("area"))
        .join(broadcast_if_small(regs), F.col("_nfc") == F.col("_reg"), "left")
        .join(broadcast_if_small(metros), F.col("area") == F.col("_metro"), "left")
    )
    return out.select(
        "area", area_kind("area").alias("kind"),
        F.concat(F.lit("pred_"), F.col("area")).alias("pred_column"),
        F.col("_reg").isNotNull().alias("in_regions"),
        F.col("_metro").isNotNull().alias("in_metros"),
    )


ENTITY_LABELS_SQL = """
SELECT area,
       CASE WHEN contains(nfc_normalize(area), 'Métropole') THEN 'metro' ELSE 'region' END AS kind,
       'pred_' || area AS pred_column,
       nfc_normalize(area) IN (SELECT nfc_normalize(REG) FROM regions) AS in_regions,
       area IN (SELECT metro FROM metro_stations) AS in_metros
FROM (SELECT DISTINCT area FROM load_history)
"""


def holiday_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing inside the holiday calendar's span, with the nearest present days.

    The span is one row per calendar day, so its ordered scan is bounded by
    the calendar length, not by the data volume.
    """
    present = school_holidays(spark, data_dir).select(F.col("date").alias("day")).distinct()
    span = present.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    marked = days.join(present.withColumn("_present", F.lit(True)), "day", "left")
    known = F.when(F.col("_present"), F.col("day"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = marked.select(
        "day", "_present",
        F.last(known, ignorenulls=True).over(before).alias("prev_day"),
        F.last(known, ignorenulls=True).over(after).alias("next_day"),
    )
    return out.filter(F.col("_present").isNull()).select("day", "prev_day", "next_day")


HOLIDAY_CALENDAR_GAPS_SQL = """
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM school_holidays),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT day,
       (SELECT max(date) FROM school_holidays h WHERE h.date < days.day) AS prev_day,
       (SELECT min(date) FROM school_holidays h WHERE h.date > days.day) AS next_day
FROM days WHERE day NOT IN (SELECT date FROM school_holidays)
"""


# --------------------------------------------------------------------------- baseline

def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean history load per area, ISO week, weekday, hour and minute."""
    return bl.seasonal_baseline(load(spark, data_dir)).select(
        "area", *KEYS4, "estimated_load", "n_loads"
    )


SEASONAL_BASELINE_SQL = sql_with(SQL_CLEAN_LOAD) + f"""
SELECT area, {_sql_key('ts')}, avg(load) AS estimated_load, count(load) AS n_loads
FROM clean_load WHERE ts <= {SQL_CUTOFF}
GROUP BY ALL
"""


def seasonal_baseline_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean history load per area, weekday, hour and minute (no week key)."""
    return bl.seasonal_baseline(load(spark, data_dir), with_week=False).select(
        "area", "day", "hour", "minute", "estimated_load", "n_loads"
    )


SEASONAL_BASELINE_WEEKLY_SQL = sql_with(SQL_CLEAN_LOAD) + f"""
SELECT area, isodow({_CAL}) AS day, hour({_CAL}) AS hour, minute({_CAL}) AS minute,
       avg(load) AS estimated_load, count(load) AS n_loads
FROM clean_load WHERE ts <= {SQL_CUTOFF}
GROUP BY ALL
"""


def seasonal_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's forecast for every horizon slot: its seasonal mean load."""
    ld = load(spark, data_dir)
    base = bl.seasonal_baseline(ld)
    slots = slot_line(slots_raw(spark, data_dir))
    grid = densify(ld.select("area").distinct(), slots)
    out = bl.with_seasonal_key(grid).join(base, ["area", *KEYS4], "left")
    return out.select(
        "area", "ts", F.col("estimated_load").alias("forecast"),
        F.coalesce("n_loads", F.lit(0)).cast("bigint").alias("n_history"),
    )


SQL_SLOTS = """
slots AS (SELECT DISTINCT TRY_CAST(replace(date, ' ', 'T') AS TIMESTAMPTZ) AS ts FROM forecast_slots)"""
SQL_BASELINE = f"""
base AS (
  SELECT area, {_sql_key('ts')}, avg(load) AS estimated_load, count(load) AS n_loads
  FROM clean_load WHERE ts <= {SQL_CUTOFF} GROUP BY ALL
)"""
SQL_SEASONAL_FORECAST = f"""
smf AS (
  SELECT a.area, s.ts, b.estimated_load AS forecast, coalesce(b.n_loads, 0) AS n_history
  FROM (SELECT DISTINCT area FROM clean_load) a CROSS JOIN slots s
  LEFT JOIN base b ON b.area = a.area AND b.week = weekofyear({_U.format('s.ts')})
   AND b.day = isodow({_U.format('s.ts')}) AND b.hour = hour({_U.format('s.ts')})
   AND b.minute = minute({_U.format('s.ts')})
)"""

SEASONAL_MEAN_FORECAST_SQL = sql_with(SQL_CLEAN_LOAD, SQL_SLOTS, SQL_BASELINE, SQL_SEASONAL_FORECAST) + """
SELECT area, ts, forecast, n_history FROM smf
"""


def baseline_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal baseline and residual target for every area and timeline instant."""
    return bl.baseline_residual(load(spark, data_dir), line(spark, data_dir))


SQL_RESIDUAL = """
br AS (
  SELECT g.area, g.ts, g.load, b.estimated_load, g.load - b.estimated_load AS loadDiff
  FROM grid g LEFT JOIN base b USING (area, week, day, hour, minute)
)"""

BASELINE_RESIDUAL_SQL = sql_with(SQL_CLEAN_LOAD, SQL_AREA_GRID, SQL_BASELINE, SQL_RESIDUAL) + """
SELECT area, ts, load, estimated_load, loadDiff FROM br
"""


def baseline_residual_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compatibility-mode baseline, where a region's unknown loads count as 0."""
    return bl.baseline_residual_compat(load(spark, data_dir), line(spark, data_dir))


SQL_RESIDUAL_COMPAT = """
g0 AS (
  SELECT *, contains(nfc_normalize(area), 'Métropole') AS metro,
         CASE WHEN contains(nfc_normalize(area), 'Métropole') THEN load
              ELSE coalesce(load, 0.0) END AS load0
  FROM grid
),
b0 AS (
  SELECT area, week, day, hour, minute,
         avg(CASE WHEN metro AND NOT is_history THEN NULL ELSE load0 END) AS estimated_load
  FROM g0 GROUP BY ALL
),
brc AS (
  SELECT area, ts, load0, estimated_load, load0 - estimated_load AS loadDiff
  FROM g0 JOIN b0 USING (area, week, day, hour, minute)
)"""

BASELINE_RESIDUAL_COMPAT_SQL = sql_with(SQL_CLEAN_LOAD, SQL_AREA_GRID, SQL_RESIDUAL_COMPAT) + """
SELECT area, ts, load0, estimated_load, loadDiff FROM brc
"""


def year_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year scaled to 0..1 over the timeline for regions; raw for metros."""
    ld = load(spark, data_dir)
    tl = line(spark, data_dir)
    span = tl.select(F.min(F.year("ts")).alias("lo"), F.max(F.year("ts")).alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    grid = densify(ld.select("area").distinct(), tl).withColumn("year", F.year("ts"))
    scaled = F.try_divide((F.col("year") - lo).cast("double"), (hi - lo).cast("double"))
    return grid.select(
        "area", "ts", "year",
        F.when(is_metro("area"), F.col("year").cast("double")).otherwise(scaled).alias("year_feature"),
    )


YEAR_SCALED_SQL = sql_with(SQL_CLEAN_LOAD) + f"""
, t AS (SELECT ts, year({_CAL}) AS year FROM timeline WHERE ts IS NOT NULL),
span AS (SELECT min(year) AS lo, max(year) AS hi FROM t)
SELECT a.area, t.ts, t.year,
       CASE WHEN contains(nfc_normalize(a.area), 'Métropole') THEN CAST(t.year AS DOUBLE)
            WHEN span.hi = span.lo THEN NULL
            ELSE (t.year - span.lo) / (span.hi - span.lo) END AS year_feature
FROM (SELECT DISTINCT area FROM clean_load) a CROSS JOIN t CROSS JOIN span
"""


# --------------------------------------------------------------------------- national totals

def national_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """National load per instant: the sum of regions, null if any region lacks it."""
    ld = load(spark, data_dir)
    n_regions = ld.filter(~is_metro("area")).select(F.count_distinct("area")).scalar()
    present = ld.select("ts").distinct()
    totals = national_total(ld, "load", n_regions, "national_load")
    out = present.join(totals, "ts", "left")
    return out.select(
        "ts", "national_load", F.coalesce("n_regions", F.lit(0)).cast("bigint").alias("n_regions")
    )


NATIONAL_LOAD_SQL = sql_with(SQL_CLEAN_LOAD) + """
, r AS (SELECT * FROM clean_load WHERE NOT contains(nfc_normalize(area), 'Métropole')),
nr AS (SELECT count(DISTINCT area) AS n FROM r)
SELECT p.ts,
       CASE WHEN count(r.load) = (SELECT n FROM nr) THEN sum(r.load) END AS national_load,
       count(r.load) AS n_regions
FROM (SELECT DISTINCT ts FROM clean_load) p LEFT JOIN r ON r.ts = p.ts
GROUP BY p.ts
"""


def national_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """National forecast per horizon slot: the sum of the regions' seasonal means."""
    fc = seasonal_mean_forecast(spark, data_dir)
    slots = slot_line(slots_raw(spark, data_dir)).select("ts")
    totals = national_total(fc, "forecast", None, "national_forecast")
    out = slots.join(totals, "ts", "left")
    return out.select(
        "ts", "national_forecast",
        F.coalesce("n_regions", F.lit(0)).cast("bigint").alias("n_regions"),
    )


SQL_NATIONAL_FORECAST = """
nbf AS (
  SELECT s.ts,
         CASE WHEN count(f.forecast) = count(f.area) THEN sum(f.forecast) END AS national_forecast,
         count(f.forecast) AS n_regions
  FROM slots s LEFT JOIN (SELECT * FROM smf WHERE NOT contains(nfc_normalize(area), 'Métropole')) f
    ON f.ts = s.ts
  GROUP BY s.ts
)"""

NATIONAL_BASELINE_FORECAST_SQL = sql_with(
    SQL_CLEAN_LOAD, SQL_SLOTS, SQL_BASELINE, SQL_SEASONAL_FORECAST, SQL_NATIONAL_FORECAST
) + """
SELECT ts, national_forecast, n_regions FROM nbf
"""


def fill_template(template: DataFrame, values: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Replace ``out_col`` of the template with ``values`` matched on the instant.

    Rows are matched by the parsed instant of the template's ``date`` text,
    never by position; every other template column is kept as it is.
    """
    keyed = template.drop(out_col).withColumn("_ts", parse_offset_time("date"))
    vals = values.select(F.col("ts").alias("_ts"), F.col(value_col).alias(out_col))
    return keyed.join(vals, "_ts", "left").drop("_ts")


def template_fill_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The submission template with pred_France set to the national baseline forecast."""
    template = read_table(spark, data_dir, "forecast_template")
    filled = fill_template(template, national_baseline_forecast(spark, data_dir),
                           "national_forecast", "pred_France")
    return filled.select("date", "pred_France")


TEMPLATE_FILL_BASELINE_SQL = sql_with(
    SQL_CLEAN_LOAD, SQL_SLOTS, SQL_BASELINE, SQL_SEASONAL_FORECAST, SQL_NATIONAL_FORECAST
) + """
SELECT t.date, n.national_forecast AS pred_France
FROM forecast_template t
LEFT JOIN nbf n ON n.ts = TRY_CAST(replace(t.date, ' ', 'T') AS TIMESTAMPTZ)
"""


# --------------------------------------------------------------------------- load reports

def region_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy and peak load per area and Paris local day."""
    rows = parse_load(load_raw(spark, data_dir)).filter(F.col("ts").isNotNull())
    keyed = rows.groupBy("area", "ts").agg(
        F.max("load").alias("load"), F.min(local_day("date")).alias("local_day")
    ).filter(F.col("load").isNotNull())
    return keyed.groupBy("area", "local_day").agg(
        (F.sum("load") * 0.5).alias("energy_mwh"),
        F.max("load").alias("peak_load"),
        F.min_by("ts", F.struct(-F.col("load"), F.col("ts"))).alias("peak_ts"),
        F.count("load").alias("n_slots"),
    )


REGION_DAILY_LOAD_SQL = sql_with(SQL_CLEAN_LOAD) + """
, d AS (
  SELECT area, ts, max(load) AS load, min(CAST(substr(date, 1, 10) AS DATE)) AS local_day
  FROM parsed_load WHERE ts IS NOT NULL GROUP BY area, ts
),
m AS (SELECT *, max(load) OVER (PARTITION BY area, local_day) AS mx FROM d WHERE load IS NOT NULL)
SELECT area, local_day, sum(load) * 0.5 AS energy_mwh, max(load) AS peak_load,
       min(ts) FILTER (WHERE load = mx) AS peak_ts, count(load) AS n_slots
FROM m GROUP BY area, local_day
"""


def _complete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.complete_history(baseline_residual(spark, data_dir))


def holiday_load_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual load of each area on school-holiday days and other days."""
    rows = attach_holidays(_complete_history(spark, data_dir), holiday_calendar(spark, data_dir))
    on = F.col("vacances_zone_a") | F.col("vacances_zone_b") | F.col("vacances_zone_c")
    rows = rows.withColumn("on_holiday", on).filter(F.col("on_holiday").isNotNull())
    return rows.groupBy("area", "on_holiday").agg(
        F.avg("loadDiff").alias("mean_loadDiff"), F.count(F.lit(1)).alias("n_rows")
    )


SQL_COMPLETE_HISTORY = f"""
hist AS (SELECT * FROM br WHERE ts <= {SQL_CUTOFF} AND loadDiff IS NOT NULL)"""

HOLIDAY_LOAD_EFFECT_SQL = sql_with(SQL_CLEAN_LOAD, SQL_AREA_GRID, SQL_BASELINE, SQL_RESIDUAL, SQL_COMPLETE_HISTORY) + f"""
SELECT area, (vacances_zone_a OR vacances_zone_b OR vacances_zone_c) AS on_holiday,
       avg(loadDiff) AS mean_loadDiff, count(*) AS n_rows
FROM hist h JOIN (SELECT * FROM school_holidays WHERE date >= DATE '2017-02-13') c
  ON c.date = CAST({_U.format('h.ts')} AS DATE)
WHERE (vacances_zone_a OR vacances_zone_b OR vacances_zone_c) IS NOT NULL
GROUP BY ALL
"""


def target_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area mean and population deviation of the residual over complete history."""
    rows = _complete_history(spark, data_dir)
    sd = F.stddev_pop("loadDiff")
    return rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("loadDiff").alias("mean"),
        F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale"),
    )


TARGET_SCALER_SQL = sql_with(SQL_CLEAN_LOAD, SQL_AREA_GRID, SQL_BASELINE, SQL_RESIDUAL, SQL_COMPLETE_HISTORY) + """
SELECT area, count(*) AS n_rows, avg(loadDiff) AS mean,
       CASE WHEN stddev_pop(loadDiff) = 0 THEN 1.0 ELSE stddev_pop(loadDiff) END AS scale
FROM hist GROUP BY area
"""


def baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample error of the seasonal baseline alone, per area."""
    rows = _complete_history(spark, data_dir)
    agg = rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("loadDiff") * F.col("loadDiff")).alias("mse"),
        F.avg(F.abs("loadDiff")).alias("mae"),
        F.avg("load").alias("mean_load"),
    )
    return agg.select(
        "area", "n_rows", "mse", F.sqrt("mse").alias("rmse"), "mae", "mean_load",
        F.try_divide(F.sqrt("mse"), F.col("mean_load")).alias("rel_rmse"),
    )


BASELINE_ERROR_SQL = sql_with(SQL_CLEAN_LOAD, SQL_AREA_GRID, SQL_BASELINE, SQL_RESIDUAL, SQL_COMPLETE_HISTORY) + """
SELECT area, count(*) AS n_rows, avg(loadDiff * loadDiff) AS mse,
       sqrt(avg(loadDiff * loadDiff)) AS rmse, avg(abs(loadDiff)) AS mae, avg(load) AS mean_load,
       CASE WHEN avg(load) = 0 THEN NULL ELSE sqrt(avg(loadDiff * loadDiff)) / avg(load) END AS rel_rmse
FROM hist GROUP BY area
"""


def load_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each area's load.

    ``percentile_approx`` keeps a bounded sketch per area, so a hot area costs
    no more memory than a small one; the rank error is at most n/accuracy.
    """
    ld = load(spark, data_dir).filter(F.col("load").isNotNull())
    agg = ld.groupBy("area").agg(
        F.count("load").alias("n_loads"),
        F.percentile_approx("load", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "area", "n_loads", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def load_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide history layout: one row per half-hour, one load column per area.

    Area names become column names, so they are listed first (a short list
    bounded by the number of areas) and passed to ``pivot``.
    """
    ld = load(spark, data_dir)
    areas = sorted(r.area for r in ld.select("area").distinct().collect())
    wide = ld.groupBy("ts").pivot("area", areas).agg(F.first("load"))
    return wide.withColumnRenamed("ts", "date")


def load_from_wide(wide: DataFrame, time_col: str = "date") -> DataFrame:
    """Rows (date, area, load) of a wide history, which has one load column per area."""
    areas = [c for c in wide.columns if c != time_col]
    loads = [F.col(f"`{a}`").cast("double").alias(a) for a in areas]
    return wide.select(F.col(time_col).alias("date"), *loads).unpivot("date", [f"`{a}`" for a in areas], "area", "load")
