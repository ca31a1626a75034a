"""Jobs over the weather-station readings: ingest, versions, quality, grid,
gap filling and regional weighting.

Each job is ``f(spark, data_dir) -> DataFrame``; ``<JOB>_SQL`` is a DuckDB
reference query over the same tables where the result can be stated in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid import config
from wattgrid.functions.joins import broadcast_if_small
from wattgrid.functions.text import is_metro, nfc
from wattgrid.functions.timefn import on_slot_grid
from wattgrid.operators import quality as q
from wattgrid.operators import readings as rd
from wattgrid.operators.interpolate import interpolate_limited as fill_limited
from wattgrid.operators.interpolate import block_for, fill_spans, spans
from wattgrid.operators.neighbours import EARTH_RADIUS_KM, borrow_nearest, ranked_neighbours
from wattgrid.operators.rollup import department_weights as weights_of
from wattgrid.operators.rollup import weighted_rollup
from wattgrid.operators.timeline import densify
from wattgrid.plans import load_jobs
from wattgrid.plans.common import SQL_CLEAN_LOAD, SQL_CUTOFF, line, sql_with
from wattgrid.session import run_folder
from wattgrid.sources.tables import (
    departments, ingest_readings, input_version, metro_stations, read_all_columns, read_table, readings,
)

M = config.MEASURES


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


# DuckDB building blocks -------------------------------------------------------

def _sql_nan(m: str) -> str:
    return m if m == "altitude" else f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}"


def _sql_missing(m: str) -> str:
    return f"{m} IS NULL" if m == "altitude" else f"({m} IS NULL OR isnan({m}))"


SQL_READINGS = f"""
readings AS (
  SELECT date, numer_sta, code_dep, nfc_normalize(nom_reg) AS nom_reg, altitude, mois_de_l_annee,
         {', '.join(_sql_nan(m) for m in config.DOUBLE_MEASURES)}, received_at
  FROM station_readings
),
latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY numer_sta, date ORDER BY received_at DESC) = 1
),
deps AS (SELECT DISTINCT * FROM departments),
weights AS (
  SELECT CODREG, CODDEP, PTOT, sum(PTOT) OVER (PARTITION BY CODREG) AS region_ptot,
         PTOT / sum(PTOT) OVER (PARTITION BY CODREG) AS ratio
  FROM deps WHERE CODDEP IN (SELECT code_dep FROM station_readings)
)"""

SQL_MASK = f"""
mask_wide AS (
  SELECT nfc_normalize(nom_reg) AS region, count(*) AS n_rows,
         {', '.join(f'count(*) FILTER (WHERE {_sql_missing(m)}) AS miss_{m}' for m in M)}
  FROM station_readings GROUP BY 1
),
mask AS (
  {' UNION ALL '.join(f"SELECT region, '{m}' AS measure, n_rows, miss_{m} AS n_missing, NOT (miss_{m} > 0.15 * n_rows) AS keep FROM mask_wide" for m in M)}
)"""

_MEASURE_LIST = ", ".join(M)


# Ingest and versions -------------------------------------------------------------

def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the used columns, NFC region names and NaN as null."""
    return readings(spark, data_dir)


READINGS_INGEST_SQL = sql_with(SQL_READINGS) + """
SELECT * FROM readings
"""


def readings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per station reading, the one received last, with its version count."""
    return rd.latest_versions(readings(spark, data_dir), with_count=True)


READINGS_LATEST_SQL = sql_with(SQL_READINGS) + """
SELECT l.*, v.n_versions FROM latest l
JOIN (SELECT numer_sta, date, count(DISTINCT received_at) AS n_versions FROM readings GROUP BY 1, 2) v
  USING (numer_sta, date)
"""


def readings_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every distinct reading version; ok rows and the rest written apart.

    ``ok`` versions go to ``<out>/clean``. Rows of the others go to
    ``<out>/quarantine`` with all their columns and their status, so that they can
    be repaired from there. The classified table is written once and both outputs
    are read from it.
    """
    raw = raw_readings(spark, data_dir)
    out = out_dir or run_folder(spark, "readings_validate")
    classified = rd.classify_versions(raw, departments(spark, data_dir))
    classified.write.mode("errorifexists").parquet(f"{out}/classified")
    stored = spark.read.parquet(f"{out}/classified")
    ok_keys = stored.filter(F.col("status") == "ok").select("numer_sta", "date", "received_at")
    clean = rd.latest_versions(readings(spark, data_dir).repartition(*rd.READING_KEY)).join(
        ok_keys, ["numer_sta", "date", "received_at"], "left_semi"
    )
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    rejected = stored.filter(F.col("status") != "ok")
    same = [raw[k].eqNullSafe(rejected[k]) for k in ("numer_sta", "date", "received_at")]
    raw.join(rejected, same).select(raw["*"], "status").write.mode("errorifexists").parquet(f"{out}/quarantine")
    return stored


READINGS_VALIDATE_SQL = sql_with(SQL_READINGS) + """
, v AS (
  SELECT numer_sta, date, received_at, count(*) AS n_copies, first(code_dep) AS code_dep
  FROM station_readings GROUP BY 1, 2, 3
)
SELECT numer_sta, date, received_at, n_copies,
       CASE WHEN code_dep NOT IN (SELECT CODDEP FROM deps) THEN 'unknown_department'
            WHEN NOT (minute(timezone('UTC', date)) % 30 = 0 AND date_trunc('minute', date) = date) THEN 'off_grid'
            WHEN received_at < max(received_at) OVER (PARTITION BY numer_sta, date) THEN 'superseded'
            ELSE 'ok' END AS status,
       CAST(floor(epoch_us(received_at) / 60000000.0 - epoch_us(date) / 60000000.0) AS BIGINT) AS delay_minutes
FROM v
"""


def bucket_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station half-hour averages of the latest reading versions."""
    return rd.bucket_readings(rd.latest_versions(readings(spark, data_dir)))


BUCKET_READINGS_SQL = sql_with(SQL_READINGS) + f"""
SELECT numer_sta, time_bucket(INTERVAL 30 MINUTE, date) AS slot, count(*) AS n_readings,
       {', '.join(f'avg({m}) AS {m}' for m in M)}
FROM latest GROUP BY 1, 2
"""


# Quality reports ------------------------------------------------------------------

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per station and measure."""
    prof = q.missing_profile(raw_readings(spark, data_dir), ["numer_sta"])
    return prof.withColumn("missing_share", F.col("n_missing") / F.col("n_rows"))


NULL_PROFILE_SQL = f"""
WITH w AS (
  SELECT numer_sta, count(*) AS n_rows,
         {', '.join(f'count(*) FILTER (WHERE {_sql_missing(m)}) AS miss_{m}' for m in M)}
  FROM station_readings GROUP BY 1
)
{' UNION ALL '.join(f"SELECT numer_sta, '{m}' AS measure, n_rows, miss_{m} AS n_missing, miss_{m} / n_rows AS missing_share FROM w" for m in M)}
"""


def region_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region (NFC) and measure: rows, missing values and whether it is kept."""
    # The few distinct spellings are normalised after counting, not every reading.
    profile = q.missing_profile(raw_readings(spark, data_dir), ["nom_reg"]).groupBy(nfc("nom_reg").alias("region"), "measure")
    return q.sparse_mask(profile.agg(F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing")))


def sparse_column_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures each region keeps: dropped above 15% missing readings."""
    return region_mask(spark, data_dir).select("region", "measure", "n_rows", "n_missing", "keep")


SPARSE_COLUMN_MASK_SQL = sql_with(SQL_MASK) + """
SELECT region, measure, n_rows, n_missing, keep FROM mask
"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of half-hour slots with an on-grid reading, per station."""
    dates = raw_readings(spark, data_dir).select("numer_sta", "date").distinct()
    month = F.trunc(F.to_date("date"), "month")
    out = dates.groupBy("numer_sta", month.alias("month")).agg(
        F.count(F.when(on_slot_grid("date"), 1)).alias("n_on_grid"),
        F.count(F.when(~on_slot_grid("date"), 1)).alias("n_off_grid"),
    )
    slots = (F.dayofmonth(F.last_day("month")) * 48).cast("int")
    return out.withColumn("month_slots", slots).withColumn(
        "coverage", F.col("n_on_grid") / F.col("month_slots")
    )


STATION_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT numer_sta, date FROM station_readings),
g AS (SELECT numer_sta, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month,
             minute(timezone('UTC', date)) % 30 = 0 AND date_trunc('minute', date) = date AS on_grid
      FROM d)
SELECT numer_sta, month, count(*) FILTER (WHERE on_grid) AS n_on_grid,
       count(*) FILTER (WHERE NOT on_grid) AS n_off_grid,
       CAST(day(last_day(month)) * 48 AS INTEGER) AS month_slots,
       count(*) FILTER (WHERE on_grid) / (day(last_day(month)) * 48) AS coverage
FROM g GROUP BY numer_sta, month
"""


def station_outages(spark: SparkSession, data_dir: str, min_hours: float = 24.0) -> DataFrame:
    """Periods longer than ``min_hours`` between consecutive readings of a station."""
    dates = raw_readings(spark, data_dir).select("numer_sta", "date").distinct()
    w = Window.partitionBy("numer_sta").orderBy("date")
    gaps = dates.select(
        "numer_sta", F.col("date").alias("gap_end"), F.lag("date").over(w).alias("gap_start")
    )
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000.0)
    gaps = gaps.withColumn("gap_hours", hours)
    return gaps.filter(F.col("gap_hours") > min_hours).select("numer_sta", "gap_start", "gap_end", "gap_hours")


STATION_OUTAGES_SQL = """
WITH d AS (SELECT DISTINCT numer_sta, date FROM station_readings),
g AS (SELECT numer_sta, lag(date) OVER (PARTITION BY numer_sta ORDER BY date) AS gap_start,
             date AS gap_end FROM d)
SELECT numer_sta, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM g WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 24
"""


def reading_repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and re-sent corrections per station (three partial aggregations)."""
    versions = raw_readings(spark, data_dir).groupBy("numer_sta", "date", "received_at").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_date = versions.groupBy("numer_sta", "date").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_date.groupBy("numer_sta").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_versions").cast("bigint").alias("n_versions"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("n_exact_repeats"),
        F.count(F.lit(1)).alias("n_dates"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("n_corrected_dates"),
    )


READING_REPEATS_REPORT_SQL = """
WITH v AS (SELECT numer_sta, date, received_at, count(*) AS c FROM station_readings GROUP BY 1, 2, 3),
d AS (SELECT numer_sta, date, sum(c) AS r, count(*) AS nv FROM v GROUP BY 1, 2)
SELECT numer_sta, CAST(sum(r) AS BIGINT) AS n_rows, CAST(sum(nv) AS BIGINT) AS n_versions,
       CAST(sum(r) - sum(nv) AS BIGINT) AS n_exact_repeats, count(*) AS n_dates,
       count(*) FILTER (WHERE nv >= 2) AS n_corrected_dates
FROM d GROUP BY numer_sta
"""


def station_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station with its region, department, altitude and reading span."""
    raw = raw_readings(spark, data_dir)
    per_date = raw.groupBy("numer_sta", "date").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("altitude").alias("_alt"),
    )
    out = per_date.groupBy("numer_sta").agg(
        F.max("_alt").alias("altitude"), F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_dates"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    attrs = rd.station_attributes(raw, ["nom_reg", "code_dep"]).withColumn("nom_reg", nfc("nom_reg"))
    out = out.join(attrs, "numer_sta", "left")
    return out.select(
        "numer_sta", "nom_reg", "code_dep", "altitude", "n_rows", "n_dates", "first_date", "last_date",
    )


STATION_ROSTER_SQL = """
SELECT numer_sta, nfc_normalize(max(nom_reg)) AS nom_reg, max(code_dep) AS code_dep,
       max(altitude) AS altitude, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date
FROM station_readings GROUP BY numer_sta
"""


def unknown_department_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose department has no population row (their readings get no weight)."""
    raw = raw_readings(spark, data_dir)
    deps = broadcast_if_small(departments(spark, data_dir).select(F.col("CODDEP").alias("code_dep")))
    unknown = raw.join(deps, "code_dep", "left_anti")
    counts = unknown.groupBy("numer_sta").agg(F.count(F.lit(1)).alias("n_rows"))
    attrs = rd.station_attributes(unknown, ["code_dep", "nom_reg"]).withColumn("nom_reg", nfc("nom_reg"))
    return counts.join(attrs, "numer_sta").select("numer_sta", "code_dep", "nom_reg", "n_rows")


UNKNOWN_DEPARTMENT_STATIONS_SQL = """
SELECT numer_sta, max(code_dep) AS code_dep, nfc_normalize(max(nom_reg)) AS nom_reg, count(*) AS n_rows
FROM station_readings WHERE code_dep NOT IN (SELECT CODDEP FROM departments)
GROUP BY numer_sta
"""


def metro_station_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metro's station: rows, its region, agreement, and how many metros share it."""
    metros = read_table(spark, data_dir, "metro_stations")
    wanted = broadcast_if_small(metros.select(F.col("station").alias("numer_sta")).distinct())
    raw = raw_readings(spark, data_dir).join(wanted, "numer_sta", "left_semi")
    counts = raw.groupBy("numer_sta").agg(F.count(F.lit(1)).alias("n_rows"))
    attrs = rd.station_attributes(raw, ["nom_reg"]).withColumnRenamed("nom_reg", "_reg")
    per_station = counts.join(attrs, "numer_sta").withColumnRenamed("numer_sta", "station")
    sharing = F.count(F.lit(1)).over(Window.partitionBy("station"))
    out = metros.withColumn("n_sharing", sharing).join(per_station, "station", "left")
    station_region = nfc("_reg")
    return out.select(
        "metro", "station", "region", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        station_region.alias("station_region"),
        F.when(station_region.isNotNull(), station_region == nfc("region")).alias("region_matches"),
        "n_sharing",
    )


METRO_STATION_CHECK_SQL = """
WITH s AS (SELECT numer_sta AS station, count(*) AS n_rows, nfc_normalize(max(nom_reg)) AS station_region
           FROM station_readings GROUP BY 1)
SELECT m.metro, m.station, m.region, coalesce(s.n_rows, 0) AS n_rows, s.station_region,
       CASE WHEN s.station_region IS NULL THEN NULL ELSE s.station_region = nfc_normalize(m.region) END AS region_matches,
       count(*) OVER (PARTITION BY m.station) AS n_sharing
FROM metro_stations m LEFT JOIN s USING (station)
"""


def department_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population share of each station-hosting department within its region."""
    station_deps = raw_readings(spark, data_dir).select("code_dep").distinct()
    return weights_of(departments(spark, data_dir), station_deps)


DEPARTMENT_WEIGHTS_SQL = sql_with(SQL_READINGS) + """
SELECT CODREG, CODDEP, PTOT, CAST(region_ptot AS BIGINT) AS region_ptot, ratio FROM weights
"""


def region_population_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether department populations add up to their region's figures."""
    regs = read_table(spark, data_dir, "regions")
    per = departments(spark, data_dir).groupBy("CODREG").agg(
        F.count(F.lit(1)).alias("n_departments"), F.sum("PTOT").alias("dep_ptot"),
        F.sum("PMUN").alias("dep_pmun"),
    )
    out = regs.join(per, "CODREG", "left")
    return out.select(
        "CODREG", "REG", "PTOT", F.coalesce("n_departments", F.lit(0)).alias("n_departments"),
        "dep_ptot", "dep_pmun",
        F.when(F.col("dep_ptot").isNotNull(), F.col("dep_ptot") == F.col("PTOT")).alias("ptot_matches"),
    )


REGION_POPULATION_CHECK_SQL = """
WITH d AS (SELECT CODREG, count(*) AS n, CAST(sum(PTOT) AS BIGINT) AS dep_ptot,
                  CAST(sum(PMUN) AS BIGINT) AS dep_pmun
           FROM (SELECT DISTINCT * FROM departments) GROUP BY 1)
SELECT r.CODREG, r.REG, r.PTOT, coalesce(d.n, 0) AS n_departments, d.dep_ptot, d.dep_pmun,
       CASE WHEN d.dep_ptot IS NULL THEN NULL ELSE d.dep_ptot = r.PTOT END AS ptot_matches
FROM regions r LEFT JOIN d USING (CODREG)
"""


# Grid, gap filling and weighting -----------------------------------------------------

def station_grid_from(ingested: DataFrame, weights: DataFrame, tl: DataFrame) -> DataFrame:
    """Each region's stations on every timeline instant, with on-instant readings.

    ``ingested`` has all versions of the readings; the one received last counts.
    Only a reading whose time equals a timeline instant fills a row; the
    department weight is attached per station (null for unknown departments).
    """
    # Stations come from their few distinct attributes, so the readings are deduplicated once.
    stations = rd.station_attributes(ingested, ["nom_reg", "code_dep"]).withColumnRenamed("nom_reg", "region")
    w = broadcast_if_small(weights.select(F.col("CODDEP").alias("code_dep"), "ratio"))
    stations = stations.join(w, "code_dep", "left").select("region", "numer_sta", "ratio")
    grid = densify(stations, tl)
    latest = rd.latest_versions(ingested.select(*rd.READING_KEY, "received_at", *M))
    obs = latest.select(F.col("numer_sta"), F.col("date").alias("ts"), *M)
    # Both sides hashed by station: the join, and the per-station gap-filling
    # windows after it, then need no further shuffle of the grid.
    return grid.repartition("numer_sta").join(obs.repartition("numer_sta"), ["numer_sta", "ts"], "left")


# Readings of a region's stations whose gaps are filled in one task and weighted there.
READINGS_TOGETHER = 200_000


def grouped_stations(stations: DataFrame, together: int) -> DataFrame:
    """Add ``_group``: stations of a region that have about ``together`` readings (``_n``) between them."""
    so_far = F.sum("_n").over(Window.partitionBy("region").orderBy("numer_sta"))
    return stations.withColumn("_group", F.xxhash64("region", F.floor((so_far - 1) / together)))


def station_spans(ingested: DataFrame, weights: DataFrame, tl: DataFrame, measures: list[str] = M,
                  together: int | None = None) -> DataFrame:
    """The rows of ``station_grid_from`` as stretches between readings (see ``spans``).

    ``fill_spans`` makes the grid's rows from them with their gaps filled. Only the
    readings are shuffled and sorted, once, and not the grid. With ``together``, stations of
    a region with about so many readings meet in a task, which can combine them before any
    further shuffle; ``_group`` tells which. Longer series make for fewer stations, not for larger tasks.
    """
    few = ingested.groupBy("numer_sta", "nom_reg", "code_dep").agg(F.count(F.lit(1)).alias("_n"))
    stations = few.groupBy("numer_sta").agg(F.max("nom_reg").alias("region"), F.max("code_dep").alias("code_dep"), F.sum("_n").alias("_n"))
    w = broadcast_if_small(weights.select(F.col("CODDEP").alias("code_dep"), "ratio"))
    stations = stations.join(w, "code_dep", "left").select("region", "numer_sta", "ratio", "_n")
    rows, key = ingested.select(*rd.READING_KEY, "received_at", *measures), ["numer_sta"]
    if together:
        stations = grouped_stations(stations, together).checkpoint()
        key = ["_group", "numer_sta"]
        # More tasks for more groups: a task has few of them, however many readings there are.
        n_tasks = max(1, 2 * stations.select("_group").distinct().count())
        rows = rows.join(broadcast_if_small(stations.select(*key)), "numer_sta").repartition(n_tasks, "_group")
    else:
        stations = stations.checkpoint()
        rows = rows.repartition("numer_sta")
    latest = rd.latest_versions(rows, key=[*key, "date"])
    placed = latest.join(broadcast_if_small(tl.select(F.col("ts").alias("date"), "position")), "date", "left")
    # Readings between two instants count for nothing but keep their station in the grid.
    on_line = {m: F.when(F.col("position").isNotNull(), F.col(m)) for m in measures}
    rows = placed.select(*key, F.coalesce("position", F.lit(1)).alias("position"), *[c.alias(m) for m, c in on_line.items()])
    found = spans(rows, key, "position", measures, tl.count())
    return found.join(broadcast_if_small(stations.drop("_group", "_n")), "numer_sta")


_WEIGHTS: dict[tuple, DataFrame] = {}


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department weights, materialised once while the input files are the same."""
    key = (spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir, "departments", "station_readings"))
    if key not in _WEIGHTS:
        _WEIGHTS[key] = department_weights(spark, data_dir).checkpoint()
    return _WEIGHTS[key]


def station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations aligned to the timeline with their population weight."""
    grid = station_grid_from(readings(spark, data_dir), _weights(spark, data_dir), line(spark, data_dir))
    return grid.select("region", "numer_sta", "ts", "ratio", *M)


SQL_STATION_GRID = f"""
tl AS (SELECT ts, row_number() OVER (ORDER BY ts) AS position FROM timeline WHERE ts IS NOT NULL),
stations AS (SELECT numer_sta, max(nom_reg) AS region, max(code_dep) AS code_dep FROM latest GROUP BY 1),
sgrid AS (
  SELECT s.region, s.numer_sta, t.ts, t.position, w.ratio, {', '.join('l.' + m for m in M)}
  FROM stations s CROSS JOIN tl t
  LEFT JOIN weights w ON w.CODDEP = s.code_dep
  LEFT JOIN latest l ON l.numer_sta = s.numer_sta AND l.date = t.ts
)"""

STATION_GRID_SQL = sql_with(SQL_CLEAN_LOAD, SQL_READINGS, SQL_STATION_GRID) + f"""
SELECT region, numer_sta, ts, ratio, {_MEASURE_LIST} FROM sgrid
"""


def interpolate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's gaps filled linearly by position, ends held flat."""
    tl = line(spark, data_dir)
    filled = fill_spans(station_spans(readings(spark, data_dir), _weights(spark, data_dir), tl), "position", M)
    return filled.join(broadcast_if_small(tl), "position").select("region", "numer_sta", "ts", "ratio", *M)


def sql_fill(m: str, key: str, limit: int | None = None) -> str:
    up = f"PARTITION BY {key} ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    down = f"PARTITION BY {key} ORDER BY position DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    known = f"CASE WHEN {m} IS NOT NULL THEN {{'p': position, 'v': CAST({m} AS DOUBLE)}} END"
    prev = f"last_value({known} IGNORE NULLS) OVER ({up})"
    nxt = f"last_value({known} IGNORE NULLS) OVER ({down})"
    line_ = f"{prev}.v + ({nxt}.v - {prev}.v) * (position - {prev}.p) / ({nxt}.p - {prev}.p)"
    if limit is None:
        fill = (f"CASE WHEN {prev} IS NOT NULL AND {nxt} IS NOT NULL THEN {line_} "
                f"WHEN {prev} IS NOT NULL THEN {prev}.v ELSE {nxt}.v END")
    else:
        reach = f"({prev} IS NOT NULL AND position - {prev}.p <= {limit})"
        fill = (f"CASE WHEN {reach} AND {nxt} IS NOT NULL THEN {line_} "
                f"WHEN {reach} THEN {prev}.v END")
    return f"coalesce(CAST({m} AS DOUBLE), {fill}) AS {m}"


SQL_INTERP = f"""
interp AS (
  SELECT region, numer_sta, ts, position, ratio, {', '.join(sql_fill(m, 'numer_sta') for m in M)}
  FROM sgrid
)"""

INTERPOLATE_STATIONS_SQL = sql_with(SQL_CLEAN_LOAD, SQL_READINGS, SQL_STATION_GRID, SQL_INTERP) + f"""
SELECT region, numer_sta, ts, ratio, {_MEASURE_LIST} FROM interp
"""


def regional_weather(spark: SparkSession, data_dir: str, compat: bool = False,
                     mask: DataFrame | None = None, areas: DataFrame | None = None) -> DataFrame:
    """Weighted regional weather per region and instant, with the region's mask applied.

    With ``areas`` (``area, region``), per load area instead. Rows are then dealt out by
    ``area``, as the load is, so that neither is shuffled again to be joined.
    """
    tl = line(spark, data_dir)
    stretches = station_spans(readings(spark, data_dir), _weights(spark, data_dir), tl, together=READINGS_TOGETHER)
    keys, within = ["region", "position"], None
    if areas is not None:
        stretches = stretches.join(broadcast_if_small(areas), "region")
        keys, within = ["area", *keys], "_group"
    filled = fill_spans(stretches, "position", M)
    # Each task sums up the stations that it has filled, so few rows are shuffled however many stations there are.
    rolled = weighted_rollup(filled, keys, compat=compat, within=within)
    rolled = rolled.join(broadcast_if_small(tl.select("ts", "position")), "position").drop("position")
    mask = mask if mask is not None else region_mask(spark, data_dir).checkpoint()
    return q.apply_mask(rolled, q.mask_wide(mask), "region")


def weighted_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional weather as the weight-normalised mean of its interpolated stations."""
    return regional_weather(spark, data_dir).select("region", "ts", "n_weighted", *M)


def _sql_roll(m: str, compat: bool) -> str:
    if compat:
        return f"CASE WHEN k.keep_{m} IS FALSE THEN NULL ELSE sum(coalesce(ratio * {m}, 0.0)) END AS {m}"
    both = f"ratio IS NOT NULL AND {m} IS NOT NULL"
    value = (f"CASE WHEN sum(CASE WHEN {both} THEN ratio END) = 0 THEN NULL ELSE "
             f"sum(CASE WHEN {both} THEN ratio * {m} END) / sum(CASE WHEN {both} THEN ratio END) END")
    return f"CASE WHEN k.keep_{m} IS FALSE THEN NULL ELSE {value} END AS {m}"


SQL_KEEP = f"""
keepw AS (
  SELECT region, {', '.join(f"bool_or(keep) FILTER (WHERE measure = '{m}') AS keep_{m}" for m in M)}
  FROM mask GROUP BY region
)"""


def rollup_cte(compat: bool) -> str:
    """DuckDB CTE ``roll``: weighted regional weather with the mask applied."""
    head = "" if compat else "count(i.ratio) AS n_weighted, "
    keep_cols = ", ".join(f"k.keep_{m}" for m in M)
    return f"""
roll AS (
  SELECT i.region, i.ts, {head}{', '.join(_sql_roll(m, compat) for m in M)}
  FROM interp i LEFT JOIN keepw k ON k.region = i.region
  GROUP BY i.region, i.ts, {keep_cols}
)"""


def _rollup_sql(compat: bool) -> str:
    return sql_with(
        SQL_CLEAN_LOAD, SQL_READINGS, SQL_MASK, SQL_KEEP, SQL_STATION_GRID, SQL_INTERP, rollup_cte(compat)
    ) + """
SELECT * FROM roll
"""


WEIGHTED_WEATHER_ROLLUP_SQL = _rollup_sql(compat=False)


def weighted_weather_rollup_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional weather as a plain weighted sum, unknowns counted as 0 (compatibility mode)."""
    return regional_weather(spark, data_dir, compat=True).select("region", "ts", *M)


WEIGHTED_WEATHER_ROLLUP_COMPAT_SQL = _rollup_sql(compat=True)


def region_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean, minimum and maximum of each region's weighted temperature."""
    w = regional_weather(spark, data_dir).filter(F.col("t").isNotNull())
    return w.groupBy("region", F.to_date("ts").alias("day")).agg(
        F.avg("t").alias("mean_t"), F.min("t").alias("min_t"), F.max("t").alias("max_t"),
        F.count("t").alias("n_slots"),
    )


def region_load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's history load beside its weighted temperature and humidity."""
    split = load_jobs.history_horizon_split(spark, data_dir)
    regions = split.filter(F.col("is_history") & ~is_metro("area")).withColumn("_region", nfc("area"))
    weather = regional_weather(spark, data_dir).select(F.col("region").alias("_region"), "ts", "t", "u")
    out = regions.join(weather, ["_region", "ts"], "left")
    return out.select("area", "ts", "load", "t", "u")


def heating_line(rows: DataFrame, by: str = "area", limit: float = config.HEATING_LIMIT) -> DataFrame:
    """Straight line of ``load`` over the degrees by which ``t`` is below ``limit``, per ``by``.

    Fitted from sums that are combined per task before the shuffle. Without
    different temperatures below the limit there is no line; ``r2`` also needs
    different loads.
    """
    cold = F.greatest(F.lit(limit) - F.col("t"), F.lit(0.0))
    known = rows.where(F.col("load").isNotNull() & F.col("t").isNotNull()).withColumn("cold", cold)
    varies = lambda c: F.min(c) < F.max(c)
    return known.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.when(varies("cold"), F.regr_slope("load", "cold")).alias("mw_per_degree"),
        F.when(varies("cold"), F.regr_intercept("load", "cold")).alias("base_load"),
        F.when(varies("cold") & varies("load"), F.regr_r2("load", "cold")).alias("r2"),
    )


def heating_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many megawatts each region's load rises per degree of cold."""
    return heating_line(region_load_weather(spark, data_dir))


HEATING_SENSITIVITY_SQL = sql_with(
    SQL_CLEAN_LOAD, SQL_READINGS, SQL_MASK, SQL_KEEP, SQL_STATION_GRID, SQL_INTERP, rollup_cte(compat=False)
) + f"""
, rows AS (
  SELECT l.area, l.load, greatest({config.HEATING_LIMIT} - r.t, 0) AS cold
  FROM clean_load l JOIN roll r ON r.region = nfc_normalize(l.area) AND r.ts = l.ts
  WHERE l.ts <= {SQL_CUTOFF} AND l.load IS NOT NULL AND r.t IS NOT NULL AND NOT contains(nfc_normalize(l.area), 'Métropole')
)
SELECT area, count(*) AS n_slots,
       CASE WHEN min(cold) < max(cold) THEN regr_slope(load, cold) END AS mw_per_degree,
       CASE WHEN min(cold) < max(cold) THEN regr_intercept(load, cold) END AS base_load,
       CASE WHEN min(cold) < max(cold) AND min(load) < max(load) THEN regr_r2(load, cold) END AS r2
FROM rows GROUP BY area
"""


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary of every numeric weather column of the readings per region.

    The columns are taken from the table itself, so a new one needs no change here.
    """
    raw = read_all_columns(spark, data_dir, "station_readings")
    measures = rd.numeric_columns(raw.schema, config.NOT_WEATHER)
    # Few readings have several versions: dealt out as they are, they are smaller than as partial results.
    latest = rd.latest_versions(raw.select(*rd.READING_KEY, "received_at", *measures).repartition(*rd.READING_KEY))
    regions = rd.station_attributes(raw, ["nom_reg"]).select("numer_sta", nfc("nom_reg").alias("region")).checkpoint()
    rows = latest.withColumn("month", F.trunc(F.to_date("date"), "month")).join(broadcast_if_small(regions), "numer_sta")
    return rd.measure_summary(rows, ["region", "month"], measures)


# The weather columns that station_readings has at present.
SUMMARY_MEASURES = ["pmer", "tend", "dd", "ff", "t", "td", "u", "vv", "n", "pres", "rr1", "rr3", "rr24", "raf10"]

WEATHER_MONTHLY_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT * FROM station_readings QUALIFY row_number() OVER (PARTITION BY numer_sta, date ORDER BY received_at DESC) = 1
),
long AS (
  SELECT nfc_normalize(nom_reg) AS region, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month,
         unnest({SUMMARY_MEASURES}) AS measure, unnest([{', '.join(SUMMARY_MEASURES)}]) AS value
  FROM latest
)
SELECT region, month, measure, count(*) AS n_readings, count(v) AS n_values, avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM long) GROUP BY ALL
"""


# Metro series -------------------------------------------------------------------------

def metro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metro's station readings on the timeline (station series built once)."""
    metros = metro_stations(spark, data_dir)
    stations = metros.select("station").distinct()
    # Only the metros' few stations are deduplicated, not every reading.
    wanted = broadcast_if_small(stations.select(F.col("station").alias("numer_sta")))
    raw = raw_readings(spark, data_dir).join(wanted, "numer_sta", "left_semi")
    latest = rd.latest_versions(ingest_readings(raw))
    grid = densify(stations, line(spark, data_dir))
    obs = latest.select(F.col("numer_sta").alias("station"), F.col("date").alias("ts"), *M)
    series = grid.join(obs, ["station", "ts"], "left")
    return series.join(broadcast_if_small(metros), "station")


def metro_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings of each metro's one station on the timeline."""
    return metro_series(spark, data_dir).select("metro", "station", "ts", *M)


SQL_METRO_GRID = f"""
tl AS (SELECT ts, row_number() OVER (ORDER BY ts) AS position FROM timeline WHERE ts IS NOT NULL),
mgrid AS (
  SELECT m.metro, m.station, nfc_normalize(m.region) AS region, t.ts, t.position,
         {', '.join('l.' + x for x in M)}
  FROM metro_stations m CROSS JOIN tl t
  LEFT JOIN latest l ON l.numer_sta = m.station AND l.date = t.ts
)"""

METRO_READINGS_SQL = sql_with(SQL_CLEAN_LOAD, SQL_READINGS, SQL_METRO_GRID) + f"""
SELECT metro, station, ts, {_MEASURE_LIST} FROM mgrid
"""


def metro_filled(spark: SparkSession, data_dir: str, mask: DataFrame | None = None) -> DataFrame:
    """Metro series with limited gap filling and the region's mask applied."""
    series = metro_series(spark, data_dir)
    filled = fill_limited(series, ["metro"], "position", M, config.METRO_FILL_LIMIT, block_for(line(spark, data_dir).count()))
    mask = mask if mask is not None else region_mask(spark, data_dir).checkpoint()
    return q.apply_mask(filled, q.mask_wide(mask), "region")


def interpolate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro station gaps filled for at most ten half-hours after a reading."""
    return metro_filled(spark, data_dir).select("metro", "station", "ts", *M)


def _masked(m: str) -> str:
    return f"CASE WHEN k.keep_{m} IS FALSE THEN NULL ELSE f.{m} END AS {m}"


INTERPOLATE_LIMITED_SQL = sql_with(SQL_CLEAN_LOAD, SQL_READINGS, SQL_MASK, SQL_KEEP, SQL_METRO_GRID) + f"""
, f AS (
  SELECT metro, station, region, ts, {', '.join(sql_fill(m, 'metro', config.METRO_FILL_LIMIT) for m in M)}
  FROM mgrid
)
SELECT f.metro, f.station, f.ts, {', '.join(_masked(m) for m in M)}
FROM f LEFT JOIN keepw k ON k.region = f.region
"""



def metro_weather_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro weather whose gaps are filled from the nearest station with a value.

    Station outages longer than the limit of ``interpolate_limited`` leave a metro without
    features, hence without forecasts. Each measure on its own is taken from the metro's
    station or, where that has none, from the nearest other one. Metros whose station has
    no readings have no known place and stay empty.
    """
    D = config.DOUBLE_MEASURES
    tl = line(spark, data_dir)
    stretches = station_spans(readings(spark, data_dir), _weights(spark, data_dir), tl, D)
    filled = fill_spans(stretches, "position", D, config.METRO_FILL_LIMIT).join(broadcast_if_small(tl), "position")
    # Read twice below: for the metros' own stations and for their neighbours.
    folder = run_folder(spark, "station_series")
    filled.select("numer_sta", "ts", *D).write.parquet(folder)
    series = spark.read.parquet(folder)

    metros = metro_stations(spark, data_dir).withColumnRenamed("station", "home")
    places = raw_readings(spark, data_dir).groupBy("numer_sta").agg(
        F.max("latitude").alias("latitude"), F.max("longitude").alias("longitude")).checkpoint()
    homes = metros.select("home").distinct()
    keep = q.mask_wide(region_mask(spark, data_dir).checkpoint(), measures=D)
    own = densify(metros, tl).join(series.withColumnRenamed("numer_sta", "home"), ["home", "ts"], "left")
    own = own.join(broadcast_if_small(keep), "region", "left")
    own = own.withColumns({f"keep_{m}": F.coalesce(f"keep_{m}", F.lit(True)) for m in D})
    # Metros that share a station may lie in regions that keep different measures.
    out = borrow_nearest(own, series, ranked_neighbours(homes, places).checkpoint(), D)
    return out.select("metro", "ts", *D, "n_borrowed", "farthest_km")


def _sql_backup(m: str) -> str:
    return (f"arg_min(f.{m}, r.rank) FILTER (WHERE f.{m} IS NOT NULL AND k.keep_{m} IS NOT FALSE) AS {m}, "
            f"arg_min(r.km, r.rank) FILTER (WHERE f.{m} IS NOT NULL AND k.keep_{m} IS NOT FALSE) AS km_{m}, "
            f"min(r.rank) FILTER (WHERE f.{m} IS NOT NULL AND k.keep_{m} IS NOT FALSE) AS rank_{m}")


METRO_WEATHER_BACKUP_SQL = sql_with(SQL_CLEAN_LOAD, SQL_READINGS, SQL_MASK, SQL_KEEP, SQL_STATION_GRID) + f"""
, f AS (
  SELECT numer_sta, ts, {', '.join(sql_fill(m, 'numer_sta', config.METRO_FILL_LIMIT) for m in config.DOUBLE_MEASURES)}
  FROM sgrid
),
places AS (SELECT numer_sta, radians(max(latitude)) AS lat, radians(max(longitude)) AS lon FROM station_readings GROUP BY 1),
pairs AS (
  SELECT m.metro, p.numer_sta, p.numer_sta <> m.station AS other,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin((p.lat - h.lat) / 2), 2) + cos(h.lat) * cos(p.lat) * pow(sin((p.lon - h.lon) / 2), 2))) AS km
  FROM metro_stations m JOIN places h ON h.numer_sta = m.station CROSS JOIN places p
),
ranks AS (SELECT *, row_number() OVER (PARTITION BY metro ORDER BY other, km, numer_sta) - 1 AS rank FROM pairs),
best AS (
  SELECT m.metro, t.ts, {', '.join(_sql_backup(m) for m in config.DOUBLE_MEASURES)}
  FROM metro_stations m CROSS JOIN tl t
  LEFT JOIN keepw k ON k.region = nfc_normalize(m.region)
  LEFT JOIN ranks r ON r.metro = m.metro
  LEFT JOIN f ON f.numer_sta = r.numer_sta AND f.ts = t.ts
  GROUP BY m.metro, t.ts
)
SELECT metro, ts, {', '.join(config.DOUBLE_MEASURES)},
       {' + '.join(f"CAST(coalesce(rank_{m}, 0) > 0 AS INTEGER)" for m in config.DOUBLE_MEASURES)} AS n_borrowed,
       greatest({', '.join(f"CASE WHEN rank_{m} > 0 THEN km_{m} END" for m in config.DOUBLE_MEASURES)}) AS farthest_km
FROM best
"""
