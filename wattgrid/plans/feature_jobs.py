"""Feature tables: one row per entity (region or metro) and timeline instant.

A region's weather is the population-weighted mean of its interpolated
stations; a metro takes its one station with gaps filled for at most five
hours. Both get calendar and school-holiday features, the seasonal baseline
``estimated_load`` and the residual target ``loadDiff``. The per-region
pruning mask is written first and applied to both kinds. Feature tables are
written as one folder per entity and read back, which also cuts the long
lineage before model fitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid import config
from wattgrid.functions.joins import broadcast_if_small
from wattgrid.functions.text import is_metro, nfc
from wattgrid.functions.timefn import calendar_columns
from wattgrid.operators import baseline as bl
from wattgrid.operators import readings as rd
from wattgrid.operators.timeline import clean_load
from wattgrid.plans import station_jobs as sj
from wattgrid.plans import load_jobs as lj
from wattgrid.plans.common import SQL_CLEAN_LOAD, line, load, load_raw, sql_with
from wattgrid.plans.load_jobs import attach_holidays, holiday_calendar
from wattgrid.session import run_folder
from wattgrid.sources.entity_tables import read_entity_tables, write_entity_tables
from wattgrid.sources.headed_csv import read_entity_files
from wattgrid.sources.tables import metro_stations, readings

M = config.MEASURES
FLAGS = ["vacances_zone_a", "vacances_zone_b", "vacances_zone_c"]
CYCLIC = ["cyclic_hour", "cyclic_day", "cyclic_week", "cyclic_month"]
DAYS = ["isSaturday", "isSunday", "heureHiver"]

_D, _B = T.DoubleType(), T.BooleanType()
REGION_FEATURES = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("date", T.TimestampNTZType())]
    + [T.StructField(m, _D) for m in M]
    + [T.StructField(f, _B) for f in FLAGS]
    + [T.StructField(c, _D) for c in CYCLIC]
    + [T.StructField("year", _D)]
    + [T.StructField(d, _B) for d in DAYS]
    + [T.StructField("estimated_load", _D), T.StructField("loadDiff", _D)]
)
METRO_FEATURES = T.StructType(REGION_FEATURES.fields + [T.StructField("ratio", _D)])

# Features the models use: everything but the time, altitude, the year and the target.
NOT_FEATURES = {"entity", "date", "altitude", "year", "loadDiff"}


def model_features(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name not in NOT_FEATURES]


def write_mask(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Compute the per-region pruning mask, write it, and return the stored table."""
    sj.region_mask(spark, data_dir).write.mode("overwrite").parquet(f"{folder}/mask")
    return spark.read.parquet(f"{folder}/mask")


def _add_calendar(rows: DataFrame, tl: DataFrame, scaled_year: bool) -> DataFrame:
    cal = calendar_columns("ts")
    out = rows.withColumns({k: cal[k] for k in CYCLIC + DAYS})
    year = F.year("ts")
    if scaled_year:
        span = tl.select(F.min(F.year("ts")).alias("lo"), F.max(F.year("ts")).alias("hi"))
        lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
        out = out.withColumn(
            "year", F.try_divide((year - lo).cast("double"), (hi - lo).cast("double"))
        )
    else:
        out = out.withColumn("year", year.cast("double"))
    return out


def region_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few load areas that are regions with stations: ``area`` and its normalised name ``region``."""
    areas = load_raw(spark, data_dir).select("area").distinct().filter(~is_metro("area"))
    stations = readings(spark, data_dir).select(F.col("nom_reg").alias("region")).distinct()
    return areas.withColumn("region", nfc("area")).join(stations, "region", "left_semi").checkpoint()


def region_feature_rows(spark: SparkSession, data_dir: str, mask: DataFrame,
                        compat: bool = False) -> DataFrame:
    """Region feature rows (not yet written) for regions that have stations, each region's together."""
    ld = load(spark, data_dir)
    tl = line(spark, data_dir)
    areas = region_areas(spark, data_dir)
    # Both sides of the join are dealt out by area alone, which also serves the writing of a table per region.
    weather = sj.regional_weather(spark, data_dir, compat=compat, mask=mask, areas=areas).select("area", "ts", *M)
    if compat:
        resid = bl.baseline_residual_compat(ld, tl).select("area", "ts", "estimated_load", "loadDiff")
    else:
        resid = bl.baseline_residual(ld, tl).select("area", "ts", "estimated_load", "loadDiff")
    rows = resid.join(broadcast_if_small(areas), "area", "left_semi").join(weather, ["area", "ts"], "left")
    rows = attach_holidays(rows, holiday_calendar(spark, data_dir))
    rows = _add_calendar(rows, tl, scaled_year=True)
    return rows.select(
        F.col("area").alias("entity"), F.col("ts").cast("timestamp_ntz").alias("date"),
        *[f.name for f in REGION_FEATURES.fields[2:]],
    )


def metro_feature_rows(spark: SparkSession, data_dir: str, mask: DataFrame) -> DataFrame:
    """Metro feature rows (not yet written) for metros that are load areas, each metro's together."""
    metros = broadcast_if_small(metro_stations(spark, data_dir).select(F.col("metro").alias("area")))
    ld = clean_load(load_raw(spark, data_dir).join(metros, "area", "left_semi"))
    tl = line(spark, data_dir)
    series = sj.metro_filled(spark, data_dir, mask=mask)
    areas = ld.select(F.col("area").alias("metro")).distinct()
    series = series.join(areas, "metro", "left_semi")
    weights = sj._weights(spark, data_dir).select(F.col("CODDEP").alias("_dep"), "ratio")
    # Departments of the metros' own stations only, not of every station.
    metro_ids = broadcast_if_small(
        metro_stations(spark, data_dir).select(F.col("station").alias("numer_sta")).distinct()
    )
    metro_raw = sj.raw_readings(spark, data_dir).join(metro_ids, "numer_sta", "left_semi")
    station_dep = rd.station_attributes(metro_raw, ["code_dep"]).select(
        F.col("numer_sta").alias("station"), F.col("code_dep").alias("_dep")
    )
    station_ratio = station_dep.join(broadcast_if_small(weights), "_dep").select("station", "ratio").checkpoint()
    series = series.join(broadcast_if_small(station_ratio), "station", "left")
    resid = bl.baseline_residual(ld, tl).select(
        F.col("area").alias("metro"), "ts", "estimated_load", "loadDiff"
    )
    rows = series.join(resid, ["metro", "ts"], "left")
    rows = attach_holidays(rows, holiday_calendar(spark, data_dir))
    rows = _add_calendar(rows, tl, scaled_year=False)
    return rows.select(
        F.col("metro").alias("entity"), F.col("ts").cast("timestamp_ntz").alias("date"),
        *[f.name for f in METRO_FEATURES.fields[2:]],
    )


def build_features(spark: SparkSession, data_dir: str, folder: str | None = None,
                   compat: bool = False) -> str:
    """Write the mask, region and metro feature tables; return their folder."""
    folder = folder or run_folder(spark, "features")
    mask = write_mask(spark, data_dir, folder)
    write_entity_tables(region_feature_rows(spark, data_dir, mask, compat), f"{folder}/region", dealt=True)
    write_entity_tables(metro_feature_rows(spark, data_dir, mask), f"{folder}/metro", dealt=True)
    return folder


def region_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Feature table of every region with stations, written per region and read back.

    A later run with the same ``folder`` replaces the regions' tables.
    """
    folder = folder or run_folder(spark, "region_features")
    mask = write_mask(spark, data_dir, folder)
    write_entity_tables(region_feature_rows(spark, data_dir, mask), f"{folder}/region", dealt=True)
    return read_entity_tables(spark, f"{folder}/region", REGION_FEATURES)


def region_features_compat(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Region feature tables in compatibility mode: plain weighted sums, zero-filled baseline."""
    folder = folder or run_folder(spark, "region_features_compat")
    mask = write_mask(spark, data_dir, folder)
    write_entity_tables(region_feature_rows(spark, data_dir, mask, compat=True), f"{folder}/region", dealt=True)
    return read_entity_tables(spark, f"{folder}/region", REGION_FEATURES)


def metro_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Feature table of every metro, written per metro and read back."""
    folder = folder or run_folder(spark, "metro_features")
    mask = write_mask(spark, data_dir, folder)
    write_entity_tables(metro_feature_rows(spark, data_dir, mask), f"{folder}/metro", dealt=True)
    return read_entity_tables(spark, f"{folder}/metro", METRO_FEATURES)


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """Regions and metros of the feature tables in ``folder`` as one table; regions have no ``ratio``."""
    regions = read_entity_tables(spark, f"{folder}/region", REGION_FEATURES)
    metros = read_entity_tables(spark, f"{folder}/metro", METRO_FEATURES)
    return metros.unionByName(regions, allowMissingColumns=True)


def features_from_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows from a folder with one CSV file per entity, whose columns may differ.

    The entity is the file's name; a measure that its file lacks is null.
    """
    return read_entity_files(spark, folder, METRO_FEATURES)


# DuckDB reference SQL ---------------------------------------------------------------

_UTC = "timezone('UTC', {})"


def _sql_calendar(ts: str) -> str:
    u = _UTC.format(ts)
    return (
        f"sin(2 * pi() * hour({u}) / 24) AS cyclic_hour, sin(2 * pi() * isodow({u}) / 7) AS cyclic_day, "
        f"sin(2 * pi() * weekofyear({u}) / 52) AS cyclic_week, sin(2 * pi() * month({u}) / 12) AS cyclic_month"
    )


def _sql_days(ts: str) -> str:
    u = _UTC.format(ts)
    return (f"isodow({u}) = 6 AS isSaturday, isodow({u}) = 7 AS isSunday, "
            f"(month({u}) >= 11 OR month({u}) <= 4) AS heureHiver")


_SQL_HOLIDAYS = """
hol AS (SELECT * FROM school_holidays WHERE date >= DATE '2017-02-13'),
span AS (SELECT min(year(timezone('UTC', ts))) AS lo, max(year(timezone('UTC', ts))) AS hi
         FROM timeline WHERE ts IS NOT NULL)"""


def _region_features_sql(compat: bool) -> str:
    residual = lj.SQL_RESIDUAL_COMPAT if compat else lj.SQL_RESIDUAL
    source = "brc" if compat else "br"
    extra = [] if compat else [lj.SQL_BASELINE]
    ctes = [
        SQL_CLEAN_LOAD, sj.SQL_READINGS, sj.SQL_MASK, sj.SQL_KEEP, sj.SQL_STATION_GRID, sj.SQL_INTERP,
        sj.rollup_cte(compat), lj.SQL_AREA_GRID, *extra, residual, _SQL_HOLIDAYS,
    ]
    return sql_with(*ctes) + f"""
SELECT b.area AS entity, timezone('UTC', b.ts) AS date, {', '.join('r.' + m for m in M)},
       h.vacances_zone_a, h.vacances_zone_b, h.vacances_zone_c, {_sql_calendar('b.ts')},
       CASE WHEN span.hi = span.lo THEN NULL
            ELSE (year(timezone('UTC', b.ts)) - span.lo) / (span.hi - span.lo) END AS year,
       {_sql_days('b.ts')}, b.estimated_load, b.loadDiff
FROM {source} b
JOIN roll r ON r.region = nfc_normalize(b.area) AND r.ts = b.ts
LEFT JOIN hol h ON h.date = CAST(timezone('UTC', b.ts) AS DATE)
CROSS JOIN span
WHERE NOT contains(nfc_normalize(b.area), 'Métropole')
"""


REGION_FEATURES_SQL = _region_features_sql(compat=False)
REGION_FEATURES_COMPAT_SQL = _region_features_sql(compat=True)

METRO_FEATURES_SQL = sql_with(
    SQL_CLEAN_LOAD, sj.SQL_READINGS, sj.SQL_MASK, sj.SQL_KEEP, sj.SQL_METRO_GRID,
    lj.SQL_AREA_GRID, lj.SQL_BASELINE, lj.SQL_RESIDUAL, _SQL_HOLIDAYS,
) + f"""
, f AS (
  SELECT metro, station, region, ts,
         {', '.join(sj.sql_fill(m, 'metro', config.METRO_FILL_LIMIT) for m in M)}
  FROM mgrid WHERE metro IN (SELECT area FROM clean_load)
),
sr AS (SELECT numer_sta AS station, max(code_dep) AS dep FROM latest GROUP BY 1)
SELECT f.metro AS entity, timezone('UTC', f.ts) AS date,
       {', '.join(f'CASE WHEN k.keep_{m} IS FALSE THEN NULL ELSE f.{m} END AS {m}' for m in M)},
       h.vacances_zone_a, h.vacances_zone_b, h.vacances_zone_c, {_sql_calendar('f.ts')},
       CAST(year(timezone('UTC', f.ts)) AS DOUBLE) AS year, {_sql_days('f.ts')},
       b.estimated_load, b.loadDiff, w.ratio
FROM f
LEFT JOIN keepw k ON k.region = f.region
LEFT JOIN br b ON b.area = f.metro AND b.ts = f.ts
LEFT JOIN hol h ON h.date = CAST(timezone('UTC', f.ts) AS DATE)
LEFT JOIN sr ON sr.station = f.station
LEFT JOIN weights w ON w.CODDEP = sr.dep
"""
