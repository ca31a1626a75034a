"""Readers for the input tables, with declared schemas and scan-time cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid import config
from wattgrid.functions.joins import broadcast_if_small
from wattgrid.functions.text import nfc
from wattgrid.session import configure
from wattgrid.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Every job reads through here, so the session settings the jobs rely on
    (UTC time zone for all calendar features, adaptive execution) are
    applied first.
    """
    configure(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all columns that it has now, declared or not."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """Changes whenever a file of the named tables is added, removed or rewritten.

    Results that are kept between jobs carry it in their key. Only the file
    listing is read, through Spark, so it works on any store.
    """
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "modificationTime", "length")
    return tuple(files.agg(F.count("path"), F.bit_xor(mark)).first())


def nan_to_null(col: str):
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def region_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct region spelling with its NFC form, materialised.

    One column is scanned and reduced to a handful of rows before the
    (JVM-side) normaliser runs, so it runs once per spelling, not per row.
    """
    return raw.select("nom_reg").distinct().withColumn("_nfc", nfc("nom_reg")).checkpoint()


def ingest_readings(raw: DataFrame, lookup: bool = True, spellings: DataFrame | None = None) -> DataFrame:
    """Keep the used reading columns, normalise region names, turn NaN into null.

    One output row per input row; station ids and codes stay text. With
    ``lookup`` the NFC form comes from a materialised table of the distinct
    spellings, broadcast after a size check, so the projection over the
    readings stays deterministic and filters still reach the scan. Streams,
    which cannot join to their own distinct values, normalise row by row.
    """
    source = raw
    if lookup:
        table = spellings if spellings is not None else region_spellings(raw)
        source = raw.join(broadcast_if_small(table), "nom_reg", "left")
    cols = []
    for name in config.READING_COLUMNS:
        if name == "nom_reg":
            cols.append((F.col("_nfc") if lookup else nfc("nom_reg")).alias("nom_reg"))
        elif name in config.DOUBLE_MEASURES:
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return source.select(*cols)


_SPELLINGS: dict[tuple, DataFrame] = {}


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested readings of ``data_dir`` (spellings table built once while its files are the same)."""
    raw = read_table(spark, data_dir, "station_readings")
    key = (spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir, "station_readings"))
    if key not in _SPELLINGS:
        _SPELLINGS[key] = region_spellings(raw)
    return ingest_readings(raw, spellings=_SPELLINGS[key])


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department rows; repeated rows are copies and are kept once."""
    return read_table(spark, data_dir, "departments").dropDuplicates(["CODDEP"])


def metro_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metro_stations").withColumn("region", nfc("region"))


def school_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "school_holidays")
