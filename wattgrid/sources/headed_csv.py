"""CSV files whose columns are known only from their header lines.

A folder may hold files with different columns, or with the same columns in
another order. Files are grouped by header, each group is read with a schema of
its own, and values are then matched by column name, never by place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header lines read at once; each is a tiny Spark job that stops after one line.
HEADERS_AT_ONCE = 16


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that Spark would take for a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def files_by_header(spark: SparkSession, path: str, sep: str = ",") -> dict[tuple[str, ...], list[str]]:
    """The CSV files directly in ``path`` (or the file itself), grouped by their header.

    Hidden files, such as checkpoints of editors, and subfolders are left out, and
    so are empty files. Only names and header lines reach the driver.
    """
    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select("path")
    files = [literal_path(r.path) for r in names.collect()]

    def header(file: str) -> tuple[str, ...] | None:
        first = spark.read.option("sep", sep).option("escape", '"').csv(file).first()
        return None if first is None else tuple(name or "" for name in first)

    groups = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, columns in zip(files, pool.map(inheritable_thread_target(spark)(header), files)):
            if columns is not None:
                groups[columns].append(file)
    return dict(groups)


def _rows(spark: SparkSession, files: list[str], columns: tuple[str, ...], types: dict[str, T.DataType], sep: str) -> DataFrame:
    """Rows of files that share the header ``columns``, as columns ``_0``, ``_1`` and so on."""
    schema = T.StructType([T.StructField(f"_{i}", types.get(c, T.StringType())) for i, c in enumerate(columns)])
    return spark.read.schema(schema).option("header", True).option("sep", sep).option("escape", '"').csv(files)


def file_stem() -> Column:
    """The name of the file that a row comes from, without ``.csv``, byte for byte."""
    name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))  # a plus sign is itself there, not a space
    return F.regexp_replace(F.url_decode(name), r"\.csv$", "")


def read_entity_files(spark: SparkSession, path: str, schema: T.StructType, entity_col: str = "entity", sep: str = ",") -> DataFrame:
    """All ``<entity>.csv`` files of a folder as one table with the columns of ``schema``.

    ``entity_col`` holds the file's name. A column that a file lacks is null in its
    rows, and columns that ``schema`` does not name, such as row numbers without a
    name, are left out. A folder without CSV files gives no rows.
    """
    types = {f.name: f.dataType for f in schema.fields if f.name != entity_col}
    parts = []
    for columns, files in files_by_header(spark, path, sep).items():
        place = {c: f"_{i}" for i, c in reversed(list(enumerate(columns)))}
        value = lambda c, kind: F.col(place[c]) if c in place else F.lit(None).cast(kind)
        parts.append(_rows(spark, files, columns, types, sep).select(
            file_stem().alias(entity_col), *[value(c, kind).alias(c) for c, kind in types.items()]))
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    return rows.select(*schema.names)


def read_wide_series(spark: SparkSession, path: str, time_col: str = "date", series_col: str = "area",
                     value_col: str = "load", sep: str = ",") -> DataFrame:
    """The rows (time, series, value) of wide CSV files with one column of numbers per series.

    The series are whatever columns the header names beside ``time_col``. Every line
    gives one row per series, with a null value for an empty cell; the time stays text.
    """
    parts = []
    for columns, files in files_by_header(spark, path, sep).items():
        if time_col not in columns:
            raise ValueError(f"{files[0]} has no column {time_col}")
        types = {c: T.DoubleType() for c in columns if c not in (time_col, "")}
        cells = [F.struct(F.lit(c).alias(series_col), F.col(f"_{i}").alias(value_col)) for i, c in enumerate(columns) if c in types]
        if cells:
            parts.append(_rows(spark, files, columns, types, sep).select(
                F.col(f"_{columns.index(time_col)}").alias(time_col), F.inline(F.array(*cells))))
    none = f"{time_col} string, {series_col} string, {value_col} double"
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], none)
