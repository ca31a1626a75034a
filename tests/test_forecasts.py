"""Forecasts on tables whose history has the horizon's weeks of the year before."""

import csv
import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattgrid.functions.timefn import parse_offset_time
from wattgrid.plans import load_jobs
from wattgrid.plans.common import load

TABLES = ["station_readings", "departments", "metro_stations", "forecast_slots", "school_holidays", "forecast_template"]
NETWORK = {"epochs": 1, "hidden": (4,)}


@pytest.fixture(scope="module")
def data(spark, small_dir, tmp_path_factory):
    """The small tables, with made-up loads 52 weeks before each horizon slot: 100 plus 10 for each hour of the UTC day."""
    folder = tmp_path_factory.mktemp("with-january")
    for name in TABLES:
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    old = spark.read.parquet(os.path.join(small_dir, "load_history.parquet"))
    before = parse_offset_time("date") - F.expr("interval 364 days")
    slots = spark.read.parquet(os.path.join(small_dir, "forecast_slots.parquet")).select(before.alias("ts")).distinct()
    added = slots.join(F.broadcast(old.select("area").distinct())).select(
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("date"), "area", (100.0 + 10 * F.hour("ts")).alias("load"))
    old.select("date", "area", "load").unionByName(added).write.parquet(str(folder / "load_history.parquet"))
    return str(folder)


def test_seasonal_forecasts_of_the_added_weeks(spark, data):
    rows = load_jobs.seasonal_mean_forecast(spark, data).where("forecast is not null").collect()
    assert rows and all(r.forecast == 100 + 10 * r.ts.hour for r in rows)
    filled = load_jobs.template_fill_baseline(spark, data).where("pred_France is not null")
    assert filled.count() > 0


def test_wide_history_reads_back_as_the_clean_load(spark, small_dir):
    back = load_jobs.load_from_wide(load_jobs.load_pivot_wide(spark, small_dir)).where("load is not null")
    clean = load(spark, small_dir).where("load is not null").select(F.col("ts").alias("date"), "area", "load")
    assert back.count() == clean.count() and back.exceptAll(clean).isEmpty()
