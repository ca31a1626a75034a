"""Shape of the physical plans: what reaches the scan, where Python runs,
and that no job pairs rows by a cartesian product."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from wattgrid.plans import feature_jobs, load_jobs, station_jobs
from wattgrid.session import configure

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    load_jobs.seasonal_mean_forecast, load_jobs.baseline_residual, load_jobs.national_load,
    station_jobs.readings_latest, station_jobs.interpolate_stations,
    station_jobs.weighted_weather_rollup, station_jobs.interpolate_limited,
    feature_jobs.region_features, feature_jobs.metro_features,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_preparation_stays_in_the_jvm_without_pairing_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in PAIRING_NODES)


def test_reading_scan_is_pruned_to_used_columns(spark, small_dir):
    plan = _plan(station_jobs.readings_latest(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "station_readings" in line]
    assert scans
    for line in scans:
        for unused in ("phenspe1", "latitude", "longitude", "rr24", "raf10", "nom,"):
            assert unused not in line


def test_latest_versions_use_hash_aggregation(spark, small_dir):
    plan = _plan(station_jobs.readings_latest(spark, small_dir))
    big = [line for line in plan.splitlines() if "max_by" in line]
    assert big and all("HashAggregate" in line for line in big)


def test_filter_on_readings_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from wattgrid.sources.tables import readings

    df = readings(spark, small_dir).filter(F.col("numer_sta") == "01001")
    assert "PushedFilters: [IsNotNull(numer_sta), EqualTo(numer_sta,01001)]" in _plan(df)


def test_interpolation_shuffles_the_grid_once_by_station(spark, small_dir):
    plan = _plan(station_jobs.interpolate_stations(spark, small_dir))
    shuffles = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert len(shuffles) == 1 and "hashpartitioning(numer_sta" in shuffles[0]
    # Positions are made after that shuffle, so it carries the readings and not the grid.
    assert "SortMergeJoin" not in plan and plan.index("Generate explode") < plan.index(shuffles[0])


def test_region_features_deduplicate_the_readings_once(spark, small_dir):
    mask = station_jobs.region_mask(spark, small_dir).checkpoint()
    plan = _plan(feature_jobs.region_feature_rows(spark, small_dir, mask))
    assert sum("partial_max_by" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("rows", [feature_jobs.region_feature_rows, feature_jobs.metro_feature_rows])
def test_feature_rows_lie_together_by_entity(spark, small_dir, rows):
    mask = station_jobs.region_mask(spark, small_dir).checkpoint()
    plan = _plan(rows(spark, small_dir, mask))
    # The last shuffle goes by the entity alone, so its table is written without another.
    keys = re.search(r"Exchange hashpartitioning\((.*), \d+\)", plan)[1]
    assert re.fullmatch(r"(_region|metro|area)#\d+", keys)


@pytest.mark.parametrize("compat", [False, True])
def test_weather_meets_the_load_by_area_in_one_shuffle(spark, small_dir, compat):
    mask = station_jobs.region_mask(spark, small_dir).checkpoint()
    plan = _plan(feature_jobs.region_feature_rows(spark, small_dir, mask, compat))
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    # Readings go by group, loads and summed weather by area, and the mask's few rows by region.
    assert {re.sub(r"#\d+L?", "", k) for k in keys} == {"_group", "area", "region"}


def test_readings_are_dealt_to_more_tasks_if_stations_have_more_of_them(spark):
    def tasks(readings: int) -> int:
        times = [dt.datetime(2021, 1, 1) + dt.timedelta(minutes=30 * i) for i in range(readings)]
        rows = [(t, f"s{s}", "01", "R", t, 280.0) for s in range(6) for t in times]
        ingested = spark.createDataFrame(rows, "date timestamp, numer_sta string, code_dep string, nom_reg string, received_at timestamp, t double")
        weights = spark.createDataFrame([("01", 1.0)], "CODDEP string, ratio double")
        line = spark.createDataFrame([(t, i + 1) for i, t in enumerate(times)], "ts timestamp, position long")
        plan = _plan(station_jobs.station_spans(ingested, weights, line, ["t"], together=30))
        return int(re.search(r"hashpartitioning\(_group#\d+L?, (\d+)\)", plan)[1])

    assert [tasks(5), tasks(10), tasks(30)] == [2, 4, 12]


def test_stations_are_summed_up_before_their_positions_are_shuffled(spark, small_dir):
    plan = _plan(station_jobs.weighted_weather_rollup_compat(spark, small_dir))
    summed, made = plan.index("partial_sum"), plan.index("Generate explode")
    shuffles = [at.start() for at in re.finditer("Exchange hashpartitioning", plan)]
    # From the result down: a shuffle of sums, then the one of the readings.
    assert shuffles[0] < summed < made < shuffles[1]


def test_shuffles_have_many_parts_at_first(spark, small_dir):
    plan = _plan(station_jobs.reading_repeats_report(spark, small_dir))
    assert all(int(n) >= 600 for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan))


def test_size_of_shuffle_parts_chosen_for_the_session_stays(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    other = spark.newSession()
    other.conf.set(name, "8m")
    configure(other)
    assert other.conf.get(name) == "8m"
