"""Jobs run again in the same session: after the input grew, and after a stopped run."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from wattgrid.plans import load_jobs
from wattgrid.sources.csv_io import read_delimited, write_delimited
from wattgrid.sources.schemas import STATION_READINGS
from wattgrid.streaming.jobs import _bucket_from_versions, bucket_updates, ingest_latest, national_updates


def test_appended_rows_reach_the_timeline(spark, small_dir, tmp_path):
    for name in ("load_history", "forecast_slots"):
        source = os.path.join(small_dir, f"{name}.parquet")
        os.makedirs(tmp_path / f"{name}.parquet")
        shutil.copy(source, tmp_path / f"{name}.parquet" / "part-0.parquet")
    before = load_jobs.timeline_slots(spark, str(tmp_path)).count()
    late = spark.createDataFrame([("2030-01-01T00:00:00+00:00", "Bretagne", 1.0)], "date string, area string, load double")
    late.write.mode("append").parquet(str(tmp_path / "load_history.parquet"))
    assert load_jobs.timeline_slots(spark, str(tmp_path)).count() == before + 1


def add(stored, batch):
    return stored.unionByName(batch).groupBy("k").agg(F.sum("v").alias("v"))


def test_quoted_value_survives_a_csv_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([('x "y"; z', 1), ("plain", 2)], "a string, b int")
    write_delimited(rows, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_delimited(spark, str(tmp_path / "csv"), rows.schema).collect())) == [("plain", 2), ('x "y"; z', 1)]


def test_instant_with_metros_only_stays_in_the_national_stream(spark):
    rows = spark.createDataFrame([("2021-01-01T00:00:00+01:00", "Métropole de X", 5.0), ("2021-01-01T00:30:00+01:00", "Y", 7.0)],
                                 "date string, area string, load double")
    got = {r.ts: len(r.loads) for r in national_updates(rows).collect()}
    assert sorted(got.values()) == [0, 1] and isinstance(next(iter(got)), datetime.datetime)


def reading(spark, *rows):
    """Made-up readings of (minute, temperature, minute of arrival) of one station."""
    at = lambda minute: datetime.datetime(2021, 5, 1, 12, minute)
    names = [f.name for f in STATION_READINGS.fields]
    known = [{"numer_sta": "01001", "code_dep": "01", "nom_reg": "Y", "date": at(m), "t": t, "received_at": at(r)} for m, t, r in rows]
    return spark.createDataFrame([tuple(k.get(n) for n in names) for k in known], STATION_READINGS)


def test_stream_keeps_the_version_received_last_even_if_an_older_one_comes_later(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    for rows, expected in (([(0, 1.0, 5), (0, 2.0, 9)], {0: 2.0}), ([(0, 3.0, 7), (30, 4.0, 31)], {0: 2.0, 30: 4.0})):
        reading(spark, *rows).write.mode("append").parquet(source)
        table = ingest_latest(spark, source, state).collect()
        assert len(table) == len(expected) and {r.date.minute: r.t for r in table} == expected
    # Progress is kept, but no state that grows with the readings.
    assert os.path.isdir(f"{state}/checkpoint/offsets") and not os.path.exists(f"{state}/checkpoint/state")


def test_half_hour_averages_of_a_slot_take_one_version_per_reading_without_a_shuffle(spark):
    slots = bucket_updates(reading(spark, (0, 1.0, 5), (0, 3.0, 9), (10, 5.0, 12), (20, None, 21), (40, None, 41))).checkpoint()
    got = _bucket_from_versions(slots)
    assert {r.slot.minute: (r.n_readings, r.t) for r in got.collect()} == {0: (3, 4.0), 30: (1, None)}
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
