"""Long load series, forecasts as of the past, and files known only by their headers, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.operators import history as hs
from wattgrid.operators import readings as rd
from wattgrid.plans.station_jobs import heating_line
from wattgrid.sources.headed_csv import files_by_header, read_entity_files, read_wide_series

LOAD = "date string, area string, load double"


def test_history_counts_where_both_have_an_instant(spark):
    history = [("2021-01-01T01:00:00+01:00", "A", None), ("2021-01-01 01:30:00+01:00", "A", 2.0), ("2021-01-01 01:30:00+01:00", "A", 2.0)]
    archive = [("2021-01-01 00:00:00+00:00", "A", 9.0), ("2020-12-31T23:30:00+00:00", "A", 8.0), ("2021-01-01 01:30:00+01:00", "B", None), ("soon", "A", 1.0)]
    got = hs.joined_series(spark.createDataFrame(history, LOAD), spark.createDataFrame(archive, LOAD))
    assert sorted((r.area, f"{r.ts:%H:%M}", r.load, r.source) for r in got.collect()) == [
        ("A", "00:00", None, "history"), ("A", "00:30", 2.0, "history"), ("A", "23:30", 8.0, "archive"), ("B", "00:30", None, "archive")]


# Fridays of ISO week 1 at noon: 2020-01-03, 2021-01-08 and 2022-01-07.
FRIDAYS = [("A", "2020-01-03 12:00:00", 10.0), ("A", "2021-01-08 12:00:00", 20.0), ("A", "2022-01-07 12:00:00", 60.0), ("A", "2022-01-08 12:00:00", 5.0)]


def loads(spark, rows):
    return spark.createDataFrame(rows, "area string, ts string, load double").withColumn("ts", F.to_timestamp("ts"))


def test_forecasts_know_only_earlier_months(spark):
    got = {str(r.ts)[:10]: r.forecast for r in hs.as_of_forecasts(loads(spark, FRIDAYS)).collect()}
    assert got == {"2020-01-03": None, "2021-01-08": 10.0, "2022-01-07": 15.0, "2022-01-08": None}


def test_errors_of_a_month(spark):
    scored = spark.createDataFrame([("A", "m", 10.0, 13.0), ("A", "m", 10.0, 9.0), ("A", "m", 10.0, None), ("B", "m", 1.0, None)],
                                   "area string, month string, load double, forecast double")
    got = {r.area: tuple(r)[2:] for r in hs.forecast_errors(scored).collect()}
    assert got == {"A": (3, 2, 1.0, 2.0, pytest.approx(5 ** 0.5)), "B": (1, 0, None, None, None)}


def test_bounds_are_errors_at_rounded_up_places(spark):
    errors = [7.0, -4.0, 2.0, 0.0, -1.0]
    rows = loads(spark, [("A", f"2021-01-0{i + 1} 12:00:00", 100 + e) for i, e in enumerate(errors)]).withColumn("forecast", F.lit(100.0))
    got = hs.error_bounds(rows).first()
    assert (got.n_errors, got.low, got.high) == (5, -4.0, 7.0)


def test_heating_line_of_three_loads(spark):
    rows = [("A", 100.0, 290.0), ("A", 130.0, 287.15), ("A", 160.0, 286.15), ("A", None, 280.0), ("A", 1.0, None),
            ("warm", 5.0, 290.0), ("warm", 6.0, 300.0), ("flat", 5.0, 280.0), ("flat", 5.0, 270.0)]
    got = {r.area: tuple(r)[1:] for r in heating_line(spark.createDataFrame(rows, "area string, load double, t double")).collect()}
    assert got["A"] == (3, pytest.approx(30), pytest.approx(100), pytest.approx(1))
    assert got["warm"] == (2, None, None, None)
    assert got["flat"] == (2, pytest.approx(0), pytest.approx(5), None)


def test_summary_takes_every_numeric_column(spark):
    rows = spark.createDataFrame([("R", 1.0, 4, "x"), ("R", float("nan"), 6, "y"), ("R", 3.0, None, "z")], "region string, t double, dust int, note string")
    assert rd.numeric_columns(rows.schema) == ["t", "dust"]
    got = {r.measure: tuple(r)[2:] for r in rd.measure_summary(rows, ["region"], ["t", "dust"]).collect()}
    assert got == {"t": (3, 2, 2.0, 1.0, 3.0), "dust": (3, 2, 5.0, 4.0, 6.0)}


NAMES = ["Métropole Nice Côte d'Azur", "a+b 100% [x]", "c,d"]


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / ".ipynb_checkpoints").mkdir()
    (tmp_path / ".ipynb_checkpoints" / "c,d-checkpoint.csv").write_text(",date,t\n0,2021-01-01 00:00:00,99\n")
    (tmp_path / "notes.txt").write_text("not a table\n")
    (tmp_path / "empty.csv").write_text("")
    texts = [",date,t,u\n0,2021-01-01 00:00:00,1.5,2\n1,2021-01-01 00:30:00,,3\n", "u,date\n7,2021-01-01 00:00:00\n", ",date,t,u\n0,2021-01-01 00:00:00,4,5\n"]
    for name, text in zip(NAMES, texts):
        (tmp_path / f"{name}.csv").write_text(text)
    return str(tmp_path)


def test_entity_files_are_matched_by_column_name(spark, folder):
    schema = T.StructType.fromDDL("entity string, date timestamp_ntz, t double, u double, gone boolean")
    got = read_entity_files(spark, folder, schema)
    assert got.columns == schema.names
    assert sorted((r.entity, r.date.minute, r.t, r.u, r.gone) for r in got.collect()) == sorted([
        (NAMES[0], 0, 1.5, 2.0, None), (NAMES[0], 30, None, 3.0, None), (NAMES[1], 0, None, 7.0, None), (NAMES[2], 0, 4.0, 5.0, None)])
    assert sorted(map(len, files_by_header(spark, folder).values())) == [1, 2]


def test_folder_without_csv_files_gives_no_rows(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table\n")
    assert read_entity_files(spark, str(tmp_path), T.StructType.fromDDL("entity string, t double")).count() == 0


def test_wide_series_take_their_names_from_the_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,Île-de-France,\"x,y\",none\nd1,1.5,,\nd2,,2,\n")
    (tmp_path / "b.csv").write_text("none,date\n7,d3\n")
    got = sorted(map(tuple, read_wide_series(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([("d1", "Île-de-France", 1.5), ("d1", "x,y", None), ("d1", "none", None), ("d2", "Île-de-France", None),
                          ("d2", "x,y", 2.0), ("d2", "none", None), ("d3", "none", 7.0)], key=str)
    (tmp_path / "c.csv").write_text("when,A\nd1,1\n")
    with pytest.raises(ValueError, match="no column date"):
        read_wide_series(spark, str(tmp_path))
