"""Hand-worked cases of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattgrid.functions.timefn import calendar_columns, parse_offset_time
from wattgrid.operators import baseline as bl
from wattgrid.operators import quality as q
from wattgrid.operators.interpolate import cut_spans, fill_spans, interpolate_limited, interpolate_linear, spans
from wattgrid.operators.national import national_total
from wattgrid.operators.rollup import department_weights, weighted_rollup
from wattgrid.operators.timeline import densify, rank_instants

UTC = dt.timezone.utc


def _series(spark, values, positions=None):
    positions = positions or list(range(1, len(values) + 1))
    rows = [("s1", p, v) for p, v in zip(positions, values)]
    return spark.createDataFrame(rows, "numer_sta string, position long, t double")


def _values(df):
    return [r.t for r in df.orderBy("position").collect()]


def test_full_fill_by_position(spark):
    df = _series(spark, [None, 10.0, None, None, None, 50.0, None, None, None])
    assert _values(interpolate_linear(df, ["numer_sta"], "position", ["t"])) == [
        10, 10, 20, 30, 40, 50, 50, 50, 50]


def test_limited_fill(spark):
    df = _series(spark, [None, 10.0, None, None, None, 50.0, None, None, None])
    got = _values(interpolate_limited(df, ["numer_sta"], "position", ["t"], limit=2))
    assert got == [None, 10, 20, 30, None, 50, 50, 50, None]


def test_fill_uses_positions_not_elapsed_time(spark):
    df = _series(spark, [0.0, None, 30.0])
    assert _values(interpolate_linear(df, ["numer_sta"], "position", ["t"]))[1] == 15


def test_all_null_series_stays_null(spark):
    df = _series(spark, [None, None, None])
    assert _values(interpolate_linear(df, ["numer_sta"], "position", ["t"])) == [None] * 3


@pytest.mark.parametrize("block", [1, 2, 5, 100])
def test_filling_in_blocks_changes_no_value(spark, block):
    rows = [(k, p, float(p * p) if p % m == 3 else None, float(-p) if p % 11 == m else None) for k, m in (("a", 4), ("b", 9), (None, 5), ("empty", 99)) for p in range(1, 41)]
    df = spark.createDataFrame(rows, "numer_sta string, position long, t double, u double")
    for fill in (interpolate_linear, lambda *a: interpolate_limited(*a[:4], 3, *a[4:])):
        whole = fill(df, ["numer_sta"], "position", ["t", "u"])
        blocks = fill(df, ["numer_sta"], "position", ["t", "u"], block)
        assert blocks.columns == df.columns
        assert sorted(map(str, blocks.collect())) == sorted(map(str, whole.select(*df.columns).collect()))


def test_department_shares(spark):
    deps = spark.createDataFrame(
        [("11", "A", 300), ("11", "B", 100), ("11", "C", 600)], "CODREG string, CODDEP string, PTOT long"
    )
    stations = spark.createDataFrame([("A",), ("B",)], "code_dep string")
    got = {r.CODDEP: r.ratio for r in department_weights(deps, stations).collect()}
    assert got == {"A": 0.75, "B": 0.25}


def test_codes_keep_leading_zeros_and_letters(spark):
    deps = spark.createDataFrame([("01", "01", 10), ("94", "2A", 5)], "CODREG string, CODDEP string, PTOT long")
    stations = spark.createDataFrame([("01",), ("2A",)], "code_dep string")
    assert sorted(r.CODDEP for r in department_weights(deps, stations).collect()) == ["01", "2A"]


def test_sparse_mask_threshold_is_strict(spark):
    rows = [("R", None if i < 3 else 1.0, None if i < 4 else 1.0) for i in range(20)]
    raw = spark.createDataFrame(rows, "region string, t double, u double")
    mask = q.sparse_mask(q.missing_profile(raw, ["region"], ["t", "u"]))
    got = {r.measure: r.keep for r in mask.collect()}
    assert got == {"t": True, "u": False}


@pytest.mark.parametrize("compat,second,expected", [
    (False, 20.0, 12.5), (True, 20.0, 12.5), (False, None, 10.0), (True, None, 7.5),
])
def test_weighted_rollup(spark, compat, second, expected):
    rows = [("R", 1, 0.75, 10.0), ("R", 1, 0.25, second)]
    df = spark.createDataFrame(rows, "region string, ts long, ratio double, t double")
    got = weighted_rollup(df, ["region", "ts"], measures=["t"], compat=compat).first().t
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("compat", [False, True])
def test_weighted_rollup_of_sums_made_in_groups(spark, compat):
    rows = [("g", "R", 1, 0.5, 10.0), ("g", "R", 1, 0.25, 20.0), ("h", "R", 1, 0.25, 40.0), ("h", "R", 2, None, 5.0)]
    df = spark.createDataFrame(rows, "part string, region string, ts long, ratio double, t double")
    got = weighted_rollup(df, ["region", "ts"], measures=["t"], compat=compat, within="part").orderBy("ts").collect()
    assert [r.t for r in got] == [20.0, 0.0 if compat else None]
    assert compat or [r.n_weighted for r in got] == [3, 0]


@pytest.mark.parametrize("compat,expected", [(False, None), (True, 0.0)])
def test_weighted_rollup_with_no_values(spark, compat, expected):
    rows = [("R", 1, 0.75, None), ("R", 1, 0.25, None)]
    df = spark.createDataFrame(rows, "region string, ts long, ratio double, t double")
    assert weighted_rollup(df, ["region", "ts"], measures=["t"], compat=compat).first().t == expected


def _noon(y, m, d):
    return dt.datetime(y, m, d, 12, 0, tzinfo=UTC)


def _load_case(spark):
    days = [_noon(2019, 1, 7), _noon(2020, 1, 6), _noon(2021, 1, 11)]
    loads = [100.0, 110.0, 120.0]
    load = spark.createDataFrame(
        [("Region A", t, v) for t, v in zip(days, loads)], "area string, ts timestamp, load double"
    )
    inst = spark.createDataFrame([(t,) for t in days + [_noon(2022, 1, 10)]], "ts timestamp")
    line = rank_instants(inst).withColumn("is_history", F.col("ts") <= F.lit(_noon(2021, 12, 31)))
    return load, line


def test_baseline_residual_example(spark):
    load, line = _load_case(spark)
    out = bl.baseline_residual(load, line.checkpoint()).orderBy("ts").collect()
    assert [r.estimated_load for r in out] == [110.0] * 4
    assert [r.loadDiff for r in out] == [-10.0, 0.0, 10.0, None]


def test_baseline_residual_compat_example(spark):
    load, line = _load_case(spark)
    out = bl.baseline_residual_compat(load, line.checkpoint()).orderBy("ts").collect()
    assert [r.estimated_load for r in out] == [82.5] * 4
    assert [r.loadDiff for r in out] == [17.5, 27.5, 37.5, -82.5]


def test_calendar_example(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 3, 6, 30, tzinfo=UTC),)], "ts timestamp")
    r = df.select(*[c.alias(k) for k, c in calendar_columns("ts").items()]).first()
    assert (r.day, r.week, r.year, r.isSunday, r.heureHiver) == (7, 53, 2021, True, True)
    assert r.cyclic_hour == pytest.approx(1.0)
    assert r.cyclic_day == pytest.approx(0.0, abs=1e-12)
    assert r.cyclic_week == pytest.approx(0.120537, abs=1e-6)
    assert r.cyclic_month == pytest.approx(0.5)


def test_winter_edges(spark):
    days = [(dt.datetime(2021, m, d, tzinfo=UTC),) for m, d in [(4, 30), (5, 1), (10, 31), (11, 1)]]
    df = spark.createDataFrame(days, "ts timestamp").orderBy("ts")
    assert [r.w for r in df.select(calendar_columns("ts")["heureHiver"].alias("w")).collect()] == [
        True, False, False, True]


def test_clock_change_offsets(spark):
    df = spark.createDataFrame(
        [("2021-10-31T02:30:00+02:00",), ("2021-10-31 02:30:00+01:00",), ("not a time",)], "date string"
    )
    got = [r.ts for r in df.select(parse_offset_time("date").alias("ts")).collect()]
    assert got[0] == dt.datetime(2021, 10, 31, 0, 30)
    assert got[1] == dt.datetime(2021, 10, 31, 1, 30)
    assert got[2] is None


def test_stations_with_longer_series_are_dealt_out_in_smaller_groups(spark):
    from wattgrid.plans.station_jobs import grouped_stations

    def groups(readings: int) -> int:
        stations = spark.createDataFrame([("R", f"s{i}", readings) for i in range(6)], "region string, numer_sta string, _n long")
        return grouped_stations(stations, 300).select("_group").distinct().count()

    assert [groups(n) for n in (50, 100, 300, 900)] == [1, 2, 6, 6]


def test_national_total_excludes_metros_and_needs_every_region(spark):
    rows = [(1, "Region A", 100.0), (1, "Region B", 200.0), (1, "Métropole de X", 50.0),
            (2, "Region A", 100.0), (2, "Region B", None)]
    df = spark.createDataFrame(rows, "ts long, area string, load double")
    got = {r.ts: (r.national, r.n_regions) for r in national_total(df, "load", None, "national").collect()}
    assert got == {1: (300.0, 2), 2: (None, 1)}


def test_densify_pairs_every_key_with_every_instant(spark):
    inst = spark.createDataFrame([(dt.datetime(2024, 1, 1, h, tzinfo=UTC),) for h in range(5)], "ts timestamp")
    line = rank_instants(inst).checkpoint()
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    out = densify(keys, line)
    assert out.count() == 15
    assert out.select("k", "ts").distinct().count() == 15


def test_rank_instants_is_consecutive(spark):
    inst = spark.createDataFrame(
        [(dt.datetime(2024, 1, d, h, tzinfo=UTC),) for d in (1, 2, 5) for h in (0, 7, 23)], "ts timestamp"
    )
    got = [r.position for r in rank_instants(inst).orderBy("ts").collect()]
    assert got == list(range(1, 10))


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double")
    sd = df.select(F.stddev_pop("v")).first()[0]
    assert sd == pytest.approx(math.sqrt(2 / 3), abs=1e-6)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_entity_folders_keep_names_and_replace_on_rerun(spark, tmp_path, fmt):
    from pyspark.sql import types as T

    from wattgrid.sources.entity_tables import read_entity_tables, write_entity_tables

    # Invented area names with accents, spaces, an apostrophe and digits.
    rows = [("Île d'Été", 1, 1.5), ("Val de Loire 2", 2, None), ("007", 3, 3.0)]
    schema = T.StructType([T.StructField("area", T.StringType()), T.StructField("k", T.IntegerType()),
                           T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "tables")
    write_entity_tables(df, path, "area", fmt)
    write_entity_tables(df, path, "area", fmt)
    got = sorted(tuple(r) for r in read_entity_tables(spark, path, schema, "area", fmt).collect())
    assert got == sorted(rows)


def test_entity_that_left_the_input_is_gone_after_a_rebuild(spark, tmp_path):
    from wattgrid.sources.entity_tables import read_entity_tables, write_entity_tables

    df = spark.createDataFrame([("Nice Côte d'Azur", 1.0), ("007", 2.0)], "area string, load double")
    for rows in (df, df.where("load = 2")):
        write_entity_tables(rows, str(tmp_path), "area")
    assert [tuple(r) for r in read_entity_tables(spark, str(tmp_path), df.schema, "area").collect()] == [("007", 2.0)]


def test_metro_names_are_known_in_both_unicode_forms(spark):
    import unicodedata

    from wattgrid.functions.text import is_metro

    names = ["Nantes Métropole", "Bretagne", "Métropole de Lyon", "Metropole"]
    rows = [(unicodedata.normalize(form, n),) for n in names for form in ("NFC", "NFD")]
    got = [r[0] for r in spark.createDataFrame(rows, "area string").coalesce(1).select(is_metro("area")).collect()]
    assert got == [True, True, False, False, True, True, False, False]


def test_spans_of_readings_fill_like_the_whole_grid(spark):
    known = {"a": {3: (1.0, None), 4: (None, 5.0), 9: (7.0, None)}, "b": {1: (None, None)}, "c": {1: (2.0, 2.0), 12: (4.0, None)}}
    grid = [(k, p, *known[k].get(p, (None, None))) for k in known for p in range(1, 13)]
    schema = "numer_sta string, position bigint, t double, u double"
    dense = spark.createDataFrame(grid, schema)
    # A second, empty row at a position changes nothing.
    rows = [r for r in grid if r[1] in known[r[0]]] + [("a", 3, None, None), ("c", 1, None, None)]
    found = spans(spark.createDataFrame(rows, schema), ["numer_sta"], "position", ["t", "u"], 12)
    flat = lambda df: sorted(tuple(r) for r in df.select("numer_sta", "position", F.array("t", "u").cast("string")).collect())
    for stretches in (found, cut_spans(found, 5)):
        assert flat(fill_spans(stretches, "position", ["t", "u"])) == flat(interpolate_linear(dense, ["numer_sta"], "position", ["t", "u"]))
        assert flat(fill_spans(stretches, "position", ["t", "u"], 2)) == flat(interpolate_limited(dense, ["numer_sta"], "position", ["t", "u"], 2))
