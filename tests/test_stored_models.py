"""Stored networks beside today's features, with hand-worked scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattgrid.models import stored
from wattgrid.sources.schemas import STORED_MODELS

# One unit per layer, which passes its input on: z = 2 * a - b, then leaky ReLU and an output weight of 3.
EPS = 1e-5
LAYERS = [(2, 1, [2.0, -1.0], [0.0], [0.0], [1 - EPS], [1.0], [0.0]), (1, 1, [3.0], [0.5], None, None, None, None)]
MODELS = [("E", ["b2", "a"][::-1], [10.0, 1.0], [2.0, 1.0], 100.0, 10.0, LAYERS), ("gone", ["a", "old"], [0.0, 0.0], [1.0, 1.0], 0.0, 1.0, LAYERS)]
ALL = ["a", "b1", "b2"]


@pytest.fixture(scope="module")
def tables(spark):
    models = spark.createDataFrame(MODELS, STORED_MODELS)
    rows = spark.createDataFrame([("E", "2021-01-01 00:00:00", [12.0, None, 1.0], 165.0), ("E", "2021-01-01 00:30:00", [10.0, 5.0, 2.0], 100.0)],
                                 "entity string, ts string, x_all array<double>, y double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    entities = spark.createDataFrame([("E", [0, 2], ["a", "b2"])], "entity string, positions array<int>, feature_names array<string>")
    return models, rows, entities


@pytest.mark.parametrize("splits", [None, 1, 3])
def test_importance_of_hand_worked_scores(tables, splits):
    models, rows, entities = tables
    got = {(r.entity, r.feature): tuple(r)[2:] for r in stored.importance(models, rows, entities, ALL, splits).collect()}
    # Scaled (a, b2): (1, 0) and (0, 1), so z is 2 and -1 before the leak, 6.5 and 0.47 after the output: loads of 165 and 104.7.
    rmse = (4.7 ** 2 / 2) ** 0.5
    without_a = ((165 - 105) ** 2 / 2 + 4.7 ** 2 / 2) ** 0.5
    without_b = (5 ** 2 / 2) ** 0.5
    assert got["E", "a"] == (2, pytest.approx(rmse), pytest.approx(without_a), pytest.approx(without_a - rmse))
    assert got["E", "b2"] == (2, pytest.approx(rmse), pytest.approx(without_b), pytest.approx(without_b - rmse))
    assert got["gone", "a"] == got["gone", "old"] == (0, None, None, None)


def test_drift_has_a_row_for_every_named_feature(spark, tables):
    models, rows, entities = tables
    rows = rows.union(spark.createDataFrame([("E", "2021-01-02", [None, 1.0, 1.0], None)], "entity string, ts string, x_all array<double>, y double"))
    missing, sizes = stored.missing_features(rows, entities, len(ALL))
    today = spark.createDataFrame([("E", "a", 13.0, 4.0)], "entity string, feature string, mean double, scale double")
    got = {(r.entity, r.feature): tuple(r)[2:] for r in stored.drift(models, today, missing, sizes).collect()}
    assert got == {
        ("E", "a"): (1, 10.0, 2.0, 13.0, 4.0, 1.5, 1), ("E", "b2"): (2, 1.0, 1.0, None, None, None, 0),
        ("gone", "a"): (1, 0.0, 1.0, None, None, None, 0), ("gone", "old"): (2, 0.0, 1.0, None, None, None, 0)}


def test_feature_without_a_place_is_missing_everywhere(spark, tables):
    models, rows, entities = tables
    only_a = entities.select("entity", F.array(F.lit(0)).alias("positions"), F.array(F.lit("a")).alias("feature_names"))
    missing, sizes = stored.missing_features(rows, only_a, len(ALL))
    got = {r.feature: r.n_missing for r in stored.drift(models, missing.limit(0).withColumns({"mean": F.lit(1.0), "scale": F.lit(1.0)}), missing, sizes).where("entity = 'E'").collect()}
    assert got == {"a": 0, "b2": 2}
