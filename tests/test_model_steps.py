"""Hand-worked cases of the steps around the models, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wattgrid.plans import load_jobs

FEATURES = ["t", "u", "flag"]
ROWS = "entity string, ts string, is_history boolean, t double, u double, flag boolean, y double"


def test_template_is_filled_by_instant(spark):
    template = spark.createDataFrame([("2022-01-01T01:00:00+01:00", "x", 0.0), ("2022-01-01 00:00:00+00:00", "y", 0.0), ("2022-01-01T00:00:00+01:00", "z", 0.0)],
                                     "date string, note string, pred double")
    values = spark.createDataFrame([("2022-01-01 00:00:00", 7.0), ("2021-12-31 22:00:00", 9.0)], "ts string, v double").withColumn("ts", F.to_timestamp("ts"))
    got = load_jobs.fill_template(template, values, "v", "pred").collect()
    assert {r.note: r.pred for r in got} == {"x": 7.0, "y": 7.0, "z": None}
