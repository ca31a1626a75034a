"""Rejected readings are kept whole, so that they can be repaired."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattgrid.plans import station_jobs


def test_quarantine_holds_every_column_of_every_rejected_row(spark, odd_dir, tmp_path):
    out = str(tmp_path / "validated")
    status = station_jobs.readings_validate(spark, odd_dir, out_dir=out)
    kept = spark.read.parquet(f"{out}/quarantine")
    assert kept.columns == [*station_jobs.raw_readings(spark, odd_dir).columns, "status"]
    assert kept.count() == status.where("status <> 'ok'").agg(F.sum("n_copies")).first()[0] > 0
