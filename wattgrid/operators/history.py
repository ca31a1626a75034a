"""Long load series from several sources, and forecasts judged as of the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.timefn import seasonal_key
from wattgrid.operators.timeline import parse_load


def joined_series(history: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per (area, ts) of either input: ``area, ts, load, source``.

    Both inputs hold ``date`` (local time text with its offset), ``area`` and
    ``load``. Where both have an instant of an area, the row of ``history`` counts,
    even if its load is null. Repeated rows count once; rows whose time does not
    parse are left out. Both sides meet in a single aggregation, which combines
    repeated rows before the shuffle.
    """
    columns = ["area", "ts", "load"]
    own = parse_load(history).select(*columns, F.lit(True).alias("_own"))
    old = parse_load(archive).select(*columns, F.lit(False).alias("_own"))
    both = own.unionByName(old).where(F.col("ts").isNotNull()).groupBy("area", "ts").agg(
        F.bool_or("_own").alias("_own"),
        F.max(F.when(F.col("_own"), F.col("load"))).alias("_new"),
        F.max(F.when(~F.col("_own"), F.col("load"))).alias("_old"),
    )
    return both.select(
        "area", "ts", F.when(F.col("_own"), F.col("_new")).otherwise(F.col("_old")).alias("load"),
        F.when(F.col("_own"), "history").otherwise("archive").alias("source"),
    )


def as_of_forecasts(load: DataFrame) -> DataFrame:
    """Known loads with the forecast that was possible before their month began.

    Adds ``month`` (first day of the UTC month) and ``forecast``: the mean of the
    area's loads of earlier months with the same ISO week, weekday, hour and minute,
    null if there are none. The window holds one seasonal key of one area, a few rows
    per year, so no task sees an area's whole series.
    """
    known = load.where(F.col("load").isNotNull()).withColumns(seasonal_key("ts"))
    known = known.withColumn("_month", F.year("ts") * 12 + F.month("ts"))
    earlier = Window.partitionBy("area", *seasonal_key("ts")).orderBy("_month").rangeBetween(Window.unboundedPreceding, -1)
    return known.select(
        "area", "ts", "load", F.trunc(F.to_date("ts"), "month").alias("month"),
        F.avg("load").over(earlier).alias("forecast"),
    )


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Size and error of the forecasts of ``as_of_forecasts`` per area and month."""
    error = F.col("forecast") - F.col("load")
    return scored.groupBy("area", "month").agg(
        F.count("load").alias("n_loads"), F.count("forecast").alias("n_scored"), F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def error_bounds(scored: DataFrame, share: tuple[int, int] = (10, 90)) -> DataFrame:
    """Bounds of the past errors (load minus forecast) per area and UTC hour of the day.

    With n errors in ascending order, ``low`` and ``high`` are those at the places
    n * share / 100, rounded up. A group has the errors of one hour of the day, two
    for each day of history.
    """
    errors = scored.where(F.col("forecast").isNotNull()).select(
        "area", F.hour("ts").alias("hour"), (F.col("load") - F.col("forecast")).alias("error"))
    group = Window.partitionBy("area", "hour")
    placed = errors.withColumns({
        "_place": F.row_number().over(group.orderBy("error")), "n_errors": F.count("error").over(group)})
    at = [F.expr(f"(n_errors * {s} + 99) div 100") for s in share]  # whole numbers, so no place is off by rounding
    return placed.groupBy("area", "hour").agg(
        F.max("n_errors").alias("n_errors"),
        F.max(F.when(F.col("_place") == at[0], F.col("error"))).alias("low"),
        F.max(F.when(F.col("_place") == at[1], F.col("error"))).alias("high"),
    )
