"""Seasonal baseline of the load and the residual target.

The baseline of an area is its mean history load per seasonal key (ISO week,
weekday, hour and minute on the UTC clock); the model learns the residual
``loadDiff = load - estimated_load``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid import config
from wattgrid.functions.text import is_metro
from wattgrid.functions.timefn import is_history, seasonal_key
from wattgrid.operators.timeline import densify, history


def key_columns(with_week: bool = True) -> list[str]:
    return list(seasonal_key("ts", with_week))


def with_seasonal_key(df: DataFrame, with_week: bool = True) -> DataFrame:
    return df.withColumns(seasonal_key("ts", with_week))


def seasonal_baseline(load: DataFrame, cutoff: str = config.CUTOFF_UTC,
                      with_week: bool = True) -> DataFrame:
    """Mean and count of non-null history loads per area and seasonal key.

    Keys of history rows whose load is null still get a row (with a null
    mean). The aggregation is partial per task before the shuffle, so a hot
    area only costs its number of distinct keys.
    """
    keys = key_columns(with_week)
    return (
        with_seasonal_key(history(load, cutoff), with_week)
        .groupBy("area", *keys)
        .agg(F.avg("load").alias("estimated_load"), F.count("load").alias("n_loads"))
    )


def area_grid(load: DataFrame, line: DataFrame) -> DataFrame:
    """Every area of the load paired with every timeline instant, with its load."""
    # The load is dealt out by area, too: neither it nor the grid is shuffled for the join.
    grid = densify(load.select("area").distinct(), line, by="area")
    return grid.join(load.select("area", "ts", "load"), ["area", "ts"], "left")


def baseline_residual(load: DataFrame, line: DataFrame, cutoff: str = config.CUTOFF_UTC,
                      with_week: bool = True) -> DataFrame:
    """``area, ts, load, estimated_load, loadDiff`` over the whole timeline.

    Horizon rows keep a null load and residual; a history row's own load is
    part of its baseline.
    """
    keys = key_columns(with_week)
    base = seasonal_baseline(load, cutoff, with_week).select("area", *keys, "estimated_load")
    grid = area_grid(load, line)
    grid = grid.withColumn("load", F.when(is_history("ts", cutoff), F.col("load")))
    out = with_seasonal_key(grid, with_week).join(base, ["area", *keys], "left")
    return out.select(
        "area", "ts", "load", "estimated_load",
        (F.col("load") - F.col("estimated_load")).alias("loadDiff"),
    )


def baseline_residual_compat(load: DataFrame, line: DataFrame, cutoff: str = config.CUTOFF_UTC,
                             with_week: bool = True) -> DataFrame:
    """Compatibility-mode baseline: for regions, unknown loads count as zero.

    A region's missing, null and horizon loads become 0 and enter the seasonal
    mean over all its timeline instants; metros keep the default behaviour.
    Output: ``area, ts, load0, estimated_load, loadDiff``.
    """
    keys = key_columns(with_week)
    grid = with_seasonal_key(area_grid(load, line), with_week)
    hist = is_history("ts", cutoff)
    metro = is_metro("area")
    grid = grid.withColumn(
        "load0",
        F.when(metro, F.when(hist, F.col("load"))).otherwise(
            F.when(hist, F.coalesce("load", F.lit(0.0))).otherwise(F.lit(0.0))
        ),
    ).withColumn("_is_metro", metro)
    # Regions average over every instant of the key; metros over history only.
    contributes = F.when(F.col("_is_metro"), F.when(hist, F.col("load0"))).otherwise(F.col("load0"))
    base = (
        grid.withColumn("_v", contributes)
        .groupBy("area", *keys)
        .agg(F.avg("_v").alias("estimated_load"))
    )
    out = grid.join(base, ["area", *keys], "left")
    return out.select(
        "area", "ts", "load0", "estimated_load",
        (F.col("load0") - F.col("estimated_load")).alias("loadDiff"),
    )


def complete_history(residual: DataFrame, cutoff: str = config.CUTOFF_UTC) -> DataFrame:
    """History rows of a residual table whose target is known."""
    return residual.filter(is_history("ts", cutoff) & F.col("loadDiff").isNotNull())


def merge_sums(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Add a batch's per-key load sums and counts to a stored sums table."""
    both = stored.unionByName(batch)
    return both.groupBy(*keys).agg(
        F.sum("load_sum").alias("load_sum"), F.sum("n_loads").alias("n_loads")
    )


def batch_sums(load_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key sum and count of non-null loads of one batch of clean load rows."""
    return with_seasonal_key(load_rows).groupBy(*keys).agg(
        F.sum("load").alias("load_sum"), F.count("load").alias("n_loads")
    )

