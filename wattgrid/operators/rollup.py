"""Population-weighted combination of a region's stations into one series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid import config


def department_weights(departments: DataFrame, station_departments: DataFrame) -> DataFrame:
    """Share of each station-hosting department in its region's population.

    Only departments with at least one station count toward the region total.
    Both inputs are small: one row per department.
    """
    # The station side is derived from the readings; adaptive execution sizes
    # it at run time and broadcasts it when small.
    kept = departments.join(
        station_departments.select(F.col("code_dep").alias("CODDEP")).distinct(), "CODDEP", "left_semi",
    )
    out = kept.withColumn("region_ptot", F.sum("PTOT").over(Window.partitionBy("CODREG")))
    return out.select(
        "CODREG", "CODDEP", "PTOT", "region_ptot",
        F.try_divide(F.col("PTOT").cast("double"), F.col("region_ptot").cast("double")).alias("ratio"),
    )


def weighted_rollup(stations: DataFrame, keys: list[str], weight: str = "ratio",
                    measures=config.MEASURES, compat: bool = False, within: str | None = None) -> DataFrame:
    """Combine station values per ``keys`` by weight.

    Default: ``sum(w * v) / sum(w)`` over stations where both are known, null
    when none are. Compat: the plain ``sum(w * v)`` with unknowns counted as
    zero (compatibility mode); it agrees with the default only when the
    known weights total 1.

    Rows that lie together by a column ``within`` can be summed up there first. Their
    sums are then dealt out by the first key alone, to meet other rows that are dealt out alike.
    """
    w = F.col(weight)
    terms = {} if compat else {"n_weighted": F.when(w.isNotNull(), 1).otherwise(0)}
    for m in measures:
        v = F.col(m).cast("double")
        both = w.isNotNull() & v.isNotNull()
        terms[f"_wv_{m}"] = F.coalesce(w * v, F.lit(0.0)) if compat else F.when(both, w * v)
        if not compat:
            terms[f"_w_{m}"] = F.when(both, w)
    if within:
        sums = [F.sum(c).alias(name) for name, c in terms.items()]
        stations = stations.groupBy(within, *keys).agg(*sums).repartition(keys[0])
        terms = {name: F.col(name) for name in terms}
    total = {name: F.sum(c) for name, c in terms.items()}
    aggs = [] if compat else [total["n_weighted"].alias("n_weighted")]
    for m in measures:
        value = total[f"_wv_{m}"]
        aggs.append((value if compat else F.try_divide(value, total[f"_w_{m}"])).alias(m))
    return stations.groupBy(*keys).agg(*aggs)
