"""National totals over region areas (metros excluded)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.text import is_metro


def region_rows(df: DataFrame, area_col: str = "area") -> DataFrame:
    return df.filter(~is_metro(area_col))


def national_total(df: DataFrame, value: str, n_members, out: str, area_col: str = "area") -> DataFrame:
    """Sum ``value`` over region rows per ``ts``; null unless all members have a value.

    ``n_members`` is a Column giving how many regions must contribute (a
    scalar subquery or a per-``ts`` count). Spark's ``sum`` skips nulls, so the
    count guard is what turns one missing region into a missing total.
    """
    agg = region_rows(df, area_col).groupBy("ts").agg(
        F.sum(value).alias("_sum"), F.count(value).alias("n_regions"),
        F.count(F.lit(1)).alias("_rows"),
    )
    members = n_members if n_members is not None else F.col("_rows")
    return agg.select(
        "ts",
        F.when(F.col("n_regions") == members, F.col("_sum")).alias(out),
        "n_regions",
    )
