"""Data-quality profiles of the readings and the sparse-measure mask."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid import config
from wattgrid.functions.joins import broadcast_if_small


def is_missing(col: str):
    """Null, or NaN for floating columns."""
    c = F.col(col)
    return c.isNull() | F.isnan(c.cast("double"))


def missing_profile(raw: DataFrame, group: list[str], measures=config.MEASURES) -> DataFrame:
    """Rows and missing values per group and measure, in long form.

    One aggregation computes every measure's count at once (partial per task),
    then the wide row is unpivoted.
    """
    wide = raw.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(is_missing(m), 1)).alias(f"_miss_{m}") for m in measures],
    )
    long = wide.unpivot(
        [*group, "n_rows"], [f"_miss_{m}" for m in measures], "measure", "n_missing"
    )
    return long.withColumn("measure", F.regexp_replace("measure", "^_miss_", ""))


def sparse_mask(profile: DataFrame, max_share: float = config.MAX_NULL_SHARE) -> DataFrame:
    """``keep`` is false exactly when missing values exceed the share (strictly)."""
    return profile.withColumn("keep", ~(F.col("n_missing") > F.lit(max_share) * F.col("n_rows")))


def mask_wide(mask: DataFrame, key: str = "region", measures=config.MEASURES) -> DataFrame:
    """One row per region with a ``keep_<measure>`` flag per measure."""
    return mask.groupBy(key).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("keep"))).alias(f"keep_{m}") for m in measures]
    )


def apply_mask(df: DataFrame, wide_mask: DataFrame, key: str, measures=config.MEASURES) -> DataFrame:
    """Null out measures the mask drops for the row's region.

    Regions missing from the mask keep every measure. The mask has one row
    per region and should be materialised (written or checkpointed); it is
    broadcast after a size check.
    """
    joined = df.join(broadcast_if_small(wide_mask.withColumnRenamed("region", key)), key, "left")
    cols = {m: F.when(F.coalesce(F.col(f"keep_{m}"), F.lit(True)), F.col(m)) for m in measures}
    return joined.withColumns(cols).drop(*[f"keep_{m}" for m in measures])
