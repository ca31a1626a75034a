"""Load cleaning, the shared half-hour timeline, and putting keys on it.

The timeline is the set of distinct UTC instants of the load history and of
the forecast slots. It is small (one row per half-hour of the covered span)
and used by almost every job, so it is materialised once with a reliable
checkpoint and then broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid import config
from wattgrid.functions.joins import broadcast_if_small
from wattgrid.functions.timefn import is_history, parse_offset_time

# Positions per block when a key is spread over the timeline.
DENSIFY_BLOCK = 4096


def parse_load(raw: DataFrame) -> DataFrame:
    """Load rows with their UTC instant ``ts`` (null when the text is malformed)."""
    return raw.withColumn("ts", parse_offset_time("date"))


def load_quarantine(raw: DataFrame) -> DataFrame:
    """Load rows whose date text does not parse."""
    return parse_load(raw).filter(F.col("ts").isNull()).drop("ts")


def clean_load(raw: DataFrame) -> DataFrame:
    """One row per (area, ts): its load and the number of input rows.

    Repeated rows of a key carry the same load, so any non-null value is it.
    Rows are dealt out by area, so that later steps on an area's series need no other shuffle.
    """
    return (
        parse_load(raw)
        .filter(F.col("ts").isNotNull())
        .repartition("area")
        .groupBy("area", "ts")
        .agg(F.max("load").alias("load"), F.count(F.lit(1)).alias("n_rows"))
    )


def history(load: DataFrame, cutoff: str = config.CUTOFF_UTC) -> DataFrame:
    return load.filter(is_history("ts", cutoff))


def rank_instants(instants: DataFrame) -> DataFrame:
    """Add the 1-based ascending ``position`` of each distinct ``ts``.

    Ranked in two levels so that no single task sees every instant: a running
    total of per-day counts gives each day's offset, then instants are
    numbered within their day.
    """
    with_day = instants.withColumn("_day", F.to_date("ts"))
    per_day = with_day.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_day", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    in_day = Window.partitionBy("_day").orderBy("ts")
    return (
        with_day.join(offsets, "_day")
        .withColumn("position", F.row_number().over(in_day) + F.col("_offset"))
        .drop("_day", "_offset")
    )


def timeline(load_raw: DataFrame, slots_raw: DataFrame, cutoff: str = config.CUTOFF_UTC,
             materialise: bool = True) -> DataFrame:
    """Distinct instants of load and forecast slots: ``ts, is_history, position``.

    Only the slot time is taken from the forecast slots.
    """
    instants = (
        parse_load(load_raw).select("ts")
        .unionByName(slots_raw.select(parse_offset_time("date").alias("ts")))
        .filter(F.col("ts").isNotNull())
        .distinct()
    )
    ranked = rank_instants(instants).withColumn("is_history", is_history("ts", cutoff))
    ranked = ranked.select("ts", "is_history", F.col("position").cast("bigint").alias("position"))
    return ranked.checkpoint() if materialise else ranked


def densify(keys: DataFrame, line: DataFrame, n_positions: int | None = None, by: str | None = None) -> DataFrame:
    """Every row of ``keys`` paired with every timeline instant.

    ``line`` must be a materialised timeline with consecutive positions. Each
    key is expanded into position blocks, the blocks are spread over tasks,
    and positions are joined back to instants, so no task builds a whole key's
    series alone and no cartesian product is planned. With ``by``, the blocks are
    dealt out by that column instead, to meet other rows that are dealt out alike.
    """
    n = n_positions if n_positions is not None else line.count()
    n_blocks = max(1, -(-n // DENSIFY_BLOCK))
    blocks = keys.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    blocks = blocks.repartition(by) if by else blocks.repartition("_block", *keys.columns)
    start = F.col("_block") * DENSIFY_BLOCK + 1
    stop = F.least(start + DENSIFY_BLOCK - 1, F.lit(n))
    spread = blocks.withColumn("position", F.explode(F.sequence(start, stop).cast("array<bigint>")))
    return spread.drop("_block").join(broadcast_if_small(line), "position")


def slot_line(slots_raw: DataFrame) -> DataFrame:
    """The forecast slots as a materialised, ranked line: ``ts, position``."""
    instants = (
        slots_raw.select(parse_offset_time("date").alias("ts"))
        .filter(F.col("ts").isNotNull())
        .distinct()
    )
    ranked = rank_instants(instants)
    return ranked.select("ts", F.col("position").cast("bigint").alias("position")).checkpoint()
