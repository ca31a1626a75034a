"""Gap filling of aligned series by row position.

For every measure, the previous and next known values (with their positions)
are found with ``last(..., ignorenulls=True)`` over running frames, once in
ascending and once in descending order. All measures share the same two
window specifications, so the series is shuffled once and sorted twice no
matter how many measures there are. Running frames are evaluated in one pass;
a frame reaching to the end of the partition would be re-evaluated per row.

A task holds one series. Series beyond ``SERIES_ROWS`` positions are cut into blocks,
and each block learns the nearest known values around it from a short summary.

Series with far fewer readings than positions need not be laid out before they are
filled: ``spans`` finds the known values around each reading from the readings alone,
and ``fill_spans`` makes the positions from them, after all sorting and shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions of a series that one task fills: 57 years of half-hours.
SERIES_ROWS = 1_000_000


def block_for(positions: int, most: int = SERIES_ROWS) -> int | None:
    """The block size for series of so many positions; None if a task can hold one."""
    return most if positions > most else None


def _anchors(df: DataFrame, key: list[str], order: str, cols: list[str], block: int | None) -> DataFrame:
    """Previous and next known value and position of every measure.

    Values and positions are separate primitive columns: the window operator
    is interpreted row by row, and building a struct per row and measure
    costs more than the second column.
    """
    part = [*key, "_block"] if block else key
    rows = df.withColumn("_block", F.floor(F.col(order) / block)) if block else df
    up = Window.partitionBy(*part).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*part).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    exprs = {}
    for c in cols:
        value = F.col(c).cast("double")
        pos = F.when(F.col(c).isNotNull(), F.col(order))
        exprs[f"_pv_{c}"] = F.last(value, ignorenulls=True).over(up)
        exprs[f"_pp_{c}"] = F.last(pos, ignorenulls=True).over(up)
        exprs[f"_nv_{c}"] = F.last(value, ignorenulls=True).over(down)
        exprs[f"_np_{c}"] = F.last(pos, ignorenulls=True).over(down)
    found = rows.withColumns(exprs)
    if not block:
        return found
    around = _around_blocks(rows, key, order, cols)
    same = [F.col(k).eqNullSafe(F.col(f"_around_{k}")) for k in part]
    return found.join(around, same, "left").select(*df.columns, *[F.coalesce(h, f"_around{h}").alias(h) for h in _helpers(cols)])


def _around_blocks(rows: DataFrame, key: list[str], order: str, cols: list[str]) -> DataFrame:
    """Per block, the last known value before it and the first one after it, with their positions.

    Only one row per block takes part, so a task holds a short summary of a series.
    """
    ends = []
    for c in cols:
        value, pos = F.col(c).cast("double"), F.when(F.col(c).isNotNull(), F.col(order))
        ends += [F.max_by(value, pos).alias(f"_pv_{c}"), F.max(pos).alias(f"_pp_{c}"),
                 F.min_by(value, pos).alias(f"_nv_{c}"), F.min(pos).alias(f"_np_{c}")]
    blocks = rows.groupBy(*key, "_block").agg(*ends)
    before = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*key).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(*[F.col(k).alias(f"_around_{k}") for k in (*key, "_block")], *[
        F.last(h, ignorenulls=True).over(before if h.startswith("_p") else after).alias(f"_around{h}") for h in _helpers(cols)])


def _helpers(cols: list[str]) -> list[str]:
    return [f"_{kind}_{c}" for c in cols for kind in ("pv", "pp", "nv", "np")]


def _between(c: str, order: str):
    pv, pp, nv, np_ = (F.col(f"_{kind}_{c}") for kind in ("pv", "pp", "nv", "np"))
    step = (F.col(order) - pp).cast("double") / (np_ - pp).cast("double")
    return pv + (nv - pv) * step


def interpolate_linear(df: DataFrame, key: list[str], order: str, cols: list[str],
                       block: int | None = None) -> DataFrame:
    """Fill every gap linearly by position; ends take the nearest known value.

    Known values are unchanged and an all-null series stays null. Output
    measures are doubles. Series too long for a task are cut into blocks of
    ``block`` positions; this reads ``df`` twice and changes no value.
    """
    a = _anchors(df, key, order, cols, block)
    filled = {}
    for c in cols:
        pp, np_ = F.col(f"_pp_{c}"), F.col(f"_np_{c}")
        filled[c] = F.coalesce(
            F.col(c).cast("double"),
            F.when(pp.isNotNull() & np_.isNotNull(), _between(c, order))
            .when(pp.isNotNull(), F.col(f"_pv_{c}"))
            .otherwise(F.col(f"_nv_{c}")),
        )
    return a.withColumns(filled).drop(*_helpers(cols))


def interpolate_limited(df: DataFrame, key: list[str], order: str, cols: list[str],
                        limit: int, block: int | None = None) -> DataFrame:
    """Fill a gap only up to ``limit`` positions after the last known value.

    Within the limit the value lies on the line to the next known value, or
    repeats the last one when there is none; leading gaps stay null. ``block`` is
    as of ``interpolate_linear``.
    """
    a = _anchors(df, key, order, cols, block)
    filled = {}
    for c in cols:
        pp, np_ = F.col(f"_pp_{c}"), F.col(f"_np_{c}")
        reach = pp.isNotNull() & ((F.col(order) - pp) <= limit)
        filled[c] = F.coalesce(
            F.col(c).cast("double"),
            F.when(reach & np_.isNotNull(), _between(c, order)).when(reach, F.col(f"_pv_{c}")),
        )
    return a.withColumns(filled).drop(*_helpers(cols))


def spans(readings: DataFrame, key: list[str], order: str, cols: list[str], positions: int) -> DataFrame:
    """The stretch of positions from each reading to the next, with the known values around it.

    ``readings`` has the positions at which a series has a row, among 1 to ``positions``;
    the first stretch also holds what comes before it. Together the stretches of a series
    hold each position once, also if rows share one. Adds ``_from`` and ``_to``; ``order`` stays.
    """
    by = f"OVER (PARTITION BY {', '.join(f'`{k}`' for k in key)} ORDER BY `{order}`)"
    up = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    known = readings.withColumns({f"_at_{c}": F.when(F.col(c).isNotNull(), F.col(order)) for c in cols})
    found = {"_from": F.expr(f"if(lag(`{order}`) {by} IS NULL, 1, `{order}`)"),
             "_to": F.expr(f"coalesce(lead(`{order}`) {by} - 1, {positions})")}
    for c in cols:
        found[f"_pv_{c}"] = F.last(F.col(c).cast("double"), ignorenulls=True).over(up)
        found[f"_pp_{c}"] = F.last(f"_at_{c}", ignorenulls=True).over(up)
        found[f"_nv_{c}"] = F.expr(f"lead(CAST(`{c}` AS DOUBLE)) IGNORE NULLS {by}")
        found[f"_np_{c}"] = F.expr(f"lead(`_at_{c}`) IGNORE NULLS {by}")
    return known.withColumns(found).where("_from <= _to").drop(*cols, *[f"_at_{c}" for c in cols])


def cut_spans(stretches: DataFrame, length: int) -> DataFrame:
    """Cut the stretches where blocks of ``length`` positions end; adds ``_block``."""
    first, last = F.expr(f"(_from - 1) div {length}"), F.expr(f"(_to - 1) div {length}")
    cut = stretches.withColumn("_block", F.explode(F.sequence(first, last)))
    return cut.withColumns({"_from": F.greatest("_from", F.col("_block") * length + 1),
                            "_to": F.least("_to", (F.col("_block") + 1) * length)})


def fill_spans(stretches: DataFrame, order: str, cols: list[str], limit: int | None = None) -> DataFrame:
    """Every position of the stretches, with the values of ``interpolate_linear``.

    With ``limit``, with those of ``interpolate_limited``.
    """
    rows = stretches.drop(order).withColumn(order, F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")
    filled = {}
    for c in cols:
        pv, pp, nv, np_ = (F.col(f"_{kind}_{c}") for kind in ("pv", "pp", "nv", "np"))
        after = F.when(F.col(order) == pp, pv)
        if limit is not None:
            reach = (F.col(order) > pp) & ((F.col(order) - pp) <= limit)
            filled[c] = after.when(reach & np_.isNotNull(), _between(c, order)).when(reach, pv)
        else:
            # Before the first reading, the nearest value is its own or the next one.
            filled[c] = after.when((F.col(order) > pp) & np_.isNotNull(), _between(c, order)).otherwise(F.coalesce(pv, nv))
    return rows.withColumns(filled).drop(*_helpers(cols))
