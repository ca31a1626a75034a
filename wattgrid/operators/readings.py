"""Weather-reading versions, validation and half-hour buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid import config
from wattgrid.functions.joins import broadcast_if_small
from wattgrid.functions.timefn import on_slot_grid, slot_floor, whole_minutes_between

READING_KEY = ["numer_sta", "date"]


def station_attributes(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per station with its text attributes (constant per station).

    Taken from a ``distinct`` (hash aggregation keyed on the text values, no
    string buffers), so the large input is never sorted; the final pick per
    station runs on the few distinct rows.
    """
    few = df.select("numer_sta", *cols).distinct()
    return few.groupBy("numer_sta").agg(*[F.max(c).alias(c) for c in cols])


def _text_columns(df: DataFrame, key: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name not in key and isinstance(f.dataType, T.StringType)]


def latest_versions(ingested: DataFrame, with_count: bool = False, key: list[str] = READING_KEY) -> DataFrame:
    """One row per (station, date): the version received last.

    Each numeric column is taken with its own ``max_by(value, received_at)``,
    so every aggregation buffer is fixed-width: Spark uses hash aggregation
    with a partial combine before the shuffle instead of sorting the readings.
    Rows equal in station, date and arrival time are copies, so ties are
    harmless. Text attributes (department, region) are constant per station
    and are joined back from a per-station table. ``key`` may name more columns that
    are constant per station, by which the rows are already dealt out.
    """
    text = _text_columns(ingested, key)
    numeric = [c for c in ingested.columns if c not in [*key, "received_at", *text]]
    source, extra = ingested, []
    if with_count:
        # Collapse exact copies first; then each row is one version.
        source = ingested.groupBy(*key, "received_at").agg(*[F.max(c).alias(c) for c in numeric])
        extra = [F.count(F.lit(1)).alias("n_versions")]
    latest = source.groupBy(*key).agg(
        F.max("received_at").alias("received_at"),
        *[F.max_by(c, "received_at").alias(c) for c in numeric],
        *extra,
    )
    if text:
        # One row per station: materialised, then broadcast after a size check.
        attrs = station_attributes(ingested, text).checkpoint()
        latest = latest.join(broadcast_if_small(attrs), "numer_sta", "left")
    return latest.select(*ingested.columns, *(["n_versions"] if with_count else []))


def classify_versions(raw: DataFrame, known_departments: DataFrame) -> DataFrame:
    """Each distinct (station, date, received_at) with its copies and status.

    Status is the first that applies: unknown_department, off_grid,
    superseded (a later version of the same station and date exists), ok.
    ``known_departments`` has one column ``CODDEP`` and is small.
    """
    # Dealt out once for the copies of a version and for the versions of a reading.
    dealt = raw.select(*READING_KEY, "received_at").repartition(*READING_KEY)
    versions = dealt.groupBy("numer_sta", "date", "received_at").agg(F.count(F.lit(1)).alias("n_copies"))
    attrs = station_attributes(raw, ["code_dep"]).checkpoint()
    versions = versions.join(broadcast_if_small(attrs), "numer_sta", "left")
    latest = F.max("received_at").over(Window.partitionBy(*READING_KEY))
    deps = broadcast_if_small(known_departments.select(F.col("CODDEP").alias("_dep")).distinct())
    out = versions.withColumn("_latest", latest).join(deps, F.col("code_dep") == F.col("_dep"), "left")
    status = (
        F.when(F.col("_dep").isNull(), F.lit("unknown_department"))
        .when(~on_slot_grid("date"), F.lit("off_grid"))
        .when(F.col("received_at") < F.col("_latest"), F.lit("superseded"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "numer_sta", "date", "received_at", "n_copies", status.alias("status"),
        whole_minutes_between("date", "received_at").alias("delay_minutes"),
    )


def bucket_readings(latest: DataFrame, measures=config.MEASURES,
                    minutes: int = config.SLOT_MINUTES) -> DataFrame:
    """Average each station's readings per slot, so off-grid readings count too."""
    slotted = latest.withColumn("slot", slot_floor("date", minutes))
    return slotted.groupBy("numer_sta", "slot").agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.avg(F.col(m).cast("double")).alias(m) for m in measures],
    )


def numeric_columns(schema: T.StructType, leave_out: set[str] = frozenset()) -> list[str]:
    """The names of a table's numeric columns, in order, without those to leave out."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in leave_out]


def measure_summary(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Readings, values, mean, minimum and maximum of every measure per ``keys``, one row each.

    NaN counts as missing. All measures are summed up in one aggregation, combined per task
    before the shuffle, and then turned into rows.
    """
    value = lambda m: F.nanvl(F.col(f"`{m}`").cast("double"), F.lit(None))
    totals = [F.struct(F.lit(m).alias("measure"), F.count(value(m)).alias("n_values"), F.avg(value(m)).alias("mean_value"),
                       F.min(value(m)).alias("min_value"), F.max(value(m)).alias("max_value")) for m in measures]
    wide = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_readings"), F.array(*totals).alias("_measures"))
    return wide.select(*keys, "n_readings", F.inline("_measures")).select(
        *keys, "measure", "n_readings", "n_values", "mean_value", "min_value", "max_value")
