"""Structured Streaming versions of the ingest and running-total jobs.

Sources are folders of Parquet files read in arrival order, up to
``FILES_PER_BATCH`` in one micro-batch. State, where a result needs any, lives in Spark's checkpointed state store and
no watermark is set, so late rows are never dropped; the state of a key is
bounded (versions of one reading, readings of one half-hour, regions of one
instant). Each micro-batch writes the keys it updated, with the batch id, to
its own folder of the sink; a batch replayed after a failure rewrites that
same folder, so nothing is counted twice. The current result is the last row
written per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid import config
from wattgrid.functions.text import is_metro
from wattgrid.functions.timefn import parse_offset_time, seasonal_key, slot_floor, whole_minutes_between
from wattgrid.operators.readings import READING_KEY, latest_versions
from wattgrid.plans.common import sql_with
from wattgrid.sources.schemas import LOAD_HISTORY, STATION_READINGS
from wattgrid.sources.tables import ingest_readings

FILES_PER_BATCH = 200


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def run_until_caught_up(updates: DataFrame, sink: str, checkpoint: str) -> None:
    """Process every file present in the source, then stop (restartable)."""
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """The last row written per key across all micro-batches."""
    rows = spark.read.parquet(sink)
    payload = [c for c in rows.columns if c not in key and c not in ("_batch", "batch_id")]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), F.col("_batch")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in payload])


def reading_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(STATION_READINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


# --------------------------------------------------------------------------- latest versions

def _latest_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        latest_versions(ingest_readings(batch).repartition(*READING_KEY)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def ingest_latest(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Run the latest-version stream over what has arrived; return the table so far.

    Each micro-batch adds the newest version that it has of every reading, and the table
    is the newest of those. A version carries its own arrival time, so the stream needs no
    state beyond its progress, which would grow with every reading that has ever come.
    """
    query = (
        reading_stream(spark, source).writeStream
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(_latest_writer(f"{state}/sink"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = spark.read.parquet(f"{state}/sink").select(*config.READING_COLUMNS)
    return latest_versions(versions.repartition(*READING_KEY))


# --------------------------------------------------------------------------- lateness counts

def late_counts_updates(stream: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Running per-station, per-day counts of readings and of late arrivals."""
    delay = whole_minutes_between("date", "received_at")
    late = (F.unix_micros("received_at") - F.unix_micros("date")) > int(late_hours * 3_600_000_000)
    return stream.groupBy("numer_sta", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_minutes"),
    )


def late_readings(spark: SparkSession, source: str, state: str) -> DataFrame:
    run_until_caught_up(late_counts_updates(reading_stream(spark, source)),
                        f"{state}/sink", f"{state}/checkpoint")
    return current(spark, f"{state}/sink", ["numer_sta", "day"])


# --------------------------------------------------------------------------- half-hour buckets

def _bucket_from_versions(batch: DataFrame) -> DataFrame:
    """Averages per slot from each slot's stored versions (latest per date wins).

    A row has all versions of its slot, so nothing is shuffled.
    """
    # In order of date and arrival, the last version of each date is the one before another date.
    ordered = batch.withColumn("versions", F.sort_array("versions"))
    last = lambda v, i: ~F.coalesce(F.get("versions", i + 1)["date"].eqNullSafe(v["date"]), F.lit(False))
    latest = ordered.select("numer_sta", "slot", F.filter("versions", last).alias("versions"))

    def mean(m: str):
        known = F.filter(F.transform("versions", lambda v: v[m].cast("double")), lambda x: x.isNotNull())
        return F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, x: total + x), F.size(known))

    return latest.select("numer_sta", "slot", F.size("versions").cast("bigint").alias("n_readings"),
                         *[mean(m).alias(m) for m in config.MEASURES])


def bucket_updates(stream: DataFrame) -> DataFrame:
    """Per station and slot, the set of reading versions seen so far.

    A correction adds a version; the averages are recomputed from the latest
    version of each date, so the older one no longer counts.
    """
    ingested = ingest_readings(stream, lookup=False).withColumn("slot", slot_floor("date"))
    version = F.struct("date", "received_at", *config.MEASURES)
    return ingested.groupBy("numer_sta", "slot").agg(F.collect_set(version).alias("versions"))


def _bucket_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = _bucket_from_versions(batch).withColumn("_batch", F.lit(batch_id).cast("long"))
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def bucket_stream(spark: SparkSession, source: str, state: str) -> DataFrame:
    query = (
        bucket_updates(reading_stream(spark, source)).writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(_bucket_writer(f"{state}/sink"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current(spark, f"{state}/sink", ["numer_sta", "slot"])


# --------------------------------------------------------------------------- national load

def national_updates(stream: DataFrame) -> DataFrame:
    """Per instant, the set of (region, load) pairs seen so far (repeats count once).

    Instants at which only metros have rows stay, with an empty set.
    """
    rows = stream.withColumn("ts", parse_offset_time("date")).filter(F.col("ts").isNotNull()).select(
        "ts", F.when(~is_metro("area"), F.struct("area", "load")).alias("of_region")
    )
    return rows.groupBy("ts").agg(F.collect_set("of_region").alias("loads"))


def _national_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "ts",
            F.aggregate("loads", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["load"], F.lit(0.0))).alias("load_sum"),
            F.size(F.filter("loads", lambda x: x["load"].isNotNull())).cast("long").alias("n_regions"),
            F.transform("loads", lambda x: x["area"]).alias("areas"),
            F.lit(batch_id).cast("long").alias("_batch"),
        )
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def national_stream(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Run the national-load stream; return national load per instant so far.

    The total is null unless every region seen in the stream has a load at
    that instant.
    """
    stream = spark.readStream.schema(LOAD_HISTORY).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(source)
    query = (
        national_updates(stream).writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(_national_writer(f"{state}/sink"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    cur = current(spark, f"{state}/sink", ["ts"])
    n_all = cur.select(F.explode("areas").alias("a")).select(F.count_distinct("a")).scalar()
    return cur.select(
        "ts", F.when(F.col("n_regions") == n_all, F.col("load_sum")).alias("national_load"), "n_regions"
    )



# --------------------------------------------------------------------------- load against expectation

def day_updates(stream: DataFrame) -> DataFrame:
    """Per area and UTC day, the set of (ts, load) pairs seen so far (repeats count once)."""
    rows = stream.withColumn("ts", parse_offset_time("date")).filter(F.col("ts").isNotNull())
    return rows.groupBy("area", F.to_date("ts").alias("day")).agg(F.collect_set(F.struct("ts", "load")).alias("loads"))


def day_deviations(days: DataFrame, expected: DataFrame) -> DataFrame:
    """How far each day's loads are from ``expected`` (area, seasonal key, estimated_load).

    ``deviation_pct`` compares the sums over the half-hours that have both values;
    ``worst_mw`` is the largest deviation in either direction, ``worst_ts`` its instant,
    the earliest on ties.
    """
    keys = list(seasonal_key("ts"))
    date = F.col("day").alias("_date")  # the seasonal key has a day of its own, the weekday
    rows = days.select("area", date, F.explode("loads").alias("l")).select("area", "_date", "l.ts", "l.load")
    rows = rows.withColumns(seasonal_key("ts")).join(expected, ["area", *keys], "left")
    off = F.col("load") - F.col("estimated_load")
    both = off.isNotNull()
    total = F.sum(F.when(both, F.col("estimated_load")))
    worst = F.max(F.when(both, F.struct(F.abs(off).alias("size"), (-F.unix_micros("ts")).alias("early"), off.alias("mw"), F.col("ts"))))
    return rows.groupBy("area", F.col("_date").alias("day")).agg(
        F.count("load").alias("n_loads"), F.count(off).alias("n_compared"),
        F.try_divide(100 * F.sum(off), total).alias("deviation_pct"), worst.alias("_worst"),
    ).select("area", "day", "n_loads", "n_compared", "deviation_pct", F.col("_worst.mw").alias("worst_mw"), F.col("_worst.ts").alias("worst_ts"))


def load_monitor(spark: SparkSession, source: str, state: str, expected: DataFrame) -> DataFrame:
    """Run the load stream over what has arrived; return each area's days so far beside what was expected.

    A late row changes its day again. ``expected`` should be stored, as every batch reads it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = day_deviations(batch, expected).withColumn("_batch", F.lit(batch_id).cast("long"))
        out.write.mode("overwrite").parquet(f"{state}/sink/batch_id={batch_id}")

    stream = spark.readStream.schema(LOAD_HISTORY).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(source)
    query = (
        day_updates(stream).writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current(spark, f"{state}/sink", ["area", "day"])


# The same figures over the whole tables.
LIVE_LOAD_MONITOR_SQL = sql_with("""
parsed AS (SELECT area, TRY_CAST(replace(date, ' ', 'T') AS TIMESTAMPTZ) AS ts, load FROM load_history),
old AS (SELECT area, TRY_CAST(replace(date, ' ', 'T') AS TIMESTAMPTZ) AS ts, load FROM load_archive),
keyed AS (
  SELECT DISTINCT area, ts, load, weekofyear(timezone('UTC', ts)) AS week, isodow(timezone('UTC', ts)) AS day,
         hour(timezone('UTC', ts)) AS hour, minute(timezone('UTC', ts)) AS minute
  FROM parsed WHERE ts IS NOT NULL
),
expected AS (
  SELECT area, weekofyear(timezone('UTC', ts)) AS week, isodow(timezone('UTC', ts)) AS day,
         hour(timezone('UTC', ts)) AS hour, minute(timezone('UTC', ts)) AS minute, avg(load) AS e
  FROM old GROUP BY ALL
),
compared AS (SELECT k.*, e.e, k.load - e.e AS off FROM keyed k LEFT JOIN expected e USING (area, week, day, hour, minute))
""") + """
SELECT area, CAST(timezone('UTC', ts) AS DATE) AS day, count(load) AS n_loads, count(off) AS n_compared,
       CASE WHEN sum(e) FILTER (WHERE off IS NOT NULL) <> 0 THEN 100 * sum(off) / sum(e) FILTER (WHERE off IS NOT NULL) END AS deviation_pct,
       arg_max(off, {'size': abs(off), 'early': -epoch_us(ts)}) FILTER (WHERE off IS NOT NULL) AS worst_mw,
       arg_max(ts, {'size': abs(off), 'early': -epoch_us(ts)}) FILTER (WHERE off IS NOT NULL) AS worst_ts
FROM compared GROUP BY 1, 2
"""


# DuckDB reference SQL of the late-arrival counts over the whole table.
STREAM_LATE_READINGS_SQL = """
SELECT numer_sta, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(date) > 86400000000) AS n_late,
       max(CAST(floor((epoch_us(received_at) - epoch_us(date)) / 60000000.0) AS BIGINT)) AS max_delay_minutes
FROM station_readings GROUP BY 1, 2
"""
