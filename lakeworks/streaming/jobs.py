"""Reusable streaming building blocks: decode, land, aggregate, window, merge and fan out."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.payload import decode_readings, reading_is_valid, with_payload
from lakeworks.functions.timeparts import parse_utc, reading_timestamp, time_parts, year_of
from lakeworks.functions.units import fahrenheit
from lakeworks.operators.aggregate import monthly_stats
from lakeworks.sources.lake import LakeTable

READING_COLS = ["latitude", "longitude", "time", "temperature_2m"]
READING_KEY = ["latitude", "longitude", "time"]
SITE_KEY = ["latitude", "longitude"]
PARTS = ["year", "month", "day", "hour"]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------- projections

def decoded(stream: DataFrame, keep: Sequence[str] = (), with_generated_time: bool = False) -> DataFrame:
    """Valid readings of a message stream (the same rule as in batch)."""
    return decode_readings(stream, keep=tuple(keep), with_generated_time=with_generated_time)


def with_parts(readings: DataFrame) -> DataFrame:
    """Readings plus text ``year``, ``month``, ``day`` and ``hour`` (``HH:mm``)."""
    return time_parts(readings).select(*READING_COLS, *PARTS)


def warehouse_projection(readings: DataFrame) -> DataFrame:
    """The warehouse row: site, date parts and the temperature in both units."""
    t = time_parts(readings)
    return t.select("latitude", "longitude", *PARTS, F.col("temperature_2m").alias("temperature_c"),
                    fahrenheit("temperature_2m").alias("temperature_f"))


# --------------------------------------------------------------------------- sinks

def land(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None,
         partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to files; the file sink's commit log makes every row land exactly once."""
    w = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, trigger).start(path)


def append_table(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a catalog table (exactly once; a new checkpoint appends everything again)."""
    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).toTable(table)


def snapshot_each_batch(stream: DataFrame, table: LakeTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """For complete-mode aggregates: each batch's whole result becomes the table's new snapshot.

    Every batch writes a new folder and the table is repointed at it, so nothing is
    overwritten while it may be read, and a retried batch simply publishes the same result.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)

    w = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, trigger).start()


def merge_each_batch(stream: DataFrame, table: LakeTable, keys: Sequence[str], checkpoint: str,
                     order: Sequence[str] | None = None, output_mode: str = "update",
                     trigger: dict | None = None) -> StreamingQuery:
    """Upsert every micro-batch into ``table`` by ``keys`` (the greatest row in ``order`` per key wins).

    Merging by key makes a retried batch harmless.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.merge(batch, keys, order=order)
        finally:
            batch.unpersist()

    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, trigger).start()


def latest_wins_each_batch(stream: DataFrame, table: LakeTable, keys: Sequence[str], values: Sequence[str],
                           order: Sequence[str], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep, per key, the row greatest in ``order`` across all batches so far.

    The table carries the order columns of the row it holds, and every batch is folded in with
    the same ``max_by`` rule, so the result does not depend on how the stream was cut into
    batches, on the order batches arrive in, or on retries.  On a partitioned table only the
    partitions a batch touches are rewritten.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice: once for the partitions it touches, once to fold it in
        try:
            table.fold_latest(batch, keys, values, order)
        finally:
            batch.unpersist()

    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, trigger).start()


# --------------------------------------------------------------------------- aggregates

def stream_monthly_stats(readings: DataFrame) -> DataFrame:
    """Running count, min and max of non-null temperatures per site, year and month."""
    return monthly_stats(readings, SITE_KEY, names=("Measurements", "Min_Temp", "Max_Temp"))


def running_extremes(readings: DataFrame, site: tuple[float, float]) -> DataFrame:
    """Running max and min temperature of one site."""
    one = readings.where((F.col("latitude") == F.lit(site[0])) & (F.col("longitude") == F.lit(site[1])))
    return one.groupBy(*SITE_KEY).agg(F.max("temperature_2m").alias("maxim"), F.min("temperature_2m").alias("minim"))


def tumbling_counts(readings: DataFrame, size: str, watermark: str | None = None) -> DataFrame:
    """Readings per site, year and tumbling window of reading time (epoch-aligned, ``[start, end)``)."""
    timed = readings.withColumn("event_time", reading_timestamp("time")).where(F.col("event_time").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    g = timed.groupBy(*SITE_KEY, year_of("time").alias("year"), F.window("event_time", size).alias("w"))
    return g.agg(F.count(F.lit(1)).alias("readings")).select(
        *SITE_KEY, "year", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings")


def tumbling_extremes(readings: DataFrame, size: str, watermark: str | None = None) -> DataFrame:
    """Min and max in Celsius and Fahrenheit per site, year and window of generation time."""
    timed = (readings.withColumn("event_time", parse_utc("generated_time", "yyyy-MM-dd HH:mm:ss"))
             .where(F.col("event_time").isNotNull())
             .withColumn("temperature_f", fahrenheit("temperature_2m")))
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    g = timed.groupBy(*SITE_KEY, year_of("time").alias("year"), F.window("event_time", size).alias("w"))
    return g.agg(F.max("temperature_2m").alias("maxc"), F.max("temperature_f").alias("maxf"),
                 F.min("temperature_2m").alias("minc"), F.min("temperature_f").alias("minf")).select(
        *SITE_KEY, "year", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "maxc", "maxf", "minc", "minf")


def lookup_join(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Stream-static left join to the site master (one row per site), adding city and elevation."""
    one_per_site = sites.groupBy(*SITE_KEY).agg(F.first("city").alias("city"), F.first("elevation").alias("elevation"))
    return readings.join(one_per_site, on=SITE_KEY, how="left").select(*READING_COLS, "city", "elevation")


def mapped(stream: DataFrame, mapping: Sequence[tuple[str, str, str]], value: str = "value") -> DataFrame:
    """Valid reading messages projected by a ``(column, JSON path, type)`` mapping.

    Values are taken from the parsed payload with their exact JSON number text, so a decimal
    type keeps every digit the producer wrote.  As in :func:`decode_readings`, the payload is
    parsed once and the projection is a zero-or-one-row generator.
    """
    v = F.col("_payload")
    fields = F.struct(*[F.try_variant_get(v, path, typ).alias(name) for name, path, typ in mapping])
    return with_payload(stream, value, []).select(F.inline(F.when(reading_is_valid(v), F.array(fields))))


ForeachBatch = Callable[[DataFrame, int], None]


def merge_jdbc_each_batch(stream: DataFrame, url: str, target: str, staging: str, keys: Sequence[str],
                          order: Sequence[str], checkpoint: str, props: dict[str, str] | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Upsert every micro-batch into a database table through a staging table.

    Each batch is first reduced to its latest row per key (greatest in ``order``), so a
    retried batch merges the same rows again and leaves the same table.
    """
    from lakeworks.operators.merge import unique_source
    from lakeworks.sources.jdbc import merge_jdbc

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_jdbc(batch.sparkSession, unique_source(batch, keys, order), url, target, staging, keys, props).count()

    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, trigger).start()
