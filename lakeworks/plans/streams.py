"""Streaming jobs over the reading message log, and the jobs that feed or publish it.

Each job reads ``reading_feed`` as a stream from its earliest message (an envelope file stream
offline; the same code takes a Kafka stream), drains what is available, stops, and returns the
sink's content as a batch DataFrame.  Production runs pass a processing-time trigger (the
landing jobs were scheduled every 120 seconds) instead of draining.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.payload import has_site, is_string, with_payload
from lakeworks.operators.changelog import extremes_changelog as changelog_of
from lakeworks.operators.staging import staged
from lakeworks.plans.feed import FEED_SQL as _FEED_SQL
from lakeworks.plans.weather import HOT_SITE, READING_SCHEMA, READINGS_SQL, deduped_readings, weather_readings
from lakeworks.session import run_jobs, work_dir
from lakeworks.sinks.log import publish_messages, reading_event_json
from lakeworks.sources.feed import MESSAGE_ORDER, feed_readings, feed_stream
from lakeworks.sources.lake import LakeTable, layout_key
from lakeworks.sources.tables import read_table
from lakeworks.streaming import jobs as J
from lakeworks.streaming.changelog import changelog_each_batch, read_changelog

FEED_FILES = "reading_feed.parque[t]"
PARTS_SCHEMA = READING_SCHEMA + ", year string, month string, day string, hour string"
WAREHOUSE_SCHEMA = ("latitude double, longitude double, year string, month string, day string, hour string, "
                    "temperature_c double, temperature_f double")


def reading_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log of ``data_dir`` as a stream from the earliest message.

    The path is a pattern, because a file stream takes a single file only as a match.
    """
    return feed_stream(spark, f"{data_dir.rstrip('/')}/{FEED_FILES}", max_files_per_trigger=max_files_per_trigger)


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = work_dir(spark, job)
    return root, f"{root}/_checkpoint"


def _land_restartable(spark: SparkSession, data_dir: str, job: str, fmt: str) -> str:
    """Land the decoded stream with date parts, run, stop and start again from the
    checkpoint."""
    root, ckpt = _paths(spark, job)
    for _ in range(2):
        rows = J.with_parts(J.decoded(reading_stream(spark, data_dir)))
        J.run_to_end(J.land(rows, f"{root}/out", ckpt, fmt=fmt))
    return f"{root}/out"


def read_landed(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A landed folder with its declared schema."""
    cols = [c.split(" ")[0] for c in PARTS_SCHEMA.split(", ")]
    return spark.read.schema(PARTS_SCHEMA).format(fmt).load(path).select(*cols)


def feed_land_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the reading stream into Parquet with date parts; a restart adds nothing twice."""
    return read_landed(spark, _land_restartable(spark, data_dir, "feed_land_parquet", "parquet"), "parquet")


def feed_land_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the reading stream as JSON lines with date parts."""
    return read_landed(spark, _land_restartable(spark, data_dir, "feed_land_json", "json"), "json")


def feed_land_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the reading stream into a catalog table with date parts and read its snapshot."""
    root, ckpt = _paths(spark, "feed_land_lake_table")
    name = f"landed_readings_{uuid.uuid4().hex[:10]}"
    LakeTable.create_empty(spark, name, f"{root}/table", PARTS_SCHEMA)
    for _ in range(2):
        rows = J.with_parts(J.decoded(reading_stream(spark, data_dir)))
        J.run_to_end(J.append_table(rows, name, ckpt))
    return spark.table(name)


def land_rate_limited(spark: SparkSession, log_dir: str | Sequence[str], max_files_per_trigger: int = 1,
                      glob: str | None = None) -> DataFrame:
    """Land a segmented message log as JSON lines, at most ``max_files_per_trigger`` segments per batch.

    With segments of at most 10,000 messages and one segment per trigger, no batch takes more
    than 10,000 messages (the broker form sets ``maxOffsetsPerTrigger`` instead).  A log in several
    folders has a stream for each, with its own checkpoint; they run side by side, because a small
    batch keeps only one core busy.
    """
    folders = [log_dir] if isinstance(log_dir, str) else list(log_dir)
    if not folders:
        return spark.createDataFrame([], PARTS_SCHEMA)
    paths = [_paths(spark, "feed_rate_limited_land") for _ in folders]

    def land(folder: str, root: str, ckpt: str) -> None:
        stream = feed_stream(spark, folder, glob=glob, max_files_per_trigger=max_files_per_trigger)
        J.run_to_end(J.land(J.with_parts(J.decoded(stream)), f"{root}/out", ckpt, fmt="json"))

    run_jobs([lambda f=f, p=p: land(f, *p) for f, p in zip(folders, paths)], max_workers=len(folders))
    return reduce(DataFrame.unionByName, [read_landed(spark, f"{root}/out", "json") for root, _ in paths])


def feed_monthly_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, min and max per site and month; the complete table is re-emitted each batch."""
    root, ckpt = _paths(spark, "feed_monthly_stats_stream")
    table = LakeTable.create_empty(spark, f"monthly_stats_{uuid.uuid4().hex[:10]}", f"{root}/table",
                                   "latitude double, longitude double, year string, month string, "
                                   "Measurements bigint, Min_Temp double, Max_Temp double")
    stats = J.stream_monthly_stats(J.decoded(reading_stream(spark, data_dir)))
    J.run_to_end(J.snapshot_each_batch(stats, table, ckpt))
    return table.read()


def feed_running_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous max and min of the hot desert site; updated rows are merged each batch."""
    root, ckpt = _paths(spark, "feed_running_extremes")
    table = LakeTable.create_empty(spark, f"running_extremes_{uuid.uuid4().hex[:10]}", f"{root}/table",
                                   "latitude double, longitude double, maxim double, minim double")
    ext = J.running_extremes(J.decoded(reading_stream(spark, data_dir)), HOT_SITE)
    J.run_to_end(J.merge_each_batch(ext, table, J.SITE_KEY, ckpt))
    return table.read()


WINDOW_KEY = ["latitude", "longitude", "year", "window_start"]


def tumbling_week_counts(spark: SparkSession, data_dir: str, watermark: str | None = None) -> DataFrame:
    """Readings per site, year and 7-day window of reading time; late messages still count.

    Without a ``watermark`` every window stays open (state grows with the windows); with one,
    windows older than the delay are finalised and evicted, and later messages are dropped.
    """
    root, ckpt = _paths(spark, "tumbling_week_counts")
    table = LakeTable.create_empty(spark, f"week_counts_{uuid.uuid4().hex[:10]}", f"{root}/table",
                                   "latitude double, longitude double, year string, window_start timestamp, "
                                   "window_end timestamp, readings bigint")
    counts = J.tumbling_counts(J.decoded(reading_stream(spark, data_dir)), "7 days", watermark)
    J.run_to_end(J.merge_each_batch(counts, table, WINDOW_KEY, ckpt))
    return table.read()


TWO_DAY_SCHEMA = ("latitude double, longitude double, year string, window_start timestamp, window_end timestamp, "
                  "maxc double, maxf double, minc double, minf double")


def tumbling_two_day_extremes(spark: SparkSession, data_dir: str, watermark: str | None = None) -> DataFrame:
    """Min and max in both units per site, year and 2-day window of generation time.

    ``watermark`` as in :func:`tumbling_week_counts`.
    """
    root, ckpt = _paths(spark, "tumbling_two_day_extremes")
    table = LakeTable.create_empty(spark, f"two_day_{uuid.uuid4().hex[:10]}", f"{root}/table", TWO_DAY_SCHEMA)
    ext = J.tumbling_extremes(J.decoded(reading_stream(spark, data_dir), with_generated_time=True), "2 days",
                              watermark)
    J.run_to_end(J.merge_each_batch(ext, table, WINDOW_KEY, ckpt))
    return table.read()


def feed_append_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the projected stream to a warehouse table; a restart with the same checkpoint adds nothing."""
    root, ckpt = _paths(spark, "feed_append_warehouse")
    name = f"warehouse_readings_{uuid.uuid4().hex[:10]}"
    LakeTable.create_empty(spark, name, f"{root}/table", WAREHOUSE_SCHEMA)
    for _ in range(2):
        rows = J.warehouse_projection(J.decoded(reading_stream(spark, data_dir)))
        J.run_to_end(J.append_table(rows, name, ckpt))
    return spark.table(name)


def fan_out(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """One stream to three routes, each with its own checkpoint: a projection folder (``raw``), a
    ``warehouse`` table and the 2-day ``windows``."""
    root = work_dir(spark, "feed_fan_out")
    name = f"fan_out_warehouse_{uuid.uuid4().hex[:10]}"
    LakeTable.create_empty(spark, name, f"{root}/warehouse", WAREHOUSE_SCHEMA)
    agg_table = LakeTable.create_empty(spark, f"fan_out_two_day_{uuid.uuid4().hex[:10]}", f"{root}/two_day",
                                       TWO_DAY_SCHEMA)
    projected = J.warehouse_projection(J.decoded(reading_stream(spark, data_dir)))
    queries = [
        J.land(projected, f"{root}/projection", f"{root}/_checkpoint_projection"),
        J.append_table(J.warehouse_projection(J.decoded(reading_stream(spark, data_dir))), name,
                       f"{root}/_checkpoint_warehouse"),
        J.merge_each_batch(J.tumbling_extremes(J.decoded(reading_stream(spark, data_dir), with_generated_time=True),
                                               "2 days"), agg_table, WINDOW_KEY, f"{root}/_checkpoint_two_day"),
    ]
    for q in queries:  # the three routes run side by side; wait for each to drain
        J.run_to_end(q)
    raw = spark.read.schema(WAREHOUSE_SCHEMA).parquet(f"{root}/projection")
    return {"raw": raw, "warehouse": spark.table(name), "windows": agg_table.read()}


def feed_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the stream to three sinks at once and return the raw projection."""
    return fan_out(spark, data_dir)["raw"]


def feed_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the deduped document readings, then fold every micro-batch of the stream in by key.

    The latest message per key wins (broker timestamp, partition, offset), whatever the batch
    boundaries; keys no message touches keep their initial value.
    """
    root, ckpt = _paths(spark, "feed_stream_merge")
    order = ["_rank", *MESSAGE_ORDER]
    month = layout_key(F.substring("time", 1, 7), "m").alias("month")
    initial = deduped_readings(spark, data_dir).select(
        *J.READING_COLS, F.lit(0).alias("_rank"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), month)
    table = LakeTable.create(spark, f"stream_merge_{uuid.uuid4().hex[:10]}", f"{root}/table", initial,
                             partition_by="month")
    for _ in range(2):
        batch = J.decoded(reading_stream(spark, data_dir), keep=MESSAGE_ORDER) \
                 .withColumn("_rank", F.lit(1)).withColumn("month", month)
        J.run_to_end(J.latest_wins_each_batch(batch, table, J.READING_KEY, ["temperature_2m"], order, ckpt))
    return table.read().select(*J.READING_COLS)


def feed_site_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed reading with the city and elevation of its site."""
    root, ckpt = _paths(spark, "feed_site_lookup_join")
    joined = J.lookup_join(J.decoded(reading_stream(spark, data_dir)), read_table(spark, data_dir, "weather_sites"))
    J.run_to_end(J.land(joined, f"{root}/out", ckpt))
    return spark.read.schema(READING_SCHEMA + ", city string, elevation double").parquet(f"{root}/out")


DECIMAL_MAPPING = [("latitude", "$.latitude", "decimal(38,18)"), ("longitude", "$.longitude", "decimal(38,18)"),
                   ("time", "$.time", "string"), ("temperature", "$.temperature_2m", "decimal(38,18)")]


def mapped_decimal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream through a JSON-path mapping with exact decimals."""
    root, ckpt = _paths(spark, "mapped_decimal_ingest")
    J.run_to_end(J.land(J.mapped(reading_stream(spark, data_dir), DECIMAL_MAPPING), f"{root}/out", ckpt))
    return spark.read.parquet(f"{root}/out")


def auto_ingest(spark: SparkSession, landing: str, schema: str, target: str, checkpoint: str) -> DataFrame:
    """Load every file that has arrived in ``landing`` since the last run into ``target`` exactly once."""
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    J.run_to_end(J.land(stream, target, checkpoint))
    return spark.read.schema(schema).parquet(target)


EVENT_SCHEMA = ("latitude double, longitude double, temperature_c double, temperature_f double, time string, "
                "year string, month string, day string, hour string, recorded_time string, generated_time string")
GENERATED_TIME = "2024-01-01 00:00:00"


def publish_reading_events(spark: SparkSession, data_dir: str, generated_time: str = GENERATED_TIME) -> DataFrame:
    """Publish every complete flattened reading as one JSON message, then decode what was sent."""
    root = work_dir(spark, "publish_reading_events")
    readings = weather_readings(spark, data_dir).where(F.col("time").isNotNull() & F.col("temperature_2m").isNotNull())
    publish_messages(reading_event_json(readings, generated_time), f"{root}/topic", topic="reading_events")
    sent = spark.read.parquet(f"{root}/topic")
    return sent.select(F.from_json(F.col("value").cast("string"), EVENT_SCHEMA).alias("m")).select("m.*")


def extremes_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running-extremes changelog produced by a stream over the message log."""

    root, ckpt = _paths(spark, "extremes_changelog_stream")
    readings = J.decoded(reading_stream(spark, data_dir), keep=MESSAGE_ORDER)
    J.run_to_end(changelog_each_batch(readings, J.SITE_KEY, list(MESSAGE_ORDER), "temperature_2m", root, ckpt))
    return read_changelog(spark, root)


def start_landing(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", every_seconds: int = 120) -> StreamingQuery:
    """Land any message stream (a topic, for example) with date parts, one batch per interval, until stopped."""
    return J.land(J.with_parts(J.decoded(stream)), path, checkpoint, fmt, {"processingTime": f"{every_seconds} seconds"})


def skipped_messages(messages: DataFrame) -> DataFrame:
    """The messages that the landing jobs skip, with the ``reason``.

    The reason comes from a generator of one row or none, so that the payload is parsed once.
    """
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    v = F.col("_payload")
    reason = (F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "empty")
              .when(~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), "not_json")
              .when(~has_site(v), "no_site")
              .when(~is_string(v, "$.time"), "no_time"))
    return with_payload(messages, "value", columns).select(*columns, F.explode(F.filter(F.array(reason), lambda r: r.isNotNull())).alias("reason"))


def start_dead_letters(stream: DataFrame, table: str, checkpoint: str, every_seconds: int | None = 120) -> StreamingQuery:
    """Append the messages that the landing jobs skip, with the reason, to a table.

    One batch per interval until stopped; without an interval, whatever there is, then stop.
    """
    trigger = {"processingTime": f"{every_seconds} seconds"} if every_seconds else None
    return J.append_table(skipped_messages(stream), table, checkpoint, trigger)


def feed_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that hold no reading, with the reason; a restart adds nothing twice."""
    root, ckpt = _paths(spark, "feed_dead_letters")
    name = f"dead_letters_{uuid.uuid4().hex[:10]}"
    LakeTable.create_empty(spark, name, f"{root}/table", "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, reason string")
    for _ in range(2):
        J.run_to_end(start_dead_letters(reading_stream(spark, data_dir), name, ckpt, every_seconds=None))
    return spark.table(name)


def extremes_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of each site's running maximum and minimum over the message log."""
    # written once: the scan reads the readings several times
    readings = staged(feed_readings(spark, data_dir, keep=MESSAGE_ORDER).where(F.col("temperature_2m").isNotNull()), "changelog_input")
    return changelog_of(readings, ["latitude", "longitude"], list(MESSAGE_ORDER), "temperature_2m")


_PARTS_SQL = ("nullif(substr(time, 1, 4), '') AS year, nullif(substr(time, 6, 2), '') AS month, "
              "nullif(substr(time, 9, 2), '') AS day, nullif(substr(time, 12, 5), '') AS hour")
FEED_LAND_PARQUET_SQL = f"WITH {_FEED_SQL} SELECT latitude, longitude, time, temperature_2m, {_PARTS_SQL} FROM feed"
FEED_LAND_JSON_SQL = FEED_LAND_PARQUET_SQL
FEED_LAND_LAKE_TABLE_SQL = FEED_LAND_PARQUET_SQL
FEED_MONTHLY_STATS_STREAM_SQL = f"""WITH {_FEED_SQL}
SELECT latitude, longitude, substr(time, 1, 4) AS year, substr(time, 6, 2) AS month,
       count(temperature_2m) AS Measurements, min(temperature_2m) AS Min_Temp, max(temperature_2m) AS Max_Temp
FROM feed GROUP BY ALL"""
FEED_RUNNING_EXTREMES_SQL = f"""WITH {_FEED_SQL}
SELECT latitude, longitude, max(temperature_2m) AS maxim, min(temperature_2m) AS minim
FROM feed WHERE latitude = 33.424999 AND longitude = -111.925003 GROUP BY ALL"""
_WAREHOUSE_SQL = (f"SELECT latitude, longitude, {_PARTS_SQL}, temperature_2m AS temperature_c, "
                  "(temperature_2m * 9 / 5) + 32.0 AS temperature_f FROM feed")
FEED_APPEND_WAREHOUSE_SQL = f"WITH {_FEED_SQL} {_WAREHOUSE_SQL}"
FEED_FAN_OUT_SQL = FEED_APPEND_WAREHOUSE_SQL
TUMBLING_WEEK_COUNTS_SQL = f"""WITH {_FEED_SQL},
timed AS (SELECT *, epoch(try_strptime(time, '%Y-%m-%dT%H:%M')) AS t FROM feed
          WHERE regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}'))
SELECT latitude, longitude, substr(time, 1, 4) AS year,
       make_timestamp(CAST(floor(t / 604800) * 604800 AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(floor(t / 604800) * 604800 + 604800 AS BIGINT) * 1000000) AS window_end,
       count(*) AS readings
FROM timed WHERE t IS NOT NULL GROUP BY ALL"""
TUMBLING_TWO_DAY_EXTREMES_SQL = f"""WITH {_FEED_SQL},
timed AS (SELECT *, epoch(try_strptime(generated_time, '%Y-%m-%d %H:%M:%S')) AS t,
                 (temperature_2m * 9 / 5) + 32.0 AS temperature_f FROM feed
          WHERE regexp_full_match(generated_time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}'))
SELECT latitude, longitude, substr(time, 1, 4) AS year,
       make_timestamp(CAST(floor(t / 172800) * 172800 AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(floor(t / 172800) * 172800 + 172800 AS BIGINT) * 1000000) AS window_end,
       max(temperature_2m) AS maxc, max(temperature_f) AS maxf, min(temperature_2m) AS minc, min(temperature_f) AS minf
FROM timed WHERE t IS NOT NULL GROUP BY ALL"""
FEED_SITE_LOOKUP_JOIN_SQL = f"""WITH {_FEED_SQL}
SELECT f.latitude, f.longitude, f.time, f.temperature_2m, s.city, s.elevation
FROM feed f LEFT JOIN weather_sites s ON f.latitude = s.latitude AND f.longitude = s.longitude"""
MAPPED_DECIMAL_INGEST_SQL = f"""WITH {_FEED_SQL}
SELECT CAST(json_extract_string(s, '$.latitude') AS DECIMAL(38,18)) AS latitude,
       CAST(json_extract_string(s, '$.longitude') AS DECIMAL(38,18)) AS longitude, time,
       TRY_CAST(json_extract_string(s, '$.temperature_2m') AS DECIMAL(38,18)) AS temperature
FROM feed"""
FEED_STREAM_MERGE_SQL = "WITH " + READINGS_SQL + f""",
deduped AS (
  SELECT latitude, longitude, time, arg_max(temperature_2m, (generationtime_ms, temperature_2m)) AS temperature_2m
  FROM readings WHERE time IS NOT NULL GROUP BY ALL),
{_FEED_SQL},
latest AS (
  SELECT latitude, longitude, time, arg_max(temperature_2m, ("timestamp", "partition", "offset")) AS temperature_2m
  FROM feed GROUP BY ALL)
SELECT coalesce(l.latitude, d.latitude) AS latitude, coalesce(l.longitude, d.longitude) AS longitude,
       coalesce(l.time, d.time) AS time,
       CASE WHEN l.time IS NOT NULL THEN l.temperature_2m ELSE d.temperature_2m END AS temperature_2m
FROM deduped d FULL OUTER JOIN latest l ON d.latitude = l.latitude AND d.longitude = l.longitude AND d.time = l.time"""
PUBLISH_READING_EVENTS_SQL = "WITH " + READINGS_SQL + """
SELECT latitude, longitude, temperature_2m AS temperature_c, (temperature_2m * 9 / 5) + 32.0 AS temperature_f, time,
       substr(time, 1, 4) AS year, substr(time, 6, 2) AS month, substr(time, 9, 2) AS day, substr(time, 12, 5) AS hour,
       substr(time, 1, 10) || ' ' || substr(time, 12, 5) || ':00' AS recorded_time,
       '2024-01-01 00:00:00' AS generated_time
FROM readings WHERE time IS NOT NULL AND temperature_2m IS NOT NULL"""
EXTREMES_CHANGELOG_SQL = f"""WITH {_FEED_SQL},
ordered AS (
  SELECT latitude, longitude, "timestamp", "partition", "offset",
         max(temperature_2m) OVER w AS run_max, min(temperature_2m) OVER w AS run_min,
         max(temperature_2m) OVER wp AS prev_max, min(temperature_2m) OVER wp AS prev_min,
         row_number() OVER (PARTITION BY latitude, longitude ORDER BY "timestamp", "partition", "offset") AS rn
  FROM feed WHERE temperature_2m IS NOT NULL
  WINDOW w AS (PARTITION BY latitude, longitude ORDER BY "timestamp", "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY latitude, longitude ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
events AS (
  SELECT *, rn = 1 OR run_max <> prev_max OR run_min <> prev_min AS emits FROM ordered),
numbered AS (
  SELECT *, sum(CASE WHEN rn = 1 THEN 0 ELSE 1 END) OVER (
              PARTITION BY latitude, longitude ORDER BY "timestamp", "partition", "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM events WHERE emits)
SELECT latitude, longitude, CAST(1 AS BIGINT) AS seq, '+I' AS op, run_max AS maxim, run_min AS minim FROM numbered WHERE rn = 1
UNION ALL
SELECT latitude, longitude, CAST(2 * k AS BIGINT) AS seq, '-U' AS op, prev_max AS maxim, prev_min AS minim FROM numbered WHERE rn > 1
UNION ALL
SELECT latitude, longitude, CAST(2 * k + 1 AS BIGINT) AS seq, '+U' AS op, run_max AS maxim, run_min AS minim FROM numbered WHERE rn > 1"""

EXTREMES_CHANGELOG_STREAM_SQL = EXTREMES_CHANGELOG_SQL

QUERIES = [
    "feed_dead_letters",
    "feed_land_parquet", "feed_land_json", "feed_land_lake_table", "feed_monthly_stats_stream",
    "feed_running_extremes", "tumbling_week_counts", "tumbling_two_day_extremes", "feed_append_warehouse",
    "feed_fan_out", "feed_stream_merge", "feed_site_lookup_join", "mapped_decimal_ingest",
    "publish_reading_events", "extremes_changelog", "extremes_changelog_stream",
]
