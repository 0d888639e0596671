"""The message sink: rows published as JSON messages.

With a broker the messages go through Spark's ``kafka`` sink; offline they are written as
envelope files (``key, value, topic, partition, offset, timestamp, timestampType``) that the
file-stream form of the log reads.  Either way each row is sent by one write job, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.timeparts import day_of, hour_of, month_of, year_of
from lakeworks.functions.units import fahrenheit


def recorded_time_text(time: str = "time") -> Column:
    """A reading time ``yyyy-MM-ddTHH:mm`` as ``yyyy-MM-dd HH:mm:00``; null when it is not one."""
    t = F.col(time)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"),
                  F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 5), F.lit(":00")))


def reading_event_json(readings: DataFrame, generated_time: str) -> DataFrame:
    """One ``value`` per reading: JSON with both units, date parts, recorded and generation time.

    The generation time is a parameter, not the clock, so a re-run sends identical messages.
    """
    event = F.struct(
        F.col("latitude"), F.col("longitude"), F.col("temperature_2m").alias("temperature_c"),
        fahrenheit("temperature_2m").alias("temperature_f"), F.col("time"),
        year_of("time").alias("year"), month_of("time").alias("month"), day_of("time").alias("day"),
        hour_of("time").alias("hour"), recorded_time_text().alias("recorded_time"),
        F.lit(generated_time).alias("generated_time"))
    return readings.select(F.to_json(event).alias("value"))


def publish_messages(messages: DataFrame, path: str, topic: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Send a ``value`` column (plus an optional ``key``) as messages.

    ``fmt='kafka'`` writes to a broker (pass ``kafka.bootstrap.servers``); the default writes
    envelope files under ``path`` in one job, whose commit makes the publication all-or-nothing.
    Offsets number the messages of each output partition.
    """
    key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    if fmt == "kafka":
        w = messages.select(key.alias("key"), F.col("value").cast("binary").alias("value")).write.format("kafka")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.option("topic", topic).save()
        return
    env = messages.select(
        key.alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    env.write.mode("errorifexists").format(fmt).save(path)
