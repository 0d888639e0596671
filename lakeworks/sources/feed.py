"""The reading message log: topic envelopes with a JSON ``value``.

The log has the columns of a Kafka topic read by Spark (``key, value, topic, partition,
offset, timestamp, timestampType``).  Where a broker is reachable the same functions read it
with the ``kafka`` source; offline the log is a folder of Parquet envelope files, read either
as a batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.payload import decode_readings
from lakeworks.sources.tables import read_table

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# The order in which a later message replaces an earlier one for the same reading.
MESSAGE_ORDER = ("timestamp", "partition", "offset")


def read_feed(spark: SparkSession, data_dir: str, name: str = "reading_feed") -> DataFrame:
    """The message log as a batch table."""
    return read_table(spark, data_dir, name)


def feed_readings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (),
                  with_generated_time: bool = False, need_time: bool = True) -> DataFrame:
    """Every valid reading message of the log, resent and corrected ones included."""
    return decode_readings(read_feed(spark, data_dir), keep=keep, with_generated_time=with_generated_time, need_time=need_time)


def offset_range(feed: DataFrame, partition: int, start: int, end: int) -> DataFrame:
    """Messages of one partition with ``start <= offset < end``; ``end = -1`` means up to the latest.

    Both bounds are plain column predicates, so they reach the Parquet scan as pushed filters.
    """
    cond = (F.col("partition") == partition) & (F.col("offset") >= start)
    if end != -1:
        cond = cond & (F.col("offset") < end)
    return feed.where(cond)


def read_offset_range_kafka(spark: SparkSession, servers: str, topic: str, partition: int,
                            start: int, end: int) -> DataFrame:
    """The same bounded read against a broker (needs the Kafka connector on the class path)."""
    ending = "latest" if end == -1 else f'{{"{topic}":{{"{partition}":{end}}}}}'
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("assign", f'{{"{topic}":[{partition}]}}')
            .option("startingOffsets", f'{{"{topic}":{{"{partition}":{start}}}}}')
            .option("endingOffsets", ending).load())


def feed_stream(spark: SparkSession, source: str, glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """The message log as a stream, from the earliest message.

    ``fmt='parquet'`` streams envelope files from the folder ``source`` (``glob`` picks the
    files that belong to the log); ``fmt='kafka'`` subscribes to a topic and takes broker
    options such as ``kafka.bootstrap.servers``, ``subscribe`` and ``maxOffsetsPerTrigger``.
    """
    reader = spark.readStream
    if fmt == "kafka":
        reader = reader.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = reader.schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(source)
