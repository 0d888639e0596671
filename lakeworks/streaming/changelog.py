"""The running-extremes changelog of a stream.

Every micro-batch is scanned like a batch log, in chunks, so a hot key's messages never meet in one
task.  The scan continues from a small table of each key's maximum, minimum and number of changes after
the batch before.  That table and the changes are kept by batch number, and a retried batch writes equal
rows again, which the reader drops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.operators.changelog import extremes_changelog
from lakeworks.operators.staging import staged


def changelog_each_batch(readings: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, folder: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the changes ``(*keys, seq, op, maxim, minim)`` of every batch under ``folder``.

    Batches follow each other in arrival order; the result equals the batch changelog when messages
    arrive in the order of ``order``.
    """
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = staged(batch.where(F.col(value).isNotNull()).select(*keys, *order, value), "changelog_batch")
        before = rows.sparkSession.read.parquet(f"{folder}/extremes/batch={batch_id - 1}").distinct() if batch_id else None
        changes = staged(extremes_changelog(rows, keys, order, value, start=before), "changelog_changes")
        changes.write.mode("append").parquet(f"{folder}/changes/batch={batch_id}")
        now = changes.select(*keys, "maxim", "minim", F.floor(F.col("seq") / 2).alias("changes"))
        now = now if before is None else now.unionByName(before)
        now.groupBy(*keys).agg(F.max("maxim").alias("maxim"), F.min("minim").alias("minim"), F.max("changes").alias("changes")) \
           .write.mode("append").parquet(f"{folder}/extremes/batch={batch_id}")

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The changes of all batches, each once."""
    return spark.read.parquet(f"{folder}/changes").drop("batch").distinct()
