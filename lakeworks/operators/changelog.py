"""Changelog of running extremes: ``+I`` for a key's first value, then a ``-U``/``+U`` pair
each time the running maximum rises or the running minimum falls.

The running extremes are a prefix scan per key.  A plain window over each key would put a hot
key's whole history into one task, so the scan is done in two levels: rows are cut into
chunks (key and a time bucket of the order column), each chunk is scanned on its own, and the
extremes of all earlier chunks of the key come from a small window over per-chunk summaries.
The sequence numbers are built the same way, from per-chunk event counts, so no task ever
holds more than one chunk of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extremes_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       chunk: str = "hour", names: tuple[str, str] = ("maxim", "minim"), start: DataFrame | None = None) -> DataFrame:
    """Rows ``(*keys, seq, op, maxim, minim)``; ``order[0]`` must be a timestamp used for chunking.

    ``chunk`` is a ``date_trunc`` unit: it bounds the rows one task scans.  ``start`` continues an
    earlier changelog: its maximum, minimum and number of ``changes`` per key.
    """
    keys, order = list(keys), list(order)
    hi, lo = names
    rows = df.where(F.col(value).isNotNull()).select(*keys, *order, value) \
             .withColumn("_chunk", F.date_trunc(chunk, F.col(order[0])))
    ck = [*keys, "_chunk"]

    # Level 1: extremes of every chunk, then of all earlier chunks of the same key.
    summary = rows.groupBy(*ck).agg(F.max(value).alias("_cmax"), F.min(value).alias("_cmin"))
    if start is not None:  # as a chunk before all others
        begun = F.lit("0001-01-01").cast("timestamp").alias("_chunk")
        summary = summary.unionByName(start.select(*keys, begun, F.col(hi).alias("_cmax"), F.col(lo).alias("_cmin")))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*ck, F.max("_cmax").over(earlier).alias("_pmax"),
                             F.min("_cmin").over(earlier).alias("_pmin"))

    # Level 2: the running extremes inside each chunk, seeded with the earlier chunks.
    within = Window.partitionBy(*ck).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.join(summary, on=ck, how="inner").select(
        *ck, *order,
        F.greatest(F.col("_pmax"), F.max(value).over(upto)).alias("_run_max"),
        F.least(F.col("_pmin"), F.min(value).over(upto)).alias("_run_min"),
        F.greatest(F.col("_pmax"), F.max(value).over(before)).alias("_prev_max"),
        F.least(F.col("_pmin"), F.min(value).over(before)).alias("_prev_min"))
    first = F.col("_prev_max").isNull()
    changed = (F.col("_run_max") != F.col("_prev_max")) | (F.col("_run_min") != F.col("_prev_min"))
    events = scanned.where(first | changed).withColumn("_change", (~first).cast("int"))

    # Sequence numbers: changes in earlier chunks plus the rank among this chunk's changes.
    counts = events.groupBy(*ck).agg(F.sum("_change").alias("_n"))
    if start is not None:
        counts = counts.unionByName(start.select(*keys, begun, F.col("changes").alias("_n")))
    counts = counts.select(*ck, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank_in_chunk = F.sum("_change").over(Window.partitionBy(*ck).orderBy(*order)
                                          .rowsBetween(Window.unboundedPreceding, 0))
    numbered = events.join(counts, on=ck, how="inner") \
                     .withColumn("_k", F.col("_before") + rank_in_chunk)

    k = F.col("_k").cast("bigint")
    out = F.when(first, F.array(F.struct(F.lit(1).cast("bigint").alias("seq"), F.lit("+I").alias("op"),
                                         F.col("_run_max").alias(hi), F.col("_run_min").alias(lo)))) \
           .otherwise(F.array(
               F.struct((2 * k).alias("seq"), F.lit("-U").alias("op"), F.col("_prev_max").alias(hi),
                        F.col("_prev_min").alias(lo)),
               F.struct((2 * k + 1).alias("seq"), F.lit("+U").alias("op"), F.col("_run_max").alias(hi),
                        F.col("_run_min").alias(lo))))
    return numbered.select(*keys, F.inline(out))
