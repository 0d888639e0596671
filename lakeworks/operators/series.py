"""Time-series shaping: flattening parallel arrays and choosing one reading per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_series(df: DataFrame, keep: Sequence[str], arrays: dict[str, str]) -> DataFrame:
    """Zip parallel arrays by position into one row per position.

    ``arrays`` maps output column names to array expressions (for example
    ``{"time": "hourly.time"}``).  The row count per input row is the length of the longest
    array; shorter or missing arrays give null at the positions they lack.  A row whose arrays
    are all null or empty gives no rows.  Runs as a ``Generate`` inside the scan stage, with no
    shuffle.
    """
    names = list(arrays)
    zipped = F.arrays_zip(*[F.coalesce(F.col(expr), F.array()).alias(name) for name, expr in arrays.items()])
    return (df.select(*[F.col(k) for k in keep], F.inline(zipped))
              .select(*keep, *names))


def latest_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is greatest in ``order`` (compared left to right).

    Uses ``max_by`` over a struct of the order columns, which Spark aggregates partially on
    each map task before the shuffle, so a key with many rows never gathers them in one task.
    Null values of the winning row stay null.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    packed = F.struct(*[F.col(c) for c in values])
    return (df.groupBy(*keys)
              .agg(F.max_by(packed, ordering).alias("_winner"))
              .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in values]))
