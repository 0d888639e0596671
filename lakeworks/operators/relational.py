"""Point lookups, top rows, row counts of tables and the dimension lookup join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_points(df: DataFrame, key: dict[str, object], time: str, times: Sequence[str]) -> DataFrame:
    """Rows of one key at a list of times, ordered by time.  Both predicates reach the scan."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in key.items()])
    return df.where(cond & F.col(time).isin(list(times))).orderBy(time)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a sort; planned as a per-partition top-k and a final merge."""
    return df.orderBy(*order).limit(k)


def table_census(tables: dict[str, DataFrame], name: str = "table_name", count: str = "row_count") -> DataFrame:
    """One ``(name, row count)`` row per table, each count a separate aggregate over its table."""
    parts = [df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(n).alias(name), count)
             for n, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def join_lookup(facts: DataFrame, dim: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left join facts to a dimension on equal keys, adding ``cols``; no match gives null.

    The dimension is reduced to one row per key first, so a repeated dimension key can never
    multiply facts.  No broadcast is forced: adaptive execution measures the dimension at run
    time and broadcasts it only when it is below the broadcast threshold, otherwise it falls
    back to a sort-merge join.
    """
    one_per_key = dim.groupBy(*keys).agg(*[F.first(c).alias(c) for c in cols])
    return facts.join(one_per_key, on=list(keys), how="left")
