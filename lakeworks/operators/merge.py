"""Upserts and deletes as snapshot transformations: old snapshot in, new snapshot out.

Formats with a native ``MERGE`` (Delta) use it through :class:`lakeworks.sources.lake.LakeTable`;
these functions give the same answer for any format by rewriting the snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.series import latest_by_key


def unique_source(source: DataFrame, keys: Sequence[str], order: Sequence[str] | None) -> DataFrame:
    """One source row per key: the greatest in ``order``.

    Without an order equal rows collapse, and different rows of one key are an error.  Rows with a
    null in their key match nothing and all stay.
    """
    values = [c for c in source.columns if c not in keys and c not in (order or ())]
    if order:
        return latest_by_key(source, keys, values, order)
    rows = source.select(*keys, *values).distinct()
    if not values:
        return rows
    keyless = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    apart = F.when(keyless, F.struct(*values)).alias("_apart")
    one = rows.groupBy(*keys, apart).agg(F.count("*").alias("_n"), F.any_value(F.struct(*values)).alias("_v"))
    conflict = F.raise_error(F.lit("different source rows for one key; give an order"))
    return one.withColumn("_v", F.when(F.col("_n") > 1, conflict).otherwise(F.col("_v"))).select(*keys, "_v.*")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str] | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Matched keys take the source's ``update_cols``, new keys are inserted, other rows stay.

    Null keys never match.  Presence flags (not ``coalesce``) decide which side a column
    comes from, so a matched null overwrites.  The source is reduced to one row per key by
    ``order`` (the greatest wins) before the merge.  Planned as one full outer join on the
    keys; adaptive execution splits skewed partitions.
    """
    src = unique_source(source, keys, order)
    non_keys = [c for c in target.columns if c not in keys]
    update = list(update_cols) if update_cols is not None else [c for c in non_keys if c in src.columns]
    t = target.withColumn("_t", F.lit(True))
    s = src.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in src.columns if c not in keys]) \
           .withColumn("_s", F.lit(True))
    j = t.join(s, on=list(keys), how="full_outer")
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif f"_s_{c}" in j.columns:
            out.append(F.when(in_t, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def merge_metrics(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows a merge would update (source keys present in the target) and insert (the others).

    A left join of the source keys to the distinct target keys, then one ``count_if`` each.
    """
    tk = target.select(*keys).distinct().withColumn("_hit", F.lit(True))
    j = source.select(*keys).join(tk, on=list(keys), how="left")
    return j.agg(F.count_if(F.col("_hit").isNotNull()).alias("rows_updated"),
                 F.count_if(F.col("_hit").isNull()).alias("rows_inserted"))


def merge_sequence(target: DataFrame, sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge several sources in order; on a key the later source wins.

    Instead of one merge per source, the sources are stacked with their rank and reduced to
    the highest-ranked row per key in one aggregate, then merged once.
    """
    ranked = [s.withColumn("_rank", F.lit(i)) for i, s in enumerate(sources)]
    stacked = ranked[0]
    for r in ranked[1:]:
        stacked = stacked.unionByName(r)
    return merge_upsert(target, stacked, keys, order=["_rank"])


def delete_where(target: DataFrame, predicate: Column | str) -> DataFrame:
    """Remove rows where the predicate is true; a null predicate keeps the row."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return target.where(~F.coalesce(p, F.lit(False)))
