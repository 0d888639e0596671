"""Dataset comparison: full outer join on keys, cell rows, summaries and count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import value_text


def join_full_outer(left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str = "_r") -> DataFrame:
    """Full outer join on a key list; keys appear once, other right columns get ``suffix``.

    Presence flags ``_in_left`` and ``_in_right`` tell a missing row from a row of nulls.
    """
    l = left.withColumn("_in_left", F.lit(True))
    r = right.select(*keys, *[F.col(c).alias(c + suffix) for c in right.columns if c not in keys]) \
             .withColumn("_in_right", F.lit(True))
    j = l.join(r, on=list(keys), how="full_outer")
    return j.withColumns({"_in_left": F.coalesce("_in_left", F.lit(False)),
                          "_in_right": F.coalesce("_in_right", F.lit(False))})


def dataset_diff(left: DataFrame, right: DataFrame, keys: Sequence[str], names: tuple[str, str],
                 sentinels: bool = True, keep_keys: bool = False) -> DataFrame:
    """One row per joined row and non-key column comparing the two values as text.

    With ``sentinels`` a missing value reads ``N/A`` on the left and ``N/A-R`` on the right and
    ``matches`` is plain text equality, so null against null is a mismatch.  Without it the
    values stay null and ``matches`` is null-safe equality.  The cell rows are produced by a
    single ``inline`` over an array of structs, inside the join's output stage.
    """
    compared = [c for c in left.columns if c not in keys and c in right.columns]
    j = join_full_outer(left.select(*keys, *compared), right.select(*keys, *compared), keys)
    cells = []
    for c in compared:
        lv, rv = value_text(F.col(c)), value_text(F.col(c + "_r"))
        if sentinels:
            lv, rv = F.coalesce(lv, F.lit("N/A")), F.coalesce(rv, F.lit("N/A-R"))
            match = lv == rv
        else:
            match = lv.eqNullSafe(rv)
        cells.append(F.struct(F.lit(names[0]).alias("leftDatasetName"), F.lit(names[1]).alias("rightDatasetName"),
                              F.lit(c).alias("columnName"), lv.alias("leftValue"), rv.alias("rightValue"),
                              match.alias("matches")))
    out = j.select(*([F.col(k) for k in keys] if keep_keys else []), F.inline(F.array(*cells)))
    return out


def diff_summary(left: DataFrame, right: DataFrame, cells: DataFrame) -> DataFrame:
    """Do the row counts agree, how many cells were compared, how many differ.

    Each input is counted by its own aggregate; the three one-row counts are stacked and
    folded into one row.
    """
    zero = F.lit(0).cast("bigint")
    parts = [
        left.agg(F.count(F.lit(1)).alias("n")).select(F.col("n").alias("l"), zero.alias("r"), zero.alias("c"), zero.alias("d")),
        right.agg(F.count(F.lit(1)).alias("n")).select(zero.alias("l"), F.col("n").alias("r"), zero.alias("c"), zero.alias("d")),
        cells.agg(F.count(F.lit(1)).alias("c"), F.count_if(~F.col("matches")).alias("d"))
             .select(zero.alias("l"), zero.alias("r"), "c", "d"),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (stacked.agg(F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"),
                        F.sum("c").alias("cells_compared"), F.sum("d").alias("cells_differing"))
                   .select("left_rows", "right_rows", (F.col("left_rows") == F.col("right_rows")).alias("counts_match"),
                           "cells_compared", "cells_differing"))


def reconcile_counts(first: DataFrame, second: DataFrame, keys: Sequence[str],
                     names: tuple[str, str] = ("rows_first", "rows_second")) -> DataFrame:
    """Row counts of two copies per key side by side, zero where a copy lacks the key."""
    a = first.groupBy(*keys).agg(F.count(F.lit(1)).alias(names[0]))
    b = second.groupBy(*keys).agg(F.count(F.lit(1)).alias(names[1]))
    j = a.join(b, on=[a[k].eqNullSafe(b[k]) for k in keys], how="full_outer")
    out = j.select(*[F.coalesce(a[k], b[k]).alias(k) for k in keys],
                   F.coalesce(a[names[0]], F.lit(0)).alias(names[0]),
                   F.coalesce(b[names[1]], F.lit(0)).alias(names[1]))
    return out.withColumn("equal", F.col(names[0]) == F.col(names[1]))
