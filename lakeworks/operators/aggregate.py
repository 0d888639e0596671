"""Grouped summaries.  Every aggregate here is algebraic (count, min, max, sum, avg), so Spark
computes a partial aggregate on each map task and shuffles one row per group and task; a hot key
costs no more than any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.timeparts import month_of, year_of


def row_count(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_key(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_period(df: DataFrame, keys: Sequence[str], time: str = "time", grain: str = "month",
                    name: str = "count") -> DataFrame:
    """Rows per key and text period of a reading time (``year`` or ``year`` and ``month``)."""
    periods = [year_of(time).alias("year")]
    if grain == "month":
        periods.append(month_of(time).alias("month"))
    return df.groupBy(*keys, *periods).agg(F.count(F.lit(1)).alias(name))


def extremes_by_key(df: DataFrame, keys: Sequence[str | Column], value: str,
                    names: tuple[str, str] = ("min_temp", "max_temp")) -> DataFrame:
    """Min and max of ``value`` per key; nulls ignored, null when a key has no values."""
    return df.groupBy(*keys).agg(F.min(value).alias(names[0]), F.max(value).alias(names[1]))


def stats_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Min, max and arithmetic mean per key."""
    return df.groupBy(*keys).agg(F.min(value).alias("min_temp"), F.max(value).alias("max_temp"),
                                 F.avg(value).alias("avg_temp"))


def monthly_stats(df: DataFrame, keys: Sequence[str], time: str = "time", value: str = "temperature_2m",
                  names: tuple[str, str, str] = ("measurements", "min_temp", "max_temp")) -> DataFrame:
    """Count of non-null values, min and max per key, year and month of a reading time.

    Rows whose time is null form their own group with null year and month.
    """
    return (df.groupBy(*keys, year_of(time).alias("year"), month_of(time).alias("month"))
              .agg(F.count(value).alias(names[0]), F.min(value).alias(names[1]),
                   F.max(value).alias(names[2])))


def reaggregate(summary: DataFrame, keys: Sequence[str], low: str = "min_temp", high: str = "max_temp") -> DataFrame:
    """Coarsen a summary: minimum of the minimums and maximum of the maximums per key."""
    return summary.groupBy(*keys).agg(F.min(low).alias(low), F.max(high).alias(high))


def global_extremes(df: DataFrame, mins: dict[str, str], maxes: dict[str, str]) -> DataFrame:
    """One row of whole-table minimums and maximums; ``{output: column}`` for each side."""
    aggs = [F.min(c).alias(n) for n, c in mins.items()] + [F.max(c).alias(n) for n, c in maxes.items()]
    return df.agg(*aggs)


def groups_having(df: DataFrame, keys: Sequence[str | Column], value: str, op: str, limit: float,
                  name: str = "count") -> DataFrame:
    """Row count of each group whose maximum of ``value`` is ``op`` (``>`` or ``<``) ``limit``.

    The count covers all rows of a qualifying group, as the warehouse query wrote it.  Groups
    with no value drop out.
    """
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name), F.max(value).alias("_max"))
    cond = F.col("_max") > limit if op == ">" else F.col("_max") < limit
    return g.where(cond).drop("_max")


def threshold_hours(df: DataFrame, keys: Sequence[str | Column], value: str, op: str, limit: float,
                    name: str = "hours_above", total: str = "hours") -> DataFrame:
    """Per group, rows beyond a threshold (zero allowed) and all rows."""
    cond = F.col(value) > limit if op == ">" else F.col(value) < limit
    return df.groupBy(*keys).agg(F.count_if(cond).alias(name), F.count(F.lit(1)).alias(total))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples; nulls compare equal."""
    return df.select(*cols).distinct()


def distinct_sorted(df: DataFrame, expr: Column, name: str) -> DataFrame:
    return df.select(expr.alias(name)).where(F.col(name).isNotNull()).distinct().orderBy(name)


def find_duplicates(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Keys carried by two or more rows, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def calendar_extremes(df: DataFrame, date: str, low: str, high: str,
                      names: tuple[str, str] = ("min_tmin", "max_tmax")) -> DataFrame:
    """Lowest ``low`` and highest ``high`` per integer calendar year and month of a ``yyyy-MM-dd`` text.

    Dates that do not parse share one group with null year and month.
    """
    d = F.try_to_date(F.col(date), "yyyy-MM-dd")
    return (df.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
              .agg(F.min(low).alias(names[0]), F.max(high).alias(names[1])))
