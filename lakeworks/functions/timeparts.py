"""Date parts of ``yyyy-MM-ddTHH:mm`` reading times, kept as text, and parsed event times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(time: str | Column) -> Column:
    """Characters 1-4 of a reading time (null for null, fewer characters when short)."""
    return F.substring(_col(time), 1, 4)


def month_of(time: str | Column) -> Column:
    """Characters 6-7 of a reading time."""
    return F.substring(_col(time), 6, 2)


def day_of(time: str | Column) -> Column:
    """Characters 9-10 of a reading time."""
    return F.substring(_col(time), 9, 2)


def hour_of(time: str | Column) -> Column:
    """Characters 12-16 of a reading time: the hour as ``HH:mm``."""
    return F.substring(_col(time), 12, 5)


def _null_if_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def time_parts(df: DataFrame, time: str = "time", parts: tuple[str, ...] = ("year", "month", "day", "hour")) -> DataFrame:
    """Append text ``year``, ``month``, ``day`` and ``hour`` (``HH:mm``) columns cut from ``time``.

    A part beyond the end of a short time is null rather than an empty string.
    """
    makers = {"year": year_of, "month": month_of, "day": day_of, "hour": hour_of}
    return df.withColumns({p: _null_if_empty(makers[p](time)) for p in parts})


def parse_utc(text: str | Column, fmt: str) -> Column:
    """Parse ``text`` with ``fmt`` as a UTC instant, whatever the session time zone; null if it does not parse."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+0000")), F.lit(fmt + "Z"))


def reading_timestamp(time: str | Column) -> Column:
    """A reading time ``yyyy-MM-ddTHH:mm`` as a UTC timestamp, null when it does not parse."""
    return parse_utc(time, READING_TIME_FORMAT)


def event_timestamp(df: DataFrame, time: str = "time", name: str = "recorded_time") -> DataFrame:
    """Append the parsed reading time as a timestamp column."""
    return df.withColumn(name, reading_timestamp(time))
