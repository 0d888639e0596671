"""Hourly series from a remote history service, one call per site.

The call itself is a function ``fetch(url) -> text`` passed in by the caller (the default
uses HTTP), so the same job runs against a real service, a mirror or a stand-in.  Calls run
inside ``mapInPandas`` tasks, a given number of them; together they space their calls by
``min_interval`` seconds on average to respect the service's rate limit.  A failed
call yields one row with its error instead of stopping the job.  Responses are written once
and read back, so the service is called once per site however many outputs follow.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.operators.series import flatten_series

#: Responses that a task holds at a time; one can have hundreds of kilobytes.
RESPONSES_TOGETHER = 16

RESPONSE_SCHEMA = "site_latitude double, site_longitude double, url string, body string, error string"

# Hourly history document returned by the service; the measure arrays run parallel to ``time``.
DOCUMENT_SCHEMA = ("latitude double, longitude double, generationtime_ms double, utc_offset_seconds int, "
                   "timezone string, timezone_abbreviation string, elevation double, "
                   "hourly struct<time: array<string>, {measures}>")


def http_fetch(url: str, timeout: float = 30.0) -> str:
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def _caller(fetch: Callable[[str], str], min_interval: float):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for sites in batches:
            for start in range(0, len(sites), RESPONSES_TOGETHER):
                batch = sites.iloc[start:start + RESPONSES_TOGETHER]
                bodies, errors = [], []
                for url in batch["url"]:
                    wait = min_interval - (time.monotonic() - last)
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    try:
                        bodies.append(fetch(url))
                        errors.append(None)
                    except Exception as exc:
                        bodies.append(None)
                        errors.append(f"{type(exc).__name__}: {exc}")
                yield batch[["site_latitude", "site_longitude", "url"]].assign(body=bodies, error=errors)
    return call


def fetch_responses(sites: DataFrame, url_template: str, start: str, end: str,
                    fetch: Callable[[str], str] = http_fetch, min_interval: float = 0.0, tasks: int = 16,
                    lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """One response row per distinct site with both coordinates; ``url_template`` takes
    ``{lat}``, ``{lng}``, ``{start}`` and ``{end}``.  ``tasks`` of them call at the same time."""
    requests = (sites.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
                .select(F.col(lat).alias("site_latitude"), F.col(lng).alias("site_longitude")).distinct())
    template = F.lit(url_template)
    url = F.replace(F.replace(F.replace(F.replace(template, F.lit("{lat}"), F.col("site_latitude").cast("string")),
                                        F.lit("{lng}"), F.col("site_longitude").cast("string")),
                              F.lit("{start}"), F.lit(start)), F.lit("{end}"), F.lit(end))
    return requests.withColumn("url", url).repartition(tasks).mapInPandas(_caller(fetch, min_interval * tasks), RESPONSE_SCHEMA)


def responses_to_readings(responses: DataFrame, measures: tuple[str, ...] = ("temperature_2m",)) -> DataFrame:
    """Expand each response document into hourly rows, keeping nulls; failed calls give one row
    with their error.  Coordinates are the response's own (nearby sites can collide)."""
    schema = DOCUMENT_SCHEMA.format(measures=", ".join(f"{m}: array<double>" for m in measures))
    docs = responses.select("site_latitude", "site_longitude", "error", F.from_json("body", schema).alias("d"))
    ok = docs.where(F.col("error").isNull() & F.col("d").isNotNull()).select(
        "site_latitude", "site_longitude", "d.latitude", "d.longitude", "d.hourly")
    arrays = {"time": "hourly.time", **{m: f"hourly.{m}" for m in measures}}
    readings = flatten_series(ok, ["site_latitude", "site_longitude", "latitude", "longitude"], arrays) \
        .withColumn("error", F.lit(None).cast("string"))
    bad = docs.where(F.col("error").isNotNull() | F.col("d").isNull()).select(
        "site_latitude", "site_longitude", F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), F.lit(None).cast("string").alias("time"),
        *[F.lit(None).cast("double").alias(m) for m in measures],
        F.coalesce("error", F.lit("response is not a history document")).alias("error"))
    return readings.unionByName(bad)


ship_with_tasks(__name__)
