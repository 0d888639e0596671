"""Jobs that pull hourly series from remote history services for every site of the master.

The service call is injected (``fetch``), the URL templates are parameters; see
:mod:`lakeworks.sources.fetch`.  Responses are written once to the work folder before they
are expanded, so a service is never called twice for the same site in one run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import work_dir
from lakeworks.sinks.files import sink_parquet
from lakeworks.sources.fetch import fetch_responses, http_fetch, responses_to_readings
from lakeworks.sources.tables import read_table

AIR_MEASURES = ("pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone")


def fetch_weather_series(spark: SparkSession, data_dir: str, url_template: str, start: str, end: str,
                         fetch: Callable[[str], str] = http_fetch, min_interval: float = 0.0) -> DataFrame:
    """Hourly temperatures of every site between ``start`` and ``end`` (``yyyy-MM-dd``), one call per site."""
    out = work_dir(spark, "fetch_weather_series")
    sites = read_table(spark, data_dir, "weather_sites")
    sink_parquet(fetch_responses(sites, url_template, start, end, fetch, min_interval), f"{out}/responses")
    readings = responses_to_readings(spark.read.parquet(f"{out}/responses"))
    sink_parquet(readings, f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def fetch_air_quality_series(spark: SparkSession, data_dir: str, air_url_template: str, weather_url_template: str,
                             start: str, end: str, fetch: Callable[[str], str] = http_fetch,
                             min_interval: float = 0.0) -> DataFrame:
    """Hourly air quality and temperature of every site, written together as long readings
    ``(latitude, longitude, time, measure, value, error)``."""
    out = work_dir(spark, "fetch_air_quality_series")
    sites = read_table(spark, data_dir, "weather_sites")
    sink_parquet(fetch_responses(sites, air_url_template, start, end, fetch, min_interval), f"{out}/air")
    sink_parquet(fetch_responses(sites, weather_url_template, start, end, fetch, min_interval), f"{out}/weather")
    air = responses_to_readings(spark.read.parquet(f"{out}/air"), AIR_MEASURES)
    weather = responses_to_readings(spark.read.parquet(f"{out}/weather"))

    def long(df: DataFrame, measures) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
        return df.select("latitude", "longitude", "time", "error", F.inline(pairs))

    both = long(air, AIR_MEASURES).unionByName(long(weather, ("temperature_2m",)))
    sink_parquet(both.select("latitude", "longitude", "time", "measure", "value", "error"), f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")
