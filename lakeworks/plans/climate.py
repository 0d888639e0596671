"""Jobs over the combined hourly series of the weather archive and the message log."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.operators.relational import join_lookup
from lakeworks.operators.series import latest_by_key
from lakeworks.operators.staging import staged
from lakeworks.plans.feed import FEED_SQL
from lakeworks.plans.weather import READING_KEY, READINGS_SQL, REAL_TIME, SITE_KEY, weather_readings
from lakeworks.session import work_dir
from lakeworks.sources.feed import MESSAGE_ORDER, feed_readings
from lakeworks.sources.lake import LakeTable
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)


def usable() -> Column:
    """The reading has a temperature and a real time of the form ``yyyy-MM-ddTHH:mm``."""
    real = F.col("time").rlike(REAL_TIME) & F.expr("try_to_date(substring(time, 1, 10), 'yyyy-MM-dd')").isNotNull()
    return F.coalesce(real & F.col("temperature_2m").isNotNull() & ~F.isnan("temperature_2m"), F.lit(False))


def climate_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature of every site and month, and how far it is from the month's mean over all years.

    Messages and archive documents are combined into one hourly series: the latest message wins, and
    without a message the latest document.  The series and the readings set aside become tables.
    """
    out = work_dir(spark, "climate_anomaly_report")
    messages = feed_readings(spark, data_dir, keep=MESSAGE_ORDER, need_time=False).withColumn("from_message", F.lit(True))
    documents = weather_readings(spark, data_dir, with_generation_time=True).withColumn("from_message", F.lit(False))
    readings = messages.unionByName(documents, allowMissingColumns=True).withColumn("usable", usable())
    run = uuid.uuid4().hex[:10]
    LakeTable.create(spark, f"quarantined_readings_{run}", f"{out}/quarantine", readings.where("NOT usable").drop("usable"))
    order = ["from_message", *MESSAGE_ORDER, "generationtime_ms", "temperature_2m"]
    series = LakeTable.create(spark, f"hourly_series_{run}", f"{out}/series",
                              latest_by_key(readings.where("usable"), READING_KEY, ["temperature_2m"], order)).read()
    monthly = series.groupBy(*SITE_KEY, F.substring("time", 1, 4).cast("int").alias("year"), F.substring("time", 6, 2).cast("int").alias("month")).agg(
        F.count("*").alias("hours"), F.avg("temperature_2m").alias("mean_temp"))
    monthly = monthly.withColumn("normal_temp", F.avg("mean_temp").over(Window.partitionBy(*SITE_KEY, "month")))
    named = join_lookup(monthly, read_table(spark, data_dir, "weather_sites"), SITE_KEY, ["city"])
    return named.select(*SITE_KEY, "year", "month", "city", "hours", "mean_temp", "normal_temp", (F.col("mean_temp") - F.col("normal_temp")).alias("anomaly"))


CLIMATE_ANOMALY_REPORT_SQL = "WITH " + FEED_SQL + ", " + READINGS_SQL + """,
together AS (
  SELECT latitude, longitude, time, temperature_2m, 1 AS rank, "timestamp" AS ts, "partition" AS p, "offset" AS o, 0.0 AS g FROM feed
  UNION ALL SELECT latitude, longitude, time, temperature_2m, 0, NULL, 0, 0, generationtime_ms FROM readings),
series AS (
  SELECT latitude, longitude, time, temperature_2m FROM together
  WHERE temperature_2m IS NOT NULL AND NOT isnan(temperature_2m) AND regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}')
    AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude, time
                             ORDER BY rank DESC, ts DESC, p DESC, o DESC, g DESC NULLS LAST, temperature_2m DESC) = 1),
monthly AS (
  SELECT latitude, longitude, CAST(time[1:4] AS INTEGER) AS year, CAST(time[6:7] AS INTEGER) AS month, count(*) AS hours, avg(temperature_2m) AS mean_temp
  FROM series GROUP BY ALL),
normals AS (SELECT *, avg(mean_temp) OVER (PARTITION BY latitude, longitude, month) AS normal_temp FROM monthly)
SELECT latitude, longitude, year, month, city, hours, mean_temp, normal_temp, mean_temp - normal_temp AS anomaly
FROM normals LEFT JOIN weather_sites USING (latitude, longitude)"""

FORECAST_YEAR = 2023
#: Pull of the seasonal terms toward zero, in readings: sites with few readings stay near their mean.
PULL = 0.5


def seasonal_terms() -> list[Column]:
    """One, the yearly and the daily course with two waves each, and how the daily course changes over the year."""
    day = F.dayofyear(F.to_date(F.substring("time", 1, 10))) + F.substring("time", 12, 2).cast("int") / 24
    hour = F.substring("time", 12, 2).cast("int") + F.substring("time", 15, 2).cast("int") / 60
    year_1, year_2 = (day * (2 * math.pi * k / 365.25) for k in (1, 2))
    day_1, day_2 = (hour * (2 * math.pi * k / 24) for k in (1, 2))
    waves = [f(x) for x in (year_1, year_2, day_1, day_2) for f in (F.cos, F.sin)]
    return [F.lit(1.0), *waves, *[f(year_1) * g(day_1) for f in (F.cos, F.sin) for g in (F.cos, F.sin)]]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def fit(products: pd.Series, sums: pd.Series) -> pd.Series:
    """Least-squares weights from the summed products of the terms (upper triangle) and with the temperature."""
    out = []
    for upper, right in zip(products, sums):
        n = len(right)
        left = np.zeros((n, n))
        left[np.triu_indices(n)] = upper
        left = left + np.triu(left, 1).T + np.diag([0.0] + [PULL] * (n - 1))
        out.append(np.linalg.solve(left, np.asarray(right, dtype=float)).tolist())
    return pd.Series(out)


def temperature_forecast_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each site's readings of 2023 from its yearly and daily course in the years before.

    Sums over all earlier readings fix each site's weights, so a site with very many readings costs one
    partial row per task.
    """
    latest = latest_by_key(feed_readings(spark, data_dir, keep=MESSAGE_ORDER).where(usable()), READING_KEY, ["temperature_2m"], list(MESSAGE_ORDER))
    terms = seasonal_terms()
    names = [f"t{i}" for i in range(len(terms))]
    series = staged(latest.select(*READING_KEY, "temperature_2m", F.substring("time", 1, 4).cast("int").alias("year"),
                                  *[t.alias(n) for t, n in zip(terms, names)]), "hourly_terms")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    learned = series.where(F.col("year") < FORECAST_YEAR).groupBy(*SITE_KEY).agg(
        F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products"),
        F.array(*[F.sum(F.col(a) * F.col("temperature_2m")) for a in names]).alias("sums"))
    weights = learned.select(*SITE_KEY, fit("products", "sums").alias("w"))
    predicted = sum((F.col("w")[i] * F.col(n) for i, n in enumerate(names)), F.lit(0.0))
    return series.where(F.col("year") == FORECAST_YEAR).join(weights, SITE_KEY).select(
        *READING_KEY, F.col("temperature_2m").alias("actual"), predicted.alias("predicted"))


QUERIES = ["climate_anomaly_report", "temperature_forecast_2023"]
