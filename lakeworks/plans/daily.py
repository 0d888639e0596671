"""Jobs over daily station observation files (``station_days``).

Each row holds one whole file: a JSON array of daily objects.  The array is parsed once per
file into a VARIANT and exploded with its position; fields are typed only when their JSON type
fits (a missing key or a wrong type gives null).  Files are independent, so the work spreads
over as many tasks as there are file groups, and a file's elements are generated inside the
scan stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.payload import json_array_rows
from lakeworks.operators import aggregate as agg
from lakeworks.session import work_dir
from lakeworks.sinks.files import sink_parquet
from lakeworks.sources.lake import LakeTable, layout_key
from lakeworks.sources.tables import read_table

DAILY_FIELDS = ["awnd", "date", "prcp", "snow", "snwd", "tmax", "tmin"]


DAILY_TYPES = {"awnd": ("$.awnd", "double"), "date": ("$.date", "string"), "prcp": ("$.prcp", "double"),
               "snow": ("$.snow", "double"), "snwd": ("$.snwd", "double"), "tmax": ("$.tmax", "bigint"),
               "tmin": ("$.tmin", "bigint")}


def explode_daily(files: DataFrame, keep: tuple[str, ...] = ("station_id", "file_name")) -> DataFrame:
    """One row per object element of each file's JSON array, with its 0-based ``idx``."""
    return json_array_rows(files, "body", keep, DAILY_TYPES)


def daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily observation rows of every station file."""
    return explode_daily(read_table(spark, data_dir, "station_days"))


# DuckDB form of the daily rows, shared by the checking SQL below.
DAILY_SQL = """elems AS (
  SELECT station_id, file_name, g.i AS idx, json_extract(body, '$[' || g.i || ']') AS e
  FROM station_days,
       generate_series(0, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                               THEN CAST(json_array_length(body) AS BIGINT) ELSE 0 END - 1) AS g(i)),
daily AS (
  SELECT station_id, file_name, CAST(idx AS INTEGER) AS idx,
    CASE WHEN json_type(e, '$.awnd') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.awnd') AS DOUBLE) END AS awnd,
    CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN json_extract_string(e, '$.date') END AS date,
    CASE WHEN json_type(e, '$.prcp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.prcp') AS DOUBLE) END AS prcp,
    CASE WHEN json_type(e, '$.snow') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.snow') AS DOUBLE) END AS snow,
    CASE WHEN json_type(e, '$.snwd') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.snwd') AS DOUBLE) END AS snwd,
    CASE WHEN json_type(e, '$.tmax') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.tmax') AS BIGINT) END AS tmax,
    CASE WHEN json_type(e, '$.tmin') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.tmin') AS BIGINT) END AS tmin
  FROM elems WHERE json_type(e) = 'OBJECT')"""


def daily_observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per daily object of each station file, with its position in the file's array."""
    return daily_rows(spark, data_dir)


DAILY_OBSERVATION_ROWS_SQL = "WITH " + DAILY_SQL + " SELECT * FROM daily"


def daily_files_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily rows (station and the seven fields) as Parquet and read them back."""
    out = work_dir(spark, "daily_files_to_parquet")
    sink_parquet(daily_rows(spark, data_dir).select("station_id", *DAILY_FIELDS), out)
    return spark.read.parquet(out)


DAILY_FILES_TO_PARQUET_SQL = "WITH " + DAILY_SQL + " SELECT station_id, " + ", ".join(DAILY_FIELDS) + " FROM daily"


def daily_global_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table date range, lowest minimum and highest maximum."""
    return agg.global_extremes(daily_rows(spark, data_dir), {"first_date": "date", "lowest_tmin": "tmin"},
                               {"last_date": "date", "highest_tmax": "tmax"}) \
        .select("first_date", "last_date", "lowest_tmin", "highest_tmax")


DAILY_GLOBAL_EXTREMES_SQL = ("WITH " + DAILY_SQL + " SELECT min(date) AS first_date, max(date) AS last_date, "
                             "min(tmin) AS lowest_tmin, max(tmax) AS highest_tmax FROM daily")


def daily_calendar_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum and highest maximum per integer calendar year and month."""
    return agg.calendar_extremes(daily_rows(spark, data_dir), "date", "tmin", "tmax")


DAILY_CALENDAR_EXTREMES_SQL = "WITH " + DAILY_SQL + """
SELECT CAST(year(try_strptime(date, '%Y-%m-%d')) AS INTEGER) AS year,
       CAST(month(try_strptime(date, '%Y-%m-%d')) AS INTEGER) AS month,
       min(tmin) AS min_tmin, max(tmax) AS max_tmax
FROM daily GROUP BY ALL"""


def daily_delete_year(spark: SparkSession, data_dir: str, first: str = "2019-01-01", last: str = "2019-12-31") -> DataFrame:
    """Build the daily table, delete one year in place (null dates stay) and read the new snapshot."""
    import uuid

    out = work_dir(spark, "daily_delete_year")
    rows = daily_rows(spark, data_dir).select("station_id", *DAILY_FIELDS) \
        .withColumn("file_year", layout_key(F.substring("date", 1, 4), "y"))
    table = LakeTable.create(spark, f"daily_{uuid.uuid4().hex[:10]}", out, rows, partition_by="file_year")
    table.delete(F.col("date").between(first, last))
    return table.read().select("station_id", *DAILY_FIELDS)


DAILY_DELETE_YEAR_SQL = ("WITH " + DAILY_SQL + " SELECT station_id, " + ", ".join(DAILY_FIELDS) +
                         " FROM daily WHERE date IS NULL OR NOT (date BETWEEN '2019-01-01' AND '2019-12-31')")


QUERIES = [
    "daily_observation_rows", "daily_files_to_parquet", "daily_global_extremes", "daily_calendar_extremes",
    "daily_delete_year",
]
