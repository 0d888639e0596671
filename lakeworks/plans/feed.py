"""Batch jobs over the reading message log (``reading_feed``).

Each message carries one hourly reading as JSON in ``value``.  Only payloads that are a JSON
object with numeric latitude and longitude and a string time count; resent and corrected
messages all count unless a job picks the latest per key (broker timestamp, then partition,
then offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeworks.functions.payload import decode_readings
from lakeworks.functions.timeparts import month_of, year_of
from lakeworks.functions.units import fahrenheit, natural_log
from lakeworks.operators import aggregate as agg
from lakeworks.operators.compare import dataset_diff, diff_summary, reconcile_counts
from lakeworks.operators.relational import top_k
from lakeworks.operators.series import latest_by_key
from lakeworks.operators.staging import staged
from lakeworks.session import work_dir
from lakeworks.sinks.files import sink_csv, sink_json, sink_text
from lakeworks.sources.feed import MESSAGE_ORDER, feed_readings, offset_range, read_feed
from lakeworks.sources.files import scan_text

READING_COLS = ["latitude", "longitude", "time", "temperature_2m"]
READING_KEY = ["latitude", "longitude", "time"]
SITE_KEY = ["latitude", "longitude"]

# DuckDB form of the valid feed readings, shared by the checking SQL below.
FEED_SQL = """msgs AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS s FROM reading_feed),
typed AS (
  SELECT *, CASE WHEN json_valid(s) THEN json_type(s, '$.latitude') END AS t_lat,
            CASE WHEN json_valid(s) THEN json_type(s, '$.longitude') END AS t_lon,
            CASE WHEN json_valid(s) THEN json_type(s, '$.time') END AS t_time,
            CASE WHEN json_valid(s) THEN json_type(s, '$.temperature_2m') END AS t_temp,
            CASE WHEN json_valid(s) THEN json_type(s, '$.generated_time') END AS t_gen
  FROM msgs),
feed AS (
  SELECT "partition", "offset", "timestamp", s,
         CAST(json_extract(s, '$.latitude') AS DOUBLE) AS latitude,
         CAST(json_extract(s, '$.longitude') AS DOUBLE) AS longitude,
         json_extract_string(s, '$.time') AS time,
         CASE WHEN t_temp IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(s, '$.temperature_2m') AS DOUBLE) END AS temperature_2m,
         CASE WHEN t_gen = 'VARCHAR' THEN json_extract_string(s, '$.generated_time') END AS generated_time
  FROM typed
  WHERE t_lat IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') AND t_lon IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
    AND t_time = 'VARCHAR')"""

LATEST_SQL = FEED_SQL + """,
latest AS (
  SELECT latitude, longitude, time,
         arg_max(temperature_2m, ("timestamp", "partition", "offset")) AS temperature_2m
  FROM feed GROUP BY ALL)"""


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per (latitude, longitude, time): the latest message wins."""
    r = feed_readings(spark, data_dir, keep=MESSAGE_ORDER)
    return latest_by_key(r, READING_KEY, ["temperature_2m"], list(MESSAGE_ORDER))


def feed_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current reading of every site and hour: the latest message wins."""
    return latest_readings(spark, data_dir)


FEED_LATEST_BY_KEY_SQL = "WITH " + LATEST_SQL + " SELECT * FROM latest"


def feed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid reading messages in the log, resent and corrected ones included."""
    return agg.row_count(feed_readings(spark, data_dir), "readings")


FEED_ROW_COUNT_SQL = "WITH " + FEED_SQL + " SELECT count(*) AS readings FROM feed"


def feed_readings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reading messages per year of reading time, in year order."""
    counts = agg.count_by_period(feed_readings(spark, data_dir), [], grain="year", name="readings")
    return counts.orderBy("year")


FEED_READINGS_PER_YEAR_SQL = ("WITH " + FEED_SQL +
                              " SELECT substr(time, 1, 4) AS year, count(*) AS readings FROM feed GROUP BY ALL ORDER BY year")


def find_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-hours carried by two or more messages, as after a replay."""
    return agg.find_duplicates(feed_readings(spark, data_dir), READING_KEY, "copies")


FIND_REPEATED_READINGS_SQL = ("WITH " + FEED_SQL + " SELECT latitude, longitude, time, count(*) AS copies "
                              "FROM feed GROUP BY ALL HAVING count(*) > 1")


def top_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 readings in ascending order of all four columns, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in READING_COLS]
    return top_k(feed_readings(spark, data_dir).select(*READING_COLS), order, 100)


TOP_FEED_READINGS_SQL = ("WITH " + FEED_SQL + " SELECT latitude, longitude, time, temperature_2m FROM feed "
                         "ORDER BY latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, time ASC NULLS FIRST, "
                         "temperature_2m ASC NULLS FIRST LIMIT 100")


def _fahrenheit_months(spark: SparkSession, data_dir: str, year: str | None) -> DataFrame:
    r = feed_readings(spark, data_dir).select(
        "latitude", "longitude", year_of("time").alias("year"), month_of("time").alias("month"),
        fahrenheit("temperature_2m").alias("temperature_f"))
    return r.where(F.col("year") == year) if year else r


MONTH_KEY = ["latitude", "longitude", "year", "month"]


def hot_months_2022(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hours of each 2022 site-month whose hottest hour passed 100 F (the query as written)."""
    return agg.groups_having(_fahrenheit_months(spark, data_dir, "2022"), MONTH_KEY, "temperature_f", ">", 100,
                             "hours_above_100")


def cold_months_2022(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hours of each 2022 site-month that stayed below 32 F."""
    return agg.groups_having(_fahrenheit_months(spark, data_dir, "2022"), MONTH_KEY, "temperature_f", "<", 32,
                             "hours_below_32")


def hours_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours above 100 F and all hours per site-month."""
    return agg.threshold_hours(_fahrenheit_months(spark, data_dir, None), MONTH_KEY, "temperature_f", ">", 100,
                               "hours_above", "hours")


_F_SQL = "(temperature_2m * 9 / 5) + 32.0"
HOT_MONTHS_2022_SQL = ("WITH " + FEED_SQL + f""" SELECT latitude, longitude, substr(time, 1, 4) AS year,
 substr(time, 6, 2) AS month, count(*) AS hours_above_100 FROM feed WHERE substr(time, 1, 4) = '2022'
 GROUP BY ALL HAVING max({_F_SQL}) > 100""")
COLD_MONTHS_2022_SQL = ("WITH " + FEED_SQL + f""" SELECT latitude, longitude, substr(time, 1, 4) AS year,
 substr(time, 6, 2) AS month, count(*) AS hours_below_32 FROM feed WHERE substr(time, 1, 4) = '2022'
 GROUP BY ALL HAVING max({_F_SQL}) < 32""")
HOURS_ABOVE_THRESHOLD_SQL = ("WITH " + FEED_SQL + f""" SELECT latitude, longitude, substr(time, 1, 4) AS year,
 substr(time, 6, 2) AS month, count(*) FILTER (WHERE {_F_SQL} > 100) AS hours_above, count(*) AS hours
 FROM feed GROUP BY ALL""")


def feed_offset_range_read(spark: SparkSession, data_dir: str, partition: int = 0, start: int = 100,
                           end: int = 1100) -> DataFrame:
    """Readings of one partition between two offsets (start inclusive, end exclusive)."""
    msgs = offset_range(read_feed(spark, data_dir), partition, start, end)
    return decode_readings(msgs, keep=("partition", "offset"))


FEED_OFFSET_RANGE_READ_SQL = ("WITH " + FEED_SQL + """ SELECT "partition", "offset", latitude, longitude, time,
 temperature_2m FROM feed WHERE "partition" = 0 AND "offset" >= 100 AND "offset" < 1100""")


def reconcile_copy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, rows of the landed copy against a copy with repeated payloads removed."""
    valid = decode_readings(read_feed(spark, data_dir).withColumn("payload", F.col("value").cast("string")),
                            keep=("payload",))
    first = valid.select(year_of("time").alias("year"))
    second = valid.dropDuplicates(["payload"]).select(year_of("time").alias("year"))
    return reconcile_counts(first, second, ["year"])


RECONCILE_COPY_COUNTS_SQL = "WITH " + FEED_SQL + """,
a AS (SELECT substr(time, 1, 4) AS year, count(*) AS n FROM feed GROUP BY ALL),
b AS (SELECT substr(time, 1, 4) AS year, count(*) AS n FROM (SELECT DISTINCT s, time FROM feed) GROUP BY ALL)
SELECT coalesce(a.year, b.year) AS year, coalesce(a.n, 0) AS rows_first, coalesce(b.n, 0) AS rows_second,
       coalesce(a.n, 0) = coalesce(b.n, 0) AS equal
FROM a FULL OUTER JOIN b ON a.year IS NOT DISTINCT FROM b.year"""


def _diff_inputs(spark: SparkSession, data_dir: str, exact: bool) -> tuple[DataFrame, DataFrame]:
    """The latest readings, written once so that the log is decoded once, and their log copy."""
    left = staged(latest_readings(spark, data_dir), "diff_input")
    right = left.withColumn("temperature_2m", natural_log("temperature_2m", exact))
    return left, right


DIFF_CELLS_SCHEMA = ("leftDatasetName string, rightDatasetName string, columnName string, leftValue string, "
                     "rightValue string, matches boolean")


def dataset_diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell rows comparing the latest readings with their log copy; written as CSV and read back."""
    left, right = _diff_inputs(spark, data_dir, exact=True)  # the last digit shows
    cells = dataset_diff(left, right, READING_KEY, ("readings", "readings_log"))
    out = work_dir(spark, "dataset_diff_cells")
    sink_csv(cells, out)
    return spark.read.schema(DIFF_CELLS_SCHEMA).option("header", "true").csv(out)


def dataset_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both sides and the number of compared and differing cells of the log diff."""
    left, right = _diff_inputs(spark, data_dir, exact=False)
    cells = dataset_diff(left, right, READING_KEY, ("readings", "readings_log"))
    return diff_summary(left, right, cells)


DATASET_DIFF_SUMMARY_SQL = "WITH " + LATEST_SQL + """
SELECT count(*) AS left_rows, count(*) AS right_rows, true AS counts_match, count(*) AS cells_compared,
       count_if(temperature_2m IS NULL OR temperature_2m <= 0 OR ln(temperature_2m) <> temperature_2m) AS cells_differing
FROM latest"""


SUMMARY_SCHEMA = "lat double, lng double, year string, month string, minTemp double, maxTemp double, count bigint"


def feed_monthly_summary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land message payloads as text lines, read them back as text, summarise per site-month as JSON."""
    out = work_dir(spark, "feed_monthly_summary_files")
    values = read_feed(spark, data_dir).where(F.col("value").isNotNull()) \
        .select(F.col("value").cast("string").alias("value")).where(F.try_parse_json("value").isNotNull())
    sink_text(values, f"{out}/lines")
    readings = decode_readings(scan_text(spark, f"{out}/lines"))
    summary = (readings.groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                                year_of("time").alias("year"), month_of("time").alias("month"))
               .agg(F.min("temperature_2m").alias("minTemp"), F.max("temperature_2m").alias("maxTemp"),
                    F.count("temperature_2m").alias("count")))
    keyed = summary.withColumn("key", F.concat_ws(":", "lat", "lng", "year", "month"))
    sink_json(keyed, f"{out}/summaries")
    return spark.read.schema(SUMMARY_SCHEMA).json(f"{out}/summaries")


FEED_MONTHLY_SUMMARY_FILES_SQL = "WITH " + FEED_SQL + """
SELECT latitude AS lat, longitude AS lng, substr(time, 1, 4) AS year, substr(time, 6, 2) AS month,
       min(temperature_2m) AS minTemp, max(temperature_2m) AS maxTemp, count(temperature_2m) AS count
FROM feed GROUP BY ALL"""


DATASET_DIFF_CELLS_SQL = "WITH " + LATEST_SQL + """,
cells AS (
  SELECT coalesce(CAST(temperature_2m AS VARCHAR), 'N/A') AS leftValue,
         coalesce(CAST(CASE WHEN temperature_2m > 0 THEN ln(temperature_2m) END AS VARCHAR), 'N/A-R') AS rightValue
  FROM latest)
SELECT 'readings' AS leftDatasetName, 'readings_log' AS rightDatasetName, 'temperature_2m' AS columnName,
       leftValue, rightValue, leftValue = rightValue AS matches
FROM cells"""


def feed_monthly_stats_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, min and max per site over the latest reading of each site-hour, so resent
    and corrected messages are counted once, with their final value."""
    return agg.monthly_stats(latest_readings(spark, data_dir), SITE_KEY)


FEED_MONTHLY_STATS_LATEST_SQL = "WITH " + LATEST_SQL + """
SELECT latitude, longitude, substr(time, 1, 4) AS year, substr(time, 6, 2) AS month,
       count(temperature_2m) AS measurements, min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp
FROM latest GROUP BY ALL"""

LATE_AFTER_SECONDS = 3600


def feed_late_arrivals(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Delivery delay per site and month of reading time: messages, messages that reached the
    broker more than ``late_after`` seconds after their reading hour, and the longest delay in
    hours.  Readings whose time does not parse count as messages but not as late."""
    from lakeworks.functions.timeparts import reading_timestamp

    r = feed_readings(spark, data_dir, keep=("timestamp",))
    delay = (F.unix_micros("timestamp") - F.unix_micros(reading_timestamp("time"))) / 1e6
    return (r.groupBy(*SITE_KEY, year_of("time").alias("year"), month_of("time").alias("month"))
             .agg(F.count(F.lit(1)).alias("messages"), F.count_if(delay > late_after).alias("late_messages"),
                  F.max(delay / 3600.0).alias("max_delay_hours")))


FEED_LATE_ARRIVALS_SQL = "WITH " + FEED_SQL + """,
timed AS (
  SELECT *, epoch(CAST("timestamp" AS TIMESTAMP)) - epoch(
           CASE WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}')
                THEN try_strptime(time, '%Y-%m-%dT%H:%M') END) AS delay
  FROM feed)
SELECT latitude, longitude, substr(time, 1, 4) AS year, substr(time, 6, 2) AS month, count(*) AS messages,
       count(*) FILTER (WHERE delay > 3600) AS late_messages, max(delay / 3600.0) AS max_delay_hours
FROM timed GROUP BY ALL"""


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each site-hour's temperature with the time it was valid.

    A message starts a new version if its temperature differs from that of the message before it;
    resent messages belong to the version they repeat.  The current version has no end.
    """
    readings = feed_readings(spark, data_dir, keep=MESSAGE_ORDER)
    order = Window.partitionBy(*READING_KEY).orderBy(*MESSAGE_ORDER)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = readings.select(
        "*", F.row_number().over(order).alias("_at"), F.lag("temperature_2m").over(order).alias("_before"), F.count("*").over(whole).alias("_all"))
    # A version is represented by its first message.  Windows over one partitioning and order share one shuffle and sort;
    # grouping by version would shuffle all messages again.
    first = numbered.where((F.col("_at") == 1) | ~F.col("temperature_2m").eqNullSafe(F.col("_before")))
    next_at = F.coalesce(F.lead("_at").over(order), F.col("_all") + 1)
    return first.select(
        *[(F.col(c) + 0.0).alias(c) for c in SITE_KEY],  # -0.0 and 0.0 are one site: both are given as 0.0
        "time", F.row_number().over(order).cast("long").alias("version"), "temperature_2m", F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(order).alias("valid_to"), (next_at - F.col("_at")).alias("messages"))


READING_REVISION_HISTORY_SQL = "WITH " + FEED_SQL + """,
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND temperature_2m IS NOT DISTINCT FROM lag(temperature_2m) OVER w THEN 0 ELSE 1 END AS fresh
  FROM feed WINDOW w AS (PARTITION BY latitude, longitude, time ORDER BY "timestamp", "partition", "offset")),
numbered AS (
  SELECT *, CAST(sum(fresh) OVER (PARTITION BY latitude, longitude, time ORDER BY "timestamp", "partition", "offset") AS BIGINT) AS version FROM marked),
versions AS (
  SELECT latitude, longitude, time, version, min(temperature_2m) AS temperature_2m, min("timestamp") AS valid_from, count(*) AS messages
  FROM numbered GROUP BY ALL)
SELECT latitude, longitude, time, version, temperature_2m, valid_from,
       lead(valid_from) OVER (PARTITION BY latitude, longitude, time ORDER BY version) AS valid_to, messages
FROM versions"""

QUERIES = [
    "reading_revision_history",
    "feed_row_count", "feed_readings_per_year", "feed_latest_by_key", "find_repeated_readings",
    "top_feed_readings", "hot_months_2022", "cold_months_2022", "hours_above_threshold",
    "feed_offset_range_read", "reconcile_copy_counts", "dataset_diff_cells", "dataset_diff_summary",
    "feed_monthly_summary_files", "feed_monthly_stats_latest", "feed_late_arrivals",
]
