"""Jobs over the hourly forecast-archive documents (``weather_docs``) and the site master.

The documents carry one site-month each, with parallel ``hourly.time`` and
``hourly.temperature_2m`` arrays.  Every job starts from the flattened readings: one row per
document and array position, the shorter array padded with null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeworks.functions.timeparts import event_timestamp, time_parts, year_of
from lakeworks.functions.units import natural_log
from lakeworks.operators import aggregate as agg
from lakeworks.operators.relational import join_lookup, lookup_points
from lakeworks.operators.series import flatten_series, latest_by_key
from lakeworks.operators.merge import merge_metrics
from lakeworks.operators.staging import staged
from lakeworks.session import work_dir
from lakeworks.sinks.files import copy_dataset, mapping_schema, sink_json, sink_orc, sink_parquet
from lakeworks.sources.lake import LakeTable, ensure_database, external_table, layout_key
from lakeworks.sources.tables import read_table

READING_SCHEMA = "latitude double, longitude double, time string, temperature_2m double"
READING_COLS = ["latitude", "longitude", "time", "temperature_2m"]
SITE_KEY = ["latitude", "longitude"]
READING_KEY = ["latitude", "longitude", "time"]
# The hot desert site used by the point lookup and the running-extremes stream.
HOT_SITE = (33.424999, -111.925003)

# DuckDB form of the flattened readings, shared by the checking SQL below.
READINGS_SQL = """readings AS (
  SELECT d.latitude, d.longitude, d.hourly.time[g.i] AS time,
         d.hourly.temperature_2m[g.i] AS temperature_2m, d.generationtime_ms
  FROM weather_docs d,
       generate_series(1, greatest(coalesce(len(d.hourly.time), 0),
                                   coalesce(len(d.hourly.temperature_2m), 0))) AS g(i))"""

DEDUPED_READINGS_SQL = "WITH " + READINGS_SQL + """,
deduped AS (
  SELECT latitude, longitude, time, arg_max(temperature_2m, generationtime_ms) AS temperature_2m
  FROM readings WHERE time IS NOT NULL GROUP BY ALL)"""


# --------------------------------------------------------------------------- building blocks

def docs_readings(docs: DataFrame, with_generation_time: bool = False) -> DataFrame:
    """Flatten documents into readings (``latitude, longitude, time, temperature_2m``)."""
    keep = SITE_KEY + (["generationtime_ms"] if with_generation_time else [])
    return flatten_series(docs, keep, {"time": "hourly.time", "temperature_2m": "hourly.temperature_2m"})


def weather_readings(spark: SparkSession, data_dir: str, with_generation_time: bool = False) -> DataFrame:
    """The flattened readings of all weather documents."""
    return docs_readings(read_table(spark, data_dir, "weather_docs"), with_generation_time)


def deduped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per (latitude, longitude, time): the document with the larger generation time wins."""
    r = weather_readings(spark, data_dir, with_generation_time=True).where(F.col("time").isNotNull())
    return latest_by_key(r, READING_KEY, ["temperature_2m"], ["generationtime_ms", "temperature_2m"])


def site_list(docs: DataFrame) -> DataFrame:
    """Distinct (elevation, latitude, longitude) of all documents: the location master."""
    return agg.distinct_rows(docs, ["elevation", "latitude", "longitude"])


# --------------------------------------------------------------------------- flatten and write

def flatten_weather_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents, write readings and the site list as Parquet, return the readings written."""
    docs = read_table(spark, data_dir, "weather_docs")
    out = work_dir(spark, "flatten_weather_docs")
    sink_parquet(docs_readings(docs), f"{out}/readings")
    sink_parquet(site_list(docs), f"{out}/locations")
    return spark.read.schema(READING_SCHEMA).parquet(f"{out}/readings")


def weather_docs_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same flatten job writing JSON lines; read back with the declared reading schema."""
    docs = read_table(spark, data_dir, "weather_docs")
    out = work_dir(spark, "weather_docs_to_json_lines")
    sink_json(docs_readings(docs), f"{out}/readings")
    sink_json(site_list(docs), f"{out}/locations")
    return spark.read.schema(READING_SCHEMA).json(f"{out}/readings")


def document_site_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (elevation, latitude, longitude) of all documents: the location master."""
    return site_list(read_table(spark, data_dir, "weather_docs"))


DOCUMENT_SITE_LIST_SQL = "SELECT DISTINCT elevation, latitude, longitude FROM weather_docs"
FLATTEN_WEATHER_DOCS_SQL = f"WITH {READINGS_SQL} SELECT latitude, longitude, time, temperature_2m FROM readings"


def readings_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add text date parts and the parsed UTC reading time, write Parquet, return what was written."""
    r = event_timestamp(time_parts(weather_readings(spark, data_dir)))
    out = work_dir(spark, "readings_time_parts")
    sink_parquet(r, out)
    return spark.read.parquet(out)


READINGS_TIME_PARTS_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, time, temperature_2m,
       nullif(substr(time, 1, 4), '') AS year, nullif(substr(time, 6, 2), '') AS month,
       nullif(substr(time, 9, 2), '') AS day, nullif(substr(time, 12, 5), '') AS hour,
       CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}')
            THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS recorded_time
FROM readings"""


# --------------------------------------------------------------------------- summaries

def monthly_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min and max of non-null temperatures per site, year and month: the flagship summary."""
    return agg.monthly_stats(weather_readings(spark, data_dir), SITE_KEY)


MONTHLY_READING_STATS_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, substr(time, 1, 4) AS year, substr(time, 6, 2) AS month,
       count(temperature_2m) AS measurements, min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp
FROM readings GROUP BY ALL"""


def site_extremes_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the lowest monthly minimum and the highest monthly maximum."""
    return agg.reaggregate(monthly_reading_stats(spark, data_dir), SITE_KEY)


SITE_EXTREMES_FROM_MONTHLY_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp
FROM readings GROUP BY ALL"""


def month_extremes_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year and month, the extremes over all sites' monthly summaries."""
    return agg.reaggregate(monthly_reading_stats(spark, data_dir), ["year", "month"])


MONTH_EXTREMES_FROM_MONTHLY_SQL = f"""WITH {READINGS_SQL}
SELECT substr(time, 1, 4) AS year, substr(time, 6, 2) AS month,
       min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp
FROM readings GROUP BY ALL"""


def site_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max temperature per site, the answer of the reporting service."""
    return agg.extremes_by_key(weather_readings(spark, data_dir), SITE_KEY, "temperature_2m")


SITE_EXTREMES_SQL = SITE_EXTREMES_FROM_MONTHLY_SQL


def site_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean temperature of every site."""
    return agg.stats_by_key(weather_readings(spark, data_dir), SITE_KEY, "temperature_2m")


SITE_TEMPERATURE_STATS_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp,
       avg(temperature_2m) AS avg_temp
FROM readings GROUP BY ALL"""


def site_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per site, null temperatures included, most first."""
    counts = agg.count_by_key(weather_readings(spark, data_dir), SITE_KEY, "readings")
    return counts.orderBy(F.col("readings").desc(), F.col("latitude").asc(), F.col("longitude").asc())


SITE_READING_COUNTS_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, count(*) AS readings FROM readings GROUP BY ALL
ORDER BY readings DESC, latitude, longitude"""


def readings_per_latitude_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per latitude, year and month, null temperatures included, in that order."""
    counts = agg.count_by_period(weather_readings(spark, data_dir), ["latitude"], grain="month", name="readings")
    return counts.orderBy(F.col("latitude").asc(), F.col("year").asc(), F.col("month").asc())


READINGS_PER_LATITUDE_MONTH_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, substr(time, 1, 4) AS year, substr(time, 6, 2) AS month, count(*) AS readings
FROM readings GROUP BY ALL ORDER BY latitude, year, month"""


def readings_per_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per site and year of reading time, null temperatures included, ordered by site then year."""
    counts = agg.count_by_period(weather_readings(spark, data_dir), SITE_KEY, grain="year", name="readings")
    return counts.orderBy(F.col("latitude").asc(), F.col("longitude").asc(), F.col("year").asc())


READINGS_PER_SITE_YEAR_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, substr(time, 1, 4) AS year, count(*) AS readings
FROM readings GROUP BY ALL ORDER BY latitude, longitude, year NULLS FIRST"""


def distinct_reading_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years present among readings with a time, ascending."""
    r = weather_readings(spark, data_dir).where(F.col("time").isNotNull())
    return agg.distinct_sorted(r, year_of("time"), "year")


DISTINCT_READING_YEARS_SQL = f"""WITH {READINGS_SQL}
SELECT DISTINCT substr(time, 1, 4) AS year FROM readings WHERE time IS NOT NULL ORDER BY year"""


def site_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the hot desert site at fourteen fixed hours, ordered by time.

    Also writes the readings per site beside it, as the lookup tool reports them first.
    """
    readings = weather_readings(spark, data_dir)
    sink_parquet(agg.count_by_key(readings, SITE_KEY, "readings"), work_dir(spark, "site_point_lookup"))
    hours = [f"{y}-01-01T{h:02d}:00" for y in (2019, 2009) for h in range(7)]
    return lookup_points(readings, {"latitude": HOT_SITE[0], "longitude": HOT_SITE[1]}, "time", hours)


SITE_POINT_LOOKUP_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, time, temperature_2m FROM readings
WHERE latitude = 33.424999 AND longitude = -111.925003
  AND time IN ('2019-01-01T00:00', '2019-01-01T01:00', '2019-01-01T02:00', '2019-01-01T03:00',
               '2019-01-01T04:00', '2019-01-01T05:00', '2019-01-01T06:00', '2009-01-01T00:00',
               '2009-01-01T01:00', '2009-01-01T02:00', '2009-01-01T03:00', '2009-01-01T04:00',
               '2009-01-01T05:00', '2009-01-01T06:00')
ORDER BY time"""


def readings_with_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the city and elevation of its site (null when the site is unknown)."""
    sites = read_table(spark, data_dir, "weather_sites")
    return join_lookup(weather_readings(spark, data_dir), sites, SITE_KEY, ["city", "elevation"]) \
        .select(*READING_COLS, "city", "elevation")


READINGS_WITH_SITE_NAMES_SQL = f"""WITH {READINGS_SQL}
SELECT r.latitude, r.longitude, r.time, r.temperature_2m, s.city, s.elevation
FROM readings r LEFT JOIN weather_sites s ON r.latitude = s.latitude AND r.longitude = s.longitude"""


# --------------------------------------------------------------------------- unions

YEARS = [str(y) for y in range(2018, 2024)]


def yearly_tables(readings: DataFrame) -> DataFrame:
    """The six yearly tables 2018-2023 as one DataFrame with a ``year`` column.

    The yearly tables are disjoint slices of one source, so they are cut in a single scan
    (one ``IN`` filter) instead of six filtered scans stacked by a union.
    """
    return readings.withColumn("year", year_of("time")).where(F.col("year").isin(YEARS))


def yearly_union_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``UNION`` of the six yearly tables (duplicate rows dropped), then rows per year."""
    u = yearly_tables(weather_readings(spark, data_dir)).distinct()
    return agg.count_by_key(u, ["year"], "readings")


YEARLY_UNION_DISTINCT_COUNTS_SQL = f"""WITH {READINGS_SQL},
u AS (SELECT DISTINCT latitude, longitude, time, temperature_2m FROM readings
      WHERE substr(time, 1, 4) BETWEEN '2018' AND '2023')
SELECT substr(time, 1, 4) AS year, count(*) AS readings FROM u GROUP BY ALL"""


def region_of(longitude: str = "longitude"):
    """Region of a longitude: americas below -30, europe_africa below 60, asia_pacific from 60."""
    lon = F.col(longitude)
    return (F.when(lon < -30, "americas").when(lon < 60, "europe_africa")
             .when(lon >= 60, "asia_pacific"))


def regional_union_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three regional tables (by longitude) kept whole, then rows per region.

    The regions are disjoint slices of one table, so the union of the three is a single
    projection that tags each reading with its region; rows of no region drop out.
    """
    r = weather_readings(spark, data_dir).withColumn("region", region_of()).where(F.col("region").isNotNull())
    return agg.count_by_key(r, ["region"], "readings")


REGIONAL_UNION_COUNTS_SQL = f"""WITH {READINGS_SQL}
SELECT CASE WHEN longitude < -30 THEN 'americas' WHEN longitude < 60 THEN 'europe_africa'
            ELSE 'asia_pacific' END AS region, count(*) AS readings
FROM readings WHERE longitude IS NOT NULL GROUP BY ALL"""


# --------------------------------------------------------------------------- formats and catalog

def readings_orc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings as ORC and read the folder back unchanged."""
    out = work_dir(spark, "readings_orc_round_trip")
    sink_orc(weather_readings(spark, data_dir), out)
    return spark.read.orc(out)


READING_JSON_MAPPING = [("latitude", "latitude", "double"), ("longitude", "longitude", "double"),
                        ("time", "time", "string"), ("temperature_2m", "temperature_c", "double")]


def readings_format_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings as Parquet, copy them to JSON lines through a typed mapping, read the copy."""
    out = work_dir(spark, "readings_format_copy")
    sink_parquet(weather_readings(spark, data_dir), f"{out}/parquet")
    copy_dataset(spark.read.parquet(f"{out}/parquet"), f"{out}/json", READING_JSON_MAPPING, fmt="json")
    return spark.read.schema(mapping_schema(READING_JSON_MAPPING)).json(f"{out}/json")


READINGS_FORMAT_COPY_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, time, temperature_2m AS temperature_c FROM readings"""


def _unique_name(prefix: str) -> str:
    import uuid
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def external_table_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the readings folder as an external table, then query extremes per site through SQL."""
    out = work_dir(spark, "external_table_min_max")
    sink_parquet(weather_readings(spark, data_dir), f"{out}/readings")
    db = "lakeworks_weather"
    ensure_database(spark, db, f"{out}/db")
    name = f"{db}.{_unique_name('readings')}"
    external_table(spark, name, f"{out}/readings", schema=READING_SCHEMA)
    return spark.sql(f"""SELECT latitude, longitude, min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp
                         FROM {name} GROUP BY latitude, longitude""")


EXTERNAL_TABLE_MIN_MAX_SQL = SITE_EXTREMES_SQL


def log_perturbed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the readings with the temperature replaced by its natural log (a diff input)."""
    r = weather_readings(spark, data_dir).withColumn("temperature_2m", natural_log("temperature_2m", exact=False))
    out = work_dir(spark, "log_perturbed_copy")
    sink_parquet(r, out)
    return spark.read.parquet(out)


LOG_PERTURBED_COPY_SQL = f"""WITH {READINGS_SQL}
SELECT latitude, longitude, time, CASE WHEN temperature_2m > 0 THEN ln(temperature_2m) END AS temperature_2m
FROM readings"""


def create_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new mutable table from every reading (failing if it exists) and read its snapshot."""
    out = work_dir(spark, "create_readings_table")
    table = LakeTable.create(spark, _unique_name("readings"), out, weather_readings(spark, data_dir))
    return table.read()


CREATE_READINGS_TABLE_SQL = FLATTEN_WEATHER_DOCS_SQL


# --------------------------------------------------------------------------- merges

def doubled_2019_batch(target: DataFrame) -> DataFrame:
    """The 2019 readings with doubled temperature, plus the same rows moved to 2009."""
    doubled = target.where(F.col("time").startswith("2019")) \
                    .withColumn("temperature_2m", F.col("temperature_2m") * 2.0)
    moved = doubled.withColumn("time", F.concat(F.lit("2009"), F.expr("substring(time, 5)")))
    return doubled.unionByName(moved)


def merge_doubled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduped readings as a mutable table partitioned by year, merge the doubled batch
    into it (rewriting only the 2019 partition and adding 2009), and read the whole table back."""
    out = work_dir(spark, "merge_doubled_readings")
    target = deduped_readings(spark, data_dir).withColumn("year", layout_key(year_of("time"), "y"))
    table = LakeTable.create(spark, _unique_name("readings"), out, target, partition_by="year")
    batch = doubled_2019_batch(table.read()).withColumn("year", layout_key(year_of("time"), "y"))
    table.merge(batch, READING_KEY, update_cols=["temperature_2m"])
    return table.read().select(*READING_COLS)


MERGE_DOUBLED_READINGS_SQL = DEDUPED_READINGS_SQL + """,
src AS (SELECT latitude, longitude, time, temperature_2m * 2.0 AS temperature_2m FROM deduped WHERE time LIKE '2019%'
        UNION ALL
        SELECT latitude, longitude, '2009' || substr(time, 5), temperature_2m * 2.0 FROM deduped WHERE time LIKE '2019%')
SELECT coalesce(t.latitude, s.latitude) AS latitude, coalesce(t.longitude, s.longitude) AS longitude,
       coalesce(t.time, s.time) AS time,
       CASE WHEN s.time IS NOT NULL THEN s.temperature_2m ELSE t.temperature_2m END AS temperature_2m
FROM deduped t FULL OUTER JOIN src s
  ON t.latitude = s.latitude AND t.longitude = s.longitude AND t.time = s.time"""


def merge_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows the doubled-2019 merge updates and inserts."""
    target = deduped_readings(spark, data_dir)
    return merge_metrics(target, doubled_2019_batch(target), READING_KEY)


MERGE_ROW_METRICS_SQL = DEDUPED_READINGS_SQL + """,
src AS (SELECT latitude, longitude, time FROM deduped WHERE time LIKE '2019%'
        UNION ALL
        SELECT latitude, longitude, '2009' || substr(time, 5) FROM deduped WHERE time LIKE '2019%')
SELECT count_if(t.time IS NOT NULL) AS rows_updated, count_if(t.time IS NULL) AS rows_inserted
FROM src s LEFT JOIN deduped t ON t.latitude = s.latitude AND t.longitude = s.longitude AND t.time = s.time"""


def yearly_merge_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the six yearly tables of deduped readings, in year order, into a new empty table."""
    out = work_dir(spark, "yearly_merge_sequence")
    table = LakeTable.create_empty(spark, _unique_name("readings"), out, READING_SCHEMA + ", year string",
                                   partition_by="year")
    ranked = yearly_tables(deduped_readings(spark, data_dir)).withColumn("_rank", F.col("year").cast("int")) \
        .withColumn("year", layout_key(F.col("year"), "y"))
    # written first: a task then sorts its readings for one step at a time, and they are deduplicated once
    table.merge(staged(ranked, "yearly_tables"), READING_KEY, order=["_rank"])
    return table.read().select(*READING_COLS)


YEARLY_MERGE_SEQUENCE_SQL = DEDUPED_READINGS_SQL + """
SELECT latitude, longitude, time, temperature_2m FROM deduped WHERE substr(time, 1, 4) BETWEEN '2018' AND '2023'"""


WEATHER_DOCS_TO_JSON_LINES_SQL = FLATTEN_WEATHER_DOCS_SQL
READINGS_ORC_ROUND_TRIP_SQL = FLATTEN_WEATHER_DOCS_SQL

REAL_TIME = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d\z"


def archive_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of hours that the archive lacks between each site's first and last hour.

    An hour counts as present if any document gives it a temperature.
    """
    days = F.datediff(F.expr("try_to_date(substring(time, 1, 10), 'yyyy-MM-dd')"), F.lit("1970-01-01").cast("date"))
    present = weather_readings(spark, data_dir).where(F.col("time").rlike(REAL_TIME) & F.col("temperature_2m").isNotNull() & ~F.isnan("temperature_2m"))
    hours = present.select(*SITE_KEY, (days * 24 + F.substring("time", 12, 2).cast("int")).alias("hour")).where("hour IS NOT NULL").distinct()
    later = F.lead("hour").over(Window.partitionBy(*SITE_KEY).orderBy("hour"))

    def text(hour: Column) -> Column:
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hour / 24).cast("int"))
        return F.format_string("%sT%02d:00", day.cast("string"), F.pmod(hour, F.lit(24)))

    gaps = hours.withColumn("later", later).where("later > hour + 1")
    return gaps.select(*SITE_KEY, text(F.col("hour") + 1).alias("gap_start"), text(F.col("later") - 1).alias("gap_end"),
                       (F.col("later") - F.col("hour") - 1).cast("bigint").alias("hours"))


ARCHIVE_GAP_RUNS_SQL = "WITH " + READINGS_SQL + """,
hours AS (
  SELECT DISTINCT latitude, longitude, date_trunc('hour', try_strptime(time, '%Y-%m-%dT%H:%M')) AS hour FROM readings
  WHERE regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}') AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)),
pairs AS (
  SELECT *, lead(hour) OVER (PARTITION BY latitude, longitude ORDER BY hour) AS later FROM hours WHERE hour IS NOT NULL)
SELECT latitude, longitude, strftime(hour + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS gap_start,
       strftime(later - INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS gap_end, date_diff('hour', hour, later) - 1 AS hours
FROM pairs WHERE later > hour + INTERVAL 1 HOUR"""

QUERIES = [
    "archive_gap_runs",
    "flatten_weather_docs", "weather_docs_to_json_lines", "document_site_list", "readings_time_parts",
    "monthly_reading_stats", "site_extremes_from_monthly", "month_extremes_from_monthly", "site_extremes",
    "site_temperature_stats", "site_reading_counts", "readings_per_latitude_month", "readings_per_site_year",
    "distinct_reading_years",
    "site_point_lookup", "readings_with_site_names", "yearly_union_distinct_counts", "regional_union_counts",
    "readings_orc_round_trip", "readings_format_copy", "external_table_min_max", "log_perturbed_copy",
    "create_readings_table", "merge_doubled_readings", "merge_row_metrics", "yearly_merge_sequence",
]
