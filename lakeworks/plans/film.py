"""Film catalogue jobs: shred the raw metadata, ratings, credits and keywords CSV tables into a
seventeen-table relational model, write it, load it into catalog tables and count it.

Raw text columns hold Python-style literals (see :mod:`lakeworks.functions.literal`).  Each
shred function takes the raw DataFrame and returns one table; the ``shred_*`` jobs read the raw
table from a data folder first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.literal import literal_variant
from lakeworks.functions.payload import integer_at, string_at
from lakeworks.operators import shred as S
from lakeworks.operators.privacy import fake_user_profiles as make_user_profiles
from lakeworks.operators.recommend import recommend_unrated
from lakeworks.operators.relational import table_census
from lakeworks.session import run_jobs, work_dir
from lakeworks.sinks.files import sink_csv_quoted, sink_parquet
from lakeworks.sources.files import scan_csv_quoted
from lakeworks.sources.lake import ensure_database, truncate_reload
from lakeworks.sources.tables import read_table

MOVIES_SCHEMA = (
    "movie_id int, is_adult string, budget bigint, homepage string, imdb_id string, video boolean, "
    "poster_path string, original_language string, original_title string, overview string, title string, "
    "popularity double, release_date date, revenue bigint, runtime float, status string, tagline string, "
    "vote_count int, vote_average float"
)

# Declared schemas of the seventeen warehouse tables, in load (column) order.
TABLE_SCHEMAS = {
    "users": "user_id int, firstName string, lastName string, streetName string, number string, city string, "
             "state string, zip string, phone string, creditCard string, expDate string, accountNumber string, "
             "emailAddr string",
    "ratings": "user_id int, movie_id int, rating double",
    "movies": MOVIES_SCHEMA,
    "cast": "movie_id int, cast_id bigint, character_name string, credit_id string, gender bigint, "
            "movie_cast_id bigint, cast_name string, cast_order bigint, profile_path string",
    "crew": "movie_id int, credit_id string, department string, gender bigint, crew_id bigint, crew_job string, "
            "crew_name string, profile_path string",
    "collections": "collection_id int, collection_name string, collection_poster_path string, "
                   "collection_backdrop_path string",
    "movie_collection": "movie_id int, collection_id int",
    "keywords": "keyword_id int, keyword string",
    "movie_keywords": "movie_id int, keyword_id int",
    "production_company": "production_company_id int, production_company_name string",
    "movie_production_company": "movie_id int, production_company_id int",
    "production_country": "production_country_id string, production_country_name string",
    "movie_production_country": "movie_id int, production_country_id string",
    "spoken_language": "spoken_language_id string, spoken_language_name string",
    "movie_spoken_lang": "movie_id int, spoken_language_id string",
    "genre": "genre_id bigint, genre_name string",
    "movie_genre": "genre_id bigint, movie_id bigint",
}

USERS_SEED = 7


# --------------------------------------------------------------------------- typed tables

def movies_table(meta: DataFrame) -> DataFrame:
    """19 of the 24 metadata columns, typed and renamed; a blank or unparsable value becomes null."""
    def blank_null(c: str):
        return F.when(F.trim(F.col(c)) != "", F.trim(F.col(c)))

    def number(c: str, kind: str):
        return blank_null(c).try_cast(kind)

    video = F.lower(F.trim(F.col("video")))
    return meta.select(
        S.integer_text("id", "int").alias("movie_id"),
        F.col("adult").alias("is_adult"),
        S.integer_text("budget", "bigint").alias("budget"),
        "homepage", "imdb_id",
        F.when(video == "true", True).when(video == "false", False).alias("video"),
        "poster_path", "original_language", "original_title", "overview", "title",
        number("popularity", "double").alias("popularity"),
        F.try_to_date(blank_null("release_date"), "yyyy-MM-dd").alias("release_date"),
        S.integer_text("revenue", "bigint").alias("revenue"),
        number("runtime", "float").alias("runtime"),
        "status", "tagline",
        S.integer_text("vote_count", "int").alias("vote_count"),
        number("vote_average", "float").alias("vote_average"),
    )


def ratings_table(ratings: DataFrame) -> DataFrame:
    """User, film and rating of every raw rating; ids that do not fit an int become null."""
    return ratings.select(F.col("userId").try_cast("int").alias("user_id"),
                          F.col("movieId").try_cast("int").alias("movie_id"), "rating")


# --------------------------------------------------------------------------- shredded tables

def _meta_elements(meta: DataFrame, col: str, id_kind: str = "int", decoded: bool = False) -> DataFrame:
    parsed = S.parse_column(meta, col, [S.integer_text("id", id_kind).alias("movie_id")], decoded)
    return S.list_elements(parsed, ["movie_id"])


def collections_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """Distinct collection objects with an integer id."""
    parsed = S.parse_column(meta, "belongs_to_collection", [S.integer_text("id").alias("movie_id")], decoded)
    objs = S.project_fields(S.object_element(parsed, ["movie_id"]), [], {
        "collection_id": ("$.id", "int"), "collection_name": ("$.name", "string"),
        "collection_poster_path": ("$.poster_path", "string"),
        "collection_backdrop_path": ("$.backdrop_path", "string")})
    return objs.where(F.col("collection_id").isNotNull()).distinct()


def movie_collection_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """One (film, collection) row per record whose collection object has an integer id."""
    parsed = S.parse_column(meta, "belongs_to_collection", [S.integer_text("id").alias("movie_id")], decoded)
    objs = S.project_fields(S.object_element(parsed, ["movie_id"]), ["movie_id"], {"collection_id": ("$.id", "int")})
    return objs.where(F.col("collection_id").isNotNull())


def production_company_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """Distinct (company id, name) pairs of all company lists; null ids kept."""
    e = _meta_elements(meta, "production_companies", decoded=decoded)
    return S.project_fields(e, [], {"production_company_id": ("$.id", "int"),
                                    "production_company_name": ("$.name", "string")}).distinct()


def movie_production_company_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """One (film, company id) row per company object, repeats kept."""
    e = _meta_elements(meta, "production_companies", decoded=decoded)
    return S.project_fields(e, ["movie_id"], {"production_company_id": ("$.id", "int")})


def _coded(meta: DataFrame, col: str, code: str, prefix: str, bridge: bool, decoded: bool = False) -> DataFrame:
    e = _meta_elements(meta, col, decoded=decoded)
    if bridge:
        out = S.project_fields(e, ["movie_id"], {f"{prefix}_id": (f"$.{code}", "string")})
        return out.where(F.col(f"{prefix}_id").isNotNull())
    out = S.project_fields(e, [], {f"{prefix}_id": (f"$.{code}", "string"), f"{prefix}_name": ("$.name", "string")})
    return out.where(F.col(f"{prefix}_id").isNotNull()).distinct()


def production_country_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """Distinct (ISO 3166-1 code, name) pairs with a code."""
    return _coded(meta, "production_countries", "iso_3166_1", "production_country", bridge=False, decoded=decoded)


def movie_production_country_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """One (film, country code) row per country object with a code."""
    return _coded(meta, "production_countries", "iso_3166_1", "production_country", bridge=True, decoded=decoded)


def spoken_language_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """Distinct (ISO 639-1 code, name) pairs with a code."""
    return _coded(meta, "spoken_languages", "iso_639_1", "spoken_language", bridge=False, decoded=decoded)


def movie_spoken_lang_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """One (film, language code) row per language object with a code."""
    return _coded(meta, "spoken_languages", "iso_639_1", "spoken_language", bridge=True, decoded=decoded)


def _genre_elements(meta: DataFrame, decoded: bool = False) -> DataFrame:
    lists = meta.where(F.trim(F.col("genres")).startswith("["))
    e = _meta_elements(lists, "genres", id_kind="bigint", decoded=decoded)
    out = S.project_fields(e, ["movie_id"], {"genre_id": ("$.id", "bigint"), "genre_name": ("$.name", "string")})
    return out.where(F.col("genre_id").isNotNull())


def genre_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """Exactly one row per genre id; when an id carries several names the least one is kept."""
    return _genre_elements(meta, decoded).groupBy("genre_id").agg(F.min("genre_name").alias("genre_name"))


def movie_genre_table(meta: DataFrame, decoded: bool = False) -> DataFrame:
    """One (genre, film) row per genre object with an integer id."""
    return _genre_elements(meta, decoded).select("genre_id", "movie_id")


def _keyword_elements(keywords: DataFrame, decoded: bool = False) -> DataFrame:
    parsed = S.parse_column(keywords, "keywords", [S.integer_text("id").alias("movie_id")], decoded)
    return S.list_elements(parsed, ["movie_id"])


def keywords_table(keywords: DataFrame, decoded: bool = False) -> DataFrame:
    """Distinct (keyword id, keyword) pairs of all keyword lists."""
    e = _keyword_elements(keywords, decoded)
    return S.project_fields(e, [], {"keyword_id": ("$.id", "int"), "keyword": ("$.name", "string")}).distinct()


def movie_keywords_table(keywords: DataFrame, decoded: bool = False) -> DataFrame:
    """Distinct (film, keyword id) pairs."""
    e = _keyword_elements(keywords, decoded)
    return S.project_fields(e, ["movie_id"], {"keyword_id": ("$.id", "int")}).distinct()


CAST_FIELDS = {"cast_id": ("$.cast_id", "bigint"), "character_name": ("$.character", "string"),
               "credit_id": ("$.credit_id", "string"), "gender": ("$.gender", "bigint"),
               "movie_cast_id": ("$.id", "bigint"), "cast_name": ("$.name", "string"),
               "cast_order": ("$.order", "bigint"), "profile_path": ("$.profile_path", "string")}
CREW_FIELDS = {"credit_id": ("$.credit_id", "string"), "department": ("$.department", "string"),
               "gender": ("$.gender", "bigint"), "crew_id": ("$.id", "bigint"), "crew_job": ("$.job", "string"),
               "crew_name": ("$.name", "string"), "profile_path": ("$.profile_path", "string")}


def cast_table(credits: DataFrame, decoded: bool = False) -> DataFrame:
    """One typed row per cast object of each credits record."""
    parsed = S.parse_column(credits, "cast", [S.integer_text("id").alias("movie_id")], decoded)
    return S.project_fields(S.list_elements(parsed, ["movie_id"]), ["movie_id"], CAST_FIELDS)


def crew_table(credits: DataFrame, decoded: bool = False) -> DataFrame:
    """One typed row per crew object of each credits record."""
    parsed = S.parse_column(credits, "crew", [S.integer_text("id").alias("movie_id")], decoded)
    return S.project_fields(S.list_elements(parsed, ["movie_id"]), ["movie_id"], CREW_FIELDS)


def users_table(ratings: DataFrame, seed: int = USERS_SEED) -> DataFrame:
    """A made-up profile for every distinct rating user."""
    return make_user_profiles(ratings.select(F.col("userId").try_cast("int").alias("user_id")), "user_id", seed)


# --------------------------------------------------------------------------- whole catalogue

RAW_TABLES = ("film_meta_raw", "film_ratings_raw", "film_credits_raw", "film_keywords_raw")


def build_catalog(meta: DataFrame, ratings: DataFrame, credits: DataFrame, keywords: DataFrame,
                  decoded: bool = False) -> dict[str, DataFrame]:
    """All seventeen tables, keyed by warehouse table name.

    With ``decoded`` the literal columns of ``meta``, ``credits`` and ``keywords`` already hold
    JSON text (see :func:`decode_raw`).
    """
    d = decoded
    return {
        "users": users_table(ratings), "ratings": ratings_table(ratings), "movies": movies_table(meta),
        "cast": cast_table(credits, d), "crew": crew_table(credits, d),
        "collections": collections_table(meta, d), "movie_collection": movie_collection_table(meta, d),
        "keywords": keywords_table(keywords, d), "movie_keywords": movie_keywords_table(keywords, d),
        "production_company": production_company_table(meta, d),
        "movie_production_company": movie_production_company_table(meta, d),
        "production_country": production_country_table(meta, d),
        "movie_production_country": movie_production_country_table(meta, d),
        "spoken_language": spoken_language_table(meta, d), "movie_spoken_lang": movie_spoken_lang_table(meta, d),
        "genre": genre_table(meta, d), "movie_genre": movie_genre_table(meta, d),
    }


META_LITERALS = ("belongs_to_collection", "genres", "production_companies", "production_countries", "spoken_languages")
CREDITS_LITERALS = ("cast", "crew")
KEYWORDS_LITERALS = ("keywords",)


def decode_raw(spark: SparkSession, meta: DataFrame, credits: DataFrame, keywords: DataFrame,
               out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decode every literal column once, keep the raw text beside it and write both to ``out``.

    The written tables cut the lineage: the eleven metadata tables, the two credit tables and
    the two keyword tables all read the decoded JSON instead of running the decoder again.
    """
    tables = []
    for name, df, cols in (("meta", meta, META_LITERALS), ("credits", credits, CREDITS_LITERALS),
                           ("keywords", keywords, KEYWORDS_LITERALS)):
        with_raw = df.withColumns({f"{c}__raw": F.col(c) for c in cols})
        sink_parquet(S.decode_literals(with_raw, cols), f"{out}/{name}")
        tables.append(spark.read.parquet(f"{out}/{name}"))
    return tables[0], tables[1], tables[2]


def catalog_rejects(meta: DataFrame, credits: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every JSON-like cell that did not parse: source table, column, parent id and the raw text.

    Takes the decoded tables of :func:`decode_raw`: a reject is a cell whose
    JSON is null, a null cell too.
    """
    parts = []
    for table, df, cols in (("film_meta_raw", meta, META_LITERALS), ("film_credits_raw", credits, CREDITS_LITERALS),
                            ("film_keywords_raw", keywords, KEYWORDS_LITERALS)):
        for c in cols:
            raw = F.col(f"{c}__raw")
            bad = F.col(c).isNull()
            if c == "genres":
                bad = bad & F.trim(raw).startswith("[")
            parts.append(df.where(bad).select(F.lit(table).alias("source_table"), F.lit(c).alias("column_name"),
                                              F.col("id"), raw.alias("raw")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four raw film tables: metadata, ratings, credits and keywords."""
    return tuple(read_table(spark, data_dir, t) for t in RAW_TABLES)


def film_catalog_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four raw film tables, write all seventeen tables and the rejects as Parquet.

    Returns the row count of every written folder.  The literal columns are decoded once into
    a written intermediate table, which every shredded table then reads.
    """
    meta, ratings, credits, keywords = read_raw(spark, data_dir)
    out = work_dir(spark, "film_catalog_shred")
    meta_d, credits_d, keywords_d = decode_raw(spark, meta, credits, keywords, f"{out}/_decoded")
    tables = build_catalog(meta_d, ratings, credits_d, keywords_d, decoded=True)
    tables["rejects"] = catalog_rejects(meta_d, credits_d, keywords_d)
    run_jobs([lambda n=name, df=df: sink_parquet(df, f"{out}/{n}") for name, df in tables.items()])
    written = {name: spark.read.parquet(f"{out}/{name}") for name in tables}
    return table_census(written)


def film_bulk_load_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred to files, create the seventeen tables if absent, truncate them, load each by column
    position with no error tolerated, and report every table's row count."""
    meta, ratings, credits, keywords = read_raw(spark, data_dir)
    out = work_dir(spark, "film_bulk_load_census")
    meta_d, credits_d, keywords_d = decode_raw(spark, meta, credits, keywords, f"{out}/_decoded")
    tables = build_catalog(meta_d, ratings, credits_d, keywords_d, decoded=True)
    run_jobs([lambda n=name, df=df: sink_parquet(df, f"{out}/files/{n}") for name, df in tables.items()])
    db = f"film_{uuid.uuid4().hex[:10]}"
    ensure_database(spark, db, f"{out}/warehouse")
    truncate_reload(spark, {f"{db}.`{name}`": (schema, f"{out}/files/{name}") for name, schema in TABLE_SCHEMAS.items()})
    return table_census({name: spark.table(f"{db}.`{name}`") for name in TABLE_SCHEMAS})


# --------------------------------------------------------------------------- named jobs

def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = work_dir(spark, job)
    sink_parquet(df, out)
    return spark.read.parquet(out)


def shred_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films table: 19 of the 24 metadata columns typed and renamed, repeats kept; written as Parquet and read back."""
    return _write_and_read(spark, movies_table(read_table(spark, data_dir, "film_meta_raw")), "shred_movies")


def shred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table: user, film and rating (the time dropped), every row kept; written as Parquet and read back."""
    return _write_and_read(spark, ratings_table(read_table(spark, data_dir, "film_ratings_raw")), "shred_ratings")


def shred_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection dimension: distinct collection objects with an integer id."""
    return collections_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_movie_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-to-collection bridge: one row per film record naming a collection with an integer id."""
    return movie_collection_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_production_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production company dimension: distinct (id, name) pairs, null ids kept."""
    return production_company_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_movie_production_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-to-company bridge: one row per company element, repeats kept."""
    return movie_production_company_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_production_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production country dimension keyed by ISO 3166-1 code: distinct pairs with a code."""
    return production_country_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_movie_production_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-to-country bridge: one row per country element with a code, repeats kept."""
    return movie_production_country_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_spoken_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spoken language dimension keyed by ISO 639-1 code: distinct pairs with a code."""
    return spoken_language_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_movie_spoken_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-to-language bridge: one row per language element with a code, repeats kept."""
    return movie_spoken_lang_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre dimension: exactly one row per integer genre id."""
    return genre_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_movie_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-to-film bridge: one row per genre element with an integer id, repeats kept."""
    return movie_genre_table(read_table(spark, data_dir, "film_meta_raw"))


def shred_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword dimension: distinct (id, name) pairs of all keyword lists."""
    return keywords_table(read_table(spark, data_dir, "film_keywords_raw"))


def shred_movie_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-to-keyword bridge with repeated records and repeated list elements removed."""
    return movie_keywords_table(read_table(spark, data_dir, "film_keywords_raw"))


def shred_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast table: one row per cast element of every credits record, written as Parquet and read back."""
    return _write_and_read(spark, cast_table(read_table(spark, data_dir, "film_credits_raw")), "shred_cast")


def shred_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew table: one row per crew element of every credits record, written as Parquet and read back."""
    return _write_and_read(spark, crew_table(read_table(spark, data_dir, "film_credits_raw")), "shred_crew")


def fake_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a made-up profile for every distinct rating user and read the users table back."""
    return _write_and_read(spark, users_table(read_table(spark, data_dir, "film_ratings_raw")), "fake_user_profiles")


def film_csv_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film metadata as quoted CSV files, read them back, and look up the keys of each
    film's collection object."""
    out = work_dir(spark, "film_csv_catalog")
    meta = read_table(spark, data_dir, "film_meta_raw")
    sink_csv_quoted(meta, out)
    films = scan_csv_quoted(spark, out, ", ".join(f"`{c}` string" for c in meta.columns))
    films = films.select(*[F.nullif(c, F.lit("")).alias(c) for c in meta.columns])
    v = F.col("_collection")
    texts = {f"collection_{k}": string_at(v, f"$.{k}") for k in ("name", "poster_path", "backdrop_path")}
    return films.withColumn("_collection", literal_variant("belongs_to_collection")).withColumns(
        {"collection_id": integer_at(v, "$.id", "int")} | texts).drop("_collection")


def _latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's latest rating of each film; of simultaneous ones the higher."""
    return read_table(spark, data_dir, "film_ratings_raw").groupBy("userId", F.col("movieId").alias("film")).agg(
        F.max_by("rating", F.struct("timestamp", "rating")).alias("rating"))


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films of the catalogue that each user has not rated and would probably rate highest."""
    films = read_table(spark, data_dir, "film_meta_raw").select(S.integer_text("id", "bigint").alias("item")).where("item IS NOT NULL")
    ratings = _latest_ratings(spark, data_dir).toDF("user", "item", "rating")
    return recommend_unrated(ratings, films).toDF("userId", "rank", "movieId", "score")


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, ratings and mean rating of every director.

    A user's latest rating of a film counts.  Ratings are summed per film before they meet the crew
    lists, so a film with very many ratings is one row there.
    """
    credits = S.parse_column(read_table(spark, data_dir, "film_credits_raw"), "crew", [S.integer_text("id", "bigint").alias("film")])
    crew = S.project_fields(S.list_elements(credits, ["film"]), ["film"],
                            {"director_id": ("$.id", "bigint"), "name": ("$.name", "string"), "job": ("$.job", "string")})
    directed = crew.where("job = 'Director' AND director_id IS NOT NULL AND film IS NOT NULL").groupBy("director_id", "film").agg(F.min("name").alias("name"))
    rated = _latest_ratings(spark, data_dir).groupBy("film").agg(F.count("rating").alias("n"), F.sum("rating").alias("total")).where("n > 0")
    return directed.join(rated, "film", "left").groupBy("director_id").agg(
        F.min("name").alias("name"), F.count("*").alias("films"), F.count("n").alias("rated_films"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


SHRED_RATINGS_SQL = "SELECT CAST(userId AS INTEGER) AS user_id, CAST(movieId AS INTEGER) AS movie_id, rating FROM film_ratings_raw"

SHRED_MOVIES_SQL = """SELECT
  CASE WHEN regexp_full_match(id, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(id) AS INTEGER) END AS movie_id,
  adult AS is_adult,
  CASE WHEN regexp_full_match(budget, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(budget) AS BIGINT) END AS budget,
  homepage, imdb_id,
  CASE lower(trim(video)) WHEN 'true' THEN true WHEN 'false' THEN false END AS video,
  poster_path, original_language, original_title, overview, title,
  TRY_CAST(nullif(trim(popularity), '') AS DOUBLE) AS popularity,
  TRY_CAST(try_strptime(nullif(trim(release_date), ''), '%Y-%m-%d') AS DATE) AS release_date,
  CASE WHEN regexp_full_match(revenue, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(revenue) AS BIGINT) END AS revenue,
  TRY_CAST(nullif(trim(runtime), '') AS FLOAT) AS runtime, status, tagline,
  CASE WHEN regexp_full_match(vote_count, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(vote_count) AS INTEGER) END AS vote_count,
  TRY_CAST(nullif(trim(vote_average), '') AS FLOAT) AS vote_average
FROM film_meta_raw"""

QUERIES = [
    "shred_movies", "shred_ratings", "shred_collections", "shred_movie_collection", "shred_production_company",
    "shred_movie_production_company", "shred_production_country", "shred_movie_production_country",
    "shred_spoken_language", "shred_movie_spoken_lang", "shred_genre", "shred_movie_genre", "shred_keywords",
    "shred_movie_keywords", "shred_cast", "shred_crew", "film_catalog_shred", "film_bulk_load_census",
    "fake_user_profiles", "film_csv_catalog", "director_scorecard",
]
