"""The film shredding jobs against a row-by-row Python statement of the same rules."""

import os

import pytest

from lakeworks.plans import film

from . import film_bruteforce as B


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path, B.load(path, "film_meta_raw"), B.load(path, "film_keywords_raw"), B.load(path, "film_credits_raw")


def _same(got, exp):
    assert sorted(map(tuple, got), key=str) == sorted(exp, key=str)


def test_dimensions_and_bridges(spark, raw):
    path, meta, kw, cr = raw
    expected = {
        "shred_collections": B.collections(meta), "shred_movie_collection": B.movie_collection(meta),
        "shred_production_company": B.companies(meta, False),
        "shred_movie_production_company": B.companies(meta, True),
        "shred_production_country": B.coded(meta, "production_countries", "iso_3166_1", False),
        "shred_movie_production_country": B.coded(meta, "production_countries", "iso_3166_1", True),
        "shred_spoken_language": B.coded(meta, "spoken_languages", "iso_639_1", False),
        "shred_movie_spoken_lang": B.coded(meta, "spoken_languages", "iso_639_1", True),
        "shred_movie_genre": B.movie_genre(meta), "shred_keywords": B.keywords(kw, False),
        "shred_movie_keywords": B.keywords(kw, True), "shred_cast": B.cast(cr), "shred_crew": B.crew(cr),
    }
    for name, exp in expected.items():
        _same(getattr(film, name)(spark, path).collect(), exp)


def test_genre_has_one_row_per_id(spark, raw):
    path, meta, _, _ = raw
    rows = film.shred_genre(spark, path).collect()
    assert sorted(r.genre_id for r in rows) == B.genre_ids(meta)
    names = {}
    for g, _, n in B.genre_elements(meta):
        names.setdefault(g, set()).add(n)
    assert all(r.genre_name in names[r.genre_id] for r in rows)


def test_census_counts_match_the_shred_jobs(spark, raw):
    path = raw[0]
    census = {r.table_name: r.row_count for r in film.film_bulk_load_census(spark, path).collect()}
    assert census["movies"] == film.shred_movies(spark, path).count()
    assert census["genre"] == film.shred_genre(spark, path).count()
    assert census["movie_keywords"] == film.shred_movie_keywords(spark, path).count()
    users = spark.read.parquet(f"{path}/film_ratings_raw.parquet").select("userId").distinct().count()
    assert census["users"] == users
    assert len(census) == 17


def test_whole_catalog_job_writes_every_table_and_rejects(spark, raw):
    path = raw[0]
    counts = {r.table_name: r.row_count for r in film.film_catalog_shred(spark, path).collect()}
    assert set(counts) == set(film.TABLE_SCHEMAS) | {"rejects"}
    assert counts["cast"] == film.shred_cast(spark, path).count()
