"""Film CSV round trip, director scorecard and skipped messages on small rows made up for the test."""

import json

import pandas as pd
import pytest

from lakeworks.operators.merge import merge_upsert
from lakeworks.plans import feed, film, streams
from lakeworks.sources.fetch import _caller, fetch_responses


def _table(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_film_csv_keeps_every_text(spark, tmp_path):
    films = [('say "hi", he said\nand \\ left', "{'id': 7, 'name': \"It's\", 'poster_path': None}"), ("  spaced  ", "[{'id': 1}]"), ("", "{'name': 'B', 'id': '8'}"),
             (None, None), ("x", "{'id': 9} more"), ("x\r\ny", "{'id'")]
    _table(spark, films, "title string, belongs_to_collection string", tmp_path, "film_meta_raw")
    got = {r[:2]: r[2:] for r in map(tuple, film.film_csv_catalog(spark, str(tmp_path)).collect())}
    none = (None,) * 4
    found = [(7, "It's", None, None), none, (None, "B", None, None), none, none, none]
    assert got == {(t or None, c): v for (t, c), v in zip(films, found)}


def test_directors_count_each_film_and_latest_rating_once(spark, tmp_path):
    crew = "[{'id': 5, 'job': 'Director', 'name': 'Ada'}, {'id': 5, 'job': 'Director', 'name': 'Ada'}, {'id': 6, 'job': 'Writer', 'name': 'Bo'}]"
    credits = [(crew, "1"), (crew, "1"), (crew, "2"), (crew, "x"), ("[{'id': 7, 'job': 'Director', 'name': 'Cy'}]", "3"), ("[{'id'", "4"), (None, "5")]
    _table(spark, credits, "crew string, id string", tmp_path, "film_credits_raw")
    _table(spark, [(1, 1, 2.0, 10), (1, 1, 4.0, 20), (1, 1, 3.0, 20), (2, 1, 1.0, 5), (3, 9, 5.0, 5)], "userId long, movieId long, rating double, timestamp long", tmp_path, "film_ratings_raw")
    assert sorted(map(tuple, film.director_scorecard(spark, str(tmp_path)).collect())) == [(5, "Ada", 2, 1, 2, 2.5), (7, "Cy", 1, 0, 0, None)]


def _messages(spark, folder, values):
    from datetime import datetime

    rows = [(None, v if v is None or isinstance(v, bytes) else v.encode(), "t", 0, i, datetime(2021, 1, 1, 0, i), 0) for i, v in enumerate(values)]
    _table(spark, [tuple(bytearray(x) if isinstance(x, bytes) else x for x in r) for r in rows],
           "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int", folder, "reading_feed")


def test_skipped_messages_have_their_first_reason(spark, tmp_path):
    good = json.dumps({"latitude": 1.0, "longitude": 2, "time": "2021-01-01T00:00"})
    values = [good, None, "", "heartbeat", good[:-4], good + " x", "[" + good + "]", good.replace('"', "'"), b"{\"a\": \"\xff\"}", '{"latitude": "1", "longitude": 2}',
              '{"latitude": 1, "longitude": 2, "time": null}', f" {good}\n"]
    _messages(spark, tmp_path, values)
    reasons = {r.offset: r.reason for r in streams.feed_dead_letters(spark, str(tmp_path)).collect()}
    assert reasons == {1: "empty", 2: "empty", **dict.fromkeys(range(3, 9), "not_json"), 9: "no_site", 10: "no_time"}


def test_messages_with_line_breaks_are_summarised(spark, tmp_path):
    reading = {"latitude": 1.0, "longitude": 2.0, "time": "2021-01-01T00:00", "temperature_2m": 3.5}
    _messages(spark, tmp_path, [json.dumps(reading, indent=1), "broken\n" + json.dumps(reading)])
    assert [r["count"] for r in feed.feed_monthly_summary_files(spark, str(tmp_path)).collect()] == [1]


def test_versions_of_readings_take_one_shuffle(spark, tmp_path):
    reading = {"latitude": 0.0, "longitude": 2, "time": "2021-01-01T00:00"}
    temperatures = [None, None, 5.0, 5.0, None, 5.0, 5]
    values = [json.dumps(reading | {"latitude": -0.0 if i % 2 else 0.0, "temperature_2m": t}) for i, t in enumerate(temperatures)]
    _messages(spark, tmp_path, [json.dumps(reading | {"longitude": -0.0, "temperature_2m": 1}), "broken", None, *values])
    history = feed.reading_revision_history(spark, str(tmp_path))
    rows = [(str(r.latitude), str(r.longitude), r.version, r.temperature_2m, r.valid_from.minute, r.valid_to and r.valid_to.minute, r.messages) for r in history.collect()]
    assert sorted(rows, key=lambda r: (r[1], r[2])) == [
        ("0.0", "0.0", 1, 1.0, 0, None, 1), ("0.0", "2.0", 1, None, 3, 5, 2), ("0.0", "2.0", 2, 5.0, 5, 7, 2), ("0.0", "2.0", 3, None, 7, 8, 1),
        ("0.0", "2.0", 4, 5.0, 8, None, 2)]
    plan = feed.reading_revision_history(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_landing_runs_on_any_stream_until_stopped(spark, tmp_path):
    _messages(spark, tmp_path / "log", [json.dumps({"latitude": 1.0, "longitude": 2.0, "time": "2021-01-01T00:00", "temperature_2m": 3.5})])
    query = streams.start_landing(streams.reading_stream(spark, str(tmp_path / "log")), f"{tmp_path}/out", f"{tmp_path}/state", every_seconds=1)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert streams.read_landed(spark, f"{tmp_path}/out", "parquet").count() == 1


def test_conflicting_source_rows_need_an_order(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    equal = spark.createDataFrame([("a", 5), ("a", 5), (None, 6), (None, 7)], "k string, v int")
    assert sorted(map(str, merge_upsert(target, equal, ["k"]).collect())) == sorted(map(str, [*target.where("k = 'b'").collect(), *equal.distinct().collect()]))
    with pytest.raises(Exception, match="give an order"):
        merge_upsert(target, spark.createDataFrame([("a", 2), ("a", 3)], "k string, v int"), ["k"]).collect()


def test_service_calls_span_several_tasks(spark):
    sites = spark.createDataFrame([(float(i), 1.0) for i in range(40)], "latitude double, longitude double")
    responses = fetch_responses(sites, "{lat}", "a", "b", fetch=lambda url: url, tasks=4)
    assert responses.rdd.getNumPartitions() == 4 and responses.where("error IS NULL").count() == 40


def test_every_unreadable_cell_is_a_reject(spark):
    cells = spark.createDataFrame([("1", None, None), ("2", "{'id'", None), ("3", "{'id': 1}", "{\"id\":1}")], "id string, belongs_to_collection__raw string, belongs_to_collection string")
    meta = cells.selectExpr("*", *[f"'[]' AS {c}" for c in film.META_LITERALS[1:]], *[f"'[]' AS {c}__raw" for c in film.META_LITERALS[1:]])
    no_credits = spark.createDataFrame([], "id string, cast string, crew string, cast__raw string, crew__raw string")
    no_keywords = spark.createDataFrame([], "id string, keywords string, keywords__raw string")
    assert sorted(r.id for r in film.catalog_rejects(meta, no_credits, no_keywords).collect()) == ["1", "2"]


def test_a_task_hands_on_responses_before_it_has_them_all():
    called = []
    sites = pd.DataFrame({"site_latitude": 1.0, "site_longitude": 2.0, "url": [str(i) for i in range(100)]})
    parts = _caller(lambda url: called.append(url) or url, 0.0)(iter([sites]))
    first = next(parts)
    assert len(called) == len(first) <= 16
    assert [*first["body"], *(b for part in parts for b in part["body"])] == list(sites["url"])
