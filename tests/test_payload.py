"""Strict decoding of reading payloads (the messages below are made up for the test)."""

from lakeworks.functions.payload import decode_readings, json_array_rows
from lakeworks.plans import feed, streams
from lakeworks.sources.feed import ENVELOPE_SCHEMA


def _decode(spark, values):
    rows = [(None, v.encode() if v is not None else None, "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    return decode_readings(df, keep=("offset",), with_generated_time=True).orderBy("offset").collect()


def test_only_whole_objects_with_typed_fields_count(spark):
    values = [
        '{"latitude":1.5,"longitude":-2,"time":"2021-01-01T00:00","temperature_2m":3.5}',
        '{"latitude": 1.5, "longitude": 2.25, "time": "2021-01-01T01:00", "temperature_2m": null}',
        '{"latitude":1.5,"longitude":2.25,"time":"2021-01-01T02:00","temperatu',
        '{"latitude":"1.5","longitude":2.25,"time":"2021-01-01T03:00"}',
        '{"latitude":1.5,"longitude":2.25,"time":123}',
        '{"latitude":1.5,"longitude":2.25,"temperature_2m":4.0}',
        "heartbeat", "", None, "[1, 2]",
        '{"latitude":1.5,"longitude":2.25,"time":"x","temperature_2m":"7","generated_time":"2021-01-01 00:00:09"}',
    ]
    rows = _decode(spark, values)
    assert [r.offset for r in rows] == [0, 1, 10]
    assert rows[0].longitude == -2.0 and rows[0].temperature_2m == 3.5
    assert rows[1].temperature_2m is None
    assert rows[2].temperature_2m is None and rows[2].generated_time == "2021-01-01 00:00:09"


def test_decimal_mapping_keeps_the_written_digits(spark):
    from decimal import Decimal

    from lakeworks.streaming.jobs import mapped

    rows = [(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate([
        '{"latitude": 61.199997, "longitude": -149.9, "time": "2019-01-01T00:00", "temperature_2m": -0.1}',
        '{"latitude": 1, "longitude": 2, "time": "2019-01-01T01:00", "temperature_2m": null}',
        '{"latitude": "1", "longitude": 2, "time": "2019-01-01T02:00"}'])]
    mapping = [("latitude", "$.latitude", "decimal(38,18)"), ("longitude", "$.longitude", "decimal(38,18)"),
               ("time", "$.time", "string"), ("temperature", "$.temperature_2m", "decimal(38,18)")]
    out = mapped(spark.createDataFrame(rows, ENVELOPE_SCHEMA), mapping).orderBy("time").collect()
    assert [r.latitude for r in out] == [Decimal("61.199997"), Decimal("1")]
    assert out[0].temperature == Decimal("-0.1") and out[1].temperature is None


WHOLE = '{"latitude":1.5,"longitude":2.25,"time":"2021-01-01T02:00"}'


def test_text_around_an_object_and_broken_utf8_are_refused(spark, tmp_path):
    values = [WHOLE, WHOLE + " x", WHOLE + WHOLE, WHOLE + "," + WHOLE, WHOLE + "]", WHOLE + ',"end"] x', " " + WHOLE + "\n ", "{} x", "{}", "3", WHOLE.replace('"time":', '"t":')]
    values = [v.encode() for v in values] + [WHOLE.replace("T", "\u00e9").encode("latin-1"), None, b""]
    log = spark.createDataFrame([(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)
    log.write.parquet(str(tmp_path / "reading_feed.parquet"))
    assert [r.offset for r in decode_readings(log, keep=("offset",)).orderBy("offset").collect()] == [0, 6]
    skipped = {r.offset: r.reason for r in streams.feed_dead_letters(spark, str(tmp_path)).collect()}
    assert skipped == {**dict.fromkeys((1, 2, 3, 4, 5, 7, 9, 11), "not_json"), 8: "no_site", 10: "no_time", 12: "empty", 13: "empty"}
    assert feed.feed_row_count(spark, str(tmp_path)).first()[0] + len(skipped) == len(values)
    plan = streams.skipped_messages(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_array_followed_by_text_has_no_rows(spark):
    df = spark.createDataFrame([(1, '[{"a": 1}, {"a": 2}]'), (2, '[{"a": 1}] x'), (3, '{"a": 1}')], "id long, body string")
    assert sorted(map(tuple, json_array_rows(df, "body", ("id",), {"a": ("$.a", "bigint")}).collect())) == [(1, 0, 1), (1, 1, 2)]
