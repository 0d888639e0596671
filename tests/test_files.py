"""Readers and writers keep values and types through a round trip (rows made up for the test)."""

import json

from pyspark.sql import functions as F

from lakeworks.functions.payload import json_extract
from lakeworks.sinks import files as K
from lakeworks.sources import files as S
from lakeworks.sources.lake import external_table

SCHEMA = "latitude double, longitude double, time string, temperature_2m double"
ROWS = [(61.199997, -149.9, "2019-01-01T00:00", 2.5), (0.1, 1e7, None, None), (-1.5, 2.0, "2019-01-01T01:00", -0.0)]


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_columnar_and_text_round_trips(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _same(S.scan_parquet(spark, K.sink_parquet(df, str(tmp_path / "p"), files=2)), df)
    assert _same(S.scan_orc(spark, K.sink_orc(df, str(tmp_path / "o"))), df)
    assert _same(S.scan_json(spark, K.sink_json(df, str(tmp_path / "j")), schema=SCHEMA), df)
    assert _same(S.scan_csv(spark, K.sink_csv(df, str(tmp_path / "c")), schema=SCHEMA), df)
    nested = tmp_path / "tree" / "a" / "b"
    K.sink_parquet(df, str(nested))
    assert S.scan_parquet(spark, str(tmp_path / "tree"), recursive=True).count() == 3


def test_format_copy_with_mapping(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    mapping = [("latitude", "lat", "double"), ("temperature_2m", "temperature_c", "double"), ("time", "time", "string")]
    out = K.copy_dataset(df, str(tmp_path / "copy"), mapping)
    back = spark.read.schema(K.mapping_schema(mapping)).json(out)
    assert back.columns == ["lat", "temperature_c", "time"] and back.count() == 3


def test_json_array_files_and_quoted_csv(spark, tmp_path):
    (tmp_path / "arr.json").write_text(json.dumps([{"date": "2018-01-01", "tmax": 5}, {"date": "2018-01-02"}], indent=2))
    arr = S.scan_json_array(spark, str(tmp_path / "arr.json"), schema="date string, tmax bigint")
    assert sorted((r.date, r.tmax) for r in arr.collect()) == [("2018-01-01", 5), ("2018-01-02", None)]
    (tmp_path / "q.csv").write_text('id,genres\n1,"[{\'id\': 1, \'name\': \'Say ""hi""\'}]"\n2,"line\nbreak"\n')
    q = S.scan_csv_quoted(spark, str(tmp_path / "q.csv")).orderBy("id").collect()
    assert q[0].genres == "[{'id': 1, 'name': 'Say \"hi\"'}]" and q[1].genres == "line\nbreak"


def test_text_lines_and_whole_files(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "a.txt").write_text("one\ntwo\n")
    assert S.scan_text(spark, str(tmp_path / "t")).count() == 2
    assert S.scan_text(spark, str(tmp_path / "t"), whole=True).count() == 1


def test_external_table_reads_the_folder_in_place(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = K.sink_parquet(df, str(tmp_path / "ext"))
    assert _same(external_table(spark, "external_readings_test", path, schema=SCHEMA), df)


def test_json_extract_types_by_path(spark):
    df = spark.createDataFrame([('{"a": {"b": 3}, "c": "x"}',), ('{"a": {"b": "3"}, "c": 4}',), ("oops",)], "s string")
    rows = json_extract(df, "s", {"b": ("$.a.b", "bigint"), "c": ("$.c", "string")}).collect()
    assert [(r.b, r.c) for r in rows] == [(3, "x"), (None, None), (None, None)]
    assert df.select(F.lit(1)).count() == 3
