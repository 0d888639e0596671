"""Upsert, merge sequence, merge metrics and delete semantics on small made-up tables."""

from pyspark.sql import functions as F

from lakeworks.operators.merge import delete_where, merge_metrics, merge_sequence, merge_upsert
from lakeworks.plans import weather
from lakeworks.sources.lake import LakeTable

SCHEMA = "k string, v double, w string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y"), (None, 3.0, "z")], SCHEMA)
    source = spark.createDataFrame([("a", None, "q"), ("c", 5.0, "r"), (None, 9.0, "s")], SCHEMA)
    out = merge_upsert(target, source, ["k"], update_cols=["v"])
    # a matched null overwrites; w is not updated; null keys never match
    assert _rows(out) == sorted([("a", None, "x"), ("b", 2.0, "y"), (None, 3.0, "z"), ("c", 5.0, "r"),
                                 (None, 9.0, "s")], key=str)


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y")], SCHEMA)
    source = spark.createDataFrame([("b", 7.0, "y"), ("c", 5.0, "r")], SCHEMA)
    once = merge_upsert(target, source, ["k"])
    assert _rows(merge_upsert(once, source, ["k"])) == _rows(once)


def test_source_order_picks_the_last_row_per_key(spark):
    target = spark.createDataFrame([("a", 1.0, "x")], SCHEMA)
    source = spark.createDataFrame([("a", 4.0, "p", 1), ("a", 6.0, "q", 2)], SCHEMA + ", n int")
    out = merge_upsert(target, source, ["k"], update_cols=["v"], order=["n"])
    assert _rows(out) == [("a", 6.0, "x")]


def test_sequence_later_source_wins(spark):
    empty = spark.createDataFrame([], SCHEMA)
    s1 = spark.createDataFrame([("a", 1.0, "x"), ("b", 1.0, "x")], SCHEMA)
    s2 = spark.createDataFrame([("a", 2.0, "y")], SCHEMA)
    assert _rows(merge_sequence(empty, [s1, s2], ["k"])) == [("a", 2.0, "y"), ("b", 1.0, "x")]


def test_metrics_count_updates_and_inserts(spark):
    target = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y")], SCHEMA)
    source = spark.createDataFrame([("a", 1.0, "x"), ("c", 2.0, "y"), ("d", 2.0, "y")], SCHEMA)
    row = merge_metrics(target, source, ["k"]).collect()[0]
    assert (row.rows_updated, row.rows_inserted) == (1, 2)


def test_delete_keeps_rows_whose_predicate_is_null(spark):
    df = spark.createDataFrame([("a", 1.0, "2019-05-01"), ("b", 2.0, None), ("c", 3.0, "2020-01-01")], SCHEMA)
    out = delete_where(df, F.col("w").between("2019-01-01", "2019-12-31"))
    assert sorted(r.k for r in out.collect()) == ["b", "c"]


def test_lake_table_merge_and_delete_replace_the_snapshot(spark, tmp_path):
    base = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y")], SCHEMA)
    table = LakeTable.create(spark, "merge_test_table", str(tmp_path / "t"), base)
    table.merge(spark.createDataFrame([("b", 5.0, "y"), ("c", 6.0, "z")], SCHEMA), ["k"])
    assert _rows(table.read()) == [("a", 1.0, "x"), ("b", 5.0, "y"), ("c", 6.0, "z")]
    table.delete("k = 'a'")
    assert _rows(table.read()) == [("b", 5.0, "y"), ("c", 6.0, "z")]


def test_partitioned_table_rewrites_only_touched_partitions(spark, tmp_path):
    schema = "k string, v double, p string"
    base = spark.createDataFrame([("a", 1.0, "y2019"), ("b", 2.0, "y2020"), ("c", 3.0, "y2019")], schema)
    table = LakeTable.create(spark, "partitioned_merge_test", str(tmp_path / "t"), base, partition_by="p")
    before = {r[0] for r in spark.sql("SHOW PARTITIONS partitioned_merge_test").collect()}
    table.merge(spark.createDataFrame([("a", 9.0, "y2019"), ("d", 4.0, "y2009")], schema), ["k"], update_cols=["v"])
    assert _rows(table.read()) == [("a", 9.0, "y2019"), ("b", 2.0, "y2020"), ("c", 3.0, "y2019"), ("d", 4.0, "y2009")]
    plan = table.read().where("p = 'y2020'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    table.delete("p = 'y2019'")
    assert _rows(table.read()) == [("b", 2.0, "y2020"), ("d", 4.0, "y2009")]
    after = {r[0] for r in spark.sql("SHOW PARTITIONS partitioned_merge_test").collect()}
    assert before == {"p=y2019", "p=y2020"} and after == {"p=y2020", "p=y2009"}


def test_yearly_tables_are_written_before_they_are_merged(spark, tmp_path, monkeypatch):
    """The merge reads rows that are already deduplicated, so no task sorts for both steps at once (made-up documents)."""
    docs = [(1.0, 2.0, g, (["2017-12-31T23:00", "2018-01-01T00:00", "2023-01-01T00:00", None], [g, 10 * g, None, 5.0])) for g in (1.0, 2.0, 2.0)]
    schema = "latitude double, longitude double, generationtime_ms double, hourly struct<time: array<string>, temperature_2m: array<double>>"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/weather_docs.parquet")
    merge, plans = LakeTable.merge, []

    def watched(table, source, *args, **kwargs):
        plans.append(source._jdf.queryExecution().optimizedPlan().toString())
        merge(table, source, *args, **kwargs)

    monkeypatch.setattr(LakeTable, "merge", watched)
    rows = weather.yearly_merge_sequence(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [(1.0, 2.0, "2018-01-01T00:00", 20.0), (1.0, 2.0, "2023-01-01T00:00", None)]
    assert len(plans) == 1 and "Aggregate" not in plans[0]
