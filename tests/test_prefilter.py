"""Rows dropped ahead of a join."""

from lakeworks.operators.prefilter import likely_matches


def test_all_matches_and_few_others_pass(spark):
    rows = spark.range(40_000).selectExpr("nullif(id, 7) AS id", "id % 3 AS kind", "id AS held")
    keys = spark.range(0, 40_000, 10).selectExpr("nullif(id, 20) AS id", "explode(array(1, 2)) AS kind")
    passed = likely_matches(rows, "id", keys)
    assert passed.columns == rows.columns
    ids = [r.id for r in passed.collect()]
    assert len(ids) == len(set(ids)) and {i for i in range(0, 40_000, 10) if i != 20} <= set(ids)
    assert len(ids) < 4_000 + 0.08 * 36_000
    assert likely_matches(rows, "id", keys.limit(0)).count() == 0


def test_strings_and_bytes_as_keys(spark):
    rows = spark.range(1000).selectExpr("CAST(id AS string) AS s", "unhex(md5(CAST(id AS string))) AS b")
    for key in ("s", "b"):
        some = rows.where("s < '2'")
        assert likely_matches(rows, key, some).join(some, key).count() == some.count()
