"""Cell-by-cell comparison, summaries and count reconciliation on made-up rows."""

from lakeworks.operators.compare import dataset_diff, diff_summary, join_full_outer, reconcile_counts

SCHEMA = "k int, a double, b string"


def test_cells_with_sentinels_and_with_null_safe_equality(spark):
    left = spark.createDataFrame([(1, 1.5, "x"), (2, None, None), (3, 2.0, "y")], SCHEMA)
    right = spark.createDataFrame([(1, 1.5, "z"), (2, None, None), (4, 7.0, "w")], SCHEMA)
    cells = dataset_diff(left, right, ["k"], ("L", "R"), keep_keys=True)
    got = sorted((r.k, r.columnName, r.leftValue, r.rightValue, r.matches) for r in cells.collect())
    assert got == [(1, "a", "1.5", "1.5", True), (1, "b", "x", "z", False),
                   (2, "a", "N/A", "N/A-R", False), (2, "b", "N/A", "N/A-R", False),
                   (3, "a", "2.0", "N/A-R", False), (3, "b", "y", "N/A-R", False),
                   (4, "a", "N/A", "7.0", False), (4, "b", "N/A", "w", False)]
    plain = dataset_diff(left, right, ["k"], ("L", "R"), sentinels=False, keep_keys=True)
    by_key = {(r.k, r.columnName): r.matches for r in plain.collect()}
    assert by_key[(2, "a")] is True and by_key[(3, "a")] is False
    summary = diff_summary(left, right, cells).collect()[0]
    assert (summary.left_rows, summary.right_rows, summary.counts_match) == (3, 3, True)
    assert (summary.cells_compared, summary.cells_differing) == (8, 7)


def test_full_outer_join_flags_missing_rows(spark):
    left = spark.createDataFrame([(1, 1.0, "x")], SCHEMA)
    right = spark.createDataFrame([(2, 2.0, "y")], SCHEMA)
    rows = sorted((r.k, r._in_left, r._in_right, r.a_r) for r in join_full_outer(left, right, ["k"]).collect())
    assert rows == [(1, True, False, None), (2, False, True, 2.0)]


def test_reconcile_counts_fills_absent_keys_with_zero(spark):
    first = spark.createDataFrame([("2019",), ("2019",), ("2020",), (None,)], "year string")
    second = spark.createDataFrame([("2019",), ("2021",), (None,)], "year string")
    rows = sorted((tuple(r) for r in reconcile_counts(first, second, ["year"]).collect()), key=str)
    assert rows == sorted([("2019", 2, 1, False), ("2020", 1, 0, False), ("2021", 0, 1, False), (None, 1, 1, True)],
                          key=str)
