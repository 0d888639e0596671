"""Decoding of Python-style literal cells (the cells are made up for the test)."""

import json

from pyspark.sql import functions as F

from lakeworks.functions.literal import literal_json
from lakeworks.operators import shred as S


def test_literal_cells_become_json(spark):
    good = [("[{'id': 1, 'name': 'Drama'}, None]", [{"id": 1, "name": "Drama"}, None]),
            ('[{\'name\': "Lyr\'iwin None", \'id\': None}]', [{"name": "Lyr'iwin None", "id": None}]),
            ('[{"id": 2, "ok": true}]', [{"id": 2, "ok": True}]), ("{'b': 'Ünïcode 日本語'}", {"b": "Ünïcode 日本語"}), ("[]", [])]
    bad = [None, "", "   ", "[{'id': 1, 'name': 'Dra", "fenwinash haldar", "[1] x", "['x'], ['y']"]
    cells = spark.createDataFrame([(i, t) for i, t in enumerate([t for t, _ in good] + bad)], "i int, cell string")
    found = [r.j for r in cells.select("i", literal_json("cell").alias("j")).orderBy("i").collect()]
    assert [json.loads(j) for j in found[:len(good)]] == [v for _, v in good]
    assert found[len(good):] == [None] * len(bad)


def test_elements_skip_nulls_and_type_fields_strictly(spark):
    df = spark.createDataFrame([("1", "[{'id': 7, 'name': 'A'}, None, {'id': '8', 'name': 3}, {'id': 9.0}, 5]"),
                                ("x", "[{'id': 10, 'name': 'B'}]"), ("2", "[{'id': 1, 'name"), ("3", None)],
                               "id string, items string")
    parsed = S.parse_column(df, "items", [S.integer_text("id").alias("parent")])
    rows = S.project_fields(S.list_elements(parsed, ["parent"]), ["parent"],
                            {"item_id": ("$.id", "int"), "name": ("$.name", "string")}).collect()
    # a quoted id is not an integer; an integral number written with a decimal point is
    assert sorted(map(tuple, rows), key=str) == sorted([(1, 7, "A"), (1, None, None), (1, 9, None), (None, 10, "B")],
                                                       key=str)
    assert S.rejects(parsed).count() == 2
    assert df.select(literal_json("items").alias("j")).where(F.col("j").isNull()).count() == 2
