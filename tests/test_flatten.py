"""Flattening parallel arrays, including uneven and missing arrays (made-up documents)."""

from lakeworks.plans.weather import docs_readings

SCHEMA = ("latitude double, longitude double, generationtime_ms double, elevation double, "
          "hourly struct<time: array<string>, temperature_2m: array<double>>")


def test_uneven_null_and_empty_arrays(spark):
    docs = spark.createDataFrame([
        (1.0, 2.0, 0.1, 5.0, (["t1", "t2", "t3"], [1.0, None])),
        (1.0, 2.0, 0.1, 5.0, (["t1"], [7.0, 8.0])),
        (3.0, 4.0, 0.2, None, None),
        (3.0, 4.0, 0.2, None, ([], [])),
        (5.0, 6.0, 0.3, None, (None, [9.0])),
    ], SCHEMA)
    got = sorted((tuple(r) for r in docs_readings(docs).collect()), key=str)
    assert got == sorted([(1.0, 2.0, "t1", 1.0), (1.0, 2.0, "t2", None), (1.0, 2.0, "t3", None),
                          (1.0, 2.0, "t1", 7.0), (1.0, 2.0, None, 8.0), (5.0, 6.0, None, 9.0)], key=str)
