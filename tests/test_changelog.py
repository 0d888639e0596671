"""The running-extremes changelog against a direct sequential statement of the rule."""

import random
from datetime import datetime, timedelta

from lakeworks.operators.changelog import extremes_changelog

SCHEMA = "site string, ts timestamp, p int, o bigint, v double"


def _sequential(rows):
    out, state = [], {}
    for site, ts, p, o, v in sorted((r for r in rows if r[4] is not None), key=lambda r: (r[0], r[1], r[2], r[3])):
        if site not in state:
            state[site] = (v, v)
            out.append((site, 1, "+I", v, v))
            continue
        hi, lo = state[site]
        nhi, nlo = max(hi, v), min(lo, v)
        if (nhi, nlo) != (hi, lo):
            seq = len([r for r in out if r[0] == site]) + 1
            out += [(site, seq, "-U", hi, lo), (site, seq + 1, "+U", nhi, nlo)]
            state[site] = (nhi, nlo)
    return sorted(out)


def test_worked_example(spark):
    t0 = datetime(2021, 1, 1)
    df = spark.createDataFrame([("s", t0, 0, 1, 13.6), ("s", t0 + timedelta(hours=1), 0, 2, 13.3),
                                ("s", t0 + timedelta(hours=2), 0, 3, 14.3)], SCHEMA)
    got = sorted(tuple(r) for r in extremes_changelog(df, ["site"], ["ts", "p", "o"], "v").collect())
    assert got == [("s", 1, "+I", 13.6, 13.6), ("s", 2, "-U", 13.6, 13.6), ("s", 3, "+U", 13.6, 13.3),
                   ("s", 4, "-U", 13.6, 13.3), ("s", 5, "+U", 14.3, 13.3)]


def test_chunked_scan_equals_sequential_scan(spark):
    rng = random.Random(5)
    t0 = datetime(2021, 1, 1)
    rows = []
    for i in range(3000):
        site = "hot" if i % 3 else rng.choice(["a", "b", "c"])
        v = None if rng.random() < 0.05 else round(rng.gauss(10, 8), 1)
        rows.append((site, t0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 20)), rng.randrange(4), i, v))
    df = spark.createDataFrame(rows, SCHEMA)
    expected = _sequential(rows)
    for chunk in ("hour", "day", "year"):
        got = sorted(tuple(r) for r in extremes_changelog(df, ["site"], ["ts", "p", "o"], "v", chunk=chunk).collect())
        assert got == expected
