"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got_pd = spark_df.toPandas()
    exp_pd = con.execute(sql).df()
    assert list(got_pd.columns) == list(exp_pd.columns), (list(got_pd.columns), list(exp_pd.columns))
    got, exp = rows_of(got_pd), rows_of(exp_pd)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        if not _same_row(g, e):
            diff = [(c, a, b) for c, a, b in zip(got_pd.columns, g, e) if not _same_row((a,), (b,))]
            raise AssertionError(diff)


def _same_row(g, e) -> bool:
    if len(g) != len(e):
        return False
    for a, b in zip(g, e):
        if a is None or b is None:
            if not (a is None and b is None):
                return False
        elif isinstance(a, float) or isinstance(b, float):
            if not math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-9):
                return False
        elif a != b:
            return False
    return True
