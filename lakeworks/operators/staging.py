"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeworks.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    The lineage ends there: a lost executor costs no recomputation, and later joins see a plain
    scan, whose partitions adaptive execution can split when a key is hot.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
