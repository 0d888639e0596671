"""Database tables over JDBC: read, read a query's answer, replace, and merge through a staging table.

These functions need a reachable database and its driver on the class path; nothing in this
repository starts one.  Reads are split over ``num_partitions`` ranges of a numeric column when
one is given, so large tables load in parallel; writes go out from every partition in batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (props or {}).items():
        r = r.option(k, v)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 8)))
    return r.load()


def read_jdbc_query(spark: SparkSession, url: str, sql: str, props: dict[str, str] | None = None) -> DataFrame:
    """Run ``sql`` (for example a count per site) inside the database and return its answer."""
    r = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (props or {}).items():
        r = r.option(k, v)
    return r.load()


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", props: dict[str, str] | None = None,
              column_types: str | None = None, truncate: bool = True) -> None:
    """Replace (or append to) a database table.  ``truncate`` keeps the table definition on overwrite."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", str(truncate).lower())
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (props or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """A standard ``MERGE`` of a staging table into a target by key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    upd = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    names = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} WHEN MATCHED THEN UPDATE SET {upd} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({vals})")


def merge_jdbc(spark: SparkSession, df: DataFrame, url: str, target: str, staging: str, keys: Sequence[str],
               props: dict[str, str] | None = None) -> DataFrame:
    """Overwrite ``staging`` with ``df``, run one ``MERGE`` inside the database, return the target.

    The merge statement runs as the session-initialisation statement of the read that follows,
    so it executes in the database, once, before the target is read back.
    """
    sink_jdbc(df, url, staging, props=props)
    stmt = merge_statement(target, staging, keys, df.columns)
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", target)
         .option("sessionInitStatement", stmt))
    for k, v in (props or {}).items():
        r = r.option(k, v)
    return r.load()
