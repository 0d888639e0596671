"""Mutable lake tables: a catalog name over the table's current snapshot.

With a format that has native ``MERGE`` and ``DELETE`` (``delta``, given its package) the
statements run in place.  For plain Parquet a change writes a new snapshot folder beside the
old one and then points the catalog entry at it with ``ALTER TABLE ... SET LOCATION``; readers
see either the old or the new snapshot, a retried change writes a fresh folder, and nothing is
ever overwritten while it is being read.  This rewrites the whole table per change and assumes
one writer at a time; for very large targets use a format with native ``MERGE``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.merge import delete_where, merge_upsert


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, placed under ``location`` when given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: str | None = None) -> DataFrame:
    """Name a folder so SQL can query it, without copying; returns the table."""
    cols = f" ({schema})" if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}{cols} USING {fmt} LOCATION '{path}'")
    return spark.table(name)


def managed_table(spark: SparkSession, name: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Create a typed catalog table if it is absent and return it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt}")
    return spark.table(name)


def bulk_load(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Append a folder to ``table`` by column position, tolerating no bad value.

    ``insertInto`` matches columns by position; under the ANSI store assignment policy a value
    that does not fit its column fails the load instead of being nulled.
    """
    if spark.conf.get("spark.sql.storeAssignmentPolicy", "ANSI").upper() != "ANSI":
        raise ValueError("bulk loads need spark.sql.storeAssignmentPolicy=ANSI so that no bad value is silently nulled")
    spark.read.format(fmt).load(path).write.insertInto(table)


def truncate_reload(spark: SparkSession, manifest: dict[str, tuple[str, str]], parallel: int = 8) -> None:
    """For every ``table: (schema, path)``: create it if absent, empty it, load it by position.

    The tables are independent, so their loads run side by side.
    """
    from lakeworks.session import run_jobs

    def reload(table: str, schema: str, path: str) -> None:
        managed_table(spark, table, schema)
        spark.sql(f"TRUNCATE TABLE {table}")
        bulk_load(spark, table, path)

    run_jobs([lambda t=t, s=s, p=p: reload(t, s, p) for t, (s, p) in manifest.items()], max_workers=parallel)


def layout_key(text: Column, prefix: str) -> Column:
    """A partition value made from text: never null or empty, only path-safe characters."""
    return F.concat(F.lit(prefix), F.coalesce(F.regexp_replace(text, "[^0-9A-Za-z_-]", "_"), F.lit("")))


class LakeTable:
    """A named table whose snapshot can be replaced, merged into and deleted from.

    With ``partition_by`` the table is partitioned by one column that is a function of the
    merge key (for example the year or month of a reading time).  Every partition has its own
    folder in the catalog, so a merge or delete rewrites only the partitions the change
    touches and repoints just those (``ALTER TABLE ... PARTITION ... SET LOCATION``); the cost
    of a change follows the change, not the table.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, fmt: str = "parquet", location: str | None = None,
                 partition_by: str | None = None):
        self.spark, self.name, self.root, self.fmt = spark, name, root.rstrip("/"), fmt
        self.location = location
        self.partition_by = partition_by

    @classmethod
    def create(cls, spark: SparkSession, name: str, root: str, df: DataFrame, fmt: str = "parquet",
               partition_by: str | None = None) -> LakeTable:
        """Write ``df`` as the first snapshot and register ``name``; fails if the name or folder exists."""
        if spark.catalog.tableExists(name):
            raise ValueError(f"table {name} already exists")
        table = cls(spark, name, root, fmt, partition_by=partition_by)
        loc = table._new_location()
        if partition_by:
            df = df.hint("rebalance", partition_by)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(loc)
        if partition_by:
            fields = [f for f in df.schema.fields if f.name != partition_by] + \
                     [f for f in df.schema.fields if f.name == partition_by]
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} PARTITIONED BY (`{partition_by}`) LOCATION '{loc}'")
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        else:
            spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{loc}'")
        table.location = loc
        return table

    @classmethod
    def create_empty(cls, spark: SparkSession, name: str, root: str, schema: str, fmt: str = "parquet",
                     partition_by: str | None = None) -> LakeTable:
        """An empty table with a declared schema."""
        empty = spark.createDataFrame([], schema)
        return cls.create(spark, name, root, empty, fmt, partition_by)

    def _new_location(self) -> str:
        return f"{self.root}/snapshot-{uuid.uuid4().hex[:12]}"

    def read(self) -> DataFrame:
        """The current snapshot."""
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Make ``df`` (which may read the current snapshot) the new snapshot."""
        if self.partition_by:
            raise ValueError("a partitioned table changes partition by partition; use replace_partitions")
        loc = self._new_location()
        df.write.mode("errorifexists").format(self.fmt).save(loc)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{loc}'")
        self.spark.sql(f"REFRESH TABLE {self.name}")
        self.location = loc

    def touched(self, df: DataFrame) -> list[str]:
        """The distinct partition values of ``df`` (one small aggregate; never null)."""
        values = [r[0] for r in df.select(self.partition_by).distinct().collect()]
        if any(v is None for v in values):
            raise ValueError(f"null values of partition column {self.partition_by} are not supported")
        return [str(v) for v in values]

    def current_partitions(self) -> set[str]:
        key = f"{self.partition_by}="
        return {row[0].split(key, 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def replace_partitions(self, df: DataFrame, partitions: list[str], may_empty: bool = True) -> None:
        """Make ``df`` the new content of ``partitions``; a listed partition without rows is dropped.

        ``may_empty=False`` says every listed partition keeps rows (true after an upsert), which
        saves reading the written partitions back.
        """
        if not partitions:
            return
        loc = f"{self.root}/change-{uuid.uuid4().hex[:12]}"
        # REBALANCE: few files per partition, with adaptive execution splitting a partition too
        # large for one task and merging small ones
        df.hint("rebalance", self.partition_by).write.mode("errorifexists").format(self.fmt) \
            .partitionBy(self.partition_by).save(loc)
        if may_empty:
            present = self.touched(self.spark.read.schema(df.schema).format(self.fmt).load(loc))
        else:
            present = list(partitions)
        existing = self.current_partitions()
        for value in partitions:
            spec = f"`{self.partition_by}` = '{value.replace(chr(39), chr(39) * 2)}'"
            if value in present:
                folder = f"{loc}/{self.partition_by}={value}"
                verb = "PARTITION ({}) SET LOCATION".format(spec) if value in existing else \
                    "ADD PARTITION ({}) LOCATION".format(spec)
                self.spark.sql(f"ALTER TABLE {self.name} {verb} '{folder}'")
            elif value in existing:
                self.spark.sql(f"ALTER TABLE {self.name} DROP PARTITION ({spec})")
        self.spark.sql(f"REFRESH TABLE {self.name}")

    def append(self, df: DataFrame) -> None:
        """Add rows in place (new files in the current snapshot folder)."""
        if self.partition_by:
            raise ValueError("append to a partitioned table through merge or replace_partitions")
        df.write.mode("append").format(self.fmt).save(self.location)
        self.spark.sql(f"REFRESH TABLE {self.name}")

    def merge(self, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None = None,
              order: Sequence[str] | None = None) -> None:
        """Upsert ``source`` by ``keys`` (see :func:`lakeworks.operators.merge.merge_upsert`).

        On a partitioned table the source must carry the partition column; only the partitions
        it touches are read and rewritten.
        """
        if self.fmt == "delta":
            self._merge_native(source, keys, update_cols, order)
            return
        if self.partition_by:
            parts = self.touched(source)
            target = self.read().where(F.col(self.partition_by).isin(parts))
            self.replace_partitions(merge_upsert(target, source, keys, update_cols, order), parts, may_empty=False)
            return
        self.replace(merge_upsert(self.read(), source, keys, update_cols, order))

    def fold_latest(self, batch: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]) -> None:
        """Keep per key the row greatest in ``order`` among the table and ``batch`` (same columns)."""
        from lakeworks.operators.series import latest_by_key

        cols = self.read().columns
        if self.partition_by:
            parts = self.touched(batch)
            current = self.read().where(F.col(self.partition_by).isin(parts))
            both = current.unionByName(batch.select(*cols))
            carried = [c for c in cols if c not in keys]
            self.replace_partitions(latest_by_key(both, keys, carried, order).select(*cols), parts, may_empty=False)
            return
        both = self.read().unionByName(batch.select(*cols))
        carried = [c for c in cols if c not in keys]
        self.replace(latest_by_key(both, keys, carried, order).select(*cols))

    def delete(self, predicate: Column | str) -> None:
        """Remove rows where ``predicate`` is true; null keeps the row."""
        if self.fmt == "delta" and isinstance(predicate, str):
            self.spark.sql(f"DELETE FROM {self.name} WHERE {predicate}")
            return
        if self.partition_by:
            p = F.expr(predicate) if isinstance(predicate, str) else predicate
            parts = self.touched(self.read().where(F.coalesce(p, F.lit(False))))
            current = self.read().where(F.col(self.partition_by).isin(parts))
            self.replace_partitions(delete_where(current, predicate), parts)
            return
        self.replace(delete_where(self.read(), predicate))

    def _merge_native(self, source: DataFrame, keys: Sequence[str], update_cols, order) -> None:
        from lakeworks.operators.merge import unique_source

        src = unique_source(source, keys, order)
        view = f"_merge_source_{uuid.uuid4().hex[:8]}"
        src.createOrReplaceTempView(view)
        cols = [c for c in src.columns if c not in keys]
        upd = list(update_cols) if update_cols is not None else cols
        on = " AND ".join(f"t.`{k}` = s.`{k}`" for k in keys)
        sets = ", ".join(f"t.`{c}` = s.`{c}`" for c in upd)
        names = ", ".join(f"`{c}`" for c in src.columns)
        values = ", ".join(f"s.`{c}`" for c in src.columns)
        self.spark.sql(f"MERGE INTO {self.name} t USING {view} s ON {on} "
                       f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")
