"""File readers for every format the jobs read: Parquet, JSON lines, JSON arrays, CSV, ORC and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _reader(spark: SparkSession, schema: StructType | str | None, recursive: bool, glob: str | None):
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r


def scan_parquet(spark: SparkSession, path: str, recursive: bool = False, glob: str | None = None,
                 schema: StructType | str | None = None) -> DataFrame:
    """A Parquet file, folder or tree of folders."""
    return _reader(spark, schema, recursive, glob).parquet(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              recursive: bool = False, glob: str | None = None) -> DataFrame:
    """JSON lines, with an inferred nested schema or a declared one (declare it for large inputs)."""
    return _reader(spark, schema, recursive, glob).json(path)


def scan_json_array(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Files that each hold one JSON array; a row per element.

    ``multiLine`` files cannot be split, so the result is repartitioned by the default
    parallelism before further work.
    """
    df = _reader(spark, schema, False, None).option("multiLine", "true").json(path)
    return df.repartition(spark.sparkContext.defaultParallelism)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Header CSV, plain or compressed: all text, or typed with unparsable cells as null."""
    return (_reader(spark, schema, False, None).option("header", "true")
            .option("mode", "PERMISSIVE").csv(path))


def scan_csv_quoted(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV whose cells hold doubled quotes, embedded JSON and line breaks."""
    df = (_reader(spark, schema, False, None).option("header", "true").option("quote", '"')
          .option("escape", '"').option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))
    return df.repartition(spark.sparkContext.defaultParallelism)


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def scan_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """One ``value`` row per line, or per file when ``whole``."""
    return spark.read.text(path, wholetext=whole)
