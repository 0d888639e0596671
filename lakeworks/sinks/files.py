"""File writers.  Output parallelism follows the data unless a file count is asked for.

Writers never delete what is already at the target path: ``mode`` is ``errorifexists``
(the default), ``append`` or ``ignore``.  Replacing a dataset is done by writing a new folder
and repointing a table at it (:class:`lakeworks.sources.lake.LakeTable`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SAFE_MODES = ("errorifexists", "error", "append", "ignore")


def check_mode(mode: str) -> str:
    if mode.lower() not in SAFE_MODES:
        raise ValueError(f"write mode {mode!r} would delete existing data; use one of {SAFE_MODES}")
    return mode


def _prepare(df: DataFrame, files: int | None) -> DataFrame:
    return df.repartition(files) if files else df


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None,
                 partition_by: tuple[str, ...] = ()) -> str:
    w = _prepare(df, files).write.mode(check_mode(mode))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def sink_json(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    """JSON lines; null fields are left out of each object."""
    _prepare(df, files).write.mode(check_mode(mode)).json(path)
    return path


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    """CSV with a header line."""
    _prepare(df, files).write.mode(check_mode(mode)).option("header", "true").csv(path)
    return path


def sink_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    """Header CSV for any text: quotes are doubled, line breaks and outer spaces stay; null and empty text are the same."""
    writer = _prepare(df, files).write.mode(check_mode(mode)).options(
        header=True, quote='"', escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, quoteAll=True)
    writer.csv(path)
    return path


def sink_orc(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    _prepare(df, files).write.mode(check_mode(mode)).orc(path)
    return path


def sink_text(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> str:
    """One serialised record per line from a single string column.

    A line break inside a record becomes a space; in JSON it can only stand between tokens.
    """
    from pyspark.sql import functions as F

    df.select(F.translate(column, "\r\n", "  ").alias(column)).write.mode(check_mode(mode)).text(path)
    return path


def copy_dataset(df: DataFrame, path: str, mapping: list[tuple[str, str, str]], fmt: str = "json",
                 mode: str = "errorifexists") -> str:
    """Write ``df`` in another format through a typed column mapping ``(source, target, type)``."""
    from pyspark.sql import functions as F

    out = df.select(*[F.col(src).cast(typ).alias(dst) for src, dst, typ in mapping])
    out.write.mode(check_mode(mode)).format(fmt).save(path)
    return path


def mapping_schema(mapping: list[tuple[str, str, str]]) -> str:
    """The DDL schema a mapping produces, for reading the copy back."""
    return ", ".join(f"`{dst}` {typ}" for _, dst, typ in mapping)
