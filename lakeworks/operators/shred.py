"""Relational shredding of JSON-like columns into dimension and bridge tables.

A parent row holds a list (or one object) in a text column.  ``elements`` parses the column
once and produces one row per object element with the parent's key columns; dimension and
bridge tables are projections of that, with distinct applied where the table wants it.  All
steps after the literal decoding are JVM expressions; distinct and per-key reductions are
hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.literal import literal_variant
from lakeworks.functions.payload import integer_at, number_at, string_at

PARSED = "_parsed"
ELEMENT = "_e"


def parse_column(df: DataFrame, col: str, keep: Sequence[str | Column], decoded: bool = False) -> DataFrame:
    """``keep`` plus the parsed VARIANT of ``col`` (null for a reject).

    ``decoded`` says the column already holds canonical JSON text (see :func:`decode_literals`).
    """
    parsed = F.try_parse_json(F.col(col)) if decoded else literal_variant(col)
    return df.select(*keep, parsed.alias(PARSED))


def decode_literals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rewrite the literal columns ``cols`` as canonical JSON text in one pass, keeping the others."""
    from lakeworks.functions.literal import literal_json

    return df.withColumns({c: literal_json(c) for c in cols})


def rejects(parsed: DataFrame) -> DataFrame:
    """Rows whose text did not parse as a whole."""
    return parsed.where(F.col(PARSED).isNull())


def list_elements(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per object element of a parsed list, in list order (``idx``); null elements are skipped."""
    lists = parsed.where(F.schema_of_variant(PARSED).startswith("ARRAY"))
    elems = lists.select(*keep, F.posexplode(F.variant_get(PARSED, "$", "array<variant>")).alias("idx", ELEMENT))
    return elems.where(F.schema_of_variant(ELEMENT).startswith("OBJECT"))


def object_element(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The parsed value itself, when it is an object."""
    return parsed.where(F.schema_of_variant(PARSED).startswith("OBJECT")) \
                 .select(*keep, F.col(PARSED).alias(ELEMENT))


def field(path: str, kind: str) -> Column:
    """A typed field of the current element: ``int``/``bigint`` (integers only), ``double`` or ``string``."""
    e = F.col(ELEMENT)
    if kind in ("int", "bigint"):
        return integer_at(e, path, kind)
    if kind == "double":
        return number_at(e, path, kind)
    return string_at(e, path)


def project_fields(elements: DataFrame, keep: Sequence[str | Column], fields: dict[str, tuple[str, str]]) -> DataFrame:
    """``keep`` plus ``{output: (json path, kind)}`` fields of each element."""
    return elements.select(*keep, *[field(p, k).alias(n) for n, (p, k) in fields.items()])


def integer_text(col: str, kind: str = "int") -> Column:
    """A text column as an integer; null unless the whole text is a decimal integer that fits."""
    c = F.col(col)
    return F.when(c.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(c).try_cast(kind))
