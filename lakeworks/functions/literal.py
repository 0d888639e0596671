"""Python-style literals inside CSV cells, decoded in the JVM.

Film metadata stores lists and objects with single-quoted strings, double quotes when a name holds
an apostrophe, and ``None`` for null.  Spark's JSON reader takes either quote but no bare ``None``,
so ``None`` outside quotes becomes ``null`` first.  A cell that is not exactly one value (blank, null,
cut off, followed by more text) becomes null and is counted as a reject by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.payload import END_MARK

#: Whatever stands before the next ``None`` outside quotes, then that ``None``.
BEFORE_NONE = r"""\G((?:[^'"N]|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|N(?!one\b))*+)None\b"""


def literal_variant(col: str | Column) -> Column:
    """The cell parsed into a VARIANT; null when it does not parse.

    The JSON reader ignores text after the first value, so the cell is read as the first element of
    a list whose second and last must be an end mark.
    """
    c = F.col(col) if isinstance(col, str) else col
    marked = F.concat(F.lit("["), F.regexp_replace(c, BEFORE_NONE, "$1null"), F.lit(f',"{END_MARK}"]'))
    parts = F.try_variant_get(F.from_json(marked, "variant"), "$", "array<variant>")
    whole = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == END_MARK)
    return F.when(whole, F.get(parts, F.lit(0)))


def literal_json(col: str | Column) -> Column:
    """The cell as JSON text; null when it does not parse."""
    return F.to_json(literal_variant(col))
