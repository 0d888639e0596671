"""Text forms of values for cell-by-cell comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_text(c: str | Column) -> Column:
    """The text of a value as Spark casts it.

    Doubles print as Java prints them: plain decimals with round-trip digits between 1e-3
    and 1e7, and scientific notation (``1.0E7``) outside that range.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")
