"""Measure conversions used by the weather jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from lakeworks.functions.shipping import ship_with_tasks
from pyspark.sql.types import DoubleType


def fahrenheit(celsius: str | Column) -> Column:
    """``(c * 9 / 5) + 32.0``, evaluated in that order; null stays null."""
    c = F.col(celsius) if isinstance(celsius, str) else celsius
    return (c * 9 / 5) + F.lit(32.0)


@F.pandas_udf(DoubleType())
def _c_log(values: pd.Series) -> pd.Series:
    arr = values.to_numpy(dtype="float64", na_value=np.nan)
    out = np.fromiter((math.log(v) if v > 0 else math.nan for v in arr), dtype="float64", count=len(arr))
    return pd.Series(out)


def natural_log(value: str | Column, exact: bool = True) -> Column:
    """Natural logarithm; null for null, zero or negative values.

    The JVM's ``ln`` differs from the C library's correctly rounded ``log`` in the last bit
    for a few percent of inputs, which shows as soon as values are compared as text.  With
    ``exact`` (the default) the log is taken by the C library in an Arrow-batched pandas UDF, so
    the copy agrees bit for bit with other engines; ``exact=False`` keeps it in the JVM.
    """
    v = F.col(value) if isinstance(value, str) else value
    if exact:
        return F.when(v > 0, _c_log(v))
    return F.when(v > 0, F.ln(v))


ship_with_tasks(__name__)
