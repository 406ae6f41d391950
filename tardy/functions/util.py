"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """NULL, or NaN for a floating-point column (Spark's ``isnan`` is false for NULL)."""
    c = as_col(c)
    return c.isNull() | F.isnan(c)
