"""Expressions for numbers that may be null, NaN or infinite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Return whether a value is finite, or null for null input. Spark sorts NaN above infinity."""
    return F.expr(f"abs({col_name}) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def finite_sum(col_name: str) -> Column:
    """Sum a column's finite values, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(col_name)), F.lit(0.0))
