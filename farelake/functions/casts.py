"""Safe casts that return null for invalid values instead of failing or overflowing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from farelake.functions.quoting import quoted
from farelake.functions.times import to_utc_ntz

# Spark's built-in casts also accept exponents, NaN and date-only strings, which are invalid in trip files.
_NUMBER_PATTERN = r"\A([+-]?[0-9]+)(?:\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

INT_LIMIT = 2**31


def cast_column(col_name: str, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column from its source type to the type in the target schema.

    Fractions are truncated toward zero, zoned timestamps become UTC wall-clock times, and strings are
    parsed by :func:`parse_text`. Values that do not fit the target type become null.
    """
    identifier = quoted(col_name)
    if source_type == target_type:
        return F.col(identifier)
    if isinstance(source_type, StringType):
        return parse_text(F.col(identifier), target_type)
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return to_utc_ntz(identifier)
    if isinstance(source_type, NumericType) and isinstance(target_type, IntegerType):
        # Use a range check, because try_cast incurs a JVM exception for every value that overflows.
        return F.expr(
            f"if({identifier} > {-INT_LIMIT - 1} AND {identifier} < {INT_LIMIT}, int({identifier}), NULL)"
        )
    return F.expr(f"try_cast({identifier} AS {target_type.simpleString()})")


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse a plain decimal number or ``YYYY-MM-DD HH:MM:SS`` timestamp, ignoring surrounding spaces."""
    text = F.trim(text)
    if isinstance(target_type, IntegralType):
        # Strip the fraction from the string: as a double, 0.99999999999999999 would round to 1.
        return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(target_type)
    if isinstance(target_type, DoubleType):
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(target_type))
    if isinstance(target_type, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(target_type))
    return text.try_cast(target_type)
