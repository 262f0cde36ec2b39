"""Arithmetic on wall-clock timestamps.

Trip times are ``TIMESTAMP_NTZ``. Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros``
first interpret them in the session time zone, which shifts times that fall in a daylight-saving
gap. These helpers use microseconds since the epoch instead, so every day has 24 hours.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def epoch_micros(timestamp: datetime) -> int:
    """Convert a naive ``datetime`` to epoch microseconds, matching :func:`to_micros`."""
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def to_micros(timestamp_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to epoch microseconds."""
    return F.expr(f"({timestamp_col} - {_EPOCH}) div {_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def slot(micros: Column, bucket_width: int) -> Column:
    """Return the time bucket index of ``micros``, using floor division to handle times before 1970."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(bucket_width)), F.lit(bucket_width)
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed from ``start_col`` to the later ``end_col``."""
    return F.expr(f"({end_col} - {start_col}) div INTERVAL '1' SECOND")


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a zoned timestamp column to ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(f"{_EPOCH} + {_MICROSECOND} * unix_micros({timestamp_col})")
