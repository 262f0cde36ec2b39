"""Farelake: a lakehouse for monthly taxi-trip files on Apache Spark."""

from farelake.period import DEFAULT_PERIOD, Month, Period
from farelake.sources.lakehouse import Lakehouse

__all__ = ["DEFAULT_PERIOD", "Lakehouse", "Month", "Period"]
