"""Predefined queries and jobs that run against a data directory.

Every public function in these modules takes a SparkSession and the directory containing the input
tables, and returns a DataFrame. Queries that write data use their own sandbox lakehouse under the
shared checkpoint directory, so they never modify the input or each other's tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.queries import analyses, checks, layers, maintenance, predictions, streams

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: member
        for module in (layers, maintenance, checks, analyses, predictions, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
