"""Data cleaning rules.

One ordered list drives the silver filter, the quarantine and the quality reports, keeping them
consistent. Each rule is a predicate that a row must satisfy; null counts as a failure. The predicates
work on both raw and typed rows, so they run before any cast and are pushed down to the Parquet scan.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.casts import INT_LIMIT
from farelake.period import Month, Period
from farelake.schemas import DROPOFF, PICKUP


def cleaning_rules(period: Period) -> dict[str, Column]:
    """Return the rules by name, in priority order for assigning a rejection reason."""
    return {
        # Require at least one passenger and a count that fits in an INT.
        "passengers": F.expr(f"passenger_count >= 1 AND passenger_count < {INT_LIMIT}"),
        # Negative amounts are refunds. NaN passes; the explicit check keeps the scan from skipping it,
        # since Parquet min/max statistics exclude NaN.
        "amount": F.expr("total_amount >= 0 OR isnan(total_amount)"),
        "interval": F.expr(f"{DROPOFF} >= {PICKUP}"),
        "period": period.contains(PICKUP),
    }


def passes_rules(period: Period, *, without: Collection[str] = ()) -> Column:
    """Return whether a row passes all rules except those in ``without``; null counts as a failure."""
    rules = cleaning_rules(period)
    unknown_rules = set(without) - set(rules)
    if unknown_rules:
        raise ValueError(f"unknown cleaning rules: {sorted(unknown_rules)}")
    return reduce(
        operator.and_, (rule for name, rule in rules.items() if name not in without)
    )


def is_false_or_null(predicate: Column) -> Column:
    """Return the null-safe negation of ``predicate``: true where it is false or null."""
    return ~predicate.eqNullSafe(True)


def first_failed_rule(period: Period) -> Column:
    """Return the name of the first rule that a row fails, or null if it passes them all."""
    return F.coalesce(
        *(
            F.when(is_false_or_null(rule), name)
            for name, rule in cleaning_rules(period).items()
        )
    )


def pickup_in_months(months: Collection[Month]) -> Column:
    """Return whether the pickup falls in ``months``, using time ranges for predicate pushdown."""
    range_predicates = (
        Period(year, [month]).contains(PICKUP) for year, month in months
    )
    return reduce(operator.or_, range_predicates, F.lit(False))


def pickup_on_days(days: Collection[date]) -> Column:
    """Return whether the pickup falls on one of ``days``, merging consecutive days into one range."""
    unique_days = set(days)
    one_day = timedelta(days=1)
    starts = sorted(day for day in unique_days if day - one_day not in unique_days)
    ends = sorted(
        day + one_day for day in unique_days if day + one_day not in unique_days
    )
    range_predicates = (
        f"({PICKUP} >= TIMESTAMP_NTZ '{start}' AND {PICKUP} < TIMESTAMP_NTZ '{end}')"
        for start, end in zip(starts, ends, strict=True)
    )
    return F.expr(" OR ".join(range_predicates) or "false")


def in_own_file_month() -> Column:
    """Return whether a bronze row's pickup month matches the month of its source file."""
    return F.expr(f"year({PICKUP}) = _year AND month({PICKUP}) = _month")
