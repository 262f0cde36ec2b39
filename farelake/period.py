"""Calendar months and the reporting period shared by all layers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Month(NamedTuple):
    """A calendar month. Instances sort chronologically."""

    year: int
    month: int

    @property
    def start(self) -> datetime:
        return datetime(self.year, self.month, 1)

    @property
    def end(self) -> datetime:
        """The exclusive upper bound: the start of the next month."""
        return datetime(self.year + self.month // 12, self.month % 12 + 1, 1)

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"


@dataclass(frozen=True)
class Period:
    """The lakehouse reporting period: a set of months within one year."""

    year: int
    months: Sequence[int]

    def __post_init__(self) -> None:
        months = tuple(sorted(set(self.months)))
        if not months or months[0] < 1 or months[-1] > 12:
            raise ValueError(
                f"a period needs one or more months from 1 to 12, got {list(months)}"
            )
        object.__setattr__(self, "months", months)

    def __iter__(self) -> Iterator[Month]:
        return (Month(self.year, month) for month in self.months)

    @property
    def last(self) -> Month:
        return Month(self.year, self.months[-1])

    @property
    def start(self) -> datetime:
        return Month(self.year, self.months[0]).start

    @property
    def end(self) -> datetime:
        """The exclusive upper bound of the period."""
        return self.last.end

    def contains(self, ts_col: str) -> Column:
        """Return a predicate that checks whether a timezone-naive timestamp column is in the period.

        A half-open range on the raw column allows predicate pushdown to skip Parquet row groups;
        filtering on ``year()`` and ``month()`` would require a full scan.
        """
        predicate = f"{ts_col} >= TIMESTAMP_NTZ '{self.start}' AND {ts_col} < TIMESTAMP_NTZ '{self.end}'"
        if len(self.months) <= self.months[-1] - self.months[0]:
            predicate += f" AND month({ts_col}) IN {self.months}"
        return F.expr(predicate)


DEFAULT_PERIOD = Period(2023, range(1, 6))


def in_months(columns: Sequence[str], months: Iterable[Sequence[int]]) -> Column:
    """Return a predicate matching year and month columns to ``months``; supports partition pruning.

    With a third column, an entry in ``months`` may include a third value to select part of that month.
    """
    values_by_prefix: dict[tuple[int, ...], list[str]] = {}
    for *prefix, value in sorted(months):
        values_by_prefix.setdefault(tuple(prefix), []).append(str(value))
    clauses = (
        [
            *map("{} = {}".format, columns, prefix),
            f"{columns[len(prefix)]} IN ({', '.join(values)})",
        ]
        for prefix, values in values_by_prefix.items()
    )
    return F.expr(
        " OR ".join(f"({' AND '.join(clause)})" for clause in clauses) or "false"
    )


def rows_per_month(rows: DataFrame, columns: Sequence[str]) -> dict[Month, int]:
    """Return the row count for each month, grouping by the given year and month columns."""
    counts = rows.groupBy(*columns).count().collect()
    return {Month(year, month): count for year, month, count in sorted(counts)}


def distinct_months(rows: DataFrame, columns: Sequence[str]) -> list[Month]:
    """Return the distinct months in the given year and month columns, in chronological order."""
    return list(rows_per_month(rows, columns))
