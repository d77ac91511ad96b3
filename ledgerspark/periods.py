"""Inclusive date ranges."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from ledgerspark.functions.literals import literal

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        """Return a single-day period."""
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        _, days_in_month = calendar.monthrange(day.year, day.month)
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @classmethod
    def spanning(cls, days: Iterable[date]) -> Period:
        """Return the shortest period containing all of ``days``."""
        sorted_days = sorted(days)
        return cls(sorted_days[0], sorted_days[-1])

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the month-to-date reporting period ending the day before ``report_date``."""
        last = report_date - ONE_DAY
        return cls(last.replace(day=1), last)

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def report_date(self) -> date:
        """The reporting date, which is the day after the period ends."""
        return self.last + ONE_DAY

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def with_eve(self) -> Period:
        """Return the period extended to include the preceding day."""
        return Period(self.eve, self.last)

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [self.first + offset * ONE_DAY for offset in range(len(self))]

    def months(self) -> list[Period]:
        """Split the period at month boundaries."""
        return group_by_month(self.days())

    def steps(self, max_days: int) -> list[Period]:
        """Split the period into chunks of at most ``max_days`` days."""
        days = self.days()
        return [
            Period.spanning(days[i : i + max_days])
            for i in range(0, len(days), max_days)
        ]

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` falls within the period."""
        return f"({date_expr} >= {literal(self.first)} AND {date_expr} <= {literal(self.last)})"

    def day_array(self) -> str:
        """Return a SQL expression for an array of all dates in the period."""
        return f"sequence({literal(self.first)}, {literal(self.last)})"


def from_unix_date(epoch_days: int) -> date:
    """Convert days since the Unix epoch to a date (the inverse of Spark's ``unix_date``)."""
    return date(1970, 1, 1) + epoch_days * ONE_DAY


def group_by_month(days: Iterable[date]) -> list[Period]:
    """Group ``days`` by calendar month and return the shortest period covering each group."""
    months = groupby(sorted(days), key=lambda day: (day.year, day.month))
    return [Period.spanning(month_days) for _, month_days in months]
