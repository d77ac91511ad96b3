"""Shared reporting dates, and lazy mart plans for queries that do not persist the marts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.jobs import marts
from ledgerspark.periods import Period
from ledgerspark.plans import balances
from ledgerspark.plans.turnover import compute_daily_turnover
from ledgerspark.plans.valuation import Valuation
from ledgerspark.runtime import run_in_parallel
from ledgerspark.sources.books import Books
from ledgerspark.sources.warehouse import Warehouse

QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
JANUARY = Period.month_of(QUARTER.first)
MARCH = Period.month_of(QUARTER.last)
OPENING_DAY = QUARTER.eve
BUSINESS_DAY = date(2018, 1, 18)


def build_posting_valuation(books: Books) -> Valuation:
    """Resolve account versions and exchange rates for every posting date."""
    return Valuation.for_postings(books.postings, books.accounts, books.rates)


def compute_all_turnover(books: Books) -> DataFrame:
    """Compute the turnover for every posting date."""
    return compute_daily_turnover(books.postings, build_posting_valuation(books))


@dataclass(frozen=True)
class PlannedMarts:
    """A period's balance movements, computed directly from the detail tables."""

    valuation: Valuation
    moves: DataFrame

    @classmethod
    def of(
        cls, books: Books, period: Period, posted: Period | None = None
    ) -> PlannedMarts:
        """Plan the marts for ``period``, using the previous day's snapshots as opening balances.

        If ``posted`` is given, only the postings in that subperiod are read.
        """
        postings_df = books.postings.filter((posted or period).covers("oper_date"))
        valuation = Valuation.over(period, books.accounts, books.rates)
        opening_df = balances.compute_opening_balances(
            books.snapshots, books.accounts, valuation, period.eve
        )
        turnover_df = compute_daily_turnover(postings_df, valuation)
        return cls(
            valuation, balances.build_movements(opening_df, turnover_df, valuation)
        )

    def spans(self) -> DataFrame:
        """Return the balance spans, including those of the opening day."""
        return balances.compute_balance_spans(self.moves)

    def balances_on(self, *days: date) -> DataFrame:
        """Return the balances on the given days. Intended for a small number of days."""
        return balances.balances_on(self.moves, days)


def create_seeded_warehouse(books: Books) -> Warehouse:
    """Create a working copy whose marts contain only the opening balances."""
    warehouse = books.working_copy()
    marts.seed_balances(warehouse, OPENING_DAY)
    return warehouse


def create_populated_warehouse(books: Books, period: Period) -> Warehouse:
    """Create a working copy whose marts are seeded and populated for ``period``."""
    warehouse = books.working_copy()
    run_in_parallel(
        books.spark,
        lambda: marts.seed_balances(warehouse, OPENING_DAY),
        lambda: marts.refresh_turnover(warehouse, period.days()),
    )
    marts.refresh_balances(warehouse, period)
    return warehouse
