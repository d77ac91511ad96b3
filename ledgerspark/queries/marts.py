"""Queries that populate and restate the turnover and balance marts, and their lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs import loading, marts, nightly
from ledgerspark.operators.frames import create_empty_df
from ledgerspark.periods import Period
from ledgerspark.plans import account_audit, lateness, valuation
from ledgerspark.queries.quarter import (
    BUSINESS_DAY,
    JANUARY,
    OPENING_DAY,
    QUARTER,
    create_populated_warehouse,
    build_posting_valuation,
    create_seeded_warehouse,
)
from ledgerspark.runtime import run_in_parallel, materialize
from ledgerspark.schema import (
    BALANCE_AMOUNTS,
    BALANCES,
    POSTING_EXTRACT,
    POSTINGS,
    SNAPSHOT_EXTRACT,
    TURNOVER,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.warehouse import Warehouse

CORRECTED_DAYS = Period(date(2018, 1, 20), date(2018, 1, 22))
LAST_NIGHTS = Period(date(2018, 3, 28), QUARTER.last)


def account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one business day's debit and credit turnover per account."""
    warehouse = Books(spark, data_dir).working_copy()
    marts.refresh_turnover(warehouse, [BUSINESS_DAY])
    return warehouse.read(TURNOVER)


def opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the balance mart from the year-end snapshots."""
    return create_seeded_warehouse(Books(spark, data_dir)).read(BALANCES)


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first day's closing balances, computed from its opening balances and turnover."""
    warehouse = create_populated_warehouse(
        Books(spark, data_dir), Period.day(QUARTER.first)
    )
    return warehouse.read(BALANCES, [QUARTER.first])


def backfill_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both marts for January and return the daily balances joined with turnover."""
    warehouse = create_seeded_warehouse(Books(spark, data_dir))
    marts.backfill(warehouse, JANUARY)
    return _join_marts(warehouse, JANUARY)


def nightly_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarter's last four nightly loads from the arrival log only and return both marts."""
    books = Books(spark, data_dir)
    warehouse = create_seeded_warehouse(books)
    warehouse.adopt(POSTINGS, create_empty_df(spark, POSTINGS))
    first_date, *remaining_dates = LAST_NIGHTS.days()
    nightly.run_nightly_load(
        warehouse,
        books.arrivals,
        first_date,
        look_back=(first_date - QUARTER.first).days,
    )
    for run_date in remaining_dates:
        nightly.run_nightly_load(warehouse, books.arrivals, run_date)
    return _join_marts(warehouse, QUARTER)


def late_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile posting arrival delays and the data that each lookback window would miss."""
    books = Books(spark, data_dir)
    arrival_valuation = valuation.Valuation.for_postings(
        books.arrivals, books.accounts, books.rates
    )
    return lateness.compute_lateness_profile(books.arrivals, arrival_valuation)


def _join_marts(warehouse: Warehouse, period: Period) -> DataFrame:
    balances_df = warehouse.read(BALANCES, period.days())
    return warehouse.read(TURNOVER).join(balances_df, list(BALANCES.key), "right")


def restate_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the postings, recompute the affected January days and return the changed balances."""
    books = Books(spark, data_dir)
    warehouse, folder = run_in_parallel(
        spark,
        lambda: create_populated_warehouse(books, JANUARY),
        lambda: books.delivery([POSTING_EXTRACT]),
    )
    loading.load_table(warehouse, folder, POSTING_EXTRACT)
    changed_days = marts.find_days_to_restate(warehouse, books.postings, JANUARY)
    affected_days = Period(changed_days[0], JANUARY.last).days() if changed_days else []
    old_names = {name: f"old_{name}" for name in BALANCE_AMOUNTS}
    before_df = materialize(
        warehouse.read(BALANCES, affected_days).withColumnsRenamed(old_names), "before"
    )
    marts.restate(warehouse, changed_days, through=JANUARY.last)
    has_changed = " OR ".join(
        f"{name} != {old_name}" for name, old_name in old_names.items()
    )
    return before_df.join(
        warehouse.read(BALANCES, affected_days), list(BALANCES.key)
    ).filter(has_changed)


def replace_turnover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute three days of turnover from reloaded postings and return the full mart."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    _, folder = run_in_parallel(
        spark,
        lambda: marts.refresh_turnover(
            warehouse, valuation.collect_posting_days(books.postings)
        ),
        lambda: books.delivery([POSTING_EXTRACT]),
    )
    loading.load_table(warehouse, folder, POSTING_EXTRACT)
    marts.refresh_turnover(warehouse, CORRECTED_DAYS.days())
    return warehouse.read(TURNOVER)


def reseed_opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the balance mart, load late snapshots and reseed, flagging new rows as ``added``."""
    books = Books(spark, data_dir)
    warehouse, folder = run_in_parallel(
        spark,
        lambda: create_seeded_warehouse(books),
        lambda: books.delivery([SNAPSHOT_EXTRACT]),
    )
    # Seeding is append-only, and this DataFrame is pinned to the current file listing.
    initial_df = warehouse.read(BALANCES).selectExpr(*BALANCES.key, "false AS added")
    loading.load_table(warehouse, folder, SNAPSHOT_EXTRACT)
    marts.seed_balances(warehouse, OPENING_DAY)
    return (
        warehouse.read(BALANCES)
        .join(initial_df, list(BALANCES.key), "left")
        .fillna({"added": True})
    )


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's daily rouble rate for the quarter and the preceding day."""
    books = Books(spark, data_dir)
    return valuation.resolve_daily_rates(
        books.accounts, books.rates, QUARTER.with_eve()
    )


def valued_posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting leg with the account version and rouble rate effective on its date."""
    books = Books(spark, data_dir)
    return valuation.convert_legs_to_rub(books.postings, build_posting_valuation(books))


def accounts_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open accounts with their ledger account and currency as of one business day."""
    books = Books(spark, data_dir)
    return account_audit.get_open_accounts(
        books.accounts, books.currencies, books.chart, BUSINESS_DAY
    )
