"""Management reports on turnover and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.periods import ONE_DAY, Period
from ledgerspark.plans import balance_analysis, turnover_analysis
from ledgerspark.plans.valuation import convert_postings_to_rub
from ledgerspark.queries.quarter import (
    QUARTER,
    PlannedMarts,
    compute_all_turnover,
    build_posting_valuation,
)
from ledgerspark.sources.books import Books

IDLE_DAYS = 60


def monthly_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly rouble turnover, with the month-over-month change."""
    return turnover_analysis.compute_monthly_turnover(
        compute_all_turnover(Books(spark, data_dir))
    )


def top_accounts_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by turnover for each ledger account and month."""
    return turnover_analysis.rank_top_accounts(
        compute_all_turnover(Books(spark, data_dir))
    )


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly turnover for each pair of debited and credited ledger accounts."""
    books = Books(spark, data_dir)
    converted_postings = convert_postings_to_rub(
        books.postings, build_posting_valuation(books)
    )
    return turnover_analysis.compute_ledger_correspondence(converted_postings)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's entries, numbered in order, with the running net movement."""
    return turnover_analysis.build_account_statements(Books(spark, data_dir).postings)


def _build_quarter_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    spans = PlannedMarts.of(Books(spark, data_dir), QUARTER).spans()
    return spans.filter(QUARTER.covers("valid_from"))


def currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank's open position in each currency on each day of the quarter."""
    return balance_analysis.compute_currency_position(
        _build_quarter_spans(spark, data_dir)
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's average, minimum and maximum rouble balance per month of the quarter."""
    return balance_analysis.compute_average_daily_balance(
        _build_quarter_spans(spark, data_dir)
    )


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's intervals of consecutive days with a negative balance in the quarter."""
    return balance_analysis.find_negative_balance_intervals(
        _build_quarter_spans(spark, data_dir)
    )


def balance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the quarter's balance mart into intervals of unchanged balance for long-term storage."""
    spans = PlannedMarts.of(Books(spark, data_dir), QUARTER).spans()
    return balance_analysis.merge_unchanged_intervals(spans)


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue foreign-currency balances at month-end rates and compare with their rouble book value."""
    marts = PlannedMarts.of(Books(spark, data_dir), QUARTER)
    month_end_balances = marts.balances_on(*(month.last for month in QUARTER.months()))
    return balance_analysis.compute_fx_revaluation(month_end_balances, marts.valuation)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that are open at quarter end and have had no postings for sixty days."""
    books = Books(spark, data_dir)
    # A dormant account has no postings in the idle window, so earlier ones determine its balance.
    posting_period = Period(QUARTER.first, QUARTER.last - IDLE_DAYS * ONE_DAY)
    closing_balances = PlannedMarts.of(
        books, QUARTER, posted=posting_period
    ).balances_on(QUARTER.last)
    return balance_analysis.find_dormant_accounts(
        closing_balances, books.postings, QUARTER.last, IDLE_DAYS
    )
