"""Audit checks on postings, balances and account history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans import account_audit, balance_analysis, posting_audit
from ledgerspark.plans.valuation import convert_legs_to_rub, convert_postings_to_rub
from ledgerspark.queries.quarter import (
    QUARTER,
    PlannedMarts,
    compute_all_turnover,
    build_posting_valuation,
)
from ledgerspark.sources.books import Books


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily debits and credits in roubles and count unbalanced postings."""
    books = Books(spark, data_dir)
    return posting_audit.check_double_entry(
        convert_postings_to_rub(books.postings, build_posting_valuation(books))
    )


def dropped_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts excluded from the turnover mart because their account is unknown or not open."""
    books = Books(spark, data_dir)
    return posting_audit.find_dropped_legs(books.postings, books.accounts)


def check_turnover_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-days that would fail the turnover job in strict mode."""
    books = Books(spark, data_dir)
    return posting_audit.find_turnover_violations(books.postings, books.accounts)


def rate_fallback_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign-currency turnover that had no exchange rate and used the fallback rate of 1."""
    books = Books(spark, data_dir)
    return posting_audit.find_rate_fallbacks(compute_all_turnover(books), books.rates)


def rate_spike_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover converted at an outlier rate, relative to the previous and next rates."""
    books = Books(spark, data_dir)
    return posting_audit.find_rate_spikes(compute_all_turnover(books), books.rates)


def reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings reversed within five days, which inflate the turnover of both accounts."""
    return posting_audit.find_reversals(Books(spark, data_dir).postings)


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an audit sample of 1,000 postings, weighted by rouble value."""
    books = Books(spark, data_dir)
    return posting_audit.draw_monetary_unit_sample(
        convert_legs_to_rub(books.postings, build_posting_valuation(books))
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the quarter's source system snapshots with the balances computed from postings."""
    books = Books(spark, data_dir)
    snapshots = books.snapshots.filter(QUARTER.covers("on_date"))
    return balance_analysis.reconcile_snapshots(
        snapshots, PlannedMarts.of(books, QUARTER).spans()
    )


def account_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlaps, gaps and inverted intervals in account histories."""
    return account_audit.find_version_issues(Books(spark, data_dir).accounts)


def account_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account versions inconsistent with the chart of accounts or the currency table."""
    books = Books(spark, data_dir)
    return account_audit.find_reference_issues(
        books.accounts, books.currencies, books.chart
    )


def compact_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the account history into a minimal set of non-overlapping intervals."""
    return account_audit.compact_versions(Books(spark, data_dir).accounts)
