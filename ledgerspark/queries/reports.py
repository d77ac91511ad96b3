"""Queries that store, export and analyze the Form 101 trial balance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs import closing, reports
from ledgerspark.periods import Period
from ledgerspark.plans import trial_balance
from ledgerspark.queries.quarter import (
    JANUARY,
    QUARTER,
    PlannedMarts,
    create_populated_warehouse,
)
from ledgerspark.runtime import run_in_parallel
from ledgerspark.schema import REPORT, REPORT_COPY
from ledgerspark.sources import report_csv
from ledgerspark.sources.books import Books
from ledgerspark.sources.warehouse import Warehouse


def create_warehouse_with_reports(books: Books, period: Period) -> Warehouse:
    """Create a scratch warehouse with the marts and monthly reports populated for ``period``."""
    warehouse = create_populated_warehouse(books, period)
    report_jobs = (
        partial(reports.fill_report, warehouse, m.report_date) for m in period.months()
    )
    run_in_parallel(books.spark, *report_jobs)
    return warehouse


def f101_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the marts for January and store its trial balance."""
    return create_warehouse_with_reports(Books(spark, data_dir), JANUARY).read(REPORT)


def f101_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the marts for the quarter and store its three monthly trial balances."""
    return create_warehouse_with_reports(Books(spark, data_dir), QUARTER).read(REPORT)


def export_f101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export January's stored trial balance to CSV and return the lines of the file."""
    warehouse = create_warehouse_with_reports(Books(spark, data_dir), JANUARY)
    path = reports.default_export_path(warehouse, JANUARY.last)
    reports.export_report(warehouse, JANUARY.last, path)
    return report_csv.read_lines(spark, path)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run January's month-end close from the source extracts and return the re-imported report."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    closing.close_month(warehouse, books.delivery(), JANUARY.first)
    return warehouse.read(REPORT_COPY)


def _build_january_lines(books: Books, marts: PlannedMarts) -> DataFrame:
    figures = trial_balance.compute_figures_from_movements(marts.moves, JANUARY)
    return trial_balance.build_account_lines(
        books.accounts, books.chart, figures, JANUARY
    )


def f101_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's contribution to January's trial balance."""
    books = Books(spark, data_dir)
    return _build_january_lines(books, PlannedMarts.of(books, JANUARY))


def f101_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-to-date trial balance for every day of January."""
    books = Books(spark, data_dir)
    spans = PlannedMarts.of(books, JANUARY).spans()
    return trial_balance.build_month_to_date_reports(
        books.accounts, books.chart, spans, JANUARY
    )


def f101_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up January's trial balance by the chart of accounts hierarchy."""
    books = Books(spark, data_dir)
    lines = _build_january_lines(books, PlannedMarts.of(books, JANUARY))
    return trial_balance.compute_subtotals(
        trial_balance.build_trial_balance(lines, JANUARY), books.chart
    )


def f101_rollforward_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that fail roll-forward reconciliation in January's trial balance."""
    books = Books(spark, data_dir)
    marts = PlannedMarts.of(books, JANUARY)
    lines = _build_january_lines(books, marts)
    return trial_balance.find_rollforward_breaks(lines, marts.valuation.accounts.rows)
