"""Queries that replay source data through the streaming jobs and return the final output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.periods import Period
from ledgerspark.queries.quarter import JANUARY, QUARTER, create_seeded_warehouse
from ledgerspark.runtime import run_in_parallel
from ledgerspark.schema import (
    ACCOUNT_EXTRACT,
    BALANCES,
    POSTING_EXTRACT,
    REPORT,
    TURNOVER,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming import extracts, marts, reports
from ledgerspark.streaming.replay import replay_as_stream


def stream_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart, updated incrementally from the posting stream."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    marts.start_mart_stream(
        warehouse, replay_as_stream(books.postings)
    ).awaitTermination()
    return warehouse.read(TURNOVER)


def _prepare_warehouse_and_postings(
    books: Books, period: Period
) -> tuple[Warehouse, DataFrame]:
    warehouse, postings = run_in_parallel(
        books.spark,
        lambda: create_seeded_warehouse(books),
        lambda: replay_as_stream(books.postings),
    )
    return warehouse, postings.filter(period.covers("oper_date"))


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's quarter-end balance, updated incrementally from the posting stream."""
    books = Books(spark, data_dir)
    warehouse, postings = _prepare_warehouse_and_postings(books, QUARTER)
    marts.start_mart_stream(warehouse, postings, closing_of=QUARTER).awaitTermination()
    return warehouse.read(BALANCES, [QUARTER.last]).drop("on_date")


def stream_f101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's provisional trial balance, updated incrementally from the posting stream."""
    books = Books(spark, data_dir)
    warehouse, postings = _prepare_warehouse_and_postings(books, JANUARY)
    marts.start_mart_stream(warehouse, postings, report_of=JANUARY).awaitTermination()
    return warehouse.read(REPORT)


def stream_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full posting extract and return the valid postings that have no duplicates."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    records = replay_as_stream(books.records(POSTING_EXTRACT))
    extracts.start_posting_record_stream(warehouse, records).awaitTermination()
    return extracts.read_accepted_postings(warehouse)


def stream_account_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of account versions and return the resulting account history."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    records = replay_as_stream(books.records(ACCOUNT_EXTRACT))
    extracts.start_account_record_stream(warehouse, records).awaitTermination()
    return extracts.read_account_history(warehouse)


def stream_f101_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox files and return the latest valid revision of each branch report."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    reports.start_report_file_stream(
        warehouse, replay_as_stream(books.inbox)
    ).awaitTermination()
    return reports.read_branch_reports(warehouse)
