"""Queries over inbound branch files: extracts in mixed dialects and manually edited reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs import deliveries, loading, reports
from ledgerspark.plans import inbox, report_files
from ledgerspark.schema import REPORT_COPY
from ledgerspark.sources.books import Books


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each inbox file's encoding and measure how much Cyrillic text it contains."""
    return inbox.file_encodings(Books(spark, data_dir).inbox)


def refused_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected extract files with their missing columns."""
    return inbox.filter_rejected_files(
        inbox.parse_extract_files(Books(spark, data_dir).inbox)
    )


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all extract records in schema column order, and save a report of rejected files."""
    books = Books(spark, data_dir)
    files_df = inbox.parse_extract_files(books.inbox)
    loading.save_rejected_files(
        books.working_copy(), inbox.filter_rejected_files(files_df)
    )
    return inbox.explode_extract_records(files_df)


def check_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's status per delivery: ready, absent, empty or missing columns."""
    return inbox.get_delivery_status(Books(spark, data_dir).inbox)


def load_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all inbox deliveries in order and return the results per delivery and table."""
    books = Books(spark, data_dir)
    return deliveries.load_inbox(books.working_copy(), books.inbox)


def _load_reports_with_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_files.validate_files(
        report_files.filter_report_files(Books(spark, data_dir).inbox)
    )


def _load_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_files.filter_valid_files(_load_reports_with_verdicts(spark, data_dir))


def check_f101_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report file's validation result: valid, or the first check it fails."""
    return _load_reports_with_verdicts(spark, data_dir).select(
        "file_id", "verdict", "record_count"
    )


def f101_file_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in valid report files that violate the accounting identities."""
    return report_files.find_identity_violations(_load_valid_reports(spark, data_dir))


def f101_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual edits between consecutive valid revisions of each report file."""
    return report_files.diff_revisions(_load_valid_reports(spark, data_dir))


def consolidated_branch_f101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the branch trial balances, using the latest valid revision of each report."""
    return report_files.consolidate_reports(_load_valid_reports(spark, data_dir))


def import_f101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to import each report file in the order sent, then return the report copy table."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    reports.import_inbox(warehouse, books.inbox)
    return warehouse.read(REPORT_COPY)
