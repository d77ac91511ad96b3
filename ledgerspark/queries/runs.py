"""Queries for job run logging and run history."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs import reports
from ledgerspark.periods import Period
from ledgerspark.plans import run_history
from ledgerspark.queries.quarter import QUARTER
from ledgerspark.queries.reports import create_warehouse_with_reports
from ledgerspark.sources.books import Books


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first day's jobs (both marts, report, export and import) and return the run log.

    The edited report file does not exist yet, so the import fails and the log records the error.
    """
    day = QUARTER.first
    warehouse = create_warehouse_with_reports(Books(spark, data_dir), Period.day(day))
    reports.export_report(warehouse, day, reports.default_export_path(warehouse, day))
    with suppress(FileNotFoundError):
        reports.import_report(
            warehouse, f"{warehouse.root}/returned/f101_{day:%Y%m}.csv"
        )
    return warehouse.runs().selectExpr(
        "row_number() OVER (ORDER BY started_at) AS run_no",
        "dag_id",
        "task_id",
        "status",
        "rows_loaded",
        "note",
        "coalesce(finished_at >= started_at, false) AS finished",
    )


def stale_mart_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day of the quarter as missing, stale after upstream changes, or current."""
    return run_history.get_mart_freshness(Books(spark, data_dir).runs, QUARTER)


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize past runs by day and task: status counts, rows loaded and maximum duration."""
    return run_history.summarize_daily_runs(Books(spark, data_dir).runs)
