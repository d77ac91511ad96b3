"""Jobs to write the trial balance, export it as CSV and import edited files into its copy table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerspark.errors import ConstraintError, RejectedFileError
from ledgerspark.functions.literals import literal
from ledgerspark.periods import Period
from ledgerspark.plans import report_files, trial_balance
from ledgerspark.plans.chart import find_chapter_issues
from ledgerspark.plans.report_files import VALID
from ledgerspark.runtime import run_in_parallel, materialize_measured
from ledgerspark.schema import ACCOUNTS, BALANCES, CHART, REPORT, REPORT_COPY, TURNOVER
from ledgerspark.sources import report_csv
from ledgerspark.sources.files import FileSystem
from ledgerspark.sources.run_log import (
    EXPORT_TASK,
    FAILED,
    IMPORT_TASK,
    NEW_RUN_ID,
    REPORT_TASK,
    SUCCESS,
    format_report_note,
)
from ledgerspark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def fill_report(
    warehouse: Warehouse, report_date: date, *, strict: bool = False
) -> int:
    """Rebuild the trial balance from the marts for the month ending the day before ``report_date``.

    Ledger accounts with a null or conflicting chapter are logged. In ``strict`` mode they fail the
    run before the report is modified. Return the number of rows written.
    """
    period = Period.reported_on(report_date)

    def validate_chapters() -> None:
        issues_df = find_chapter_issues(
            warehouse.read(CHART), warehouse.read(ACCOUNTS), period
        )
        account_numbers = sorted(number for (number,) in issues_df.collect())
        message = f"null or conflicting chapters for ledger accounts {', '.join(account_numbers)}"
        if account_numbers and strict:
            raise ConstraintError(message)
        if account_numbers:
            logger.warning("%s", message)

    def write_report() -> int:
        figures_df = trial_balance.compute_figures_from_marts(
            warehouse.read(TURNOVER, period.days()),
            warehouse.read(BALANCES, [period.eve, period.last]),
            period,
        )
        accounts_df = warehouse.read(ACCOUNTS)
        chart_df = warehouse.read(CHART)
        lines_df = trial_balance.build_account_lines(
            accounts_df, chart_df, figures_df, period
        )
        report_df = trial_balance.build_trial_balance(lines_df, period)
        return warehouse.replace_days(REPORT, report_df, [period.last])[period.last]

    with warehouse.log.run(REPORT_TASK, format_report_note(period)) as run:
        if strict:
            validate_chapters()
            run.rows_loaded = write_report()
        else:
            run.rows_loaded, _ = run_in_parallel(
                warehouse.spark, write_report, validate_chapters
            )
    return run.rows_loaded


def default_export_path(warehouse: Warehouse, to_date: date) -> str:
    """Return the default CSV path for a monthly report, under the warehouse root."""
    return f"{warehouse.root}/exports/f101_{to_date:%Y%m}.csv"


def export_report(warehouse: Warehouse, to_date: date, path: str) -> int:
    """Export the report ending on ``to_date`` to a single CSV file. Return the data row count."""
    with warehouse.log.run(EXPORT_TASK, path) as run:
        observation = Observation()
        lines_df = report_files.format_csv_lines(warehouse.read(REPORT, [to_date]))
        FileSystem(warehouse.spark, path).write_lines(
            path, lines_df.observe(observation, F.expr("count(*) AS n"))
        )
        run.rows_loaded = observation.get["n"] - 1
    return run.rows_loaded


def import_report(warehouse: Warehouse, path: str, *, empty_text: bool = False) -> int:
    """Overwrite the report copy from a CSV file and return the number of rows loaded.

    Any validation error rejects the entire file. Empty fields are treated as data entry errors,
    except in text columns when ``empty_text`` is set.
    """
    with warehouse.log.run(IMPORT_TASK, path) as run:
        warehouse.create(REPORT_COPY)
        file_df = report_csv.read_file(warehouse.spark, path)
        validated_df = report_files.validate_files(
            file_df, quoted_line_breaks=True, empty_text=empty_text
        )
        for (verdict,) in validated_df.select("verdict").collect():
            if verdict != VALID:
                raise RejectedFileError(f"{path} is refused: {verdict}")
        run.rows_loaded = _overwrite_imported_report(warehouse, validated_df)
    return run.rows_loaded


def import_inbox(warehouse: Warehouse, inbox_df: DataFrame) -> int | None:
    """Import the inbox's report files, with the same result as importing them sequentially.

    Each valid file overwrites the entire report copy, so all files are validated together and only
    the last valid one is written. Every file gets a run log entry, never before that of an earlier
    file. Return the id of the imported file, or ``None`` if no file is valid.
    """
    warehouse.create(REPORT_COPY)
    files_df = report_files.filter_report_files(inbox_df).select("file_id", "content")
    is_valid = f"verdict = '{VALID}'"
    validation_df, (last_valid_id, last_file_id) = materialize_measured(
        report_files.validate_files(files_df).drop("records"),
        "verdicts",
        f"struct(max(if({is_valid}, file_id, NULL)), max(file_id))",
    )

    def log_skipped_files(condition: str) -> None:
        reason_expr = (
            f"if({is_valid}, ' is superseded', concat(' is refused: ', verdict))"
        )
        log_entries_df = validation_df.filter(condition).selectExpr(
            f"{NEW_RUN_ID} AS run_id",
            f"if({is_valid}, '{SUCCESS}', '{FAILED}') AS status",
            f"if({is_valid}, record_count, NULL) AS rows_loaded",
            f"concat('file_id=', file_id, {reason_expr}) AS note",
        )
        warehouse.log.record(IMPORT_TASK, log_entries_df)

    if last_valid_id is not None:
        log_skipped_files(f"file_id < {last_valid_id}")
        with warehouse.log.run(IMPORT_TASK, f"file_id={last_valid_id}") as run:
            valid_file_df = report_files.validate_files(
                files_df.filter(f"file_id = {last_valid_id}")
            )
            run.rows_loaded = _overwrite_imported_report(warehouse, valid_file_df)
    if last_file_id != last_valid_id:
        log_skipped_files(f"coalesce(file_id > {literal(last_valid_id)}, true)")
    return last_valid_id


def diff_imported_report(warehouse: Warehouse, to_date: date) -> DataFrame:
    """Return the figures that differ between the imported copy and the report for one period."""
    report_df, copy_df = (
        warehouse.read(table, [to_date]) for table in (REPORT, REPORT_COPY)
    )
    return report_files.diff_report_copy(report_df, copy_df)


def _overwrite_imported_report(warehouse: Warehouse, valid_file_df: DataFrame) -> int:
    """Overwrite the report copy. File validation has already checked its key and columns."""
    return warehouse.adopt(REPORT_COPY, report_files.explode_records(valid_file_df))
