"""Month-end close: load extracts, build the marts and export the trial balance."""

from __future__ import annotations

from datetime import date

from ledgerspark.jobs import loading, marts, reports, setup
from ledgerspark.periods import Period
from ledgerspark.schema import BALANCES
from ledgerspark.sources.run_log import CREATE_TASK, SEED_TASK
from ledgerspark.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse, folder: str, month: date, export_path: str | None = None
) -> str:
    """Load ``folder``, then build, export and re-import the report for the month of ``month``.

    Invalid records are quarantined. Every stage is logged and the first failure aborts the job.
    Stages are idempotent, so an interrupted close can be rerun. If the previous month was skipped,
    the job fails before loading anything. Returns the export path, which defaults to a location
    inside the warehouse.
    """
    period = Period.month_of(month)
    export_path = export_path or reports.default_export_path(warehouse, period.last)

    with warehouse.log.run(CREATE_TASK):
        setup.create_tables(warehouse)
        marts.check_no_balance_gap(warehouse, period)
    loading.load_extracts(warehouse, folder, set_aside=True)
    # Only the first month is seeded from snapshots. Later months carry forward prior balances.
    if not any(day < period.eve for day in warehouse.stored_days(BALANCES)):
        with warehouse.log.run(SEED_TASK, f"seed_date={period.eve}") as run:
            run.rows_loaded = marts.seed_balances(warehouse, period.eve)
    marts.backfill(warehouse, period)
    reports.fill_report(warehouse, period.report_date)
    reports.export_report(warehouse, period.last, export_path)
    reports.import_report(warehouse, export_path, empty_text=True)
    return export_path
