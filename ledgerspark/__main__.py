"""Command-line entry point for batch jobs: ``python -m ledgerspark --warehouse ROOT JOB ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from ledgerspark.jobs import (
    closing,
    deliveries,
    loading,
    marts,
    nightly,
    reports,
    setup,
)
from ledgerspark.periods import Period
from ledgerspark.schema import POSTINGS
from ledgerspark.sources.books import ARRIVALS
from ledgerspark.sources.warehouse import Warehouse

_DATE_OPTIONS = {"type": date.fromisoformat}
_FLAG_OPTIONS = {"action": "store_true"}
_ARGUMENTS = {
    "folder": {"help": "folder of CSV extracts"},
    "path": {"help": "report file"},
    "inbox": {"help": "Parquet table of received files"},
    "journal": {"help": "Parquet table of posting arrivals"},
    "statement": {"help": "SQL over the tables, under their plain names"},
    "day": {**_DATE_OPTIONS, "help": "YYYY-MM-DD"},
    "first": {**_DATE_OPTIONS, "help": "first day"},
    "last": {**_DATE_OPTIONS, "help": "last day"},
    "month": {**_DATE_OPTIONS, "help": "any day of the month"},
    "report_date": {**_DATE_OPTIONS, "help": "the day after the period"},
    "to_date": {**_DATE_OPTIONS, "help": "the last day of the period"},
    "--since": {
        "type": int,
        "help": "the postings' generation before; default: the previous",
    },
    "--look-back": {
        "type": int,
        "default": nightly.LOOKBACK_DAYS,
        "help": "days to restate",
    },
    "--export-path": {"help": "where to write the report file"},
    "--set-aside": {
        **_FLAG_OPTIONS,
        "help": "load the good records even if others are invalid",
    },
    "--keep-one": {
        **_FLAG_OPTIONS,
        "help": "keep one copy of a repeated record instead of none",
    },
    "--strict": {
        **_FLAG_OPTIONS,
        "help": "fail on doubtful data instead of reporting it",
    },
    "--resume": {
        **_FLAG_OPTIONS,
        "help": "skip the days that the run log shows as current",
    },
}


def _run_backfill(
    warehouse: Warehouse, first: date, last: date, resume: bool, strict: bool
) -> None:
    job = marts.resume_backfill if resume else marts.backfill
    job(warehouse, Period(first, last), strict=strict)


def _run_turnover(warehouse: Warehouse, day: date, strict: bool) -> None:
    marts.refresh_turnover(warehouse, [day], strict=strict)


def _run_balance(warehouse: Warehouse, day: date) -> None:
    marts.refresh_balances(warehouse, Period.day(day))


def _run_restate(
    warehouse: Warehouse, first: date, last: date, since: int | None
) -> None:
    previous_df = warehouse.read_earlier(POSTINGS, since)
    marts.restate(
        warehouse,
        marts.find_days_to_restate(warehouse, previous_df, Period(first, last)),
        last,
    )


def _load_inbox(warehouse: Warehouse, inbox: str) -> None:
    results_df = deliveries.load_inbox(warehouse, warehouse.spark.read.parquet(inbox))
    results_df.select("delivery_id", "status").distinct().groupBy(
        "status"
    ).count().show()


def _run_nightly(warehouse: Warehouse, journal: str, day: date, look_back: int) -> None:
    arrivals_df = warehouse.spark.read.schema(ARRIVALS.ddl).parquet(journal)
    nightly.run_nightly_load(warehouse, arrivals_df, day, look_back)


def _show_differences(warehouse: Warehouse, to_date: date) -> None:
    reports.diff_imported_report(warehouse, to_date).show(1000, truncate=False)


def _show_query(warehouse: Warehouse, statement: str) -> None:
    setup.register_views(warehouse)
    warehouse.spark.sql(statement).show(100, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerspark", description="Run a ledger job."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    subparsers = parser.add_subparsers(title="jobs", required=True)

    def add_command(
        name: str, job: Callable[..., object], help_text: str, *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command("create", setup.create_tables, "create the absent tables")
    add_command(
        "load",
        loading.load_extracts,
        "load a delivery",
        "folder",
        "--set-aside",
        "--keep-one",
    )
    add_command(
        "load-inbox", _load_inbox, "load all deliveries of an inbox in order", "inbox"
    )
    add_command(
        "seed",
        marts.seed_balances,
        "seed the balance mart from snapshots",
        "day",
        "--strict",
    )
    add_command(
        "turnover", _run_turnover, "compute one day's turnover", "day", "--strict"
    )
    add_command("balance", _run_balance, "compute one day's balances", "day")
    add_command(
        "backfill",
        _run_backfill,
        "fill both marts",
        "first",
        "last",
        "--resume",
        "--strict",
    )
    add_command(
        "night",
        _run_nightly,
        "take in arrivals and refill",
        "journal",
        "day",
        "--look-back",
    )
    add_command(
        "restate",
        _run_restate,
        "recompute the days a reload changed",
        "first",
        "last",
        "--since",
    )
    add_command(
        "report",
        reports.fill_report,
        "store a trial balance",
        "report_date",
        "--strict",
    )
    add_command(
        "export",
        reports.export_report,
        "write a trial balance as CSV",
        "to_date",
        "path",
    )
    add_command(
        "import", reports.import_report, "replace the report's copy from CSV", "path"
    )
    add_command(
        "differences", _show_differences, "compare the copy with the report", "to_date"
    )
    add_command(
        "close",
        closing.close_month,
        "run a whole month",
        "folder",
        "month",
        "--export-path",
    )
    add_command("show", _show_query, "show the first rows of a query", "statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected job in the session configured by ``spark-submit``."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerspark").setLevel(logging.INFO)
    warehouse = Warehouse(SparkSession.builder.getOrCreate(), args.pop("warehouse"))
    args.pop("job")(warehouse, **args)


if __name__ == "__main__":
    main()
