"""Audit log of job runs, with their start and end times, status and row counts."""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.constraints import conform_to_schema
from ledgerspark.operators.frames import create_empty_df, aggregate_by
from ledgerspark.operators.upsert import get_latest_per_key
from ledgerspark.periods import Period
from ledgerspark.schema import RUNS
from ledgerspark.sources.files import FileSystem

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


class Task(NamedTuple):
    """The DAG and task IDs that identify a job in the log."""

    dag_id: str
    task_id: str


CREATE_TASK = Task("warehouse", "create_tables")
LOAD_TASK = Task("csv_loader", "bulk_load_csv")
SEED_TASK = Task("fill_dm", "dm_opening_balance")
TURNOVER_TASK = Task("fill_dm", "dm_account_turnover")
BALANCE_TASK = Task("fill_dm", "dm_account_balance")
REPORT_TASK = Task("fill_dm", "dm_f101_round")
EXPORT_TASK = Task("csv_exchange", "export_f101")
IMPORT_TASK = Task("csv_exchange", "import_f101")

DAY_NOTE_PREFIX = "on_date="

NEW_RUN_ID = "shiftrightunsigned(xxhash64(uuid()), 1)"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def format_day_note(day: date) -> str:
    """Format the note for a run that computes one day of a data mart."""
    return f"{DAY_NOTE_PREFIX}{day}"


def format_report_note(period: Period) -> str:
    """Format the note for a run that computes the trial balance of a period."""
    return f"report_on={period.report_date} (period {period.first}-{period.last})"


@dataclass
class Run:
    """A run log entry. The job sets ``rows_loaded`` before it finishes."""

    run_id: int
    dag_id: str
    task_id: str
    started_at: str
    finished_at: str | None = None
    status: str = STARTED
    rows_loaded: int | None = None
    note: str | None = None


class RunLog:
    """An append-only directory of JSON Lines files, with a start and an end entry per run.

    Entries are written without a Spark job, so a failure is recorded even when the cluster can
    no longer run tasks. Any number of jobs can log concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)

    def start(self, task: Task, notes: Sequence[str | None]) -> list[Run]:
        """Log the start of one run per note."""
        now = _utc_now_iso()
        runs = [
            Run(secrets.randbits(63), *task, started_at=now, note=note)
            for note in notes
        ]
        self._append(runs)
        return runs

    def finish(self, runs: Sequence[Run], error: BaseException | None = None) -> None:
        """Log runs as successful, or as failed with the ``error`` message."""
        now = _utc_now_iso()
        for run in runs:
            run.finished_at, run.status = max(now, run.started_at), SUCCESS
            if error is not None:
                run.status, run.rows_loaded = FAILED, None
                run.note = f"{type(error).__name__}: {error}"
        self._append(runs)

    @contextmanager
    def runs(self, task: Task, notes: Sequence[str | None]) -> Iterator[list[Run]]:
        """Log the enclosed block as one run per note. Exceptions are logged and re-raised."""
        runs = self.start(task, notes)
        try:
            yield runs
        except BaseException as error:
            self.finish(runs, error)
            raise
        self.finish(runs)

    @contextmanager
    def run(self, task: Task, note: str | None = None) -> Iterator[Run]:
        """Log the enclosed block as a single run."""
        with self.runs(task, [note]) as (run,):
            yield run

    def record(self, task: Task, results_df: DataFrame) -> None:
        """Bulk-log finished runs, given ``run_id``, ``status``, ``rows_loaded`` and ``note``."""
        entries_df = results_df.selectExpr(
            f"'{task.dag_id}' AS dag_id",
            f"'{task.task_id}' AS task_id",
            "current_timestamp() AS started_at",
            "current_timestamp() AS finished_at",
            "*",
        )
        path = f"{self._folder}/{uuid.uuid4().hex}"
        conform_to_schema(entries_df, RUNS).write.json(
            path, timestampFormat=_TIMESTAMP_FORMAT
        )

    def read(self) -> DataFrame:
        """Return the latest entry for each run."""
        return get_latest_per_key(self._entries(), RUNS.key, "finished_at IS NOT NULL")

    def attempts(self) -> DataFrame:
        """Return each run's latest ``status`` and its original ``note``, not its error message."""
        return aggregate_by(
            self._entries(),
            ["run_id", "dag_id", "task_id", "started_at"],
            "max_by(status, finished_at IS NOT NULL) AS status",
            "min_by(note, finished_at IS NOT NULL) AS note",
        )

    def _entries(self) -> DataFrame:
        if not self._files.exists(self._folder):
            return create_empty_df(self._spark, RUNS)
        return self._spark.read.schema(RUNS.ddl).json(
            self._folder, recursiveFileLookup=True, timestampFormat=_TIMESTAMP_FORMAT
        )

    def _append(self, runs: Sequence[Run]) -> None:
        json_lines = "".join(json.dumps(asdict(run)) + "\n" for run in runs)
        self._files.write_text(f"{self._folder}/{uuid.uuid4().hex}.json", json_lines)


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")
