"""Job statistics and mart freshness, derived from the run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerspark.functions import fields
from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.periods import Period
from ledgerspark.sources.run_log import (
    BALANCE_TASK,
    DAY_NOTE_PREFIX,
    FAILED,
    SUCCESS,
    TURNOVER_TASK,
    Task,
)

MISSING = "missing"
STALE = "stale"
CURRENT = "current"


def summarize_daily_runs(runs: DataFrame) -> DataFrame:
    """Return run counts by status, rows loaded and maximum duration per UTC day and task."""
    succeeded = _has_status(SUCCESS)
    failed = _has_status(FAILED)
    duration_micros = "unix_micros(finished_at) - unix_micros(started_at)"
    return aggregate_by(
        runs,
        [f"{fields.to_utc_date('started_at')} AS run_day", "dag_id", "task_id"],
        "count(*) AS run_count",
        f"count_if({succeeded}) AS succeeded",
        f"count_if({failed}) AS failed",
        f"count(*) - count_if({succeeded}) - count_if({failed}) AS unfinished",
        f"coalesce(sum(if({succeeded}, rows_loaded, NULL)), 0) AS rows_loaded",
        f"max(if(finished_at >= started_at, {duration_micros}, NULL)) AS longest_micros",
    )


def get_mart_freshness(runs: DataFrame, period: Period) -> DataFrame:
    """Return the marts' last refresh times and freshness state for each day of the period.

    A day is stale if its balances are older than its turnover or than any mart of an earlier day.
    """
    refresh_times = aggregate_by(
        runs.filter(
            f"{_has_status(SUCCESS)} AND startswith(note, '{DAY_NOTE_PREFIX}')"
        ),
        ["note"],
        f"max(if({_is_task(TURNOVER_TASK)}, finished_at, NULL)) AS turnover_at",
        f"max(if({_is_task(BALANCE_TASK)}, finished_at, NULL)) AS balance_at",
    )
    days = runs.sparkSession.sql(
        f"SELECT explode({period.day_array()}) AS on_date"
    ).selectExpr(
        "on_date", f"concat('{DAY_NOTE_PREFIX}', CAST(on_date AS string)) AS note"
    )
    # The unpartitioned window is small: one row per day of the period.
    latest_refresh = "max(greatest(turnover_at, balance_at)) OVER (ORDER BY on_date)"
    return days.join(refresh_times, "note", "left").selectExpr(
        "on_date",
        "turnover_at",
        "balance_at",
        f"CASE WHEN turnover_at IS NULL OR balance_at IS NULL THEN '{MISSING}'"
        f" WHEN balance_at < {latest_refresh} THEN '{STALE}' ELSE '{CURRENT}' END AS state",
    )


def get_latest_outcomes(attempts: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return each ``on_date`` the tasks attempted and whether all their latest runs ``succeeded``."""
    date_expr = fields.parse_iso_date(f"substring(note, {len(DAY_NOTE_PREFIX) + 1})")
    latest_runs = aggregate_by(
        attempts.filter(" OR ".join(map(_is_task, tasks))),
        [f"{date_expr} AS on_date", "task_id"],
        f"max_by({_has_status(SUCCESS)}, started_at) AS succeeded",
    )
    return aggregate_by(
        latest_runs.dropna(), ["on_date"], "every(succeeded) AS succeeded"
    )


def _has_status(status: str) -> str:
    """Build a case-insensitive status predicate, since older jobs logged status in lower case."""
    pattern = rf"\A(?i){status}\z"
    return f"(status RLIKE {literal(pattern)})"


def _is_task(task: Task) -> str:
    return f"(dag_id = '{task.dag_id}' AND task_id = '{task.task_id}')"
