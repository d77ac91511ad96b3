"""Build the daily turnover and balance marts.

Jobs overwrite whole days, so they are idempotent. Multiple days are computed in a single query
plan and logged as one run per day and mart.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerspark.errors import ConstraintError, LedgerError
from ledgerspark.operators.constraints import fail_on_violation
from ledgerspark.operators.frames import union_all
from ledgerspark.operators.upsert import filter_new_rows
from ledgerspark.periods import ONE_DAY, Period, group_by_month
from ledgerspark.plans import balances, delivery_review, run_history
from ledgerspark.plans.turnover import compute_daily_turnover
from ledgerspark.plans.valuation import Valuation
from ledgerspark.runtime import run_in_parallel
from ledgerspark.schema import ACCOUNTS, BALANCES, POSTINGS, RATES, SNAPSHOTS, TURNOVER
from ledgerspark.sources.run_log import (
    BALANCE_TASK,
    TURNOVER_TASK,
    Task,
    format_day_note,
)
from ledgerspark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

BATCH_DAYS = 31

_TURNOVER_QUALITY_CHECKS = {
    "several account versions in force": "several_versions",
    "only null amounts": "null_sum",
}


def stored_valuation(warehouse: Warehouse, period: Period) -> Valuation:
    """Load the account versions and exchange rates for ``period`` from the warehouse."""
    return Valuation.over(period, warehouse.read(ACCOUNTS), warehouse.read(RATES))


def seed_balances(warehouse: Warehouse, day: date, *, strict: bool = False) -> int:
    """Insert the snapshots for ``day`` missing from the balance mart. Returns the insert count.

    Snapshots with a null balance are skipped with a warning, or raise an error in ``strict`` mode.
    """
    snapshots_df = warehouse.read(SNAPSHOTS, [day])
    accounts_df = warehouse.read(ACCOUNTS)
    null_balance_df = snapshots_df.filter("balance_out IS NULL").join(
        accounts_df, "account_rk", "semi"
    )
    valuation, null_balance_count = run_in_parallel(
        warehouse.spark,
        lambda: stored_valuation(warehouse, Period.day(day)),
        null_balance_df.count,
    )
    if null_balance_count:
        message = f"{null_balance_count} snapshots of {day} state no balance"
        if strict:
            raise ConstraintError(message)
        logger.warning("%s, and are set aside", message)
    opening_df = balances.compute_opening_balances(
        snapshots_df, accounts_df, valuation, day
    )
    return warehouse.append(
        BALANCES,
        filter_new_rows(warehouse.read(BALANCES, [day]), opening_df, BALANCES.key),
    )


def refresh_turnover(
    warehouse: Warehouse, days: Sequence[date], *, strict: bool = False
) -> dict[date, int]:
    """Overwrite ``days`` in the turnover mart. Returns the number of rows written per day.

    Account-days with overlapping versions or only null amounts trigger a warning. In ``strict``
    mode they fail the run before the mart is modified.
    """

    def get_valuation() -> Valuation:
        if len(months := group_by_month(days)) == 1:
            return stored_valuation(warehouse, months[0])
        dimensions = warehouse.read(ACCOUNTS), warehouse.read(RATES)
        return Valuation.for_postings(warehouse.read(POSTINGS, days), *dimensions)

    return _refresh_turnover(warehouse, days, get_valuation, strict)


def _refresh_turnover(
    warehouse: Warehouse,
    days: Sequence[date],
    get_valuation: Callable[[], Valuation],
    strict: bool,
) -> dict[date, int]:
    def write_mart() -> dict[date, int]:
        turnover_df = compute_daily_turnover(
            warehouse.read(POSTINGS, days), get_valuation()
        )
        if strict:
            turnover_df = fail_on_violation(
                turnover_df, _TURNOVER_QUALITY_CHECKS, TURNOVER.key
            )
        quality_metrics = Observation()
        count_exprs = (
            F.count_if(flag).alias(check)
            for check, flag in _TURNOVER_QUALITY_CHECKS.items()
        )
        observed_df = turnover_df.observe(quality_metrics, *count_exprs)
        row_counts = warehouse.replace_days(
            TURNOVER, observed_df, days, grouped_by=["month"]
        )
        if any(row_counts.values()):
            for check, count in quality_metrics.get.items():
                if count:
                    logger.warning("%d account-days have %s", count, check)
        return row_counts

    return _run_with_daily_log(warehouse, TURNOVER_TASK, days, write_mart)


def refresh_balances(warehouse: Warehouse, period: Period) -> dict[date, int]:
    """Rebuild ``period`` in the balance mart from the prior day's balances and stored turnover.

    Later days are left unchanged. Returns the number of rows written per day.
    """
    return _refresh_balances(
        warehouse, period, partial(stored_valuation, warehouse, period)
    )


def _refresh_balances(
    warehouse: Warehouse, period: Period, get_valuation: Callable[[], Valuation]
) -> dict[date, int]:
    def write_mart() -> dict[date, int]:
        check_no_balance_gap(warehouse, period)
        valuation = get_valuation()
        turnover_df = valuation.with_account(
            warehouse.read(TURNOVER, period.days()), skewed=False
        )
        opening_df = warehouse.read(BALANCES, [period.eve])
        if not opening_df.inputFiles():
            logger.warning(
                "no balances are stored for %s, so all start from 0", period.eve
            )
        movements_df = balances.build_movements(opening_df, turnover_df, valuation)
        spans_df = balances.compute_balance_spans(movements_df).filter(
            period.covers("valid_from")
        )
        # Spans are already partitioned by account, so write the exploded rows without a shuffle.
        daily_df = balances.explode_daily_balances(spans_df)
        return warehouse.replace_days(
            BALANCES, daily_df, period.days(), rebalance=False
        )

    return _run_with_daily_log(warehouse, BALANCE_TASK, period.days(), write_mart)


def check_no_balance_gap(warehouse: Warehouse, period: Period) -> None:
    """Raise if there is a gap between earlier balances and ``period``, which would reset to 0."""
    prior_days = [day for day in warehouse.stored_days(BALANCES) if day <= period.eve]
    if (
        not prior_days
        or prior_days[-1] == period.eve
        or warehouse.read(BALANCES, [period.eve]).head()
    ):
        return
    # A day with no accounts in effect has no rows, so only the run log shows it was processed.
    if not get_balance_run_status(warehouse).get(period.eve):
        raise LedgerError(
            f"balances are missing from {prior_days[-1] + ONE_DAY} to {period.eve}"
        )


def get_balance_run_status(warehouse: Warehouse) -> dict[date, bool]:
    """Map each day with an attempted balance run to whether its latest run succeeded."""
    return dict(
        run_history.get_latest_outcomes(
            warehouse.log.attempts(), [BALANCE_TASK]
        ).collect()
    )


def backfill(
    warehouse: Warehouse,
    period: Period,
    *,
    step_days: int = BATCH_DAYS,
    strict: bool = False,
) -> None:
    """Backfill both marts for ``period``, writing and logging in batches of ``step_days`` days."""
    for batch_period in period.steps(step_days):
        # Evaluated lazily in the first logged run that needs it, then cached for the second.
        get_valuation = cache(partial(stored_valuation, warehouse, batch_period))
        _refresh_turnover(warehouse, batch_period.days(), get_valuation, strict)
        _refresh_balances(warehouse, batch_period, get_valuation)


def resume_backfill(
    warehouse: Warehouse,
    period: Period,
    *,
    step_days: int = BATCH_DAYS,
    strict: bool = False,
) -> date | None:
    """Backfill from the first incomplete day. Returns that day, or ``None`` if all are complete.

    A day is incomplete if the run log does not show it as current, or if the latest run of either
    mart did not succeed, even if an earlier run did.
    """
    freshness_df = run_history.get_mart_freshness(warehouse.runs(), period)
    outcomes_df = run_history.get_latest_outcomes(
        warehouse.log.attempts(), [TURNOVER_TASK, BALANCE_TASK]
    )
    incomplete_df = union_all(
        [
            freshness_df.filter(f"state != '{run_history.CURRENT}'"),
            outcomes_df.filter("NOT succeeded"),
        ]
    )
    ((resume_date,),) = (
        incomplete_df.filter(period.covers("on_date"))
        .selectExpr("min(on_date)")
        .collect()
    )
    if resume_date is not None:
        backfill(
            warehouse,
            Period(resume_date, period.last),
            step_days=step_days,
            strict=strict,
        )
    return resume_date


def find_days_to_restate(
    warehouse: Warehouse, previous_df: DataFrame, period: Period
) -> list[date]:
    """Return the days in ``period`` on which the stored postings differ from ``previous_df``."""
    return delivery_review.find_changed_days(
        previous_df, warehouse.read(POSTINGS, period.days()), period
    )


def restate(warehouse: Warehouse, changed_days: Sequence[date], through: date) -> None:
    """Recompute turnover for ``changed_days`` and balances from the earliest one to ``through``."""
    if changed_days:
        refresh_turnover(warehouse, changed_days)
        refresh_balances(warehouse, Period(min(changed_days), through))


def _run_with_daily_log(
    warehouse: Warehouse,
    task: Task,
    days: Sequence[date],
    write_mart: Callable[[], dict[date, int]],
) -> dict[date, int]:
    if not days:
        return {}
    with warehouse.log.runs(task, [format_day_note(day) for day in days]) as runs:
        row_counts = write_mart()
        for run, day in zip(runs, days):
            run.rows_loaded = row_counts[day]
            logger.info("%s wrote %d rows for %s", task.task_id, row_counts[day], day)
    return row_counts
