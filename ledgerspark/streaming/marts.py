"""Incrementally update the marts from a stream of postings, including late and out-of-order data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions import money
from ledgerspark.operators.frames import create_empty_df, aggregate_by, union_all
from ledgerspark.operators.upsert import get_latest_per_key, upsert
from ledgerspark.periods import Period
from ledgerspark.plans import balances, trial_balance
from ledgerspark.plans.turnover import aggregate_legs
from ledgerspark.plans.valuation import Valuation, repartition_by_account_month
from ledgerspark.runtime import cached, run_in_parallel
from ledgerspark.schema import (
    ACCOUNTS,
    BALANCE_AMOUNTS,
    BALANCES,
    CHART,
    FIGURE_TOTAL,
    FIGURES,
    MONEY,
    RATES,
    REPORT,
    TOTAL,
    TURNOVER,
    TURNOVER_AMOUNTS,
    Table,
)
from ledgerspark.sources.amendments import AMENDMENT
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming import runner
from ledgerspark.streaming.runner import AVAILABLE_NOW, MicroBatch, Trigger

_SUM_COLUMNS = ("credit_amount", "debet_amount")


def start_mart_stream(
    warehouse: Warehouse,
    postings: DataFrame,
    *,
    closing_of: Period | None = None,
    report_of: Period | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that merges postings into the turnover mart using current accounts and rates.

    If ``closing_of`` is set, also maintain that period's closing balances. If ``report_of`` is set,
    also maintain that period's trial balance. Both use the balances stored for the day before the
    period as opening balances. The first batch after each start recomputes them for the whole
    period. Since both are sums over turnover, later batches only apply their turnover delta.

    Running sums are stored with higher precision than their target columns. A sum that overflows
    its column does not fail the stream, but reads of that mart fail until later postings bring it
    back into range.
    """
    requested_periods = {BALANCES: closing_of, REPORT: report_of}
    periods = {
        table: period
        for table, period in requested_periods.items()
        if period is not None
    }
    accounts, rates, chart = map(warehouse.read, (ACCOUNTS, RATES, CHART))
    valuations = {
        p: Valuation.over(p, accounts, rates).stored() for p in set(periods.values())
    }
    full_refresh = True

    def update_mart(
        batch: MicroBatch, delta_df: DataFrame, table: Table, period: Period
    ) -> None:
        movements = _build_movements(
            warehouse, None if full_refresh else delta_df, period, valuations[period]
        )
        if table == BALANCES:
            sums_df = balances.balances_on(movements, [period.last], TOTAL)
            amount_columns = BALANCE_AMOUNTS
        else:
            figures = trial_balance.compute_figures_from_movements(movements, period)
            lines = trial_balance.build_account_lines(accounts, chart, figures, period)
            sums_df = trial_balance.build_trial_balance(lines, period, FIGURE_TOTAL)
            amount_columns = FIGURES
        if full_refresh:
            _restate_period_end(batch, table, sums_df, period)
        else:
            _increment_sums(batch, table, sums_df, amount_columns)

    def merge_batch(batch: MicroBatch) -> None:
        nonlocal full_refresh
        delta_df = _add_turnover(batch, accounts, rates)
        updates = (
            partial(update_mart, batch, delta_df, *table_period)
            for table_period in periods.items()
        )
        run_in_parallel(warehouse.spark, *updates)
        full_refresh = False

    return runner.start(
        warehouse, "postings", postings, [TURNOVER, *periods], merge_batch, trigger
    )


def _add_turnover(
    batch: MicroBatch, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Upsert turnover for each account and day in the batch, and return the amount deltas.

    Sums in account currency are exact, so the batch is added to them before converting the new
    totals to roubles. Rouble amounts are therefore rounded once, regardless of batch boundaries.

    Stored rows and batch aggregates are shuffled once, by account and month. That partitioning is
    reused to select the latest row per key, add the batch amounts and join the accounts.
    """
    old_columns = {name: f"old_{name}" for name in TURNOVER_AMOUNTS}
    with cached(
        aggregate_legs(batch.rows, money.total).select(*TURNOVER.key, *_SUM_COLUMNS)
    ) as batch_sums_df:
        stored_df, valuation = run_in_parallel(
            batch.warehouse.spark,
            lambda: batch.versions_near(TURNOVER, batch_sums_df),
            lambda: Valuation.for_postings(batch.rows, accounts, rates),
        )
        combined_df = repartition_by_account_month(
            union_all([stored_df, batch_sums_df])
        )
        is_new = f"{AMENDMENT} IS NULL"
        affected_df = aggregate_by(
            combined_df,
            [*TURNOVER.key, "month"],
            f"bool_or({is_new}) AS touched",
            *(f"{money.total(name, is_new)} AS {name}" for name in _SUM_COLUMNS),
            *(
                f"coalesce(max_by({name}, {AMENDMENT}), 0) AS {old_columns[name]}"
                for name in old_columns
            ),
        ).filter("touched")
        sums_df = affected_df.selectExpr(
            *TURNOVER.key,
            "month",
            *(
                f"CAST({name} + {old_columns[name]} AS {TOTAL}) AS {name}"
                for name in _SUM_COLUMNS
            ),
            *old_columns.values(),
        )
        with_rates_df = valuation.with_rate(
            valuation.with_account(sums_df, skewed=False)
        )
        converted_df = with_rates_df.selectExpr(
            *sums_df.columns, "valid_from", *map(_rub_amount_expr, _SUM_COLUMNS)
        ).drop("month")
        amended_df = batch.amend(TURNOVER, converted_df)
    delta_exprs = (f"{name} - {old_columns[name]} AS {name}" for name in old_columns)
    return amended_df.selectExpr(*TURNOVER.key, "valid_from AS span", *delta_exprs)


def _rub_amount_expr(name: str) -> str:
    """Return SQL that converts a running sum to roubles, or gives 0 if the sum overflows its column."""
    rub_expr = money.convert_to_roubles(
        f"try_cast({name} AS {MONEY})", "quoted_rate", TOTAL
    )
    return f"coalesce({rub_expr}, 0) AS {name}_rub"


def _build_movements(
    warehouse: Warehouse,
    delta_df: DataFrame | None,
    period: Period,
    valuation: Valuation,
) -> DataFrame:
    """Build movements from a turnover delta, or from the stored marts if ``delta_df`` is None."""
    if delta_df is None:
        turnover = _read_running_turnover(warehouse, period)
        opening_balances = warehouse.read(BALANCES, [period.eve])
    else:
        # All days in an account's validity interval affect period totals the same way, so pre-aggregate them.
        turnover = aggregate_by(
            delta_df.filter(period.covers("on_date")),
            ["account_rk", "span"],
            "min(on_date) AS on_date",
            *(f"{money.total(name)} AS {name}" for name in TURNOVER_AMOUNTS),
        )
        opening_balances = create_empty_df(warehouse.spark, BALANCES)
    return balances.build_movements(
        opening_balances, valuation.with_account(turnover, skewed=False), valuation
    )


def _read_running_turnover(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read turnover like :func:`_read_running_sums`, partitioned to avoid a reshuffle in the account join."""
    base_df, amendments_df = warehouse.read_layers(TURNOVER, period.days())
    if amendments_df is None:
        return base_df
    versions_df = repartition_by_account_month(
        runner.union_all_versions(base_df, amendments_df)
    )
    return get_latest_per_key(versions_df, [*TURNOVER.key, "month"], AMENDMENT)


def _read_running_sums(warehouse: Warehouse, table: Table, period: Period) -> DataFrame:
    """Read the table's rows for ``period``, including sums that overflow their column types."""
    base_df, amendments_df = warehouse.read_layers(table, period.days())
    return (
        base_df
        if amendments_df is None
        else upsert(base_df, amendments_df, table.key, AMENDMENT)
    )


def _restate_period_end(
    batch: MicroBatch, table: Table, sums_df: DataFrame, period: Period
) -> None:
    """Replace the period's last day with ``sums_df``, writing only changed rows where possible."""
    warehouse = batch.warehouse
    sums_df = sums_df.select(*table.columns)
    stored_df = _read_running_sums(warehouse, table, Period.day(period.last))
    with cached(sums_df):
        # Account changes may require deleting rows after a restart, which amendments cannot do.
        if not stored_df.join(sums_df, list(table.key), "anti").isEmpty():
            warehouse.replace_days(table, sums_df, [period.last])
        else:
            batch.amend(table, sums_df.subtract(stored_df))


def _increment_sums(
    batch: MicroBatch, table: Table, delta_df: DataFrame, amount_columns: Sequence[str]
) -> None:
    """Add ``delta_df`` to the stored sums, skipping rows whose amounts are all zero."""
    with cached(
        delta_df.filter(" OR ".join(f"{name} != 0" for name in amount_columns))
    ) as nonzero_df:
        combined_df = batch.stored_like(table, nonzero_df).unionByName(nonzero_df)
        group_columns = [
            column for column in table.columns if column not in amount_columns
        ]
        batch.amend(
            table,
            aggregate_by(
                combined_df,
                group_columns,
                *(f"sum({name}) AS {name}" for name in amount_columns),
            ),
        )
