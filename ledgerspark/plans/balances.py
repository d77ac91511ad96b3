"""Daily account balances, computed for a whole period in a single query plan.

Balances are defined recursively: while an account has an effective version, its balance is the
previous day's balance plus the day's net turnover. An account with no balance on the previous day
starts from 0. Rouble balances accumulate the rounded rouble turnover and are never revalued.

This is equivalent to a running total of movements over the account's current run of consecutive
effective days. The cost therefore scales with the number of days with activity. Idle days are
forward-filled at the end, and only if needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.functions.literals import literal, format_literals
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.versions import END, START
from ledgerspark.plans.valuation import Valuation
from ledgerspark.schema import BALANCE_AMOUNTS, MONEY

_SPAN_COLUMNS = (
    "account_rk",
    "open_since",
    "valid_to",
    "char_type",
    "currency_rk",
    "is_rub",
)
_RUB_TURNOVER_COLUMNS = ("debet_amount_rub", "credit_amount_rub")


def compute_opening_balances(
    snapshots: DataFrame, accounts: DataFrame, valuation: Valuation, day: date
) -> DataFrame:
    """Build balance rows from the snapshots for ``day``, for known accounts with a non-null balance.

    Accounts often become effective only on the day after their opening snapshot. An account with
    no effective version is therefore kept, and falls back to the currency of its earliest version.
    """
    is_effective = f"{literal(day)} BETWEEN {START} AND coalesce({END}, {literal(day)})"
    account_currencies = aggregate_by(
        accounts,
        ["account_rk"],
        f"coalesce(max_by(currency_rk, CASE WHEN {is_effective} THEN {START} END),"
        f" min_by(currency_rk, {START})) AS currency_rk",
    )
    valid_snapshots = snapshots.filter(
        f"on_date = {literal(day)} AND balance_out IS NOT NULL"
    )
    matched_snapshots = valid_snapshots.drop("currency_rk").join(
        account_currencies, "account_rk"
    )
    return valuation.with_rate(matched_snapshots).selectExpr(
        "on_date",
        "account_rk",
        "balance_out",
        f"{money.convert_to_roubles('balance_out', 'quoted_rate')} AS balance_out_rub",
    )


def build_movements(
    opening_balances: DataFrame, turnover: DataFrame, valuation: Valuation
) -> DataFrame:
    """Combine all movements that affect balances in the valuation period.

    ``opening_balances`` holds the balances for the day before the period. ``turnover`` holds the
    period's turnover, with the matching account span on each row. An empty movement is also added
    at the start of each span so that accounts with no activity still get a balance.
    """
    opening_movements = opening_balances.selectExpr(
        "account_rk",
        "date_add(on_date, 1) AS open_since",
        "on_date AS valid_to",
        "on_date",
        "balance_out AS moved",
        "balance_out_rub AS moved_rub",
    )
    turnover_movements = turnover.selectExpr(
        *_SPAN_COLUMNS,
        "on_date",
        *_RUB_TURNOVER_COLUMNS,
        f"{money.balance_change('char_type', 'debet_amount', 'credit_amount')} AS moved",
        f"{money.balance_change('char_type', 'debet_amount_rub', 'credit_amount_rub')} AS moved_rub",
    )
    span_starts = valuation.accounts.rows.selectExpr(
        *_SPAN_COLUMNS, "valid_from AS on_date"
    )
    return union_all([turnover_movements, span_starts, opening_movements])


def compute_balance_spans(movements: DataFrame) -> DataFrame:
    """Compute spans of constant balance, each from ``valid_from`` through ``valid_to``.

    The opening day has its own span, and no span crosses a month or version boundary. Every span
    except the opening one includes the effective ``char_type``, ``currency_rk`` and ``is_rub``,
    plus any rouble turnover on its first day. An account has at most two movements per day, so the
    window size is bounded by the number of days. Spans are sorted by account, ``open_since`` and
    date within each partition.
    """
    run_window = (
        "PARTITION BY account_rk, open_since ORDER BY on_date, moved NULLS FIRST"
    )
    cumulative_window = f"OVER ({run_window} ROWS UNBOUNDED PRECEDING)"
    # Partition by account only, so downstream per-account operations need no further shuffle.
    partitioned = movements.repartition("account_rk")
    spans = partitioned.selectExpr(
        "account_rk",
        "open_since",
        "on_date",
        f"least(valid_to, date_sub(lead(on_date) OVER ({run_window}), 1)) AS valid_to",
        f"CAST(coalesce(sum(moved) {cumulative_window}, 0) AS {MONEY}) AS balance_out",
        f"CAST(coalesce(sum(moved_rub) {cumulative_window}, 0) AS {MONEY}) AS balance_out_rub",
        "char_type",
        "currency_rk",
        "is_rub",
        *_RUB_TURNOVER_COLUMNS,
    )
    # Rename after the window, otherwise Spark loses track of the sort order on this column.
    return spans.withColumnRenamed("on_date", "valid_from").filter(
        "valid_from <= valid_to"
    )


def explode_daily_balances(spans: DataFrame) -> DataFrame:
    """Explode balance spans into balance mart rows, one per account and day."""
    explode_days = "explode(sequence(valid_from, valid_to)) AS on_date"
    return spans.selectExpr(explode_days, "account_rk", *BALANCE_AMOUNTS)


def balances_on(
    movements: DataFrame, days: Sequence[date], data_type: str = MONEY
) -> DataFrame:
    """Compute balance mart rows for a few ``days``, using a plain aggregation to avoid a sort."""
    exploded = movements.selectExpr(
        "*", f"explode(array({format_literals(days)})) AS day"
    )
    runs = aggregate_by(
        exploded.filter("on_date <= day"),
        ["account_rk", "open_since", "day"],
        f"{money.total('moved')} AS balance_out",
        f"{money.total('moved_rub')} AS balance_out_rub",
        "max(valid_to) AS open_until",
    )
    return runs.filter("day <= open_until").selectExpr(
        "day AS on_date",
        "account_rk",
        *(f"CAST({name} AS {data_type}) AS {name}" for name in BALANCE_AMOUNTS),
    )
