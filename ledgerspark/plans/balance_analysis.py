"""Balance reports. Most use balance spans without exploding them to one row per account and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import money
from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.running import merge_adjacent_spans, with_run_start
from ledgerspark.plans.valuation import Valuation, split_posting_legs
from ledgerspark.schema import BALANCE_AMOUNTS, MONEY, TOTAL

_SPAN_DAYS = "(datediff(valid_to, valid_from) + 1)"


def compute_currency_position(spans: DataFrame) -> DataFrame:
    """Compute the daily open position per currency as active minus passive balances.

    Spans with the same date range are pre-aggregated before being exploded to daily rows.
    """
    is_active = money.is_active("char_type")
    span_totals = aggregate_by(
        spans,
        ["currency_rk", "valid_from", "valid_to"],
        "count(*) AS accounts",
        f"{money.total('balance_out', is_active)} AS active",
        f"{money.total('balance_out', f'NOT {is_active}')} AS passive",
        f"sum(if({is_active}, balance_out_rub, -balance_out_rub)) AS net_rub",
    )
    return aggregate_by(
        span_totals.selectExpr(
            "*", "explode(sequence(valid_from, valid_to)) AS on_date"
        ),
        ["on_date", "currency_rk"],
        "sum(accounts) AS account_count",
        f"{money.total('active')} AS active_balance",
        f"{money.total('passive')} AS passive_balance",
        f"{money.total('active - passive')} AS net_position",
        f"{money.total('net_rub')} AS net_position_rub",
    )


def compute_fx_revaluation(balances: DataFrame, valuation: Valuation) -> DataFrame:
    """Revalue foreign currency balances at the daily rate and compare with their rouble book value.

    If no rate is quoted, the revalued amount is null; the rate does not default to 1.
    """
    fx_balances = valuation.with_account(balances, skewed=False).filter("NOT is_rub")
    revalued = f"CAST(balance_out * quoted_rate AS {TOTAL})"
    return valuation.with_rate(fx_balances).selectExpr(
        "on_date",
        "account_rk",
        "currency_rk",
        *BALANCE_AMOUNTS,
        "quoted_rate AS rate",
        f"{revalued} AS revalued_rub",
        f"CAST({revalued} - balance_out_rub AS {TOTAL}) AS difference",
    )


def compute_average_daily_balance(spans: DataFrame) -> DataFrame:
    """Compute the average, minimum and maximum rouble balance per account and month.

    The average covers every day of the month; days with no effective account version count as 0.
    """
    monthly_stats = aggregate_by(
        spans,
        ["account_rk", "trunc(valid_from, 'month') AS month_start"],
        f"sum({_SPAN_DAYS}) AS days_in_force",
        f"sum(balance_out_rub * CAST({_SPAN_DAYS} AS decimal(2,0))) AS balance_days",
        "min(balance_out_rub) AS min_rub",
        "max(balance_out_rub) AS max_rub",
    )
    return monthly_stats.selectExpr(
        "account_rk",
        "month_start",
        "days_in_force",
        f"CAST(balance_days / day(last_day(month_start)) AS {MONEY}) AS average_rub",
        "min_rub",
        "max_rub",
    )


def find_negative_balance_intervals(spans: DataFrame) -> DataFrame:
    """Find each interval of consecutive days on which an account's balance was negative."""
    return aggregate_by(
        with_run_start(spans.filter("balance_out < 0"), "account_rk", name="first_day"),
        ["account_rk", "first_day"],
        "max(valid_to) AS last_day",
        f"sum({_SPAN_DAYS}) AS day_count",
        "min(balance_out) AS lowest_balance",
        "min(struct(balance_out, valid_from)).valid_from AS lowest_day",
    )


def merge_unchanged_intervals(spans: DataFrame) -> DataFrame:
    """Merge an account's adjacent spans where both balance amounts are unchanged.

    ``open_since`` changes only after a gap, so the merge can reuse the spans' existing sort order.
    """
    runs = merge_adjacent_spans(spans, ["account_rk", "open_since"], BALANCE_AMOUNTS)
    return runs.selectExpr(
        "account_rk",
        "valid_from AS first_day",
        "valid_to AS last_day",
        *BALANCE_AMOUNTS,
    )


def find_dormant_accounts(
    balances: DataFrame, postings: DataFrame, day: date, min_idle_days: int
) -> DataFrame:
    """Filter ``balances`` as of ``day`` to accounts with no postings in the last ``min_idle_days``."""
    legs = split_posting_legs(postings).filter(f"on_date <= {literal(day)}")
    last_activity = aggregate_by(legs, ["account_rk"], "max(on_date) AS last_leg_date")
    return (
        balances.join(last_activity, "account_rk", "left")
        .selectExpr(
            "account_rk",
            "last_leg_date",
            f"CAST(datediff({literal(day)}, last_leg_date) AS bigint) AS idle_days",
            *BALANCE_AMOUNTS,
        )
        .filter(f"idle_days IS NULL OR idle_days >= {min_idle_days}")
    )


def reconcile_snapshots(snapshots: DataFrame, spans: DataFrame) -> DataFrame:
    """Reconcile each source system snapshot with the computed balance for the same date."""
    computed = spans.selectExpr(
        "account_rk AS span_account",
        "valid_from",
        "valid_to",
        "balance_out AS mart_balance",
    )
    join_condition = F.expr(
        "account_rk = span_account AND trunc(on_date, 'month') = trunc(valid_from, 'month')"
        " AND on_date >= valid_from AND on_date <= valid_to"
    )
    return snapshots.join(computed, join_condition, "left").selectExpr(
        "on_date",
        "account_rk",
        "balance_out AS snapshot_balance",
        "mart_balance",
        f"CAST(balance_out - mart_balance AS {TOTAL}) AS difference",
        "CASE WHEN mart_balance IS NULL THEN 'no_mart_row'"
        " WHEN balance_out IS NULL THEN 'no_amount'"
        " WHEN balance_out = mart_balance THEN 'equal' ELSE 'different' END AS status",
    )
