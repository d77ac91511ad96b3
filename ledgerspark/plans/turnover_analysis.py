"""Turnover breakdowns by account and ledger account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.running import with_running_totals
from ledgerspark.plans.valuation import DEBIT, split_posting_legs
from ledgerspark.schema import TOTAL


def compute_monthly_turnover(turnover: DataFrame) -> DataFrame:
    """Compute rouble turnover per account and calendar month, with the month-over-month change."""
    monthly_totals = aggregate_by(
        turnover,
        ["account_rk", "trunc(on_date, 'month') AS month_start"],
        "count(*) AS active_days",
        f"{money.total('debet_amount_rub')} AS debet_rub",
        f"{money.total('credit_amount_rub')} AS credit_rub",
    )
    account_window = "OVER (PARTITION BY account_rk ORDER BY month_start)"
    previous_turnover = (
        f"if(lag(month_start) {account_window} = add_months(month_start, -1),"
        f" lag(debet_rub + credit_rub) {account_window}, 0)"
    )
    change_expr = (
        f"CAST(debet_rub + credit_rub - {previous_turnover} AS {TOTAL}) AS change_rub"
    )
    return monthly_totals.selectExpr("*", change_expr)


def rank_top_accounts(turnover: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by rouble turnover per ledger account and month, with their share.

    Each task shuffles only its local top N, and the totals come from a separate aggregation, so no
    single task processes all the accounts of a large ledger account.
    """
    group_keys = ["month_start", "ledger_account"]
    account_totals = aggregate_by(
        turnover,
        ["trunc(on_date, 'month') AS month_start", "ledger_account", "account_rk"],
        f"{money.total('debet_amount_rub + credit_amount_rub')} AS turnover_rub",
    )
    rank_window = (
        f"PARTITION BY {', '.join(group_keys)} ORDER BY turnover_rub DESC, account_rk"
    )
    ranked_accounts = account_totals.selectExpr(
        "*", f"row_number() OVER ({rank_window}) AS place"
    )
    group_totals = aggregate_by(
        account_totals, group_keys, "sum(turnover_rub) AS group_rub"
    )
    return (
        ranked_accounts.filter(f"place <= {top_n}")
        .join(group_totals, group_keys)
        .selectExpr(
            *group_keys,
            "place",
            "account_rk",
            "turnover_rub",
            "try_divide(CAST(turnover_rub AS double), CAST(group_rub AS double)) AS share",
        )
    )


def compute_ledger_correspondence(converted_postings: DataFrame) -> DataFrame:
    """Compute monthly turnover for each pair of debited and credited ledger accounts."""
    return aggregate_by(
        converted_postings.filter(
            "debet_ledger IS NOT NULL AND credit_ledger IS NOT NULL"
        ),
        ["trunc(oper_date, 'month') AS month_start", "debet_ledger", "credit_ledger"],
        "count(*) AS posting_count",
        f"{money.total('debet_rub')} AS debet_rub",
        f"{money.total('credit_rub')} AS credit_rub",
    )


def build_account_statements(postings: DataFrame) -> DataFrame:
    """Return each account's legs, numbered in order, with a running total of debits less credits."""
    entries = with_running_totals(
        split_posting_legs(postings),
        group="account_rk",
        order=["on_date", "side", "other_account_rk", "amount"],
        amount=f"coalesce(if(side = '{DEBIT}', amount, -amount), 0)",
    )
    return entries.selectExpr(
        "account_rk",
        "row_no AS entry_no",
        "on_date AS oper_date",
        "side",
        "other_account_rk",
        "amount",
        "running_total AS running_net",
    )
