"""Profile late-arriving postings to size the lookback window for nightly restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions import fields, money
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.running import PRECEDING_ROWS_FRAME
from ledgerspark.plans.valuation import Valuation
from ledgerspark.schema import LEG_VALUE


def compute_lateness_profile(arrivals: DataFrame, valuation: Valuation) -> DataFrame:
    """Aggregate postings by ``days_late`` and report what a lookback of that length would miss.

    Early postings count as 0 days late. An account-day is missed by any lookback shorter than the
    maximum lateness of its postings, so it only needs to be counted at that maximum.
    """
    days_late = f"greatest(datediff({fields.to_utc_date('arrived_at')}, oper_date), 0L) AS days_late"
    postings = arrivals.selectExpr("*", "oper_date AS on_date", days_late)
    debits = postings.selectExpr("*", "debet_account_rk AS account_rk")
    amount_rub = money.convert_to_roubles("debet_amount", "quoted_rate", LEG_VALUE)
    converted_debits = valuation.with_rate(
        valuation.with_account(debits, "left")
    ).selectExpr(
        "days_late",
        "true AS is_posting",
        f"if(ledger_account IS NULL, 0, {amount_rub}) AS debet_rub",
    )
    legs = postings.selectExpr(
        "*", "stack(2, credit_account_rk, debet_account_rk) AS account_rk"
    )
    account_days = aggregate_by(
        legs, ["on_date", "account_rk"], "max(days_late) AS days_late"
    )
    counts = aggregate_by(
        union_all([converted_debits, account_days]),
        ["days_late"],
        "count(is_posting) AS posting_count",
        f"{money.total('debet_rub')} AS debet_rub",
        "count(account_rk) AS account_days",
    )
    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    cumulative_count = "sum(posting_count) OVER (ORDER BY days_late)"
    missed_window = f"OVER (ORDER BY days_late DESC {PRECEDING_ROWS_FRAME})"
    return counts.selectExpr(
        "* EXCEPT (account_days)",
        f"{cumulative_count} / sum(posting_count) OVER () AS covered_share",
        f"coalesce(sum(posting_count) {missed_window}, 0) AS missed_postings",
        f"coalesce(sum(account_days) {missed_window}, 0) AS missed_account_days",
    )
