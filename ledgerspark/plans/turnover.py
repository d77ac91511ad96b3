"""Daily debit and credit turnover per account."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.plans.valuation import Valuation


def unpivot_leg_amounts(postings: DataFrame) -> DataFrame:
    """Return one row per leg, with its amount in ``credit_amount`` or ``debet_amount`` by side."""
    return union_all(
        postings.selectExpr(
            "oper_date AS on_date",
            f"{side}_account_rk AS account_rk",
            f"{side}_amount",
            f"{side == 'debet'} AS is_debit",
        )
        for side in ("credit", "debet")
    )


def aggregate_legs(
    postings: DataFrame, sum_fn: Callable[[str], str] = money.sum_in_cents
) -> DataFrame:
    """Sum the credit and debit legs per ``on_date`` and ``account_rk``.

    Null amounts count as 0. ``null_sum`` flags a day whose legs are all on one side and all null.
    Legs are partially aggregated before the shuffle and ahead of any join. This avoids downstream
    skew, since even the highest-volume account is reduced to one row per day.
    """
    return aggregate_by(
        unpivot_leg_amounts(postings),
        ["on_date", "account_rk"],
        f"{sum_fn('credit_amount')} AS credit_amount",
        f"{sum_fn('debet_amount')} AS debet_amount",
        "count(*) AS leg_count",
        "min(is_debit) = max(is_debit)"
        " AND count(coalesce(credit_amount, debet_amount)) = 0 AS null_sum",
    )


def convert_sums_to_rub(daily_sums: DataFrame, valuation: Valuation) -> DataFrame:
    """Keep daily sums with an effective account version and convert them at that day's rouble rate.

    The result has the turnover mart columns, the account span columns and the rate.
    Evaluation raises an error if any of the retained sums has overflowed.
    """
    amount_cols = ("credit_amount", "debet_amount")
    overflow_error = "raise_error(concat('turnover of account ', account_rk, ' overflows on ', on_date))"
    matched_sums = valuation.with_account(daily_sums, skewed=False).selectExpr(
        f"* EXCEPT ({', '.join(amount_cols)})",
        *(f"coalesce({name}, {overflow_error}) AS {name}" for name in amount_cols),
    )
    return valuation.with_rate(matched_sums).selectExpr(
        "*",
        *(
            f"{money.convert_to_roubles(name, 'quoted_rate')} AS {name}_rub"
            for name in amount_cols
        ),
        "bit_get(contested_days, day(on_date)) = 1 AS several_versions",
    )


def compute_daily_turnover(postings: DataFrame, valuation: Valuation) -> DataFrame:
    """Return one row per day and effective account with a leg; see :func:`convert_sums_to_rub`."""
    return convert_sums_to_rub(aggregate_legs(postings), valuation)
