"""Audit checks for postings, such as imbalances, dropped legs and missing exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.joins import LookupTable
from ledgerspark.operators.running import with_running_totals
from ledgerspark.operators.versions import START, with_version_counts
from ledgerspark.plans.turnover import aggregate_legs
from ledgerspark.plans.valuation import DEBIT
from ledgerspark.runtime import materialize_measured
from ledgerspark.schema import LEG_VALUE, POSTINGS


def check_double_entry(
    converted_postings: DataFrame, tolerance: str = "1.00"
) -> DataFrame:
    """Reconcile daily debits and credits over postings with a rouble amount on both sides."""
    has_both_amounts = "debet_rub IS NOT NULL AND credit_rub IS NOT NULL"
    return aggregate_by(
        converted_postings,
        ["oper_date"],
        "count(*) AS posting_count",
        f"count_if(NOT ({has_both_amounts})) AS unvalued_count",
        f"count_if(abs(debet_rub - credit_rub) > {tolerance}) AS unbalanced_count",
        f"{money.total('debet_rub', has_both_amounts)} AS debet_rub",
        f"{money.total('credit_rub', has_both_amounts)} AS credit_rub",
    ).selectExpr("*", "debet_rub - credit_rub AS difference")


def find_dropped_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the account-days excluded from the turnover mart, with the ``reason``."""
    account_days = with_version_counts(
        aggregate_legs(postings, money.total), accounts, "account_rk"
    )
    return account_days.filter("version_count = 0").selectExpr(
        "on_date AS oper_date",
        "account_rk",
        "CASE WHEN first_start IS NULL THEN 'unknown_account'"
        " WHEN on_date < first_start THEN 'not_yet_open'"
        " WHEN on_date > last_end THEN 'closed' ELSE 'gap' END AS reason",
        "leg_count",
        "credit_amount",
        "debet_amount",
    )


def find_turnover_violations(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the account-days that would fail a strict turnover run, one row per ``problem``."""
    account_days = with_version_counts(aggregate_legs(postings), accounts, "account_rk")
    error_exprs = "if(version_count > 1, 'several_versions', NULL), if(null_sum, 'null_sum', NULL)"
    return (
        account_days.filter("version_count > 1 OR (version_count = 1 AND null_sum)")
        .selectExpr(
            "on_date",
            "account_rk",
            f"explode(array({error_exprs})) AS problem",
            "version_count",
            "leg_count",
        )
        .filter("problem IS NOT NULL")
    )


def find_rate_fallbacks(turnover: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum foreign turnover converted at the fallback rate of 1, per day and currency.

    Each row includes the last known rate.
    """
    fallback_totals = aggregate_by(
        turnover.filter("NOT is_rub AND quoted_rate IS NULL"),
        [
            "on_date",
            "currency_rk",
            "if(rate_start IS NULL, 'no_rate', 'null_rate') AS reason",
        ],
        "count(*) AS account_count",
        f"{money.total('credit_amount')} AS credit_amount",
        f"{money.total('debet_amount')} AS debet_amount",
    )
    quotes = rates.selectExpr("currency_rk", f"{START} AS on_date", "reduced_cource")
    last_known_rate = (
        "last(reduced_cource, true) OVER (PARTITION BY currency_rk ORDER BY on_date)"
    )
    return (
        union_all([fallback_totals, quotes])
        .selectExpr(*fallback_totals.columns, f"{last_known_rate} AS last_known_rate")
        .filter("reason IS NOT NULL")
    )


def find_rate_spikes(
    turnover: DataFrame, rates: DataFrame, factor: int = 3
) -> DataFrame:
    """Sum turnover per day and currency where the rate suggests a misplaced decimal point.

    A spike is a rate at least ``factor`` times higher, or lower, than both the previous and next
    quotes. ``overstated_rub`` is the excess turnover compared with using the previous quote.
    """
    rate_window = f"OVER (PARTITION BY currency_rk ORDER BY {START})"
    spikes = (
        rates.filter("reduced_cource > 0")
        .selectExpr(
            "currency_rk",
            f"{START} AS rate_start",
            "reduced_cource AS rate",
            f"lag(reduced_cource) {rate_window} AS previous_rate",
            f"lead(reduced_cource) {rate_window} AS next_rate",
        )
        .filter(
            f"(rate >= {factor} * previous_rate AND rate >= {factor} * next_rate)"
            f" OR ({factor} * rate <= previous_rate AND {factor} * rate <= next_rate)"
        )
    )
    affected_turnover = LookupTable(
        spikes, ["currency_rk", "rate_start"], rates.count()
    ).attach(turnover)
    turnover_at_previous_rate = " + ".join(
        money.convert_to_roubles(amount, "previous_rate", LEG_VALUE)
        for amount in ("debet_amount", "credit_amount")
    )
    return aggregate_by(
        affected_turnover.selectExpr(
            "*", "debet_amount_rub + credit_amount_rub AS turnover_rub"
        ),
        ["on_date", "currency_rk", "rate", "previous_rate"],
        "count(*) AS account_count",
        f"{money.total('turnover_rub')} AS turnover_rub",
        f"{money.total(f'turnover_rub - ({turnover_at_previous_rate})')} AS overstated_rub",
    )


def find_reversals(postings: DataFrame, within_days: int = 5) -> DataFrame:
    """Return the distinct postings reversed on the same day or up to ``within_days`` days later.

    A posting and its reversal have the same two legs, so the partition key is those legs ordered
    by account. Deduplicating first leaves each window partition with at most two rows per day.
    """
    candidates = postings.filter(
        "credit_account_rk != debet_account_rk AND credit_amount > 0 AND debet_amount > 0"
    )
    deduplicated = aggregate_by(
        candidates, POSTINGS.columns, "count(*) AS copies"
    ).selectExpr("*", "debet_account_rk < credit_account_rk AS upward")
    partition_key = (
        "least(debet_account_rk, credit_account_rk), greatest(debet_account_rk, credit_account_rk),"
        " if(upward, debet_amount, credit_amount), if(upward, credit_amount, debet_amount)"
    )
    reversal_window = (
        f"OVER (PARTITION BY {partition_key} ORDER BY unix_date(oper_date)"
        f" RANGE BETWEEN CURRENT ROW AND {within_days} FOLLOWING)"
    )

    def reversal_agg_expr(agg_func: str, column: str) -> str:
        downward_agg = f"{agg_func}(if(upward, NULL, {column})) {reversal_window}"
        return f"if(upward, {downward_agg}, {agg_func}(if(upward, {column}, NULL)) {reversal_window})"

    return deduplicated.selectExpr(
        *POSTINGS.columns,
        "copies",
        f"{reversal_agg_expr('sum', 'copies')} AS mirror_count",
        f"{reversal_agg_expr('min', 'oper_date')} AS first_mirror_date",
    ).filter("mirror_count > 0")


def draw_monetary_unit_sample(
    converted_legs: DataFrame, sample_size: int = 1000
) -> DataFrame:
    """Draw a systematic sample of debit legs, with probability proportional to rouble amount.

    The cumulative amount is split into ``sample_size`` equal intervals, sampled at their midpoints.
    The number of draws up to a running total is computed arithmetically, avoiding a range join.
    """
    legs, day_span = materialize_measured(
        converted_legs.filter(f"side = '{DEBIT}' AND amount_rub > 0").selectExpr(
            "oper_date",
            "account_rk AS debet_account_rk",
            "other_account_rk AS credit_account_rk",
            "amount AS debet_amount",
            "amount_rub",
        ),
        "debit-legs",
        "coalesce(datediff(max(oper_date), min(oper_date)) + 1, 0)",
    )
    # Unpartitioned windows are safe here: there is one row per calendar day.
    daily_offsets = aggregate_by(
        legs, ["oper_date"], "sum(amount_rub) AS value"
    ).selectExpr(
        "oper_date",
        "sum(value) OVER (ORDER BY oper_date) - value AS earlier_days",
        "sum(value) OVER () AS whole",
    )
    intraday_totals = with_running_totals(
        legs, "oper_date", legs.columns[1:], "amount_rub"
    )

    def draw_count_expr(cumulative_amount: str) -> str:
        return f"CAST((({cumulative_amount}) * {2 * sample_size} + whole) DIV (whole * 2) AS int)"

    return (
        LookupTable(daily_offsets, ["oper_date"], day_span)
        .attach(intraday_totals)
        .selectExpr(
            *legs.columns,
            f"{draw_count_expr('earlier_days + running_total - amount_rub')} + 1 AS first_draw",
            f"{draw_count_expr('earlier_days + running_total')} AS last_draw",
        )
        .filter("first_draw <= last_draw")
        .selectExpr(
            "explode(sequence(first_draw, last_draw)) AS draw_no", *legs.columns
        )
    )
