"""Anomaly detection on postings for audit review."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import DataFrame, Row

from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import LookupTable
from ledgerspark.runtime import run_in_parallel, materialize_measured
from ledgerspark.schema import POSTINGS

SURPRISAL_COLUMNS = (
    "pair_surprise",
    "size_surprise",
    "timing_surprise",
    "counterparty_surprise",
)

# Posting count at which a ledger pair's own history has the same weight as the bank-wide prior.
_PRIOR_POSTINGS = 10
# Log amounts are heavy-tailed, so they are modelled with a Student's t-distribution.
_SIZE_DEGREES_OF_FREEDOM = 8

# Day types: 0 = weekend, 1 = weekday in the last three days of the month, 2 = other weekday.
_DAY_TYPES = range(3)
_DAY_TYPE_EXPR = (
    "CASE WHEN weekday(oper_date) >= 5 THEN 0"
    " WHEN datediff(last_day(oper_date), oper_date) < 3 THEN 1 ELSE 2 END"
)
_UNCONVERTED_AMOUNT_EXPR = "coalesce(debet_amount, credit_amount, 0)"
_LOG_AMOUNT_EXPR = (
    f"log1p(abs(coalesce(converted, double({_UNCONVERTED_AMOUNT_EXPR}))))"
)
_LEDGER_PAIR_KEY = ("debet_ledger", "credit_ledger")
_ACCOUNT_PAIR_KEY = ("debet_account_rk", "credit_account_rk")


def find_unusual_debits(
    postings: DataFrame,
    scoring_start: date,
    min_history: int = 20,
    threshold: float = 3.0,
) -> DataFrame:
    """Find debits on or after ``scoring_start`` that far exceed the account's historical debits.

    ``score`` is the z-score of the log amount.
    """
    debits = postings.filter("debet_amount > 0")
    baselines = aggregate_by(
        debits.filter(f"oper_date < {literal(scoring_start)}"),
        ["debet_account_rk"],
        "avg(ln(debet_amount)) AS usual",
        "stddev_samp(ln(debet_amount)) AS deviation",
        f"count(*) >= {min_history} AND min(debet_amount) < max(debet_amount) AS has_profile",
    ).filter("has_profile")
    scored = (
        LookupTable.stored(baselines, ["debet_account_rk"])
        .attach(debits.filter(f"oper_date >= {literal(scoring_start)}"))
        .selectExpr("*", "try_divide(ln(debet_amount) - usual, deviation) AS score")
    )
    return aggregate_by(
        scored.filter(f"score > {threshold}"),
        ["oper_date", *_ACCOUNT_PAIR_KEY, "debet_amount"],
        "count(*) AS copies",
        "max(score) AS score",
    )


def compute_anomaly_scores(converted_postings: DataFrame) -> DataFrame:
    """Compute each posting's ``anomaly_score`` as the sum of four surprisal terms, in nats.

    * ``pair_surprise``: rarity of its ledger account pair among all postings;
    * ``size_surprise``: deviation of its log rouble amount from that pair's mean;
    * ``timing_surprise``: rarity of the day type (weekend, month end or other) for that pair;
    * ``counterparty_surprise``: rarity of the counterparty for the account with fewer postings.

    Statistics for pairs with little history are smoothed towards the bank-wide prior. An account
    with no effective version gets the ledger account ``?``. If neither account has an effective
    version, the unconverted amount is used.
    """
    amount = f"coalesce(debet_rub, credit_rub, {_UNCONVERTED_AMOUNT_EXPR})"
    # Row-level features are derived on demand to avoid materializing or shuffling them.
    projected = converted_postings.selectExpr(
        *POSTINGS.columns,
        *(f"coalesce({ledger}, '?') AS {ledger}" for ledger in _LEDGER_PAIR_KEY),
        f"double(nullif({amount}, {_UNCONVERTED_AMOUNT_EXPR})) AS converted",
    )
    day_shares = ", ".join(
        f"avg(CAST({_DAY_TYPE_EXPR} = {day_type} AS int))" for day_type in _DAY_TYPES
    )
    postings, global_stats = materialize_measured(
        projected,
        "described-postings",
        f"struct(count(*) AS postings, avg({_LOG_AMOUNT_EXPR}) AS size, var_pop({_LOG_AMOUNT_EXPR}) AS variance,"
        f" array({day_shares}) AS day_shares)",
    )
    feature_exprs = "*", f"{_LOG_AMOUNT_EXPR} AS size", f"{_DAY_TYPE_EXPR} AS day_kind"
    ledger_pair_lookup, account_pair_lookup = run_in_parallel(
        postings.sparkSession,
        lambda: _build_ledger_pair_lookup(
            postings.selectExpr(*feature_exprs), global_stats
        ),
        lambda: _build_account_pair_lookup(postings),
    )
    squared_z_score = "pow(size - usual_size, 2) / greatest(size_variance, 1e-6)"
    enriched = account_pair_lookup.attach(postings).selectExpr(*feature_exprs)
    scored = ledger_pair_lookup.attach(enriched, keys_like=postings).selectExpr(
        *POSTINGS.columns,
        *_LEDGER_PAIR_KEY,
        f"ln({global_stats.postings} / pair_postings) AS pair_surprise",
        f"({_SIZE_DEGREES_OF_FREEDOM} + 1) / 2 * log1p({squared_z_score} / {_SIZE_DEGREES_OF_FREEDOM}) AS size_surprise",
        "-ln(day_shares[day_kind]) AS timing_surprise",
        "ln(chances / dealings) AS counterparty_surprise",
    )
    return scored.selectExpr("*", f"{' + '.join(SURPRISAL_COLUMNS)} AS anomaly_score")


def _build_ledger_pair_lookup(postings: DataFrame, global_stats: Row) -> LookupTable:
    def smoothed_mean_expr(sum_expr: str, prior: float | None) -> str:
        prior_weight = _PRIOR_POSTINGS
        return f"({sum_expr} + {prior_weight} * {literal(prior)}) / (count(*) + {prior_weight})"

    day_shares = ", ".join(
        smoothed_mean_expr(
            f"count_if(day_kind = {day_type})", global_stats.day_shares[day_type]
        )
        for day_type in _DAY_TYPES
    )
    profiles = aggregate_by(
        postings,
        _LEDGER_PAIR_KEY,
        "count(*) AS pair_postings",
        f"{smoothed_mean_expr('sum(size)', global_stats.size)} AS usual_size",
        f"{smoothed_mean_expr('count(*) * var_pop(size)', global_stats.variance)} AS size_variance",
        f"array({day_shares}) AS day_shares",
    )
    return LookupTable.stored(profiles, _LEDGER_PAIR_KEY)


def _build_account_pair_lookup(postings: DataFrame) -> LookupTable:
    account_pairs, pair_count = materialize_measured(
        aggregate_by(postings, _ACCOUNT_PAIR_KEY, "count(*) AS dealings"),
        "couples",
        "count(*)",
    )
    with_totals = account_pairs
    for account_col, total_col in zip(_ACCOUNT_PAIR_KEY, ("paid", "received")):
        totals = aggregate_by(
            account_pairs, [account_col], f"sum(dealings) AS {total_col}"
        )
        lookup = LookupTable.bounded(totals, [account_col], pair_count)
        with_totals = lookup.attach(with_totals, keys_like=account_pairs)
    smoothed_total = f"least(paid, received) + {_PRIOR_POSTINGS} AS chances"
    # There can be about as many account pairs as postings, so never broadcast this lookup.
    return LookupTable(
        with_totals.selectExpr(*_ACCOUNT_PAIR_KEY, "dealings", smoothed_total),
        _ACCOUNT_PAIR_KEY,
        sys.maxsize,
    )
