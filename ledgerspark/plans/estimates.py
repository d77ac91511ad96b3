"""Approximate posting statistics, computed with mergeable sketches to avoid shuffling legs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import LookupTable
from ledgerspark.plans.valuation import split_posting_legs
from ledgerspark.runtime import materialize_measured
from ledgerspark.schema import LEG_VALUE

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_BITS = 14
# A quantile's rank error is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 1000
# Doubles are accurate to the cent below this magnitude.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13
# Merge per-partition sketches into this many buckets to avoid a single-task bottleneck.
_MERGE_TASKS = 256


def estimate_active_accounts(postings: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate the distinct active accounts for each posting day and its trailing window."""
    daily_sketches = aggregate_by(
        split_posting_legs(postings),
        ["on_date"],
        "count(*) DIV 2 AS postings",
        f"hll_sketch_agg(account_rk, {_HLL_BITS}) AS accounts",
    )
    return aggregate_by(
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1})) AS age"
        ),
        ["date_add(on_date, age) AS oper_date"],
        "max(if(age = 0, postings, NULL)) AS posting_count",
        "max(if(age = 0, hll_sketch_estimate(accounts), NULL)) AS day_accounts",
        "hll_sketch_estimate(hll_union_agg(accounts)) AS trailing_accounts",
    ).filter("posting_count IS NOT NULL")


def find_frequent_accounts(postings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every account with at least ``min_share`` of all legs, and none below half of that.

    A frequent-items sketch that tracks *m* items overcounts by less than 2.7 / *m* of its legs, and
    only omits accounts below twice that. Counts summed across sketches are therefore accurate to
    a quarter of ``min_share``, so the threshold is set at three quarters of it.
    """
    max_items_tracked = math.ceil(22 / min_share)
    total_legs = 2 * postings.count()
    legs = split_posting_legs(postings).selectExpr(
        "account_rk", f"spark_partition_id() % {_MERGE_TASKS} AS part"
    )
    buckets = aggregate_by(
        legs,
        ["part"],
        f"approx_top_k(account_rk, {max_items_tracked}, {max_items_tracked}) AS leaders",
    )
    candidates = buckets.selectExpr("inline(leaders) AS (account_rk, legs)")
    return (
        aggregate_by(candidates, ["account_rk"], "sum(legs) AS leg_estimate")
        .filter(f"leg_estimate >= {math.ceil(0.75 * min_share * total_legs)}")
        .selectExpr("*", f"{total_legs}L AS total_legs")
    )


def estimate_amount_quantiles(converted_legs: DataFrame) -> DataFrame:
    """Return observed rouble amounts that approximate ``QUANTILES``, per ledger account and side."""
    group_key = ["ledger_account", "side"]
    legs = converted_legs.filter("amount IS NOT NULL").select(*group_key, "amount_rub")
    probabilities = ", ".join(map(str, QUANTILES.values()))
    approx_quantiles = aggregate_by(
        legs,
        group_key,
        "count(*) AS leg_count",
        f"percentile_approx(CAST(amount_rub AS double), array({probabilities}), {_PERCENTILE_ACCURACY}) AS found",
    )
    estimates, coarse_count = materialize_measured(
        approx_quantiles.selectExpr(
            "*", f"exists(found, x -> abs(x) >= {_MAX_EXACT_DOUBLE_AMOUNT}) AS coarse"
        ),
        "quantiles",
        "count_if(coarse)",
    )
    quantiles = estimates.selectExpr(
        "*",
        *(
            f"CAST(found[{i}] AS decimal(30,2)) AS {name}"
            for i, name in enumerate(QUANTILES)
        ),
    )
    if coarse_count:
        coarse_lookup = LookupTable(
            quantiles.filter("coarse").select(*group_key, *QUANTILES),
            group_key,
            coarse_count,
        )
        refined = aggregate_by(
            coarse_lookup.attach(legs),
            group_key,
            "count(*) AS leg_count",
            *map(_refined_quantile_expr, QUANTILES),
        )
        quantiles = (
            quantiles.filter("NOT coarse").select(*refined.columns).union(refined)
        )
    return quantiles.selectExpr(
        *group_key,
        "leg_count",
        *(f"CAST({name} AS {LEG_VALUE}) AS {name}" for name in QUANTILES),
    )


def _refined_quantile_expr(name: str) -> str:
    """Return an aggregate that refines an estimate beyond double precision to an observed amount.

    Offsets of amounts near the estimate are small enough to be exact, so the quantile is recomputed
    on the offsets and clamped to the amounts that round to the same double as the estimate.
    """
    offset = f"CAST(amount_rub - {name} AS double)"
    offset_quantile = (
        f"percentile_approx({offset}, {QUANTILES[name]}, {_PERCENTILE_ACCURACY})"
    )
    matching_amount = (
        f"if(CAST(amount_rub AS double) = CAST({name} AS double), amount_rub, NULL)"
    )
    refined = f"first({name}) + CAST({offset_quantile} AS decimal(30,2))"
    return f"greatest(min({matching_amount}), least(max({matching_amount}), {refined})) AS {name}"
