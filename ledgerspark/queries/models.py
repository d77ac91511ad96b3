"""Graph metrics, approximate aggregations and machine learning models over the postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.periods import Period
from ledgerspark.plans import (
    account_behaviour,
    anomalies,
    estimates,
    forecast,
    payment_graph,
)
from ledgerspark.plans.turnover import compute_daily_turnover
from ledgerspark.plans.valuation import (
    Valuation,
    convert_legs_to_rub,
    convert_postings_to_rub,
)
from ledgerspark.queries.quarter import MARCH, QUARTER, build_posting_valuation
from ledgerspark.sources.books import Books


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts, which can be reconciled or recomputed separately."""
    return payment_graph.find_connected_components(Books(spark, data_dir).postings)


def trace_unknown_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that funds from unknown accounts could have reached, and how soon."""
    books = Books(spark, data_dir)
    return payment_graph.unknown_funds(books.postings, books.accounts)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by their centrality in the payment graph."""
    return payment_graph.compute_flow_rank(Books(spark, data_dir).postings)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts with postings per day and over a trailing 30-day window."""
    return estimates.estimate_active_accounts(Books(spark, data_dir).postings)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of rouble amounts per ledger account and side."""
    books = Books(spark, data_dir)
    return estimates.estimate_amount_quantiles(
        convert_legs_to_rub(books.postings, build_posting_valuation(books))
    )


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that appear in at least 0.1% of posting legs, with estimated counts."""
    return estimates.find_frequent_accounts(Books(spark, data_dir).postings)


def forecast_ledger_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ledger account's daily debit turnover for the month after the quarter."""
    books = Books(spark, data_dir)
    valuation = Valuation.over(QUARTER, books.accounts, books.rates)
    turnover_df = compute_daily_turnover(
        books.postings.filter(QUARTER.covers("oper_date")), valuation
    )
    return forecast.forecast_weekly_trend(
        turnover_df, QUARTER, Period.month_of(QUARTER.report_date)
    )


def unusual_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits from March onwards that are far larger than the account's pre-March debits."""
    return anomalies.find_unusual_debits(Books(spark, data_dir).postings, MARCH.first)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's anomaly score from its ledger pair, size, timing and counterparty."""
    books = Books(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        convert_postings_to_rub(books.postings, build_posting_valuation(books))
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by posting behaviour, for peer comparison."""
    return account_behaviour.segment_accounts(Books(spark, data_dir).postings)


def predict_account_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account is active (asset-side) from its postings alone."""
    books = Books(spark, data_dir)
    return account_behaviour.predict_account_sides(books.postings, books.accounts)
