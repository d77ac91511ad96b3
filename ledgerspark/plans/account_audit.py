"""Point-in-time queries, data quality checks and compaction for the account history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.functions.literals import format_literals
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import LookupTable
from ledgerspark.operators.running import PRECEDING_ROWS_FRAME, with_run_start
from ledgerspark.operators.versions import (
    END,
    START,
    filter_effective_during,
    build_full_history_spans,
    get_versions_as_of,
)
from ledgerspark.periods import Period
from ledgerspark.plans.chart import build_current_chart_lookup
from ledgerspark.schema import ACCOUNTS

_LEDGER_ACCOUNT = f"{money.ledger_account('account_number')} AS ledger_account"


def get_open_accounts(
    accounts: DataFrame, currencies: DataFrame, chart: DataFrame, day: date
) -> DataFrame:
    """Return the accounts open on ``day``, enriched with ledger account name and currency code."""
    versions = get_versions_as_of(accounts, "account_rk", day).selectExpr(
        "*", _LEDGER_ACCOUNT
    )
    effective_chart = filter_effective_during(
        chart, Period.day(day), "start_date", "end_date"
    )
    chart_lookup = build_current_chart_lookup(effective_chart, "ledger_account_name")
    currency_lookup = LookupTable(
        get_versions_as_of(currencies, "currency_rk", day).select(
            "currency_rk", "code_iso_char"
        ),
        ["currency_rk"],
        currencies.count(),
    )
    return currency_lookup.attach(
        chart_lookup.attach(versions, "left"), "left"
    ).selectExpr(
        "account_rk",
        START,
        "account_number",
        "char_type",
        f"{money.is_rouble('currency_code')} AS is_rub",
        "ledger_account",
        "ledger_account_name",
        "code_iso_char",
    )


def find_version_issues(accounts: DataFrame) -> DataFrame:
    """Find versions that are inverted, overlap an earlier version or follow a gap.

    ``day_count`` is the length of the overlap or gap. The intermediate ``reach`` column is the
    maximum end date of the account's earlier versions, excluding inverted ones.
    """
    is_inverted = f"{END} < {START}"
    preceding_window = (
        f"PARTITION BY account_rk ORDER BY {START} {PRECEDING_ROWS_FRAME}"
    )
    return (
        accounts.selectExpr(
            "*",
            f"max(if({is_inverted}, NULL, {END})) OVER ({preceding_window}) AS reach",
        )
        .filter(f"{is_inverted} OR datediff({START}, reach) != 1")
        .selectExpr(
            "account_rk",
            START,
            f"CASE WHEN {is_inverted} THEN 'inverted' WHEN {START} <= reach THEN 'overlap'"
            " ELSE 'gap' END AS issue",
            f"CASE WHEN {is_inverted} THEN NULL"
            f" WHEN {START} <= reach THEN datediff(least({END}, reach), {START}) + 1L"
            f" ELSE datediff({START}, reach) - 1L END AS day_count",
        )
    )


def find_reference_issues(
    accounts: DataFrame, currencies: DataFrame, chart: DataFrame
) -> DataFrame:
    """Validate versions against the chart and currency tables, returning one row per violation."""
    chart_lookup = build_current_chart_lookup(
        chart, "characteristic", "true AS ledger_listed"
    )
    currency_lookup = LookupTable(
        aggregate_by(
            currencies, ["currency_rk"], "collect_set(currency_code) AS codes"
        ),
        ["currency_rk"],
        currencies.count(),
    )
    issue_conditions = {
        "unknown_ledger": "ledger_listed IS NULL",
        "bad_char_type": f"char_type NOT IN ({format_literals([money.ACTIVE, money.PASSIVE])})",
        "side_mismatch": "characteristic != char_type",
        "unknown_currency": "codes IS NULL",
        "code_mismatch": "size(codes) > 0 AND NOT array_contains(codes, currency_code)",
    }
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in issue_conditions.items()
    )
    versions = accounts.selectExpr("*", _LEDGER_ACCOUNT)
    return (
        currency_lookup.attach(chart_lookup.attach(versions, "left"), "left")
        .selectExpr("account_rk", START, f"explode(array({issue_exprs})) AS issue")
        .filter("issue IS NOT NULL")
    )


def compact_versions(accounts: DataFrame) -> DataFrame:
    """Compact the account history into the fewest equivalent non-overlapping versions."""
    attributes = ["account_number", "char_type", "currency_rk", "currency_code"]
    spans = build_full_history_spans(accounts, "account_rk").drop(START, END)
    runs = aggregate_by(
        with_run_start(spans, "account_rk", same=attributes, name=START),
        ["account_rk", START, *attributes],
        f"max(valid_to) AS {END}",
    )
    return runs.select(*ACCOUNTS.columns)
