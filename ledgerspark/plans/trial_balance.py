"""Form 101, the trial balance: opening balance, debit, credit and closing balance in roubles.

The report has one row per ledger account and characteristic, with each measure split between rouble
and foreign-currency accounts. An account is included if it is effective on any day of the period.
It is counted in full under every ledger account, characteristic and currency class that it had in
that time, so an account that was reclassified within the period is counted more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.versions import START, filter_effective_during
from ledgerspark.periods import Period
from ledgerspark.plans.chart import build_current_chart_lookup
from ledgerspark.schema import FIGURE, FIGURE_TOTAL, MEASURES, TOTAL

_LINE_KEY = ("account_rk", "ledger_account", "characteristic", "is_rub")
_REPORT_ROW_KEY = ("chapter", "ledger_account", "characteristic")


def map_accounts_to_report_lines(
    accounts: DataFrame, chart: DataFrame, period: Period
) -> DataFrame:
    """Map each account to its report rows and currency classes, with a ``counted_from`` date.

    Ledger accounts that are missing from the chart of accounts or have no chapter are excluded.
    """
    versions = filter_effective_during(accounts, period).selectExpr(
        "account_rk",
        f"{money.ledger_account('account_number')} AS ledger_account",
        "char_type AS characteristic",
        f"{money.is_rouble('currency_code')} AS is_rub",
        f"greatest({START}, {literal(period.first)}) AS counted_from",
    )
    matched_versions = (
        build_current_chart_lookup(chart, "chapter")
        .attach(versions)
        .filter("chapter IS NOT NULL")
    )
    return aggregate_by(
        matched_versions.repartition("account_rk"),
        [*_LINE_KEY, "chapter"],
        "min(counted_from) AS counted_from",
    )


def compute_figures_from_marts(
    turnover: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's four measures for the period from the turnover and balance marts."""
    opening_date = literal(period.eve)
    closing_date = literal(period.last)
    period_turnover = turnover.filter(period.covers("on_date")).selectExpr(
        "account_rk", "debet_amount_rub AS turn_deb", "credit_amount_rub AS turn_cre"
    )
    boundary_balances = balances.filter(
        f"on_date IN ({opening_date}, {closing_date})"
    ).selectExpr(
        "account_rk",
        f"CASE on_date WHEN {opening_date} THEN balance_out_rub END AS balance_in",
        f"CASE on_date WHEN {closing_date} THEN balance_out_rub END AS balance_out",
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in MEASURES)
    return aggregate_by(
        union_all([period_turnover, boundary_balances]), ["account_rk"], *sum_exprs
    )


def compute_figures_from_movements(movements: DataFrame, period: Period) -> DataFrame:
    """Compute each account's four measures in one pass over movements, without daily balances.

    The closing balance is the sum over the contiguous effective interval that reaches period end.
    """
    interval_totals = aggregate_by(
        movements,
        ["account_rk", "open_since"],
        f"sum(if(on_date < {literal(period.first)}, moved_rub, NULL)) AS balance_in",
        "sum(debet_amount_rub) AS turn_deb",
        "sum(credit_amount_rub) AS turn_cre",
        f"if(max(valid_to) = {literal(period.last)}, sum(moved_rub), NULL) AS balance_out",
    )
    return aggregate_by(
        interval_totals,
        ["account_rk"],
        *(f"sum({name}) AS {name}" for name in MEASURES),
    )


def build_account_lines(
    accounts: DataFrame, chart: DataFrame, figures: DataFrame, period: Period
) -> DataFrame:
    """Build the account-level trial balance by joining ``figures`` to each account's report lines."""
    return (
        map_accounts_to_report_lines(accounts, chart, period)
        .join(figures, "account_rk", "left")
        .selectExpr(
            *_LINE_KEY,
            "chapter",
            *(f"CAST(coalesce({name}, 0) AS {TOTAL}) AS {name}" for name in MEASURES),
            "count(*) OVER (PARTITION BY account_rk) AS times_counted",
        )
    )


def build_trial_balance(
    account_lines: DataFrame, period: Period, data_type: str = FIGURE
) -> DataFrame:
    """Aggregate the output of :func:`build_account_lines` into the period's trial balance."""
    dated_lines = account_lines.selectExpr("*", f"{literal(period.last)} AS to_date")
    return _aggregate_report_rows(dated_lines, period, data_type)


def build_month_to_date_reports(
    accounts: DataFrame, chart: DataFrame, spans: DataFrame, month: Period
) -> DataFrame:
    """Build the month-to-date report for every day of ``month`` from its balance spans.

    To avoid producing a row per account and day, spans with the same report row and date range
    are pre-aggregated, and only those totals are exploded by day.
    """
    span_totals = aggregate_by(
        spans.drop("is_rub").join(
            map_accounts_to_report_lines(accounts, chart, month), "account_rk"
        ),
        [
            *_REPORT_ROW_KEY,
            "is_rub",
            "greatest(valid_from, counted_from) AS shown_from",
            "valid_to",
        ],
        "sum(balance_out_rub) AS balance",
        "sum(debet_amount_rub) AS turn_deb",
        "sum(credit_amount_rub) AS turn_cre",
    )
    daily_totals = span_totals.selectExpr(
        "*", f"explode(sequence(shown_from, {literal(month.last)})) AS to_date"
    )
    daily_lines = daily_totals.selectExpr(
        "*",
        f"if(valid_to = {literal(month.eve)}, balance, NULL) AS balance_in",
        "if(to_date <= valid_to, balance, NULL) AS balance_out",
    )
    return _aggregate_report_rows(daily_lines, month)


def compute_subtotals(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Roll up one report to group, section, chapter and grand totals, per characteristic."""
    with_hierarchy = build_current_chart_lookup(
        chart, "section_number", "ledger1_account"
    ).attach(report)
    section_path = "chapter || '/' || coalesce(CAST(section_number AS string), '?')"
    group_path = (
        f"{section_path} || '/' || coalesce(CAST(ledger1_account AS string), '?')"
    )
    nodes_expr = f"stack(4, 'total', '*', 'chapter', chapter, 'section', {section_path}, 'group', {group_path})"
    return aggregate_by(
        with_hierarchy.selectExpr("*", f"{nodes_expr} AS (level, node)"),
        ["level", "node", "characteristic"],
        "count(*) AS report_rows",
        *(f"CAST(sum({name}_total) AS {FIGURE_TOTAL}) AS {name}" for name in MEASURES),
    )


def find_rollforward_breaks(
    account_lines: DataFrame, account_spans: DataFrame
) -> DataFrame:
    """Return account lines whose closing balance differs from opening balance plus net turnover.

    Breaks occur when an account closes, has a gap between versions or changes side in the period.
    """
    net_change = money.balance_change("characteristic", "turn_deb", "turn_cre")
    effective_days = aggregate_by(
        account_spans,
        ["account_rk"],
        "sum(datediff(valid_to, valid_from) + 1) AS days_in_force",
    )
    return (
        account_lines.selectExpr(
            "*", f"CAST(balance_in + {net_change} AS {TOTAL}) AS expected_out"
        )
        .filter("balance_out != expected_out")
        .join(effective_days, "account_rk")
        .selectExpr(
            *_LINE_KEY,
            "expected_out",
            "balance_out",
            f"CAST(balance_out - expected_out AS {TOTAL}) AS difference",
            "days_in_force",
        )
    )


def _aggregate_report_rows(
    lines: DataFrame, period: Period, data_type: str = FIGURE
) -> DataFrame:
    currency_filters = {"rub": "is_rub", "val": "NOT is_rub", "total": None}
    measure_exprs = (
        f"{money.total(measure, condition, data_type)} AS {measure}_{suffix}"
        for measure in MEASURES
        for suffix, condition in currency_filters.items()
    )
    group_keys = ["to_date", *_REPORT_ROW_KEY]
    class_totals = aggregate_by(
        lines, [*group_keys, "is_rub"], *(f"sum({name}) AS {name}" for name in MEASURES)
    )
    report_rows = aggregate_by(
        class_totals.repartition("ledger_account"), group_keys, *measure_exprs
    )
    return report_rows.selectExpr(f"{literal(period.first)} AS from_date", "*")
