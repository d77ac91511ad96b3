"""Lookups and data quality checks for the chart of accounts, keyed by account number prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import LookupTable
from ledgerspark.operators.upsert import get_latest_per_key
from ledgerspark.operators.versions import filter_effective_during
from ledgerspark.periods import Period

_LEDGER_ACCOUNT_EXPR = "CAST(ledger_account AS string) AS ledger_account"

# Number of integers that fit in five characters (-9999 to 99999).
_MAX_LEDGER_ACCOUNTS = 109_999


def build_current_chart_lookup(chart: DataFrame, *columns: str) -> LookupTable:
    """Build a lookup of the latest row by start date, keyed by ``ledger_account`` as a string.

    Only ledger accounts short enough to be an account number prefix are kept, which bounds the
    lookup's size.
    """
    projected = chart.selectExpr(_LEDGER_ACCOUNT_EXPR, "start_date", *columns)
    valid_rows = projected.filter(
        f"length(ledger_account) <= {money.LEDGER_ACCOUNT_LENGTH}"
    )
    latest = get_latest_per_key(valid_rows, ["ledger_account"], "start_date").drop(
        "start_date"
    )
    return LookupTable.bounded(latest, ["ledger_account"], _MAX_LEDGER_ACCOUNTS)


def find_chapter_issues(
    chart: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Find ledger accounts used in ``period`` whose chart rows have null or conflicting chapters."""
    invalid_ledgers = aggregate_by(
        chart,
        [_LEDGER_ACCOUNT_EXPR],
        "count(chapter) < count(*) OR min(chapter) != max(chapter) AS doubtful",
    ).filter("doubtful")
    used_ledgers = filter_effective_during(accounts, period).selectExpr(
        f"{money.ledger_account('account_number')} AS ledger_account"
    )
    return invalid_ledgers.join(
        used_ledgers.distinct(), "ledger_account", "semi"
    ).select("ledger_account")
