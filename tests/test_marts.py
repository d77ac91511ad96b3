"""Tests for the data mart jobs, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgerspark import Period
from ledgerspark.errors import ConstraintError, LedgerError
from ledgerspark.functions.money import ACTIVE, PASSIVE
from ledgerspark.jobs import marts
from ledgerspark.schema import BALANCES, POSTINGS, TURNOVER
from tests.support import (
    DOLLAR,
    overwrite_tables,
    jan,
    posting_row,
    exchange_rate_row,
    collect_sorted_rows,
    version,
)

UNKNOWN_ACCOUNT = 999


def list_partition_files(warehouse, table, day) -> list[Path]:
    return sorted(Path(warehouse.location(table), f"on_date={day}").iterdir())


def test_turnover_is_converted_at_daily_rate_and_rounded_once(warehouse):
    cases = {
        1: (["1.15"], "1.50"),
        2: (["-1.15"], "-1.50"),
        12: (["0.01"] * 3, "0.05"),
        13: (["10"], "13"),
        20: (["10"], "10"),
        32: (["10"], "10"),
    }
    overwrite_tables(
        warehouse,
        accounts=[version(1, currency=DOLLAR)],
        rates=[
            exchange_rate_row(1, 31, "1.3"),
            exchange_rate_row(10, 12, "1.5"),
            exchange_rate_row(20, 20, None),
        ],
        postings=[
            posting_row(day, 1, UNKNOWN_ACCOUNT, amount)
            for day in cases
            for amount in cases[day][0]
        ],
    )
    marts.refresh_turnover(warehouse, [jan(day) for day in cases])
    expected = [
        (jan(day), Decimal(amount_rub)) for day, (_, amount_rub) in cases.items()
    ]
    assert (
        collect_sorted_rows(warehouse.read(TURNOVER), "on_date", "debet_amount_rub")
        == expected
    )


@pytest.mark.parametrize(
    ("accounts", "amount", "doubt"),
    [
        ([version(1), version(1, first=0)], 0, "several account versions"),
        ([version(1)], None, "only null amounts"),
    ],
)
def test_turnover_quality_issues_are_logged_or_fail_in_strict_mode(
    warehouse, caplog, accounts, amount, doubt
):
    overwrite_tables(
        warehouse,
        accounts=accounts,
        postings=[posting_row(1, 1, UNKNOWN_ACCOUNT, amount)],
    )
    with pytest.raises(ConstraintError, match=doubt):
        marts.refresh_turnover(warehouse, [jan(1)], strict=True)
    assert warehouse.read(TURNOVER).isEmpty()
    marts.refresh_turnover(warehouse, [jan(1)])
    assert collect_sorted_rows(warehouse.read(TURNOVER)) == [(jan(1), 1, 0, 0, 0, 0)]
    assert f"1 account-days have {doubt}" in caplog.text
    assert collect_sorted_rows(warehouse.runs(), "status", "rows_loaded") == [
        ("FAILED", None),
        ("SUCCESS", 1),
    ]


@pytest.mark.parametrize("copies", [2, 21])
def test_turnover_overflow_raises_only_for_open_accounts(warehouse, copies):
    large_postings = [
        posting_row(1, 1, 1, 9 * 10**15),
        posting_row(2, UNKNOWN_ACCOUNT, UNKNOWN_ACCOUNT, 9 * 10**15),
    ]
    overwrite_tables(warehouse, accounts=[version(1)], postings=large_postings * copies)
    with pytest.raises(PySparkException, match="account 1 overflows on 2018-01-01"):
        marts.refresh_turnover(warehouse, [jan(1)])
    assert marts.refresh_turnover(warehouse, [jan(2)]) == {jan(2): 0}


def test_max_amounts_are_summed_without_precision_loss(warehouse):
    max_amount = Decimal("9999999999999999.99")
    amounts = [max_amount, max_amount, -max_amount, "-0.01"]
    overwrite_tables(
        warehouse,
        accounts=[version(1)],
        postings=[posting_row(1, 1, UNKNOWN_ACCOUNT, a) for a in amounts],
    )
    marts.refresh_turnover(warehouse, [jan(1)])
    assert collect_sorted_rows(warehouse.read(TURNOVER), "debet_amount_rub") == [
        (max_amount - Decimal("0.01"),)
    ]


@pytest.mark.parametrize("order", [sorted, list])
def test_large_offsetting_legs_sum_to_zero_in_any_order(warehouse, order):
    amounts = order(
        [Decimal("9999999999999999.99"), Decimal("-9999999999999999.99")] * 50
    )
    overwrite_tables(
        warehouse,
        accounts=[version(1)],
        postings=[posting_row(1, 1, UNKNOWN_ACCOUNT, a) for a in amounts],
    )
    marts.refresh_turnover(warehouse, [jan(1)])
    assert collect_sorted_rows(warehouse.read(TURNOVER)) == [(jan(1), 1, 0, 0, 0, 0)]


def test_turnover_supports_calendar_boundary_dates(warehouse):
    days = [date.min, date(1582, 10, 10), date.max]
    always_open_account = (date.min, date.max, *version(1)[2:])
    overwrite_tables(
        warehouse,
        accounts=[always_open_account],
        postings=[(day, UNKNOWN_ACCOUNT, 1, 5, 5) for day in days],
    )
    assert marts.refresh_turnover(warehouse, days) == dict.fromkeys(days, 1)
    assert marts.refresh_turnover(warehouse, days[:1]) == {date.min: 1}
    assert collect_sorted_rows(warehouse.read(TURNOVER), "on_date") == [
        (day,) for day in days
    ]


def test_seed_balances_uses_account_currency_and_never_overwrites(warehouse):
    overwrite_tables(
        warehouse,
        accounts=[version(1, currency=DOLLAR), version(1, first=5), version(2)],
        rates=[exchange_rate_row(0, 0, 2)],
        snapshots=[
            (jan(0), 1, 77, 10),
            (jan(0), 2, 1, None),
            (jan(0), UNKNOWN_ACCOUNT, 1, 10),
        ],
    )
    with pytest.raises(ConstraintError, match="1 snapshots"):
        marts.seed_balances(warehouse, jan(0), strict=True)
    assert marts.seed_balances(warehouse, jan(0)) == 1
    assert marts.seed_balances(warehouse, jan(0)) == 0
    overwrite_tables(warehouse, snapshots=[(jan(0), 1, 1, 11), (jan(0), 2, 1, 12)])
    assert marts.seed_balances(warehouse, jan(0)) == 1
    assert collect_sorted_rows(warehouse.read(BALANCES)) == [
        (jan(0), 1, 10, 20),
        (jan(0), 2, 12, 12),
    ]


def test_only_cyrillic_char_type_marks_account_as_active(warehouse):
    overwrite_tables(
        warehouse,
        accounts=[
            version(key, side=side) for key, side in enumerate([ACTIVE, PASSIVE, "A"])
        ],
        balances=[(jan(0), key, 100, 100) for key in range(3)],
        turnover=[(jan(1), key, 10, 10, 30, 30) for key in range(3)],
    )
    marts.refresh_balances(warehouse, Period.day(jan(1)))
    closing_balances = collect_sorted_rows(
        warehouse.read(BALANCES, [jan(1)]), "account_rk", "balance_out"
    )
    assert closing_balances == [(0, 120), (1, 80), (2, 80)]


@pytest.fixture
def paused_account(warehouse):
    """Set up an account with no effective version on day 3 and return its expected balances.

    The account has an opening balance of 100 and is debited 10 per day.
    """
    overwrite_tables(
        warehouse,
        accounts=[version(1, 1, 2), version(1, 4, 4), version(1, 5, 9, side=PASSIVE)],
        balances=[(jan(0), 1, 100, 100)],
        postings=[posting_row(day, 1, UNKNOWN_ACCOUNT, 10) for day in range(1, 6)],
    )
    return [(jan(0), 100), (jan(1), 110), (jan(2), 120), (jan(4), 10), (jan(5), 0)]


@pytest.mark.parametrize("step_days", [1, 5])
def test_version_gap_resets_balance_for_any_step_size(
    warehouse, paused_account, step_days
):
    marts.backfill(warehouse, Period(jan(1), jan(5)), step_days=step_days)
    assert (
        collect_sorted_rows(warehouse.read(BALANCES), "on_date", "balance_out")
        == paused_account
    )


def test_interrupted_backfill_resumes_from_first_incomplete_day(
    warehouse, paused_account, monkeypatch
):
    period = Period(jan(1), jan(5))
    original_replace_days = warehouse.replace_days

    def fail_on_second_step(table, rows, days, **kwargs):
        if table == BALANCES and jan(3) in days:
            raise OSError("stopped")
        return original_replace_days(table, rows, days, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse, "replace_days", fail_on_second_step)
        marts.backfill(warehouse, period, step_days=2)
    completed_partition_files = list_partition_files(warehouse, BALANCES, jan(2))

    assert marts.resume_backfill(warehouse, period) == jan(3)
    assert marts.resume_backfill(warehouse, period) is None
    assert (
        collect_sorted_rows(warehouse.read(BALANCES), "on_date", "balance_out")
        == paused_account
    )
    assert (
        list_partition_files(warehouse, BALANCES, jan(2)) == completed_partition_files
    )
    assert warehouse.runs().filter("status = 'FAILED'").count() == 2


def test_failed_rerun_of_completed_backfill_can_be_resumed(warehouse, monkeypatch):
    period = Period(jan(1), jan(2))
    overwrite_tables(
        warehouse,
        accounts=[version(1)],
        postings=[posting_row(1, 1, UNKNOWN_ACCOUNT, 5)],
    )
    marts.backfill(warehouse, period)
    overwrite_tables(warehouse, postings=[posting_row(1, 1, UNKNOWN_ACCOUNT, 700)])

    def raise_os_error(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse, "replace_days", raise_os_error)
        marts.backfill(warehouse, period)
    assert marts.resume_backfill(warehouse, period) == jan(1)
    assert collect_sorted_rows(warehouse.read(BALANCES), "balance_out") == [
        (700,),
        (700,),
    ]


def test_balance_refresh_rejects_skipped_days_but_allows_days_without_accounts(
    warehouse, paused_account
):
    with pytest.raises(LedgerError, match="missing from 2018-01-01 to 2018-01-03"):
        marts.refresh_balances(warehouse, Period.day(jan(4)))
    marts.refresh_balances(warehouse, Period(jan(1), jan(3)))
    assert marts.refresh_balances(warehouse, Period.day(jan(4))) == {jan(4): 1}


def test_restate_rewrites_only_partitions_affected_by_reload(warehouse):
    period = Period(jan(1), jan(4))
    postings = [posting_row(day, 1, UNKNOWN_ACCOUNT, 10) for day in (1, 2, 3)]
    overwrite_tables(
        warehouse,
        accounts=[version(1)],
        postings=[*postings, (jan(4), UNKNOWN_ACCOUNT, 1, 5, None)],
    )
    marts.backfill(warehouse, period)
    balance_files_before = list_partition_files(warehouse, BALANCES, jan(1))
    turnover_files_before = list_partition_files(warehouse, TURNOVER, jan(3))
    previous_postings_df = warehouse.read(POSTINGS)
    overwrite_tables(
        warehouse,
        postings=[postings[2], postings[0], (jan(4), UNKNOWN_ACCOUNT, 1, None, 5)],
    )

    changed_days = marts.find_days_to_restate(warehouse, previous_postings_df, period)
    marts.restate(warehouse, changed_days, through=period.last)
    assert changed_days == [jan(2), jan(4)]
    assert collect_sorted_rows(warehouse.read(TURNOVER), "on_date") == [
        (jan(1),),
        (jan(3),),
        (jan(4),),
    ]
    assert collect_sorted_rows(warehouse.read(BALANCES), "balance_out") == [
        (10,),
        (10,),
        (20,),
        (25,),
    ]
    assert list_partition_files(warehouse, BALANCES, jan(1)) == balance_files_before
    assert list_partition_files(warehouse, TURNOVER, jan(3)) == turnover_files_before
