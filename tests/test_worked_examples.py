"""Tests for audits and reports on small ledger datasets with hand-calculated expected results.

All test data is synthetic.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal as D

import pytest

from ledgerspark import schema
from ledgerspark.functions.fields import NULL_TOKENS
from ledgerspark.functions.money import ACTIVE, PASSIVE
from ledgerspark.queries import (
    analysis,
    audit,
    inbox,
    loading,
    marts,
    models,
    reports,
    runs,
)
from tests.support import (
    DOLLAR,
    chart_row,
    jan,
    posting_row,
    exchange_rate_row,
    collect_sorted_rows,
    version,
    write_ledger_dataset,
)

UNKNOWN_ACCOUNT = 99
FEBRUARY, MARCH = jan(32), jan(60)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on only the given tables and returns its sorted rows.

    Pass each table by its full name or by its lowercased constant name in ``schema``.
    """
    table_names = {
        k.lower(): v.name
        for k, v in vars(schema).items()
        if isinstance(v, schema.Table)
    }

    def run_query(query, **tables) -> list[tuple]:
        dataset_path = write_ledger_dataset(
            tmp_path,
            {table_names.get(name, name): rows for name, rows in tables.items()},
        )
        return collect_sorted_rows(query(spark, dataset_path))

    return run_query


def test_null_tokens_and_max_lengths_shared_with_sql_are_unchanged():
    assert "|".join(NULL_TOKENS) == (
        "|NA|N/A|n/a|<NA>|#NA|#N/A|#N/A N/A|NULL|null|None|NaN|nan|-NaN|-nan"
        "|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"
    )
    max_lengths = {
        e.name: [f.max_length for f in e.fields if f.max_length]
        for e in schema.EXTRACTS
    }
    assert {name: limits for name, limits in max_lengths.items() if limits} == {
        "md_account_d": [20, 1, 3],
        "md_currency_d": [3, 3],
        "md_exchange_rate_d": [3],
        "md_ledger_account_s": [1, 16, 22, 21, 47, 153, 1],
    }


def test_double_entry_check_allows_one_rouble_tolerance(run):
    postings = [(jan(1), 2, 1, credit, 10) for credit in ("11", "8.99", None)]
    postings += [
        posting_row(1, 1, UNKNOWN_ACCOUNT, 5),
        posting_row(2, UNKNOWN_ACCOUNT, 1, 5),
    ]
    actual = run(
        audit.double_entry_check, accounts=[version(1), version(2)], postings=postings
    )
    assert actual == [
        (jan(1), 4, 2, 1, 20, D("19.99"), D("0.01")),
        (jan(2), 1, 1, 0, 0, 0, 0),
    ]


def test_dropped_legs_report_first_matching_reason(run):
    accounts = [version(1, 3, 4), version(1, 9, 7)]
    postings = [posting_row(day, 1, 1, 5) for day in (2, 3, 7, 8)] + [
        posting_row(3, UNKNOWN_ACCOUNT, 1, None)
    ]
    assert run(audit.dropped_legs, accounts=accounts, postings=postings) == [
        (jan(2), 1, "not_yet_open", 2, 5, 5),
        (jan(3), UNKNOWN_ACCOUNT, "unknown_account", 1, 0, 0),
        (jan(7), 1, "gap", 2, 5, 5),
        (jan(8), 1, "closed", 2, 5, 5),
    ]


def test_null_leg_on_opposite_side_prevents_null_sum_violation(run):
    accounts = [version(1), version(1, 2, 2), version(2)]
    postings = [posting_row(2, 1, UNKNOWN_ACCOUNT, None), posting_row(2, 2, 2, None)]
    assert run(
        audit.check_turnover_constraints, accounts=accounts, postings=postings
    ) == [
        (jan(2), 1, "null_sum", 2, 1),
        (jan(2), 1, "several_versions", 2, 1),
    ]


def test_explicit_rate_of_one_is_not_reported_as_fallback(run):
    actual = run(
        audit.rate_fallback_exposure,
        accounts=[version(1, currency=DOLLAR), version(2)],
        rates=[exchange_rate_row(2, 2, 1), exchange_rate_row(3, 3, None)],
        postings=[posting_row(day, 1, 2, day) for day in (1, 2, 3, 4)],
    )
    assert actual == [
        (jan(1), DOLLAR, "no_rate", 1, 0, 1, None),
        (jan(3), DOLLAR, "null_rate", 1, 0, 3, 1),
        (jan(4), DOLLAR, "no_rate", 1, 0, 4, 1),
    ]


def test_rate_spike_must_deviate_from_previous_and_next_rates(run):
    quotes = enumerate([50, 500, 51, 52, 200, 201], start=1)
    actual = run(
        audit.rate_spike_exposure,
        accounts=[version(1, currency=DOLLAR)],
        rates=[exchange_rate_row(day, day, rate) for day, rate in quotes],
        postings=[posting_row(day, 1, UNKNOWN_ACCOUNT, 2) for day in range(1, 7)],
    )
    assert actual == [(jan(2), DOLLAR, 500, 50, 1, 1000, 900)]


def test_reversals_match_within_zero_to_five_days(run):
    postings = [posting_row(1, 1, 2, 5)] * 2 + [
        posting_row(6, 2, 1, 5),
        posting_row(7, 2, 1, 5),
    ]
    postings += [
        posting_row(9, 3, 4, 1),
        posting_row(9, 4, 3, 1),
        posting_row(9, 5, 6, 0),
        posting_row(9, 6, 5, 0),
    ]
    assert run(audit.reversal_matches, postings=postings) == [
        (*posting_row(1, 1, 2, 5), 2, 1, jan(6)),
        (*posting_row(9, 4, 3, 1), 1, 1, jan(9)),
        (*posting_row(9, 3, 4, 1), 1, 1, jan(9)),
    ]


def test_monetary_unit_sample_selects_first_leg_reaching_each_sampling_point(run):
    amounts = ["0.15", "0.09", "99.76", "-5"]
    postings = [
        posting_row(day, 1, 2, amount) for day, amount in enumerate(amounts, start=1)
    ]
    actual = run(audit.monetary_unit_sample, accounts=[version(1)], postings=postings)
    assert [row[:2] for row in actual] == [
        (n, jan(1 if n <= 2 else 3)) for n in range(1, 1001)
    ]


def test_snapshot_reconciliation_does_not_adjust_mart_balances(run):
    snapshot_balances = {0: 100, 1: 100, 2: 90, 3: None, 4: 105}
    actual = run(
        audit.snapshot_reconciliation,
        accounts=[version(1, last=3)],
        snapshots=[
            (jan(day), 1, 1, balance) for day, balance in snapshot_balances.items()
        ],
        postings=[posting_row(2, 1, UNKNOWN_ACCOUNT, 5)],
    )
    assert actual == [
        (jan(1), 1, 100, 100, 0, "equal"),
        (jan(2), 1, 90, 105, -15, "different"),
        (jan(3), 1, None, 105, None, "no_amount"),
        (jan(4), 1, 105, None, None, "no_mart_row"),
    ]


def test_version_audit_compares_against_max_previous_end_date(run):
    spans = [(1, 10), (3, 4), (11, 12), (13, 2), (15, 20), (20, 30)]
    assert run(
        audit.account_version_audit, accounts=[version(1, *span) for span in spans]
    ) == [
        (1, jan(3), "overlap", 2),
        (1, jan(13), "inverted", None),
        (1, jan(15), "gap", 2),
        (1, jan(20), "overlap", 1),
    ]


def test_reference_audit_ignores_effective_dates(run):
    accounts = [
        version(1),
        version(2, side="A"),
        version(3, ledger="55555", currency=DOLLAR),
    ]
    actual = run(
        audit.account_reference_audit,
        accounts=[*accounts, version(4, currency=7)],
        chart=[
            chart_row(characteristic=PASSIVE),
            chart_row(start=500, characteristic=ACTIVE),
        ],
        currencies=[
            (1, jan(0), jan(0), "643"),
            (1, jan(1), None, "810"),
            (2, jan(1), None, "84"),
        ],
    )
    assert [(account, issue) for account, _, issue in actual] == [
        (2, "bad_char_type"),
        (2, "side_mismatch"),
        (3, "code_mismatch"),
        (3, "unknown_ledger"),
        (4, "unknown_currency"),
    ]


def test_compaction_merges_identical_adjacent_versions_and_splits_around_nested_version(
    run,
):
    accounts = [
        version(1, 1, 8),
        version(1, 3, 4, PASSIVE),
        version(1, 9, 12),
        version(1, 14, 15),
    ]
    actual = run(audit.compact_account_versions, accounts=accounts)
    assert actual == [
        version(1, 1, 2),
        version(1, 3, 4, PASSIVE),
        version(1, 5, 12),
        accounts[3],
    ]


def test_null_lookup_value_does_not_fall_back_to_older_version(run):
    actual = run(
        marts.accounts_in_force,
        accounts=[version(1), version(1, 18, 18, PASSIVE), version(2, last=17)],
        chart=[
            chart_row(ledger_account_name="old"),
            chart_row(start=19, ledger_account_name="x"),
        ],
        currencies=[
            (1, jan(1), None, "643", "RUB"),
            (1, jan(18), jan(18), "643", None),
        ],
    )
    assert actual == [
        (1, jan(18), "10101000000000000001", PASSIVE, True, "10101", "old", None)
    ]


def test_month_over_month_change_treats_missing_turnover_as_zero(run):
    postings = [
        posting_row(day, 1, 1, amount)
        for day, amount in [(1, 1), (31, 2), (60, 4), (91, 3)]
    ]
    actual = run(
        analysis.monthly_account_turnover,
        accounts=[version(1, 1, 99)],
        postings=postings,
    )
    assert actual == [
        (1, jan(1), 2, 3, 3, 6),
        (1, MARCH, 1, 4, 4, 8),
        (1, jan(91), 1, 3, 3, -2),
    ]


def test_top_accounts_break_ties_by_account_and_report_share_of_ledger_account_total(
    run,
):
    actual = run(
        analysis.top_accounts_by_turnover,
        accounts=[*map(version, range(12)), version(12, ledger="20202")],
        postings=[
            posting_row(1, n, UNKNOWN_ACCOUNT, amount)
            for n, amount in enumerate([1] * 11 + [9, 0])
        ],
    )
    assert [row[1:] for row in actual] == [
        ("10101", 1, 11, 9, 0.45),
        *(("10101", account + 2, account, 1, 0.05) for account in range(9)),
        ("20202", 1, 12, 0, None),
    ]


def test_ledger_correspondence_rounds_each_leg_without_netting(run):
    one_cent_postings = [posting_row(1, 1, 2, "0.01")] * 2
    actual = run(
        analysis.ledger_correspondence,
        accounts=[version(1), version(2, currency=DOLLAR, ledger="20202")],
        rates=[exchange_rate_row(1, None, "1.5")],
        postings=[
            *one_cent_postings,
            posting_row(2, 2, 1, None),
            posting_row(2, 1, UNKNOWN_ACCOUNT, 5),
        ],
    )
    assert actual == [
        (jan(1), "10101", "20202", 2, D("0.02"), D("0.04")),
        (jan(1), "20202", "10101", 1, 0, 0),
    ]


def test_account_statement_sorts_credits_first_and_null_amounts_last(run):
    postings = [
        posting_row(1, 1, 2, None),
        posting_row(1, 1, 2, 7),
        posting_row(1, 1, 1, 3),
    ]
    assert run(analysis.account_statement, postings=postings) == [
        (1, 1, jan(1), "credit", 1, 3, -3),
        (1, 2, jan(1), "debit", 1, 3, 0),
        (1, 3, jan(1), "debit", 2, 7, 7),
        (1, 4, jan(1), "debit", 2, None, 7),
        (2, 1, jan(1), "credit", 1, 7, -7),
        (2, 2, jan(1), "credit", 1, None, -7),
    ]


def test_currency_position_uses_account_side_effective_each_day(run):
    actual = run(
        analysis.currency_position,
        accounts=[version(1, 1, 2, currency=DOLLAR), version(1, 2, 2, "A", DOLLAR)],
        rates=[exchange_rate_row(0, 0, 2)],
        snapshots=[(jan(0), 1, DOLLAR, 10)],
    )
    assert actual == [
        (jan(1), DOLLAR, 1, 10, 0, 10, 20),
        (jan(2), DOLLAR, 1, 0, 10, -10, -20),
    ]


def test_average_daily_balance_uses_calendar_days_and_rounds_half_away_from_zero(run):
    postings = [
        posting_row(30, 1, UNKNOWN_ACCOUNT, 31),
        posting_row(32, UNKNOWN_ACCOUNT, 1, "31.14"),
    ]
    actual = run(
        analysis.average_daily_balance, accounts=[version(1, 29, 32)], postings=postings
    )
    assert actual == [
        (1, jan(1), 3, 2, 0, 31),
        (1, FEBRUARY, 1, D("-0.01"), D("-0.14"), D("-0.14")),
    ]


# The account opens with a balance of -1 and changes version on day 2.
# Its balance is 0 on day 4, and it has no effective version on day 6.
OVERDRAWN_TABLES = {
    "accounts": [version(1, 1, 1), version(1, 2, 5), version(1, 7, 7)],
    "snapshots": [(jan(0), 1, 1, -1)],
    "postings": [
        *(
            posting_row(day, 1, UNKNOWN_ACCOUNT, amount)
            for day, amount in [(2, -4), (4, 5), (5, -2), (7, -2)]
        ),
        posting_row(3, 1, 1, 9),
    ],
}


def test_negative_balance_period_ends_at_zero_balance_or_version_gap(run):
    assert run(analysis.negative_balance_spells, **OVERDRAWN_TABLES) == [
        (1, jan(1), jan(3), 3, -5, jan(2)),
        (1, jan(5), jan(5), 1, -2, jan(5)),
        (1, jan(7), jan(7), 1, -2, jan(7)),
    ]


def test_version_gap_splits_intervals_with_equal_balances(run):
    intervals = [(0, 1, -1), (2, 3, -5), (4, 4, 0), (5, 5, -2), (7, 7, -2)]
    expected = [
        (1, jan(start), jan(end), balance, balance) for start, end, balance in intervals
    ]
    assert run(analysis.balance_intervals, **OVERDRAWN_TABLES) == expected


def test_fx_revaluation_is_null_when_rate_is_missing(run):
    actual = run(
        analysis.fx_revaluation,
        accounts=[version(1, last=59, currency=DOLLAR), version(2)],
        rates=[exchange_rate_row(0, 0, 2), exchange_rate_row(31, 31, "2.5")],
        snapshots=[(jan(0), 1, DOLLAR, "0.03")],
    )
    assert actual == [
        (jan(31), 1, DOLLAR, D("0.03"), D("0.06"), D("2.5"), D("0.08"), D("0.02")),
        (jan(59), 1, DOLLAR, D("0.03"), D("0.06"), None, None, None),
    ]


def test_account_with_any_leg_in_last_sixty_days_is_not_dormant(run):
    postings = [
        posting_row(30, 1, UNKNOWN_ACCOUNT, 5),
        posting_row(31, UNKNOWN_ACCOUNT, 2, None),
        posting_row(91, 3, 1, 5),
    ]
    accounts = [version(1), version(2), version(3), version(4, last=89)]
    actual = run(analysis.dormant_accounts, accounts=accounts, postings=postings)
    assert actual == [(1, jan(30), 60, 5, 5), (3, None, None, 0, 0)]


def make_posting_records(*raw_values: tuple[str, str]) -> list[tuple]:
    return [
        (line_no, day, "2", "1", "5", amount)
        for line_no, (day, amount) in enumerate(raw_values, start=1)
    ]


def test_duplicate_postings_match_on_unrounded_amounts_and_sum_rounded_amounts(run):
    raw_values = [
        ("1-1-2018", "1.005"),
        ("1-1-2018", "1.01"),
        ("1-1-2018", "+1.0050"),
        ("x", "NA"),
    ]
    actual = run(
        loading.duplicate_postings,
        posting_extract=make_posting_records(*raw_values, ("x", "")),
    )
    assert actual == [(1, 3, 2, jan(1), D("2.02")), (4, 5, 2, None, None)]


def test_reload_diff_is_limited_to_target_month_and_distinguishes_null_from_zero(run):
    raw_values = [
        ("1-1-2018", "5"),
        ("2-1-2018", ""),
        ("3-1-2018", "5"),
        ("1-2-2018", "5"),
    ]
    existing_postings = [posting_row(1, 1, 2, 5)] * 2 + [
        (jan(2), 2, 1, 5, 0),
        posting_row(3, 1, 2, 5),
    ]
    records = make_posting_records(*raw_values)
    assert run(
        loading.posting_reload_diff, postings=existing_postings, posting_extract=records
    ) == [
        (*posting_row(1, 1, 2, 5), 2, 1),
        (jan(2), 2, 1, 5, 0, 1, 0),
        (jan(2), 2, 1, 5, None, 0, 1),
    ]


def test_duplicate_keys_match_on_parsed_values_and_ignore_invalid_records(run):
    raw_values = [
        ("1.2.2018", "7", "1"),
        ("01.02.2018", "+7.0", "2"),
        ("1.2.2018", "7", "x"),
    ]
    records = [
        (line_no, day, account, "1", balance)
        for line_no, (day, account, balance) in enumerate(raw_values)
    ]
    actual = run(loading.repeated_extract_keys, balance_extract=records)
    assert actual == [("ft_balance_f", 7, FEBRUARY, 2, 0, 1)]


def test_upsert_preview_lists_changed_columns_in_order(run):
    incoming_accounts = [
        version(1, last=5),
        version(1),
        version(2, last=5, side="A"),
        version(3),
    ]
    records = [
        (line_no, *map(str, row)) for line_no, row in enumerate(incoming_accounts)
    ]
    existing_accounts = [version(1), version(2), version(4)]
    assert run(
        loading.account_upsert_changes,
        accounts=existing_accounts,
        account_extract=records,
    ) == [
        (jan(1), 1, 1, "unchanged", None),
        (jan(1), 2, 2, "update", "data_actual_end_date,char_type"),
        (jan(1), 3, 3, "insert", None),
    ]


# The account opens with a balance of 100. It is debited 10 while active (asset side),
# then 1 after switching to passive (liability side) on the last day of the month.
SIDE_CHANGE_TABLES = {
    "chart": [chart_row()],
    "accounts": [version(1, 1, 30), version(1, 31, 31, PASSIVE)],
    "snapshots": [(jan(0), 1, 1, 100)],
    "postings": [
        posting_row(2, 1, UNKNOWN_ACCOUNT, 10),
        posting_row(31, 1, UNKNOWN_ACCOUNT, 1),
    ],
}


def test_side_change_adds_report_row_with_full_month_to_date_totals(run):
    actual = run(reports.f101_month_to_date, **SIDE_CHANGE_TABLES)
    assert [(row[1], row[4], *row[7::3]) for row in actual] == [
        (jan(1), ACTIVE, 100, 0, 0, 100),
        *((jan(day), ACTIVE, 100, 10, 0, 110) for day in range(2, 31)),
        (jan(31), ACTIVE, 100, 11, 0, 109),
        (jan(31), PASSIVE, 100, 11, 0, 109),
    ]


def test_side_change_causes_rollforward_breaks_in_both_report_rows(run):
    assert run(reports.f101_rollforward_breaks, **SIDE_CHANGE_TABLES) == [
        (1, "10101", ACTIVE, True, 111, 109, -2, 31),
        (1, "10101", PASSIVE, True, 89, 109, 20, 31),
    ]


def test_rollup_treats_null_hierarchy_level_as_separate_node(run):
    chart = [
        chart_row(section_number=1, ledger1_account=101),
        chart_row(10102, section_number=1),
    ]
    accounts = [version(1), version(2, ledger="10102")]
    actual = run(
        reports.f101_rollup,
        chart=chart,
        accounts=accounts,
        postings=[posting_row(1, 1, 2, 5)],
    )
    assert actual == [
        ("chapter", "A", ACTIVE, 2, 0, 5, 5, 0),
        ("group", "A/1/101", ACTIVE, 1, 0, 5, 0, 5),
        ("group", "A/1/?", ACTIVE, 1, 0, 0, 5, -5),
        ("section", "A/1", ACTIVE, 2, 0, 5, 5, 0),
        ("total", "*", ACTIVE, 2, 0, 5, 5, 0),
    ]


def make_report_file(file_id: int, delivery: int, **amounts_by_ledger: str) -> tuple:
    """Build a report file of passive ledger accounts, filling omitted trailing amounts with zeros."""
    lines = [
        f"2018-01-01,2018-01-31,A,{ledger},A,{amounts}"
        + ",0" * (11 - amounts.count(","))
        for ledger, amounts in amounts_by_ledger.items()
    ]
    return (
        file_id,
        delivery,
        "f101_1.csv",
        None,
        "\n".join(["header", *lines]).encode(),
    )


REPORT_REVISIONS = [
    make_report_file(1, 1, kept="1,0,1", gone="0"),
    make_report_file(2, 1, kept="no number"),
    make_report_file(3, 1, kept="+1.0,2,3,3,0,3"),
    make_report_file(4, 2, kept="10"),
]


def test_revision_diff_compares_against_previous_valid_revision(run):
    expected_changes = [
        *(("gone", "A", name, "removed", 0, None) for name in sorted(schema.FIGURES)),
        ("kept", "A", "balance_in_total", "edited", 1, 3),
        ("kept", "A", "balance_in_val", "edited", 0, 2),
        ("kept", "A", "turn_deb_rub", "edited", 0, 3),
        ("kept", "A", "turn_deb_total", "edited", 0, 3),
    ]
    actual = run(inbox.f101_revision_diff, inbox_files=REPORT_REVISIONS)
    assert actual == [(3, 1, jan(31), *change) for change in expected_changes]


def test_accounting_identities_are_checked_for_every_valid_revision(run):
    actual = run(inbox.f101_file_identities, inbox_files=REPORT_REVISIONS)
    assert [(row[0], *row[4:]) for row in actual] == [
        (1, "rollforward", -1),
        (4, "balance_in", -10),
    ]


def test_consolidation_uses_only_latest_valid_revisions(run):
    actual = run(inbox.consolidated_branch_f101, inbox_files=REPORT_REVISIONS)
    assert actual == [(jan(31), "kept", "A", 2, 11, 2, 3, 3, 0, 3, *[0] * 6)]


def test_run_summary_uses_row_counts_from_successful_runs_and_durations_from_all_runs(
    run,
):
    start = datetime(2018, 1, 1, 23, 59, 59, tzinfo=UTC)
    outcomes = [("SucCess", 1), ("FAILED", 5), ("success ", -9), (None, 2)]
    log_rows = [
        (
            run_id,
            "dag",
            "task",
            start,
            start + timedelta(seconds=seconds),
            status,
            10**run_id,
        )
        for run_id, (status, seconds) in enumerate(outcomes)
    ]
    assert run(runs.run_log_summary, runs=log_rows) == [
        (jan(1), "dag", "task", 4, 1, 1, 2, 1, 5e6)
    ]


def test_unusual_debits_require_twenty_historical_debits_and_report_z_scores(run):
    historical_postings = [posting_row(1, 1, 9, amount) for amount in [1, 4] * 10]
    historical_postings += [
        posting_row(1, 2, 9, amount) for amount in [1, 4] * 9 + [1, 0]
    ]
    new_postings = [posting_row(60, 1, 9, 32)] * 2 + [
        posting_row(60, 1, 9, 16),
        posting_row(60, 2, 9, 999),
    ]
    expected_score = pytest.approx(4 / math.sqrt(20 / 19))
    assert run(models.unusual_debits, postings=historical_postings + new_postings) == [
        (MARCH, 1, 9, 32, 2, expected_score)
    ]


def test_account_day_is_incomplete_until_lookback_covers_its_latest_posting(run):
    postings_with_arrival_day = [
        (1, posting_row(2, 1, 2, 5)),
        (3, posting_row(2, 1, 3, 7)),
        (5, posting_row(2, UNKNOWN_ACCOUNT, 1, 9)),
    ]
    arrivals = [
        (day, datetime(2018, 1, day, tzinfo=UTC), *row)
        for day, row in postings_with_arrival_day
    ]
    actual = run(
        marts.late_posting_profile, accounts=[version(1)], posting_arrivals=arrivals
    )
    assert actual == [
        (0, 1, 5, 1 / 3, 2, 3),
        (1, 1, 7, 2 / 3, 1, 2),
        (3, 1, 0, 1.0, 0, 0),
    ]
