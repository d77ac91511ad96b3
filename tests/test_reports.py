"""Tests for trial balance storage, export and import, and the month-end close that runs them."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerspark.__main__ import main
from ledgerspark.errors import (
    ConstraintError,
    LedgerError,
    MissingColumnsError,
    RejectedFileError,
)
from ledgerspark.functions.money import ACTIVE
from ledgerspark.jobs import closing, reports
from ledgerspark.schema import BALANCES, REPORT, REPORT_COPY
from ledgerspark.sources.books import INBOX
from tests.support import (
    DOLLAR,
    chart_row,
    overwrite_tables,
    make_df,
    jan,
    posting_row,
    collect_sorted_rows,
    version,
)

HEADER = ",".join(REPORT.columns)


def report_row(ledger_account="10101", side=ACTIVE, figure="0", last=31) -> tuple:
    return (jan(1), jan(last), "A", ledger_account, side, *[Decimal(figure)] * 12)


def report_csv_line(ledger_account="10101", side=ACTIVE, figure="0.0") -> str:
    return ",".join(
        ["2018-01-01", "2018-01-31", "A", ledger_account, side, *[figure] * 12]
    )


def test_changed_account_is_fully_counted_in_each_currency_class(warehouse):
    overwrite_tables(
        warehouse,
        chart=[chart_row()],
        accounts=[
            version(1, 1, 19),
            version(1, 20, 25, currency=DOLLAR),
            version(2, ledger="55555"),
        ],
        balances=[(jan(0), 1, 1, 100), (jan(15), 1, 1, 130), (jan(0), 2, 1, 1)],
        turnover=[(jan(3), 1, 0, 0, 1, 30), (jan(22), 1, 0, 0, 1, 5)],
    )
    assert reports.fill_report(warehouse, jan(16)) == 1
    assert reports.fill_report(warehouse, jan(32)) == 1
    columns = (
        "to_date",
        "balance_in_rub",
        "balance_in_val",
        "turn_deb_total",
        "balance_out_total",
    )
    assert collect_sorted_rows(warehouse.read(REPORT), *columns) == [
        (jan(15), 100, 0, 30, 130),
        (jan(31), 100, 100, 70, 0),
    ]


def test_ambiguous_or_missing_chapters_are_logged_or_fail_in_strict_mode(
    warehouse, caplog
):
    overwrite_tables(
        warehouse,
        chart=[
            chart_row(),
            chart_row(10101, "B", 200),
            chart_row(20202, None),
            chart_row(9, None),
        ],
        accounts=[version(1), version(2, ledger="20202")],
    )
    with pytest.raises(ConstraintError, match="accounts 10101, 20202$"):
        reports.fill_report(warehouse, jan(32), strict=True)
    assert warehouse.read(REPORT).isEmpty()
    reports.fill_report(warehouse, jan(32))
    assert collect_sorted_rows(warehouse.read(REPORT), "ledger_account", "chapter") == [
        ("10101", "B")
    ]
    assert "10101, 20202" in caplog.text


def test_export_writes_single_csv_that_round_trips(warehouse, tmp_path):
    rows = [
        report_row("20202", '"', "-0.5"),
        report_row(figure="1200"),
        report_row(side="\n"),
    ]
    overwrite_tables(warehouse, report=[*rows, report_row(last=15)])
    path = tmp_path / "out" / "f101.csv"

    assert reports.export_report(warehouse, jan(2), str(path)) == 0
    assert path.read_bytes() == f"{HEADER}\n".encode()
    assert reports.export_report(warehouse, jan(31), str(path)) == 3
    expected_lines = [
        report_csv_line(side='"\n"'),
        report_csv_line(figure="1200.0"),
        report_csv_line("20202", '""""', "-0.5"),
    ]
    assert path.read_bytes() == "\n".join([HEADER, *expected_lines, ""]).encode()
    assert list(path.parent.iterdir()) == [path]

    assert reports.import_report(warehouse, str(path)) == 3
    assert collect_sorted_rows(warehouse.read(REPORT_COPY)) == sorted(rows)
    path.write_text(
        f"edited by hand\n{report_csv_line(figure='0.000000005')}", encoding="utf-8"
    )
    assert reports.import_report(warehouse, str(path)) == 1
    assert collect_sorted_rows(warehouse.read(REPORT_COPY)) == [
        report_row(figure="0.00000001")
    ]
    path.write_bytes(b"")
    assert reports.import_report(warehouse, str(path)) == 0


def test_export_does_not_overwrite_directory(warehouse, tmp_path):
    with pytest.raises(IsADirectoryError):
        reports.export_report(warehouse, jan(31), str(tmp_path))


# The defects in these files are synthetic.
@pytest.mark.parametrize(
    ("verdict", "last_line"),
    [
        ("bad_encoding", report_csv_line("2").encode("cp1251")),
        ("bad_field_count", report_csv_line("2", figure="1,5").encode()),
        ("bad_value", report_csv_line("123456").encode()),
        ("repeated_key", report_csv_line(figure="2").encode()),
    ],
)
def test_import_rejects_entire_file_on_invalid_record(
    warehouse, tmp_path, verdict, last_line
):
    overwrite_tables(warehouse, report_copy=[report_row("77777")])
    path = tmp_path / "f101.csv"
    path.write_bytes(f"{HEADER}\n{report_csv_line()}\n".encode() + last_line)
    with pytest.raises(RejectedFileError, match=verdict):
        reports.import_report(warehouse, str(path))
    assert collect_sorted_rows(warehouse.read(REPORT_COPY)) == [report_row("77777")]


def test_import_inbox_logs_every_file(spark, warehouse):
    contents = [report_csv_line("1"), report_csv_line("2"), "too,short"]
    files = [
        (file_id, 1, "f101_x.csv", None, f"{HEADER}\n{content}".encode())
        for file_id, content in enumerate(contents)
    ]
    assert reports.import_inbox(warehouse, make_df(spark, INBOX, files)) == 1
    assert collect_sorted_rows(warehouse.read(REPORT_COPY)) == [report_row("2")]
    sorted_runs = collect_sorted_rows(
        warehouse.runs(), "started_at", "note", "status", "rows_loaded"
    )
    assert [run[1:] for run in sorted_runs] == [
        ("file_id=0 is superseded", "SUCCESS", 1),
        ("file_id=1", "SUCCESS", 1),
        ("file_id=2 is refused: bad_field_count", "FAILED", None),
    ]


@pytest.fixture
def small_bank(warehouse):
    overwrite_tables(
        warehouse,
        chart=[chart_row()],
        accounts=[version(1), version(2, first=32)],
        snapshots=[(jan(0), 1, 1, 100), (jan(31), 2, 1, 5000)],
        postings=[posting_row(5, 1, 9, 10), posting_row(40, 1, 9, 1)],
    )
    return warehouse


def test_close_month_is_idempotent_and_carries_balances_forward(small_bank, tmp_path):
    for month in (jan(1), jan(1), jan(32)):
        closing.close_month(small_bank, str(tmp_path), month)
    columns = ("to_date", "balance_in_total", "balance_out_total")
    assert collect_sorted_rows(small_bank.read(REPORT), *columns) == [
        (jan(31), 100, 110),
        (jan(59), 110, 111),
    ]
    assert collect_sorted_rows(small_bank.read(REPORT_COPY)) == collect_sorted_rows(
        small_bank.read(REPORT, [jan(59)])
    )


def test_close_month_fails_if_previous_month_was_skipped(small_bank, tmp_path):
    overwrite_tables(small_bank, balances=[(jan(31), 1, 110, 110)])
    with pytest.raises(LedgerError, match="missing from 2018-02-01 to 2018-02-28"):
        closing.close_month(small_bank, str(tmp_path), jan(60))
    assert collect_sorted_rows(small_bank.runs(), "status") == [("FAILED",)]


def test_close_month_round_trips_empty_strings_that_manual_import_rejects(
    small_bank, tmp_path
):
    overwrite_tables(
        small_bank, chart=[chart_row(chapter="")], accounts=[version(1, side="")]
    )
    path = closing.close_month(small_bank, str(tmp_path), jan(1))
    assert collect_sorted_rows(small_bank.read(REPORT_COPY)) == collect_sorted_rows(
        small_bank.read(REPORT)
    )
    assert collect_sorted_rows(
        small_bank.read(REPORT_COPY), "chapter", "characteristic"
    ) == [("", "")]
    with pytest.raises(RejectedFileError, match="bad_value"):
        reports.import_report(small_bank, path)


def test_close_month_stops_on_first_failure(small_bank, tmp_path):
    (tmp_path / "ft_posting_f.csv").write_text("oper_date\n1-1-2018\n")
    with pytest.raises(MissingColumnsError):
        closing.close_month(small_bank, str(tmp_path), jan(1))
    assert collect_sorted_rows(small_bank.runs(), "task_id", "status") == [
        ("bulk_load_csv", "FAILED"),
        ("create_tables", "SUCCESS"),
    ]
    assert small_bank.read(BALANCES).isEmpty()


def test_cli_runs_jobs_end_to_end(small_bank, tmp_path, capsys):
    (tmp_path / "ft_posting_f.csv").write_text(
        "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount\n5-1-2018;9;1;7;7"
    )
    for command in (
        ["create"],
        ["seed", "2017-12-31"],
        ["turnover", "2018-01-01", "--strict"],
        ["balance", "2018-01-01"],
        ["backfill", "2018-01-01", "2018-01-06", "--resume"],
        ["load", str(tmp_path)],
        ["restate", "2018-01-01", "2018-01-06"],
        ["report", "2018-01-07"],
        ["export", "2018-01-06", str(tmp_path / "f101.csv")],
        ["import", str(tmp_path / "f101.csv")],
        ["show", "SELECT balance_out_total FROM dm_f101_round_f_v2"],
    ):
        main(["--warehouse", small_bank.root, *command])
    assert "107.00000000" in capsys.readouterr().out
