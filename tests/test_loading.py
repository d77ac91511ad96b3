"""Tests for loading CSV extracts. All files and their defects are synthetic."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from ledgerspark import schema
from ledgerspark.errors import MissingColumnsError, RejectedFileError
from ledgerspark.functions.money import PASSIVE
from ledgerspark.jobs.loading import (
    load_extracts,
    get_quarantine_table,
    upsert_snapshots,
)
from ledgerspark.schema import ACCOUNTS, CHART, CURRENCIES, POSTINGS, SNAPSHOTS
from ledgerspark.sources.extract_csv import open_extract
from tests.support import (
    chart_row,
    overwrite_tables,
    make_df,
    jan,
    posting_row,
    collect_sorted_rows,
    settings,
)

SNAPSHOT_HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"
POSTING_HEADER = ";".join(POSTINGS.columns)
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "2000"}


@pytest.fixture
def deliver(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()

    def write_extract(table, *lines: str, encoding: str = "utf-8") -> str:
        (input_dir / f"{table.name}.csv").write_bytes(
            "\r\n".join(lines).encode(encoding)
        )
        return str(input_dir)

    return write_extract


@pytest.mark.parametrize(("keep_one", "amounts"), [(False, [7, 7]), (True, [7, 7, 10])])
def test_deduplication_compares_numbers_by_value_and_dates_as_strings(
    warehouse, deliver, caplog, keep_one, amounts
):
    lines = [
        "1-1-2018;1;2;10;NA",
        "1-1-2018;+1;2;10.0;",
        "2-1-2018;1;2;7;7",
        "02-01-2018;1;2;7;7",
    ]
    load_extracts(
        warehouse, deliver(POSTINGS, POSTING_HEADER, *lines), keep_one=keep_one
    )
    assert collect_sorted_rows(warehouse.read(POSTINGS), "credit_amount") == [
        (amount,) for amount in amounts
    ]
    assert f"4 records read: {4 - len(amounts)} duplicate" in caplog.text


def test_upsert_keeps_last_record_per_key_and_overwrites_with_nulls(warehouse, deliver):
    overwrite_tables(warehouse, snapshots=[(jan(32), 1, 5, 100), (jan(32), 2, 5, 200)])
    lines = ["1.2.2018;1;6;1", "01.02.2018;1;;2.005", "31.02.2018;3;5;3", "nan;4;5;4"]
    input_dir = deliver(SNAPSHOTS, SNAPSHOT_HEADER, *lines)
    for _ in range(2):
        assert load_extracts(warehouse, input_dir)[SNAPSHOTS.name] == 2
        assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == [
            (jan(32), 1, None, Decimal("2.01")),
            (jan(32), 2, 5, 200),
        ]
    assert (
        collect_sorted_rows(warehouse.runs(), "task_id", "rows_loaded")
        == [("bulk_load_csv", 2)] * 2
    )


def test_record_order_is_preserved_across_splits(spark, warehouse, deliver):
    lines = [f"1.1.2018;{i % 3};1;{i}" for i in range(3000)]
    with settings(spark, SMALL_SPLITS_CONF):
        load_extracts(warehouse, deliver(SNAPSHOTS, SNAPSHOT_HEADER, *lines))
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS), "balance_out") == [
        (2997,),
        (2998,),
        (2999,),
    ]


@pytest.mark.parametrize(
    ("encoding", "number", "side"),
    [
        ("utf-8", "№1", PASSIVE),
        ("utf-8-sig", "№1", PASSIVE),
        ("cp1251", "№1", PASSIVE),
        ("latin-1", "\x981", "é"),
    ],
)
def test_detects_encoding_and_normalizes_headers(
    warehouse, deliver, encoding, number, side
):
    header = "Char-Type; Account Rk ;Note;ACCOUNT_NUMBER;currency rk;currency code;"
    header += "data_actual_date;data_actual_end_date;ACCOUNT_RK"
    record = f"{side};1;x;{number};2;036;2018-01-01;2018-01-31;999"
    load_extracts(warehouse, deliver(ACCOUNTS, header, "", record, encoding=encoding))
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == [
        (jan(1), jan(31), 1, number, side, 2, "036")
    ]


def test_part_files_load_in_numeric_order_and_require_matching_headers(
    warehouse, tmp_path
):
    parts_dir = tmp_path / "ft_balance_f.csv"
    parts_dir.mkdir()
    for part_number in (9, 10):
        (parts_dir / f"part-{part_number}").write_text(
            f"{SNAPSHOT_HEADER}\n1.1.2018;1;1;{part_number}"
        )
    load_extracts(warehouse, str(tmp_path))
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == [(jan(1), 1, 1, 10)]
    (parts_dir / "part-11").write_text(
        "ON_DATE;BALANCE_OUT;CURRENCY_RK;ACCOUNT_RK\n1.1.2018;11;1;1"
    )
    with pytest.raises(RejectedFileError, match="different headers"):
        load_extracts(warehouse, str(tmp_path))


def test_accepts_cr_line_endings(warehouse, deliver):
    load_extracts(warehouse, deliver(POSTINGS, f"{POSTING_HEADER}\r1-1-2018;2;1;5;5\r"))
    assert collect_sorted_rows(warehouse.read(POSTINGS)) == [posting_row(1, 1, 2, 5)]


def test_records_differing_in_extra_column_are_not_duplicates(warehouse, deliver):
    lines = [f"1-1-2018;1;2;5;5;{voucher}" for voucher in ("a", "b", "c", "c")]
    load_extracts(warehouse, deliver(POSTINGS, f"{POSTING_HEADER};voucher", *lines))
    assert (
        collect_sorted_rows(warehouse.read(POSTINGS)) == [posting_row(1, 2, 1, 5)] * 2
    )


def test_chart_upsert_preserves_manual_columns_and_loads_names_verbatim(
    warehouse, deliver
):
    overwrite_tables(
        warehouse, chart=[chart_row(10101, start=1, is_loan=1, chapter_name="old")]
    )
    lines = [
        'B;;;;;;;10101;"Счёт; ""один""\n ";;2018-01-01',
        f"B;;;;;;;2;{'я' * 153};;2018-01-01;",
    ]
    load_extracts(
        warehouse, deliver(CHART, ";".join(schema.CHART_EXTRACT.columns), *lines)
    )
    columns = (
        "ledger_account",
        "chapter",
        "chapter_name",
        "ledger_account_name",
        "is_loan",
    )
    assert collect_sorted_rows(warehouse.read(CHART), *columns) == [
        (2, "B", None, "я" * 153, None),
        (10101, "B", None, 'Счёт; "один"\n ', 1),
    ]


@pytest.mark.parametrize(
    "lines", [[], [POSTING_HEADER], ["short;header"], [POSTING_HEADER, "x;1;2;3;3"]]
)
def test_extract_without_valid_records_leaves_table_unchanged(
    warehouse, deliver, lines
):
    overwrite_tables(warehouse, postings=[posting_row(1, 1, 2, 5)])
    assert set(load_extracts(warehouse, deliver(POSTINGS, *lines)).values()) == {0}
    assert collect_sorted_rows(warehouse.read(POSTINGS)) == [posting_row(1, 1, 2, 5)]


def test_missing_columns_fail_entire_load(warehouse, deliver):
    deliver(SNAPSHOTS, SNAPSHOT_HEADER, "1.1.2018;1;1;1")
    input_dir = deliver(
        CURRENCIES, "currency_rk;data_actual_date;currency_code", "1;2018-01-01;643"
    )
    with pytest.raises(
        MissingColumnsError, match="data_actual_end_date, code_iso_char"
    ):
        load_extracts(warehouse, input_dir, set_aside=True)
    assert warehouse.read(SNAPSHOTS).isEmpty()
    assert collect_sorted_rows(warehouse.runs(), "status", "rows_loaded") == [
        ("FAILED", None)
    ]


def test_missing_input_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_extracts(warehouse, str(tmp_path / "nowhere"))


def test_invalid_records_are_quarantined_and_fail_load_by_default(warehouse, deliver):
    lines = ["1.1.2018;1;1;1", "1.1.2018;NA;1;1,5", "", '1.1.2018;+3;1;1;"a;b"']
    input_dir = deliver(SNAPSHOTS, SNAPSHOT_HEADER, *lines)
    with pytest.raises(RejectedFileError, match="2 in ft_balance_f.csv"):
        load_extracts(warehouse, input_dir)
    assert warehouse.read(SNAPSHOTS).isEmpty()
    quarantine_df = warehouse.read(get_quarantine_table(schema.SNAPSHOT_EXTRACT))
    rejected_df = quarantine_df.join(warehouse.runs(), "run_id")
    assert collect_sorted_rows(
        rejected_df, "file_name", "position", "reason", "record"
    ) == [
        (
            "ft_balance_f.csv",
            3,
            "account_rk: missing; balance_out: bad_number",
            lines[1],
        ),
        ("ft_balance_f.csv", 5, "surplus_fields", lines[3]),
    ]
    load_extracts(warehouse, input_dir, set_aside=True)
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == [(jan(1), 1, 1, 1)]


def test_load_interrupted_between_tables_can_be_rerun(warehouse, deliver, monkeypatch):
    deliver(SNAPSHOTS, SNAPSHOT_HEADER, "1.1.2018;1;1;1")
    input_dir = deliver(POSTINGS, POSTING_HEADER, "1-1-2018;2;1;5;5")
    original_adopt = warehouse.adopt

    def fail_on_postings(table, rows):
        if table == POSTINGS:
            raise OSError("stopped")
        return original_adopt(table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse, "adopt", fail_on_postings)
        load_extracts(warehouse, input_dir)
    load_extracts(warehouse, input_dir)
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == [(jan(1), 1, 1, 1)]
    assert collect_sorted_rows(warehouse.read(POSTINGS)) == [posting_row(1, 1, 2, 5)]


def make_posting_csv_lines(overrides: dict[int, str]) -> list[str]:
    return [
        POSTING_HEADER,
        *(overrides.get(n, f"1-1-2018;{n};2;5;5") for n in range(1000)),
    ]


@pytest.mark.parametrize(
    ("damaged", "reasons"),
    [
        ({10: '"1-1-2018;10;2;5;5'}, ["unclosed_quote"]),
        (
            {
                10: '1-1-2018;10;2;5"0;5',
                11: '1-1-2018;11;2;5";5',
                999: '1-1-2018;999;2;"5;5',
            },
            [
                "credit_amount: bad_number",
                "credit_amount: bad_number",
                "unclosed_quote",
            ],
        ),
        (
            {10: '1-1-2018;10;2;"5;5', 900: '1-1-2018;900;2;5";5'},
            ["unclosed_quote", "credit_amount: bad_number"],
        ),
        (
            dict.fromkeys([10, 11], '"1-1-2018;1;2;5;5') | {12: '"x;"1";2'},
            ["unclosed_quote"] * 3,
        ),
    ],
    ids=[
        "at the start",
        "within and at the end",
        "a pair far apart",
        "equal neighbours",
    ],
)
def test_only_records_with_unbalanced_quotes_are_quarantined(
    spark, warehouse, deliver, damaged, reasons
):
    with settings(spark, SMALL_SPLITS_CONF):
        load_extracts(
            warehouse,
            deliver(POSTINGS, *make_posting_csv_lines(damaged)),
            set_aside=True,
        )
    loaded_rows = collect_sorted_rows(warehouse.read(POSTINGS), "credit_account_rk")
    assert loaded_rows == [(n,) for n in range(1000) if n not in damaged]
    quarantine_df = warehouse.read(get_quarantine_table(schema.POSTING_EXTRACT))
    expected = [(n + 2, damaged[n], reason) for n, reason in zip(damaged, reasons)]
    assert (
        collect_sorted_rows(quarantine_df, "position", "record", "reason") == expected
    )


def test_unclosed_quote_fails_strict_load(warehouse, deliver):
    overwrite_tables(warehouse, postings=[posting_row(1, 1, 2, 5)])
    with pytest.raises(RejectedFileError, match="1 in ft_posting_f.csv"):
        load_extracts(
            warehouse,
            deliver(POSTINGS, *make_posting_csv_lines({10: '"1-1-2018;1;2;5;5'})),
        )
    assert collect_sorted_rows(warehouse.read(POSTINGS)) == [posting_row(1, 1, 2, 5)]
    assert collect_sorted_rows(warehouse.runs(), "status") == [("FAILED",)]


@pytest.mark.parametrize(
    "record", ['1-1-2018;1;2;5";5', '"1-1-2018;1;2;5;5', '1;2;"a\r\nb";4;5']
)
def test_file_with_quotes_is_read_in_multiple_partitions(spark, deliver, record):
    input_dir = deliver(POSTINGS, *make_posting_csv_lines({10: record}))
    with settings(spark, SMALL_SPLITS_CONF):
        extract_file = open_extract(
            spark, f"{input_dir}/ft_posting_f.csv", schema.POSTING_EXTRACT
        )
        rows = collect_sorted_rows(
            extract_file.records.selectExpr("line_no", "record", "spark_partition_id()")
        )
    assert [text for _, text, _ in rows] == make_posting_csv_lines({10: record})[1:]
    assert len({partition_id for _, _, partition_id in rows}) >= 10


def test_snapshot_load_rewrites_only_affected_partitions(warehouse, deliver):
    overwrite_tables(
        warehouse,
        snapshots=[(jan(day), account, 1, 5) for day in (1, 2) for account in (1, 2)],
    )
    unaffected_partition = Path(warehouse.location(SNAPSHOTS), f"on_date={jan(1)}")
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in unaffected_partition.iterdir()
    }
    lines = ["2.1.2018;2;1;6", "3.1.2018;1;1;7"]
    load_extracts(warehouse, deliver(SNAPSHOTS, SNAPSHOT_HEADER, *lines))
    assert unaffected_partition.parent == Path(warehouse.location(SNAPSHOTS))
    assert {
        file: file.stat().st_mtime_ns for file in unaffected_partition.iterdir()
    } == mtimes_before
    assert [row[3] for row in collect_sorted_rows(warehouse.read(SNAPSHOTS))] == [
        5,
        5,
        5,
        6,
        7,
    ]


def test_interrupted_snapshot_upsert_changes_nothing_or_completes_on_retry(
    warehouse, monkeypatch
):
    existing_rows = [(jan(1), 1, 1, 5), (jan(1), 2, None, None), (jan(1), 3, 1, None)]
    overwrite_tables(warehouse, snapshots=existing_rows)
    incoming_rows = [
        (jan(1), 2, None, None),
        (jan(1), 3, 1, 9),
        (jan(1), 3, 1, 0),
        (jan(1), 4, 1, 1),
    ]
    column_types = {"line_no": "bigint"} | {
        field.name: field.type for field in SNAPSHOTS.fields
    }
    incoming_df = make_df(
        warehouse.spark,
        column_types,
        [(n, *row) for n, row in enumerate(incoming_rows)],
    )
    original_move_into = warehouse.files.move_into

    def raise_os_error(*args):
        raise OSError("stopped")

    def move_then_fail(path, folder):
        raise_os_error(original_move_into(path, folder))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse.files, "write_text", raise_os_error)
        upsert_snapshots(warehouse, incoming_df, jan(1))
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == existing_rows
    assert upsert_snapshots(warehouse, incoming_df, jan(1)) == (4, 1, 1, 1, 1)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse.files, "move_into", move_then_fail)
        upsert_snapshots(warehouse, incoming_df, jan(1))
    upsert_snapshots(warehouse, incoming_df, jan(1))
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == [
        *existing_rows[:2],
        *incoming_rows[2:],
    ]
