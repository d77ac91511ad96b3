"""Tests for warehouse table storage and the run log."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from ledgerspark import Books, Warehouse
from ledgerspark.errors import ConstraintError, LedgerError, MissingColumnsError
from ledgerspark.jobs import setup
from ledgerspark.queries import runs
from ledgerspark.queries.quarter_sql import WITH_MARTS
from ledgerspark.queries.reports_sql import report_ctes
from ledgerspark.runtime import scratch_path
from ledgerspark.schema import ACCOUNTS, BALANCES, SNAPSHOTS, TABLES
from ledgerspark.sources.run_log import LOAD_TASK
from tests.support import (
    make_arrow_table,
    overwrite_tables,
    make_df,
    jan,
    collect_sorted_rows,
    settings,
    fetch_sql_rows,
    version,
    write_ledger_dataset,
)


def test_create_tables_is_idempotent(warehouse):
    setup.create_tables(warehouse)
    overwrite_tables(warehouse, accounts=[version(1)])
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    setup.create_tables(warehouse)
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before
    assert all(warehouse.read(table).columns == table.columns for table in TABLES)


def test_tables_persist_as_plain_parquet_across_instances(spark, warehouse):
    overwrite_tables(warehouse, accounts=[version(1)])
    assert collect_sorted_rows(spark.read.parquet(warehouse.location(ACCOUNTS))) == [
        version(1)
    ]
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read(ACCOUNTS)) == [
        version(1)
    ]


@pytest.mark.parametrize(
    ("rows", "breach"),
    [
        ([version(2), version(2, last=5)], "repeated key"),
        ([version(2, side=None)], "missing char_type"),
        ([version(2, side="AB")], "too long char_type"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(spark, warehouse, rows, breach):
    overwrite_tables(warehouse, accounts=[version(1)])
    with pytest.raises(ConstraintError, match=f"{breach} in ds.md_account_d"):
        warehouse.replace(ACCOUNTS, make_df(spark, ACCOUNTS, rows))
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == [version(1)]


def test_uncommitted_write_is_not_visible(spark, warehouse, monkeypatch):
    overwrite_tables(warehouse, accounts=[version(1)])
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.files, "write_text", lambda path, text: None)
        overwrite_tables(warehouse, accounts=[version(2)])
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == [version(1)]
    combined_df = warehouse.read(ACCOUNTS).union(make_df(spark, ACCOUNTS, [version(3)]))
    warehouse.replace(ACCOUNTS, combined_df)
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == [version(1), version(3)]


def test_replace_days_clears_partitions_without_input_and_defaults_amounts_to_zero(
    spark, warehouse
):
    overwrite_tables(warehouse, balances=[(jan(day), 1, 5, 5) for day in (1, 2, 3)])
    keys_df = make_df(
        spark, {"on_date": "date", "account_rk": "int"}, [(jan(1), 7), (jan(1), 8)]
    )
    row_counts = warehouse.replace_days(BALANCES, keys_df, [jan(1), jan(2), jan(4)])
    assert row_counts == {jan(1): 2, jan(2): 0, jan(4): 0}
    expected = [(jan(1), 7, 0, 0), (jan(1), 8, 0, 0), (jan(3), 1, 5, 5)]
    assert collect_sorted_rows(warehouse.read(BALANCES)) == expected


def test_replace_days_writes_counts_and_clears_boundary_dates(spark, warehouse):
    days = [date.min, date(1582, 10, 10), date.max]
    rows = [(day, 1, 5, 5) for day in days]
    row_counts = warehouse.replace_days(BALANCES, make_df(spark, BALANCES, rows), days)
    assert row_counts == dict.fromkeys(days, 1)
    assert (
        collect_sorted_rows(warehouse.read(BALANCES))
        == collect_sorted_rows(warehouse.read(BALANCES, days))
        == rows
    )
    warehouse.replace_days(BALANCES, make_df(spark, BALANCES, rows[:1]), days)
    assert collect_sorted_rows(warehouse.read(BALANCES)) == rows[:1]


def test_row_counts_are_exact_when_multiple_tasks_write_one_partition(spark, warehouse):
    days = [jan(day) for day in (1, 2, 3)]
    input_df = spark.range(9001, numPartitions=23).selectExpr(
        "date_add(DATE '2018-01-01', CAST(id % 3 AS int)) AS on_date",
        "id AS account_rk",
    )
    small_partitions_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partitions_conf):
        row_counts = warehouse.replace_days(BALANCES, input_df, days)
    assert len(warehouse.read(BALANCES, days[:1]).inputFiles()) > 2
    assert row_counts == dict(zip(days, (3001, 3000, 3000)))


def test_append_ignores_temporary_files_from_aborted_write(spark, warehouse):
    overwrite_tables(warehouse, accounts=[version(1)])
    stale_task_dir = Path(
        warehouse.location(ACCOUNTS), "_temporary", "0", "task_1_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(ACCOUNTS, [version(2)]), stale_task_dir / "part-0.parquet"
    )
    warehouse.append(ACCOUNTS, make_df(spark, ACCOUNTS, [version(2)]))
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == [version(1), version(2)]


def test_create_tables_rejects_schema_mismatch(warehouse):
    warehouse.create(replace(ACCOUNTS, fields=ACCOUNTS.fields[1:]))
    with pytest.raises(LedgerError, match="other columns"):
        setup.create_tables(warehouse)


def test_failed_overwrite_preserves_all_partitions(spark, warehouse):
    existing_rows = [(jan(1), 1, 5, 5), (jan(2), 1, 5, 5)]
    overwrite_tables(warehouse, balances=existing_rows)
    input_df = make_df(spark, BALANCES, [(jan(1), 2, 6, 6), (jan(2), 2, 6, 6)])
    with pytest.raises(ConstraintError, match="day not being replaced"):
        warehouse.replace_days(BALANCES, input_df, [jan(1)])
    with pytest.raises(MissingColumnsError, match="account_rk"):
        warehouse.replace_days(BALANCES, input_df.drop("account_rk"), [jan(1), jan(2)])
    with pytest.raises(PySparkException, match="OUT_OF_RANGE"):
        overflow_df = input_df.selectExpr(
            "on_date", "account_rk", "balance_out * 1e16 AS balance_out"
        )
        warehouse.replace_days(BALANCES, overflow_df, [jan(1), jan(2)])
    assert collect_sorted_rows(warehouse.read(BALANCES)) == existing_rows


def test_working_copy_does_not_modify_source_dataset(spark, odd_books):
    books = Books(spark, odd_books)
    working_copy = books.working_copy()
    original_rows = collect_sorted_rows(books.snapshots)
    working_copy.replace_days(SNAPSHOTS, make_df(spark, SNAPSHOTS, []), [jan(0)])
    assert collect_sorted_rows(working_copy.read(SNAPSHOTS)) == [
        row for row in original_rows if row[0] != jan(0)
    ]
    assert collect_sorted_rows(books.read(SNAPSHOTS)) == original_rows


def test_working_copy_reads_date_in_gregorian_cutover_gap(spark, tmp_path):
    rows = [(date(1582, 10, 10), 1, 1, 5)]
    working_copy = Books(
        spark, write_ledger_dataset(tmp_path, {SNAPSHOTS.name: rows})
    ).working_copy()
    assert (
        collect_sorted_rows(working_copy.read(SNAPSHOTS, [date(1582, 10, 10)])) == rows
    )


def test_migration_reports_violations_without_dropping_rows(spark, warehouse):
    rows = [version(1), version(1), version(2, side="AB")]
    violations = setup.migrate_tables(
        warehouse, {ACCOUNTS: make_df(spark, ACCOUNTS, rows)}
    )
    assert {row.rule: row.breach_count for row in violations} == {
        "repeated key": 1,
        "too long char_type": 1,
    }
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == rows


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_run_log_records_start_and_final_status(warehouse):
    log_columns = ("status", "rows_loaded", "note")
    with warehouse.log.run(LOAD_TASK, "first") as run:
        in_progress_df = warehouse.runs().filter("finished_at IS NULL")
        assert collect_sorted_rows(in_progress_df, *log_columns) == [
            ("STARTED", None, "first")
        ]
        run.rows_loaded = 3
    with pytest.raises(OSError, match="disk"), warehouse.log.run(
        LOAD_TASK, "second"
    ) as run:
        run.rows_loaded = 4
        raise OSError('disk\n"полон"')
    assert collect_sorted_rows(
        warehouse.runs().filter("finished_at >= started_at"), *log_columns
    ) == [
        ("FAILED", None, 'OSError: disk\n"полон"'),
        ("SUCCESS", 3, "first"),
    ]


def test_first_day_pipeline_tasks_are_logged_in_order(spark, odd_books):
    ((turnover_count, balance_count, report_count),) = fetch_sql_rows(
        odd_books,
        f"""{WITH_MARTS}, {report_ctes("on_date = DATE '2018-01-01'")}
        SELECT (SELECT count(*) FROM turnover WHERE on_date = DATE '2018-01-01'),
               (SELECT count(*) FROM balances WHERE on_date = DATE '2018-01-01'), count(*)
        FROM report""",
    )
    log_rows = collect_sorted_rows(runs.run_log(spark, odd_books))
    assert [row[:5] for row in log_rows] == [
        (1, "fill_dm", "dm_account_turnover", "SUCCESS", turnover_count),
        (2, "fill_dm", "dm_account_balance", "SUCCESS", balance_count),
        (3, "fill_dm", "dm_f101_round", "SUCCESS", report_count),
        (4, "csv_exchange", "export_f101", "SUCCESS", report_count),
        (5, "csv_exchange", "import_f101", "FAILED", None),
    ]
    notes = [row[5] for row in log_rows]
    assert notes[:2] == ["on_date=2018-01-01"] * 2
    assert notes[2] == "report_on=2018-01-02 (period 2018-01-01-2018-01-01)"
    assert Path(notes[3]).is_file() and notes[4].startswith("FileNotFoundError")
    assert all(row[6] for row in log_rows)
