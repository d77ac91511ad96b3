"""Tests for the full inbox load and the nightly incremental load, using synthetic files."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from ledgerspark import Period, schema
from ledgerspark.jobs import marts, nightly
from ledgerspark.jobs.deliveries import load_inbox
from ledgerspark.jobs.loading import get_quarantine_table
from ledgerspark.schema import BALANCES, POSTINGS, SNAPSHOTS
from ledgerspark.sources.books import ARRIVALS, INBOX
from tests.support import (
    overwrite_tables,
    make_df,
    jan,
    posting_row,
    collect_sorted_rows,
    version,
)


def test_deliveries_load_in_order_and_failures_leave_tables_unchanged(spark, warehouse):
    overwrite_tables(
        warehouse, snapshots=[(jan(1), 1, 1, 5)], postings=[posting_row(1, 1, 2, 5)] * 3
    )
    snapshot_header, posting_header = (
        ";".join(table.columns) for table in (SNAPSHOTS, POSTINGS)
    )
    file_specs = [
        (
            4,
            SNAPSHOTS,
            f"{snapshot_header};Note\n1.1.2018;2;1;40;a\n1.1.2018;2;1;40;б\n1.1.2018;4;1;4",
        ),
        (1, SNAPSHOTS, "replaced by the next\nfile"),
        (1, SNAPSHOTS, f"{snapshot_header}\n1.1.2018;1;1;10\n1.1.2018;2;1;20"),
        (1, POSTINGS, f"{posting_header}\n1-1-2018;1;2;6;6\n1-1-2018;1;2;7;7"),
        (2, SNAPSHOTS, f"{snapshot_header}\n1.1.2018;3;1;30"),
        (
            2,
            POSTINGS,
            f"{posting_header}\n1-1-2018;1;2;8;8\n\n1-1-2018;1;2;+8;8;surplus",
        ),
        (3, POSTINGS, "oper_date\n1-1-2018"),
        (4, POSTINGS, f"{posting_header}\n2-1-2018;2;1;9;9\nnever;1;1;1;1"),
        (5, POSTINGS, f"{posting_header}\n3-1-2018;1;1;1;1\n3-1-2018;1;1;1;1.0"),
    ]
    files = [
        (file_id, delivery_id, f"{table.name}.csv", None, text.encode("cp1251"))
        for file_id, (delivery_id, table, text) in enumerate(file_specs)
    ]
    results = collect_sorted_rows(load_inbox(warehouse, make_df(spark, INBOX, files)))
    assert len(results) == 30
    assert [row[2:] for row in results if row[1] == SNAPSHOTS.name] == [
        ("SUCCESS", 2, 2, 1),
        ("FAILED", 0, 2, 0),
        ("FAILED", 0, 2, 0),
        ("SUCCESS", 3, 3, 2),
        ("SUCCESS", 0, 3, 0),
    ]
    posting_counts = [row[3:] for row in results if row[1] == POSTINGS.name]
    assert posting_counts == [(2, 2, 0), (0, 2, 0), (0, 2, 0), (1, 1, 1), (0, 1, 0)]
    stored_balances = collect_sorted_rows(
        warehouse.read(SNAPSHOTS), "account_rk", "balance_out"
    )
    assert stored_balances == [(1, 10), (2, 40), (4, 4)]
    assert collect_sorted_rows(warehouse.read(POSTINGS)) == [posting_row(2, 1, 2, 9)]
    quarantined_df = warehouse.read(get_quarantine_table(schema.POSTING_EXTRACT)).join(
        warehouse.runs(), "run_id"
    )
    assert collect_sorted_rows(
        quarantined_df, "note", "position", "reason", "record"
    ) == [
        (
            "delivery_id=2; 1 invalid records",
            2,
            "surplus_fields",
            "1-1-2018;1;2;+8;8;surplus",
        )
    ]
    loaded_counts = [
        count
        for _, count in collect_sorted_rows(warehouse.runs(), "note", "rows_loaded")
    ]
    assert loaded_counts == [4, None, None, 4, 0]


def test_nightly_load_ingests_exactly_once_and_reports_late_postings(
    spark, warehouse, monkeypatch
):
    overwrite_tables(
        warehouse, accounts=[version(1)], balances=[(jan(0), 1, 1000, 1000)]
    )
    arrival_specs = [(1, 1, 1), (1, 1, 1), (4, 3, 10), (4, 2, 100), (5, 5, 7)]
    arrivals_df = make_df(
        spark,
        ARRIVALS,
        (
            (
                arrival_id,
                datetime(2018, 1, arrival_day, 23, 59, tzinfo=UTC),
                *posting_row(posting_day, 1, 9, amount),
            )
            for arrival_id, (arrival_day, posting_day, amount) in enumerate(
                arrival_specs
            )
        ),
    )
    assert nightly.run_nightly_load(warehouse, arrivals_df, jan(3), look_back=1) == 0
    original_append_once = warehouse.append_once

    def fail_on_postings_append(table, df, label):
        if table == POSTINGS and label == "2":
            raise OSError("stopped")
        original_append_once(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse, "append_once", fail_on_postings_append)
        nightly.run_nightly_load(warehouse, arrivals_df, jan(4), look_back=1)
    nightly.run_nightly_load(warehouse, arrivals_df, jan(4), look_back=1)
    assert collect_sorted_rows(warehouse.read(POSTINGS), "debet_amount") == [
        (1,),
        (1,),
        (10,),
        (100,),
    ]
    assert [row[2] for row in collect_sorted_rows(warehouse.read(BALANCES))] == [
        1000,
        1002,
        1002,
        1012,
        1012,
    ]
    assert collect_sorted_rows(
        nightly.get_late_postings(warehouse), "arrival_id", "night"
    ) == [(3, jan(4))]


def test_new_arrivals_are_found_without_shuffling_the_journal(spark):
    old_ids = [-(2**63), -64, 0, 62, 64, 10**15]
    new_ids = [-65, -1, 1, 63, 63, 2**63 - 1, None]
    journal_df, ingested_df = (
        make_df(spark, {"arrival_id": "bigint"}, zip(ids))
        for ids in (old_ids + new_ids, [*old_ids, 0, 7])
    )
    result_df = nightly._filter_new_arrivals(journal_df, ingested_df)
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(result_df) == list(zip(new_ids))


def test_daily_balances_are_written_without_a_rebalance_shuffle(
    spark, warehouse, monkeypatch
):
    overwrite_tables(warehouse, accounts=[version(1)], balances=[(jan(0), 1, 7, 7)])
    df_class = type(spark.range(0))
    hints, original_hint = [], df_class.hint

    def record_hint(df, name, *args):
        hints.append(name)
        return original_hint(df, name, *args)

    monkeypatch.setattr(df_class, "hint", record_hint)
    assert marts.refresh_balances(warehouse, Period(jan(1), jan(2))) == {
        jan(1): 1,
        jan(2): 1,
    }
    assert "rebalance" not in hints
