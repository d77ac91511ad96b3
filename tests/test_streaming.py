"""Tests for streaming jobs under failures, restarts and late-arriving data."""

from __future__ import annotations

from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from ledgerspark import Period
from ledgerspark.jobs.marts import refresh_turnover
from ledgerspark.plans.valuation import Valuation
from ledgerspark.schema import (
    ACCOUNT_EXTRACT,
    ACCOUNTS,
    BALANCES,
    POSTING_EXTRACT,
    POSTINGS,
    RATES,
    REPORT,
    TURNOVER,
)
from ledgerspark.sources.books import INBOX, STAGING_TABLES, to_extract_records
from ledgerspark.streaming import extracts, marts, replay, reports
from ledgerspark.streaming.runner import COMPACTION_BATCHES_SETTING, MicroBatch
from tests.support import (
    DOLLAR,
    make_arrow_table,
    chart_row,
    overwrite_tables,
    make_df,
    jan,
    posting_row,
    exchange_rate_row,
    collect_sorted_rows,
    settings,
    version,
)

JANUARY = Period.month_of(jan(1))


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes rows to a landing directory and returns a stream over it."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def write_and_stream(table, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(table, rows),
                landing_dir / f"{next(file_counter)}.parquet",
            )
        reader = spark.readStream.schema(table.ddl).option("maxFilesPerTrigger", 1)
        return reader.parquet(str(landing_dir))

    return write_and_stream


@pytest.fixture
def settling_often(spark):
    with settings(spark, {COMPACTION_BATCHES_SETTING: "2"}):
        yield


def test_postings_are_applied_exactly_once_after_mid_batch_failure(
    warehouse, arrive, monkeypatch
):
    overwrite_tables(
        warehouse,
        chart=[chart_row()],
        accounts=[version(1, currency=DOLLAR)],
        rates=[exchange_rate_row(1, 31, "1.5")],
        balances=[(jan(0), 1, 100, 150)],
        turnover=[(jan(9), 1, 0, 0, 2, 3)],
    )
    one_cent_posting = posting_row(2, 1, 9, "0.01")

    def run_stream(*rows) -> list[Decimal]:
        stream_df = arrive(POSTINGS, *rows)
        query = marts.start_mart_stream(
            warehouse, stream_df, closing_of=JANUARY, report_of=JANUARY
        )
        query.awaitTermination()
        return [
            warehouse.read(TURNOVER, [jan(2)]).first().debet_amount_rub,
            warehouse.read(BALANCES, [jan(31)]).first().balance_out_rub - 153,
            warehouse.read(REPORT).first().balance_out_val - 153,
        ]

    assert run_stream(one_cent_posting) == [Decimal("0.02")] * 3

    original_amend = warehouse.amend

    def fail_on_report_amend(table, df, label):
        if table == REPORT:
            raise OSError("stopped")
        return original_amend(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(warehouse, "amend", fail_on_report_amend)
        run_stream(one_cent_posting)
    assert run_stream() == [Decimal("0.03")] * 3

    arrive(POSTINGS, posting_row(40, 1, 9, 7))
    assert run_stream(one_cent_posting) == [Decimal("0.05")] * 3


def test_late_duplicate_permanently_retracts_posting(warehouse, arrive, settling_often):
    def run_stream(*rows) -> list[int]:
        records_df = to_extract_records(arrive(STAGING_TABLES[POSTING_EXTRACT], *rows))
        extracts.start_posting_record_stream(warehouse, records_df).awaitTermination()
        return [
            line_no
            for (line_no,) in collect_sorted_rows(
                extracts.read_accepted_postings(warehouse), "line_no"
            )
        ]

    def make_record(line_no: int, amount: str, day: str = "1-1-2018") -> tuple:
        return (line_no, day, "1", "2", amount, "5")

    invalid_records = [make_record(3, "x"), make_record(4, "1", day="never")]
    assert run_stream(make_record(1, "10"), make_record(2, "11"), *invalid_records) == [
        1,
        2,
    ]
    assert run_stream(make_record(5, "+10.0"), make_record(6, "11.001")) == [2, 6]
    assert run_stream(make_record(7, "10")) == [2, 6]
    rejected_df = warehouse.read(extracts.REFUSED_POSTINGS)
    raw_values = list(make_record(3, "x")[1:])
    assert collect_sorted_rows(rejected_df.drop("batch_id")) == [
        (3, "credit_amount: bad_number", raw_values)
    ]
    assert extracts.publish_postings(warehouse) == warehouse.read(POSTINGS).count() == 2


def test_keeps_last_sent_account_version_regardless_of_arrival_order(warehouse, arrive):
    overwrite_tables(warehouse, accounts=[version(1), version(2, first=-400)])

    def run_stream(*rows) -> list[tuple]:
        records_df = to_extract_records(arrive(STAGING_TABLES[ACCOUNT_EXTRACT], *rows))
        extracts.start_account_record_stream(warehouse, records_df).awaitTermination()
        return collect_sorted_rows(
            extracts.read_account_history(warehouse), "account_rk", "currency_code"
        )

    def make_record(line_no: int, currency_code: str) -> tuple:
        return (
            line_no,
            "2018-01-01",
            "2018-12-31",
            "1",
            "10101",
            "A",
            "1",
            currency_code,
        )

    assert run_stream(make_record(-5, "new"), make_record(-4, "new")) == [
        (1, "new"),
        (2, "643"),
    ]
    assert run_stream(make_record(-9, "old"), make_record(7, "too long")) == [
        (1, "new"),
        (2, "643"),
    ]
    assert collect_sorted_rows(
        warehouse.read(extracts.REFUSED_ACCOUNTS), "line_no"
    ) == [(7,)]
    extracts.publish_accounts(warehouse)
    assert collect_sorted_rows(warehouse.read(ACCOUNTS), "currency_code") == [
        ("643",),
        ("new",),
    ]


def test_valid_revision_supersedes_older_revisions_even_when_empty(
    warehouse, arrive, settling_often
):
    def run_stream(*files) -> list[tuple]:
        reports.start_report_file_stream(
            warehouse, arrive(INBOX, *files)
        ).awaitTermination()
        return collect_sorted_rows(
            reports.read_branch_reports(warehouse), "file_id", "ledger_account"
        )

    def make_report_file(file_id: int, *ledgers: str) -> tuple:
        lines = [
            f"2017-01-01,2017-01-31,A,{ledger},A" + ",0" * 12 for ledger in ledgers
        ]
        return (
            file_id,
            1,
            "f101_201701.csv",
            None,
            "\n".join(["header", *lines]).encode(),
        )

    assert run_stream(
        make_report_file(1, "a", "b"),
        make_report_file(2, "a"),
        make_report_file(9, "a", "a"),
    ) == [(2, "a")]
    assert run_stream(make_report_file(5)) == []
    assert run_stream(make_report_file(4, "late")) == []
    rejected_df = warehouse.read(reports.REJECTED_REPORTS)
    assert collect_sorted_rows(rejected_df, "file_id", "verdict") == [
        (9, "repeated_key")
    ]


def test_overflow_raises_only_while_total_is_out_of_range(
    warehouse, arrive, settling_often
):
    overwrite_tables(warehouse, chart=[chart_row()], accounts=[version(1)])

    def run_stream(*batches: list[int]) -> None:
        for amounts in batches:
            stream_df = arrive(
                POSTINGS, *(posting_row(2, 1, 9, amount) for amount in amounts)
            )
        query = marts.start_mart_stream(
            warehouse, stream_df, closing_of=JANUARY, report_of=JANUARY
        )
        query.awaitTermination()

    large_amount = 6 * 10**15
    run_stream([large_amount, large_amount], [large_amount])
    with pytest.raises(PySparkException, match="debet_amount overflows"):
        warehouse.read(TURNOVER).collect()
    run_stream([-large_amount, -large_amount], [-large_amount, 1])
    assert collect_sorted_rows(warehouse.read(TURNOVER)) == [(jan(2), 1, 0, 0, 1, 1)]
    assert collect_sorted_rows(warehouse.read(BALANCES)) == [(jan(31), 1, 1, 1)]
    assert collect_sorted_rows(
        warehouse.read(REPORT), "turn_deb_total", "balance_out_total"
    ) == [(1, 1)]


def test_batch_refresh_overwrites_streamed_data_for_requested_days_only(
    spark, warehouse, arrive
):
    overwrite_tables(
        warehouse, accounts=[version(1)], postings=[posting_row(2, 1, 9, 7)]
    )
    stream_df = arrive(POSTINGS, posting_row(1, 1, 9, 5), posting_row(2, 1, 9, 5))
    marts.start_mart_stream(warehouse, stream_df).awaitTermination()
    refresh_turnover(warehouse, [jan(2)])
    for turnover_df in (
        warehouse.read(TURNOVER),
        spark.read.parquet(warehouse.location(TURNOVER)),
    ):
        assert collect_sorted_rows(turnover_df, "on_date", "debet_amount") == [
            (jan(1), 5),
            (jan(2), 7),
        ]


def test_restart_with_changed_accounts_recomputes_balances(warehouse, arrive):
    for accounts in ([version(1), version(2)], [version(1), version(2, last=5)]):
        overwrite_tables(warehouse, accounts=accounts)
        stream_df = arrive(POSTINGS, posting_row(2, 1, 2, 5))
        marts.start_mart_stream(
            warehouse, stream_df, closing_of=JANUARY
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(BALANCES)) == [(jan(31), 1, 10, 10)]


REPORT_FILE = b"header\n2017-01-01,2017-01-31,A,10101,A" + b",0" * 12

# Stream name -> (input table, factory for the n-th synthetic row, number of tables each row updates).
STREAM_SOURCES = {
    "postings": (POSTINGS, lambda n: posting_row(n % 2 + 1, n, -1, 5), 2),
    "posting records": (
        STAGING_TABLES[POSTING_EXTRACT],
        lambda n: (n, "1-1-2018", str(n), "2", "5", "5"),
        1,
    ),
    "account records": (
        STAGING_TABLES[ACCOUNT_EXTRACT],
        lambda n: (n, "2018-01-01", "2018-12-31", str(n), "10101", "A", "1", "643"),
        1,
    ),
    "report files": (INBOX, lambda n: (n, n, "f101_201701.csv", None, REPORT_FILE), 1),
}


@pytest.mark.parametrize("feed", STREAM_SOURCES)
def test_small_incremental_batch_has_no_write_amplification(warehouse, arrive, feed):
    overwrite_tables(warehouse, accounts=[version(n) for n in range(1000)])
    table, make_row, num_updated_tables = STREAM_SOURCES[feed]
    start_stream = {
        "postings": lambda df: marts.start_mart_stream(
            warehouse, df, closing_of=JANUARY
        ),
        "posting records": lambda raw_df: extracts.start_posting_record_stream(
            warehouse, to_extract_records(raw_df)
        ),
        "account records": lambda raw_df: extracts.start_account_record_stream(
            warehouse, to_extract_records(raw_df)
        ),
        "report files": lambda df: reports.start_report_file_stream(warehouse, df),
    }[feed]
    start_stream(arrive(table, *map(make_row, range(990)))).awaitTermination()
    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    start_stream(arrive(table, *map(make_row, range(990, 1000)))).awaitTermination()
    files_after = set(Path(warehouse.root).rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 10 * num_updated_tables
    )


def test_replay_respects_max_rows_per_file(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(replay, "MAX_FILE_ROWS", 10)
    monkeypatch.setattr(replay, "scratch_path", lambda *_: str(tmp_path / "replay"))
    replay.replay_as_stream(spark.range(360, numPartitions=1))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("replay/*.parquet")
    ]
    assert row_counts == [10] * 36


def test_raw_values_are_cached_only_for_invalid_records(spark, warehouse, monkeypatch):
    # Synthetic records; the second has a deliberately unparseable amount.
    raw_records = [
        (1, "1-1-2018", "1", "2", "5", "5"),
        (2, "1-1-2018", "1", "2", "five", "5"),
    ]
    cached_rows, original_cached = [], extracts.cached

    def capture_cached_rows(df):
        cached_rows.extend(collect_sorted_rows(df, "line_no", "field_values"))
        return original_cached(df)

    monkeypatch.setattr(extracts, "cached", capture_cached_rows)
    records_df = to_extract_records(
        make_df(spark, STAGING_TABLES[POSTING_EXTRACT], raw_records)
    )
    extracts.start_posting_record_stream(
        warehouse, replay.replay_as_stream(records_df, 1)
    ).awaitTermination()
    assert cached_rows == [(1, None), (2, list(raw_records[1][1:]))]
    assert collect_sorted_rows(
        extracts.read_accepted_postings(warehouse), "line_no"
    ) == [(1,)]


def test_large_batch_updates_only_affected_keys_with_one_movement_per_span(
    spark, warehouse, no_broadcasts
):
    accounts_df = make_df(spark, ACCOUNTS, [version(1), version(2)])
    rates_df = make_df(spark, RATES, [])
    days = (1, 2, 3)
    posting_batches = [
        [posting_row(1, 1, 2, 5)],
        [posting_row(1, 1, 9, 1)],
        [posting_row(day, 1, 9, 10) for day in days],
    ]
    for batch_id, rows in enumerate(posting_batches):
        batch = MicroBatch(
            "postings", batch_id, make_df(spark, POSTINGS, rows), warehouse
        )
        delta_df = marts._add_turnover(batch, accounts_df, rates_df)
    assert collect_sorted_rows(delta_df, *TURNOVER.key, "debet_amount") == [
        (jan(day), 1, 10) for day in days
    ]
    stored_rows = collect_sorted_rows(
        warehouse.read(TURNOVER), "account_rk", "debet_amount"
    )
    assert stored_rows == [(1, 10), (1, 10), (1, 16), (2, 0)]
    period = Period(jan(2), jan(31))
    movements_df = marts._build_movements(
        warehouse, delta_df, period, Valuation.over(period, accounts_df, rates_df)
    )
    assert collect_sorted_rows(
        movements_df.filter("moved IS NOT NULL"), "account_rk", "moved"
    ) == [(1, 20)]
