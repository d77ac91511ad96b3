"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from ledgerspark import Books, Period
from ledgerspark.operators.constraints import enforce_constraints
from ledgerspark.operators.joins import BROADCAST_ROWS_SETTING
from ledgerspark.plans import balances, cleaning, posting_audit
from ledgerspark.plans.turnover import compute_daily_turnover, aggregate_legs
from ledgerspark.plans.valuation import Valuation, convert_postings_to_rub
from ledgerspark.queries import analysis, audit, inbox, loading, marts, models, reports
from ledgerspark.queries.quarter import JANUARY, PlannedMarts
from ledgerspark.schema import (
    ACCOUNTS,
    BALANCES,
    POSTING_EXTRACT,
    POSTINGS,
    RATES,
    TURNOVER,
)
from tests.support import (
    DOLLAR,
    overwrite_tables,
    make_df,
    jan,
    posting_row,
    exchange_rate_row,
    collect_sorted_rows,
    settings,
    version,
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        loading.posting_reload_diff,
        marts.daily_rates,
        marts.valued_posting_legs,
        reports.f101_month_to_date,
        reports.f101_rollup,
        inbox.check_deliveries,
        inbox.f101_revision_diff,
        audit.double_entry_check,
        audit.reversal_matches,
        audit.snapshot_reconciliation,
        audit.compact_account_versions,
        analysis.account_statement,
        analysis.currency_position,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, odd_books, query
):
    plan = get_physical_plan(query(spark, odd_books))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_audit_sample_sorts_only_daily_totals_in_single_partition(spark, odd_books):
    plan = get_physical_plan(audit.monetary_unit_sample(spark, odd_books))
    exchange_children = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert exchange_children and all(
        "HashAggregate" in child for child in exchange_children
    )
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_aggregate_legs_uses_predicate_pushdown_and_partial_aggregation(
    spark, odd_books
):
    postings_df = Books(spark, odd_books).postings.where(
        Period.day(jan(18)).covers("oper_date")
    )
    post_shuffle, _, pre_shuffle = get_physical_plan(
        aggregate_legs(postings_df)
    ).partition("Exchange")
    assert (
        "partial_sum" in pre_shuffle
        and "Exchange" not in pre_shuffle
        and "partial" not in post_shuffle
    )
    assert pre_shuffle.count("GreaterThanOrEqual(oper_date,2018-01-18)") == 2


def test_balance_key_constraint_adds_no_shuffle(spark, odd_books):
    df = balances.explode_daily_balances(
        PlannedMarts.of(Books(spark, odd_books), JANUARY).spans()
    )
    assert get_physical_plan(enforce_constraints(df, BALANCES)).count(
        "Exchange"
    ) == get_physical_plan(df).count("Exchange")


def test_validated_turnover_shuffles_twice_when_accounts_exceed_broadcast_limit(spark):
    accounts_df = make_df(spark, ACCOUNTS, [version(account) for account in range(100)])
    postings_df = make_df(spark, POSTINGS, [posting_row(1, 1, 2, 5)])
    rates_df = make_df(spark, RATES, [exchange_rate_row(1, 31, 2)])
    broadcast_conf = {
        BROADCAST_ROWS_SETTING: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf):
        valuation = Valuation.over(JANUARY, accounts_df, rates_df).stored()
        plan = get_physical_plan(
            enforce_constraints(
                compute_daily_turnover(postings_df, valuation), TURNOVER, ["month"]
            )
        )
    assert "SortMergeJoin" in plan and "row_number" in plan
    # The third shuffle is on the accounts side of the join.
    assert plan.count("Exchange hashpartitioning") == 3


def test_outlier_date_adds_no_lookup_rows_for_other_accounts(spark):
    accounts_df = make_df(
        spark, ACCOUNTS, [version(account, last=9999) for account in range(100)]
    )
    postings_df = make_df(
        spark, POSTINGS, [posting_row(1, 1, 2, 5), posting_row(5000, 3, 3, 5)]
    )
    spans_df = Valuation.for_postings(
        postings_df, accounts_df, make_df(spark, RATES, [])
    ).accounts.rows
    assert sorted(row.account_rk for row in spans_df.collect()) == [1, 2, 3]


@pytest.mark.parametrize(
    ("query", "parses"),
    [
        (inbox.f101_file_identities, 1),
        (inbox.consolidated_branch_f101, 1),
        (inbox.f101_revision_diff, 0),
    ],
)
def test_report_files_are_parsed_once_or_read_from_materialized_result(
    spark, odd_books, query, parses
):
    assert get_physical_plan(query(spark, odd_books)).count("content:binary") == parses


def test_top_accounts_applies_window_group_limit_before_shuffle(spark, odd_books):
    plan = get_physical_plan(analysis.top_accounts_by_turnover(spark, odd_books))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_raw_amount_is_parsed_once(spark, odd_books):
    cleaned_df = cleaning.clean_records(
        Books(spark, odd_books).records(POSTING_EXTRACT), POSTING_EXTRACT
    )
    assert (
        len(re.findall(r"try_cast\(debet_amount", get_physical_plan(cleaned_df))) == 1
    )


def test_read_by_date_prunes_partitions(warehouse):
    overwrite_tables(
        warehouse, postings=[posting_row(day, 1, 2, 5) for day in (1, 2, 3)]
    )
    (file,) = warehouse.read(POSTINGS, [jan(2), jan(9)]).inputFiles()
    assert "oper_date=2018-01-02" in file


def test_balance_intervals_last_stage_has_one_sort_and_no_aggregate(spark, odd_books):
    last_stage = get_physical_plan(
        analysis.balance_intervals(spark, odd_books)
    ).partition("Exchange")[0]
    assert last_stage.count("Sort [") == 1 and "Aggregate" not in last_stage


def test_postings_spanning_multiple_months_do_not_force_shuffle_join(spark):
    renumbered_version = version(0, first=41, last=45, ledger="20202")
    accounts_df = make_df(
        spark, ACCOUNTS, [renumbered_version, *map(version, range(100))]
    )
    posting_rows = [
        posting_row(day, account, 0, 5)
        for day in (9, 42, 70)
        for account in range(1, 100)
    ]
    postings_df = make_df(spark, POSTINGS, posting_rows)
    with settings(spark, {BROADCAST_ROWS_SETTING: "150"}):
        valuation = Valuation.for_postings(
            postings_df, accounts_df, make_df(spark, RATES, [])
        )
        converted_df = convert_postings_to_rub(postings_df, valuation)
        assert "SortMergeJoin" not in get_physical_plan(converted_df)
    assert collect_sorted_rows(
        converted_df.select("oper_date", "debet_ledger", "credit_ledger").distinct()
    ) == [
        (jan(9), "10101", "10101"),
        (jan(42), "10101", "20202"),
        (jan(70), "10101", "10101"),
    ]


def test_currency_conversion_runs_after_shuffle_join(spark):
    accounts_df = make_df(
        spark, ACCOUNTS, [version(0, currency=DOLLAR), *map(version, range(1, 100))]
    )
    postings_df = make_df(
        spark, POSTINGS, [posting_row(1, 0, account, 5) for account in range(1, 101)]
    )
    rates_df = make_df(spark, RATES, [exchange_rate_row(1, 31, 2)])
    with settings(spark, {BROADCAST_ROWS_SETTING: "50"}):
        converted_df = convert_postings_to_rub(
            postings_df, Valuation.for_postings(postings_df, accounts_df, rates_df)
        )
        audit_df = posting_audit.check_double_entry(converted_df)
        join_subplan = get_physical_plan(audit_df).partition("SortMergeJoin")[2]
    assert join_subplan and "debet_rub" not in join_subplan
    assert collect_sorted_rows(audit_df) == [(jan(1), 100, 1, 99, 990, 495, 495)]


def test_account_pair_join_shuffles_postings_without_derived_columns(spark, odd_books):
    plan = get_physical_plan(models.posting_anomaly_scores(spark, odd_books))
    join_subplan = plan.partition("SortMergeJoin [debet_account_rk")[2]
    assert join_subplan and not re.search(r"\b(size|day_kind)#", join_subplan)


def test_high_volume_months_are_converted_without_materializing_posting_accounts(
    spark, tmp_path
):
    versions = [
        version(0, first=41, last=45, currency=DOLLAR),
        *map(version, range(100)),
    ]
    posting_rows = [
        posting_row(day, account, 0, 5)
        for day in (9, 42, 70)
        for account in range(1, 101)
    ]
    accounts_df = make_df(spark, ACCOUNTS, versions)
    postings_df = make_df(spark, POSTINGS, posting_rows * 2)
    rates_df = make_df(spark, RATES, [exchange_rate_row(1, 90, 2)])
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(
            spark,
            {BROADCAST_ROWS_SETTING: "150", "spark.checkpoint.dir": str(tmp_path)},
        ),
    ):
        converted_df = convert_postings_to_rub(
            postings_df, Valuation.for_postings(postings_df, accounts_df, rates_df)
        )
    assert collect_sorted_rows(posting_audit.check_double_entry(converted_df)) == [
        (jan(9), 200, 2, 0, 990, 990, 0),
        (jan(42), 200, 2, 198, 990, 1980, -990),
        (jan(70), 200, 2, 0, 990, 990, 0),
    ]
    # One span per account, plus two for the account whose currency changes.
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 102
    )


def test_outlier_date_with_high_volume_month_adds_only_its_own_accounts(spark):
    accounts_df = make_df(
        spark, ACCOUNTS, [version(account, last=9999) for account in range(5)]
    )
    postings_df = make_df(
        spark, POSTINGS, [posting_row(1, 1, 2, 5)] * 6 + [posting_row(5000, 3, 3, 5)]
    )
    spans_df = Valuation.for_postings(
        postings_df, accounts_df, make_df(spark, RATES, [])
    ).accounts.rows
    outlier_row = (jan(5000).replace(day=1), 3)
    assert collect_sorted_rows(spans_df, "month", "account_rk") == [
        *((jan(1), n) for n in range(5)),
        outlier_row,
    ]
