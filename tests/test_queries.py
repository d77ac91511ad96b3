"""Tests that compare each query with its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerspark.queries import (
    analysis,
    analysis_sql,
    audit,
    audit_sql,
    inbox,
    inbox_sql,
    loading,
    loading_sql,
    marts,
    marts_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)
from tests.result_columns import RESULT_SCHEMAS
from tests.support import assert_same_rows, run_sql, fetch_sql_rows

REFERENCE_SQL = {
    loading.load_extracts: loading_sql.LOAD_ATTEMPTS,
    loading.load_postings: loading_sql.LOADED_POSTINGS,
    loading.load_balances: loading_sql.LOADED_SNAPSHOTS,
    loading.upsert_snapshot_days: loading_sql.SNAPSHOT_DAY_COUNTS,
    loading.load_accounts: loading_sql.LOADED_ACCOUNTS,
    loading.load_currencies: loading_sql.LOADED_CURRENCIES,
    loading.load_rates: loading_sql.LOADED_RATES,
    loading.load_ledger: loading_sql.LOADED_CHART,
    loading.clean_extracts: loading_sql.RECORD_FATES,
    loading.create_warehouse: loading_sql.TABLE_SIZES,
    loading.check_stored_constraints: loading_sql.CONSTRAINT_BREACHES,
    loading.check_extract_columns: loading_sql.FIELD_PROBLEMS,
    loading.repeated_extract_keys: loading_sql.REPEATED_KEYS,
    loading.duplicate_postings: loading_sql.DUPLICATE_POSTINGS,
    loading.clean_postings_keep_one: loading_sql.FIRST_POSTING_COPIES,
    loading.account_upsert_changes: loading_sql.ACCOUNT_CHANGES,
    loading.posting_reload_diff: loading_sql.POSTING_DIFFERENCES,
    marts.account_turnover: marts_sql.DAY_TURNOVER,
    marts.opening_balance: marts_sql.OPENING_BALANCES,
    marts.account_balance: marts_sql.FIRST_DAY_BALANCES,
    marts.backfill_marts: marts_sql.JANUARY_MARTS,
    marts.nightly_marts: marts_sql.NIGHTLY_MARTS,
    marts.late_posting_profile: marts_sql.LATENESS_PROFILE,
    marts.restate_marts: marts_sql.RESTATED_BALANCES,
    marts.replace_turnover_days: marts_sql.CORRECTED_TURNOVER,
    marts.reseed_opening_balance: marts_sql.RESEEDED_BALANCES,
    marts.daily_rates: marts_sql.DAILY_RATES,
    marts.valued_posting_legs: marts_sql.VALUED_LEGS,
    marts.accounts_in_force: marts_sql.OPEN_ACCOUNTS,
    reports.f101_report: reports_sql.JANUARY_REPORT,
    reports.f101_quarter: reports_sql.QUARTER_REPORTS,
    reports.export_f101: reports_sql.EXPORTED_LINES,
    reports.month_end_close: reports_sql.CLOSED_JANUARY_REPORT,
    reports.f101_account_lines: reports_sql.ACCOUNT_LINES,
    reports.f101_month_to_date: reports_sql.MONTH_TO_DATE_REPORTS,
    reports.f101_rollup: reports_sql.REPORT_SUBTOTALS,
    reports.f101_rollforward_breaks: reports_sql.ROLLFORWARD_BREAKS,
    inbox.check_f101_files: inbox_sql.REPORT_VERDICTS,
    inbox.f101_file_identities: inbox_sql.BROKEN_IDENTITIES,
    inbox.f101_revision_diff: inbox_sql.REVISION_CHANGES,
    inbox.consolidated_branch_f101: inbox_sql.CONSOLIDATED_REPORT,
    inbox.import_f101: inbox_sql.LAST_VALID_REPORT,
    audit.double_entry_check: audit_sql.DOUBLE_ENTRY,
    audit.dropped_legs: audit_sql.DROPPED_LEGS,
    audit.check_turnover_constraints: audit_sql.TURNOVER_BREACHES,
    audit.rate_fallback_exposure: audit_sql.RATE_FALLBACKS,
    audit.rate_spike_exposure: audit_sql.RATE_SPIKES,
    audit.reversal_matches: audit_sql.REVERSALS,
    audit.monetary_unit_sample: audit_sql.MONETARY_UNIT_SAMPLE,
    audit.snapshot_reconciliation: audit_sql.SNAPSHOT_RECONCILIATION,
    audit.account_version_audit: audit_sql.VERSION_ISSUES,
    audit.account_reference_audit: audit_sql.REFERENCE_ISSUES,
    audit.compact_account_versions: audit_sql.COMPACT_VERSIONS,
    analysis.monthly_account_turnover: analysis_sql.MONTHLY_TURNOVER,
    analysis.top_accounts_by_turnover: analysis_sql.TOP_ACCOUNTS,
    analysis.ledger_correspondence: analysis_sql.LEDGER_CORRESPONDENCE,
    analysis.account_statement: analysis_sql.ACCOUNT_STATEMENTS,
    analysis.currency_position: analysis_sql.CURRENCY_POSITION,
    analysis.average_daily_balance: analysis_sql.AVERAGE_DAILY_BALANCES,
    analysis.negative_balance_spells: analysis_sql.NEGATIVE_SPELLS,
    analysis.balance_intervals: analysis_sql.BALANCE_INTERVALS,
    analysis.fx_revaluation: analysis_sql.FX_REVALUATION,
    analysis.dormant_accounts: analysis_sql.DORMANT_ACCOUNTS,
    runs.stale_mart_days: runs_sql.MART_DAY_STATES,
    runs.run_log_summary: runs_sql.RUN_SUMMARY,
    streams.stream_turnover: streams_sql.ALL_TURNOVER,
    streams.stream_account_balances: streams_sql.CLOSING_BALANCES,
    streams.stream_f101: streams_sql.FINAL_JANUARY_REPORT,
    streams.stream_clean_postings: streams_sql.ACCEPTED_POSTINGS,
    streams.stream_account_upserts: streams_sql.ACCOUNT_HISTORY,
    streams.stream_f101_imports: streams_sql.LATEST_BRANCH_REPORTS,
    models.trace_unknown_funds: models_sql.UNKNOWN_FUNDS,
    models.unusual_debits: models_sql.UNUSUAL_DEBITS,
}


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module", params=["sample_books", "odd_books", "empty_books"])
def results(request, spark):
    """Run the selected queries on one dataset concurrently, since they mostly block on Spark."""
    data_dir = request.getfixturevalue(request.param)
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    queries = [
        c.params["query"]
        for c in callspecs
        if c and c.params.get("results") == request.param
    ]

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return data_dir, {query: pool.submit(run_query, query) for query in queries}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(results, query):
    data_dir, futures = results
    dtypes, rows = futures[query].result()
    expected_columns, expected_rows = run_sql(data_dir, REFERENCE_SQL[query])
    assert [name for name, _ in dtypes] == expected_columns
    assert ", ".join(map(" ".join, dtypes)) == RESULT_SCHEMAS[query.__name__]
    assert_same_rows(rows, expected_rows)


QUERIES_WITHOUT_SQL = [
    query
    for module in (inbox, models, runs)
    for name, query in vars(module).items()
    if name in RESULT_SCHEMAS and query not in REFERENCE_SQL
]


@pytest.mark.parametrize("results", ["empty_books"], indirect=True)
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=name_of)
def test_query_without_reference_sql_has_expected_schema(results, query):
    dtypes, _ = results[1][query].result()
    assert ", ".join(map(" ".join, dtypes)) == RESULT_SCHEMAS[query.__name__]


def test_schema_checks_cover_all_queries():
    assert set(map(name_of, [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL])) == set(
        RESULT_SCHEMAS
    )


@pytest.mark.parametrize(
    "query",
    [
        marts.valued_posting_legs,
        marts.accounts_in_force,
        reports.f101_report,
        audit.double_entry_check,
        audit.account_reference_audit,
        models.trace_unknown_funds,
        models.unusual_debits,
    ],
    ids=name_of,
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, odd_books, no_broadcasts, query
):
    assert_same_rows(
        query(spark, odd_books).collect(),
        fetch_sql_rows(odd_books, REFERENCE_SQL[query]),
    )
