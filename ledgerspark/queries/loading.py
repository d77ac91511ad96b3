"""Queries that load the next delivery and run its pre-load checks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schema
from ledgerspark.errors import RejectedFileError
from ledgerspark.functions import money
from ledgerspark.functions.literals import is_in
from ledgerspark.jobs import loading, setup
from ledgerspark.operators.constraints import count_violations
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.plans import cleaning, delivery_review
from ledgerspark.queries.quarter import JANUARY
from ledgerspark.runtime import materialize, scratch_path
from ledgerspark.schema import EXTRACTS, POSTING_EXTRACT, Extract, Table
from ledgerspark.sources.books import Books
from ledgerspark.sources.run_log import FAILED, SUCCESS
from ledgerspark.sources.warehouse import Warehouse

_SOURCE_TABLES = (*schema.DETAIL_TABLES, schema.RUNS)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the source data and return each table's column and row counts."""
    books = Books(spark, data_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    setup.create_tables(warehouse)
    setup.migrate_tables(
        warehouse, {table: books.read(table) for table in _SOURCE_TABLES}
    )
    setup.create_tables(warehouse)

    def get_table_stats(table: Table) -> DataFrame:
        df = warehouse.runs() if table == schema.RUNS else warehouse.read(table)
        return df.selectExpr(
            f"'{table.layer}' AS schema_name",
            f"'{table.name}' AS table_name",
            f"{len(warehouse.stored_columns(table))} AS column_count",
            "count(*) AS row_count",
        )

    return union_all(map(get_table_stats, schema.TABLES))


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key, not-null and length constraint in the source tables."""
    books = Books(spark, data_dir)
    return union_all(
        count_violations(books.read(table), table) for table in _SOURCE_TABLES
    )


def load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery as is, then with invalid records quarantined, and return both results."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    folder = books.delivery()
    attempt_dfs = []
    for attempt, quarantine in enumerate((False, True), start=1):
        try:
            status, counts = SUCCESS, loading.load_extracts(
                warehouse, folder, set_aside=quarantine
            )
        except RejectedFileError:
            status, counts = FAILED, {}
        # Each DataFrame is pinned to the table generation that was current when it was created.
        attempt_dfs += [
            warehouse.read(extract.table).selectExpr(
                f"{attempt} AS attempt",
                f"'{extract.name}' AS table_name",
                f"'{status}' AS status",
                f"{counts.get(extract.name, 0)}L AS rows_loaded",
                "count(*) AS rows_stored",
            )
            for extract in EXTRACTS
        ]
    return union_all(attempt_dfs)


def _load_table(spark: SparkSession, data_dir: str, extract: Extract) -> DataFrame:
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    loading.load_table(warehouse, books.delivery([extract]), extract)
    return warehouse.read(extract.table)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the posting table with the valid incoming postings and return it."""
    return _load_table(spark, data_dir, POSTING_EXTRACT)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming snapshots and return the snapshot table."""
    return _load_table(spark, data_dir, schema.SNAPSHOT_EXTRACT)


def upsert_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming snapshots day by day and return upsert metrics for each stored day."""
    books = Books(spark, data_dir)
    warehouse = books.working_copy()
    extract = schema.SNAPSHOT_EXTRACT
    valid_df = cleaning.clean_records(books.records(extract), extract)
    valid_df = materialize(valid_df.sortWithinPartitions("on_date"), "snapshots")
    metrics = [
        (
            day,
            *loading.upsert_snapshots(
                warehouse, valid_df.filter(is_in("on_date", [day])), day
            ),
        )
        for (day,) in sorted(valid_df.select("on_date").distinct().collect())
    ]
    count_cols = ("rows_loaded", "inserted", "updated", "unchanged", "untouched")
    metrics_df = spark.createDataFrame(
        metrics, f"on_date date, {' long, '.join(count_cols)} long"
    )
    total_expr = f"{money.total('balance_out')} AS balance_total"
    stored_df = aggregate_by(
        warehouse.read(extract.table), ["on_date"], "count(*) AS keys", total_expr
    )
    return stored_df.join(metrics_df, "on_date", "left").selectExpr(
        "on_date",
        *(
            f"coalesce({name}, {'keys' if name == 'untouched' else 0}) AS {name}"
            for name in count_cols
        ),
        "balance_total",
    )


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming account versions and return the account history."""
    return _load_table(spark, data_dir, schema.ACCOUNT_EXTRACT)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming currency versions, truncating their codes, and return the table."""
    return _load_table(spark, data_dir, schema.CURRENCY_EXTRACT)


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming exchange rates and return the rate table."""
    return _load_table(spark, data_dir, schema.RATE_EXTRACT)


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the chart of accounts, preserving its manually maintained columns."""
    return _load_table(spark, data_dir, schema.CHART_EXTRACT)


def clean_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming record's validation status, and report status counts per extract."""
    books = Books(spark, data_dir)
    validated_df = union_all(
        cleaning.get_record_statuses(books.records(e), e) for e in EXTRACTS
    )
    statuses_df = materialize(validated_df, "fates")
    counts = aggregate_by(statuses_df, ["table_name", "fate"], "count(*)").collect()
    for extract in EXTRACTS:
        status_counts = Counter(
            {status: n for name, status, n in counts if name == extract.name}
        )
        loading.report_record_counts(extract.name, status_counts)
    return statuses_df


def check_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming values that violate the target schemas, for the sender to fix."""
    books = Books(spark, data_dir)
    return union_all(cleaning.find_field_errors(books.records(e), e) for e in EXTRACTS)


def repeated_extract_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the delivery. A load silently keeps the last record for each key."""
    books = Books(spark, data_dir)
    keyed_extracts = (extract for extract in EXTRACTS if extract.table.key)
    return union_all(
        delivery_review.find_duplicate_keys(books.records(e), e) for e in keyed_extracts
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that a load drops as duplicates, with the amounts dropped."""
    return delivery_review.find_duplicate_postings(
        Books(spark, data_dir).records(POSTING_EXTRACT)
    )


def clean_postings_keep_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid postings, treating duplicates as retransmissions and keeping the first."""
    records_df = Books(spark, data_dir).records(POSTING_EXTRACT)
    return cleaning.clean_records(records_df, POSTING_EXTRACT, keep_one=True)


def account_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which incoming account versions an upsert would insert, update or leave unchanged."""
    books = Books(spark, data_dir)
    extract = schema.ACCOUNT_EXTRACT
    return delivery_review.preview_upsert_changes(
        books.accounts, books.records(extract), extract
    )


def posting_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the January postings that the delivery adds or removes."""
    books = Books(spark, data_dir)
    incoming_df = cleaning.clean_records(
        books.records(POSTING_EXTRACT), POSTING_EXTRACT
    )
    return delivery_review.diff_postings(books.postings, incoming_df, JANUARY)
