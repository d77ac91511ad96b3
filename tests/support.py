"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerspark import Warehouse, schema
from ledgerspark.functions.money import ACTIVE
from ledgerspark.runtime import run_in_parallel
from ledgerspark.schema import Field, Table
from ledgerspark.sources.books import ARRIVALS, INBOX, STAGED_LOOKUPS, STAGING_TABLES

INGESTION_TABLES = (*STAGING_TABLES.values(), STAGED_LOOKUPS, INBOX, ARRIVALS)
LEDGER_TABLES = (*schema.DETAIL_TABLES, schema.RUNS, *INGESTION_TABLES)
ROUBLE, DOLLAR = 1, 2

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    schema.MONEY: pa.decimal128(18, 2),
    schema.LEG_VALUE: pa.decimal128(28, 2),
    schema.RATE: pa.decimal128(18, 8),
    schema.FIGURE: pa.decimal128(23, 8),
}


def jan(day: int) -> date:
    """Return the given day of 2018: ``jan(0)`` is 2017-12-31 and ``jan(32)`` is 2018-02-01."""
    return date.fromordinal(date(2017, 12, 31).toordinal() + day)


def version(
    account, first=1, last=90, side=ACTIVE, currency=ROUBLE, ledger="10101"
) -> tuple:
    """Build an account version row, effective between two :func:`jan` day numbers."""
    currency_code = "643" if currency == ROUBLE else "840"
    return (
        jan(first),
        jan(last),
        account,
        f"{ledger}{account:015}",
        side,
        currency,
        currency_code,
    )


def posting_row(day, debit_account, credit_account, amount) -> tuple:
    """Build a posting row with the same amount on both legs."""
    return (jan(day), credit_account, debit_account, amount, amount)


def exchange_rate_row(first, last, value) -> tuple:
    """Build a USD exchange rate row, effective between two :func:`jan` day numbers."""
    return (jan(first), None if last is None else jan(last), DOLLAR, value, "840")


def chart_row(ledger_account=10101, chapter="A", start=-100, **overrides) -> dict:
    """Build a chart of accounts row."""
    return {
        "ledger_account": ledger_account,
        "chapter": chapter,
        "start_date": jan(start),
        **overrides,
    }


def make_arrow_table(table: Table, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from sequences or mappings. Decimals may be given as strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]

    def build_column(field: Field) -> pa.Array:
        values = [row.get(field.name) for row in records]
        if field.type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[field.type])

    return pa.table({field.name: build_column(field) for field in table.fields})


def make_df(
    spark: SparkSession, table: Table | Mapping[str, str], rows: Iterable
) -> DataFrame:
    """Build a DataFrame using a table's schema or a mapping of column names to types."""
    if not isinstance(table, Table):
        table = Table("test", "rows", tuple(Field(*column) for column in table.items()))
    return spark.createDataFrame(make_arrow_table(table, rows))


def overwrite_tables(warehouse: Warehouse, **tables: Iterable) -> None:
    """Overwrite tables, keyed by their lowercased constant names in :mod:`ledgerspark.schema`."""

    def make_write_task(table: Table, rows: Iterable):
        return lambda: warehouse.adopt(table, make_df(warehouse.spark, table, rows))

    tasks = (
        make_write_task(getattr(schema, name.upper()), rows)
        for name, rows in tables.items()
    )
    run_in_parallel(warehouse.spark, *tasks)


def write_ledger_dataset(
    output_dir: Path, rows_by_table: Mapping[str, Iterable]
) -> str:
    """Write a ledger dataset as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table in LEDGER_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def run_sql(dataset_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a ledger dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in LEDGER_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{dataset_dir}/{table.name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(dataset_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against a ledger dataset and return the rows."""
    return run_sql(dataset_dir, statement)[1]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats approximately and the rest exactly."""
    actual = [tuple(map(_normalize_value, row)) for row in actual]
    expected = [tuple(map(_normalize_value, row)) for row in expected]
    if any(isinstance(value, float) for row in expected for value in row):
        for actual_row, expected_row in zip(
            sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
        ):
            approx_row = tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
        assert len(actual) == len(
            expected
        ), f"{len(actual)} rows instead of {len(expected)}"
    else:
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (
            not extra and not missing
        ), f"extra {list(extra)[:3]}, lacking {list(missing)[:3]}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_machines(spark: SparkSession):
    """Repeatedly simulate the loss of the worker that holds all shuffle output.

    Each job sees at most one loss, so it can finish. Fails on exit if no stage was retried.
    """
    scala_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = scala_sc.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.01):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                scala_sc.dagScheduler().workerRemoved("worker", host, "lost for a test")
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert any(stage.currentAttemptId for stage in stages), "no stage had to run again"


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return (
        round(value.timestamp() * 1_000_000) if isinstance(value, datetime) else value
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]
