"""Access to a bank's source data, stored as a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schema
from ledgerspark.functions import fields
from ledgerspark.runtime import run_in_parallel, scratch_path
from ledgerspark.schema import Extract, Field, Table
from ledgerspark.sources.extract_csv import write_extract
from ledgerspark.sources.warehouse import Warehouse

_LINE_NO = Field("line_no", "bigint", required=True)


def _define_staging_table(name: str, extract: Extract) -> Table:
    return Table(
        "in", name, (_LINE_NO, *(Field(column, "string") for column in extract.columns))
    )


# The next delivery is staged as raw strings: one table per large extract, and a shared table for
# the three small lookup extracts.
STAGING_TABLES = {
    schema.POSTING_EXTRACT: _define_staging_table(
        "posting_extract", schema.POSTING_EXTRACT
    ),
    schema.SNAPSHOT_EXTRACT: _define_staging_table(
        "balance_extract", schema.SNAPSHOT_EXTRACT
    ),
    schema.ACCOUNT_EXTRACT: _define_staging_table(
        "account_extract", schema.ACCOUNT_EXTRACT
    ),
}
STAGED_LOOKUPS = Table(
    "in",
    "lookup_extract",
    (
        _LINE_NO,
        Field("table_name", "string", required=True),
        Field("field_values", "array<string>"),
    ),
)
INBOX = Table(
    "in",
    "inbox_files",
    (
        Field("file_id", "bigint", required=True),
        Field("delivery_id", "bigint", required=True),
        Field("file_name", "string", required=True),
        Field("received_at", "timestamp", required=True),
        Field("content", "binary", required=True),
    ),
    key=("file_id",),
)
ARRIVALS = Table(
    "in",
    "posting_arrivals",
    (
        Field("arrival_id", "bigint", required=True),
        Field("arrived_at", "timestamp", required=True),
        *schema.POSTINGS.fields,
    ),
    key=("arrival_id",),
)


def to_extract_records(staging_df: DataFrame) -> DataFrame:
    """Convert staged rows to extract records. They have no extra fields, so ``surplus`` is null."""
    return staging_df.selectExpr("*", "CAST(NULL AS array<string>) AS surplus")


class Books:
    """Reader for the ``<name>.parquet`` tables in ``folder``, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    @cached_property
    def postings(self) -> DataFrame:
        """Transfers between two accounts, each with a debit and a credit leg."""
        return self.read(schema.POSTINGS)

    @cached_property
    def snapshots(self) -> DataFrame:
        """End-of-day balances reported by the source system."""
        return self.read(schema.SNAPSHOTS)

    @cached_property
    def accounts(self) -> DataFrame:
        """Account versions."""
        return self.read(schema.ACCOUNTS)

    @cached_property
    def currencies(self) -> DataFrame:
        """Currency versions."""
        return self.read(schema.CURRENCIES)

    @cached_property
    def rates(self) -> DataFrame:
        """Versions of each currency's exchange rate to roubles."""
        return self.read(schema.RATES)

    @cached_property
    def chart(self) -> DataFrame:
        """The chart of accounts."""
        return self.read(schema.CHART)

    @cached_property
    def runs(self) -> DataFrame:
        """The log of past job runs."""
        return self.read(schema.RUNS)

    @cached_property
    def inbox(self) -> DataFrame:
        """Raw files received from branches."""
        return self.read(INBOX)

    @cached_property
    def arrivals(self) -> DataFrame:
        """The arrival log of the online posting feed."""
        return self.read(ARRIVALS)

    def records(self, extract: Extract) -> DataFrame:
        """Read the staged records for one extract of the next delivery."""
        if extract in STAGING_TABLES:
            return to_extract_records(self.read(STAGING_TABLES[extract]))
        return (
            self.read(STAGED_LOOKUPS)
            .filter(f"table_name = '{extract.name}'")
            .selectExpr(
                "line_no",
                *(
                    f"get(field_values, {i}) AS {name}"
                    for i, name in enumerate(extract.columns)
                ),
                f"{fields.get_extra_fields('field_values', len(extract.columns))} AS surplus",
            )
        )

    def delivery(self, extracts: Sequence[Extract] = schema.EXTRACTS) -> str:
        """Write the staged extracts unchanged as CSV files in a new directory. Returns its path."""
        folder = scratch_path(self.spark, "delivery")
        write_jobs = (
            partial(
                write_extract,
                self.records(extract),
                f"{folder}/{extract.file_name}",
                extract,
            )
            for extract in extracts
        )
        run_in_parallel(self.spark, *write_jobs)
        return folder

    def working_copy(self) -> Warehouse:
        """Create a scratch warehouse with the source detail tables, empty marts and an empty log.

        No data is copied, and writes to the warehouse never modify the source tables.
        """
        source_paths = {table: self.path(table) for table in schema.DETAIL_TABLES}
        return Warehouse(
            self.spark, scratch_path(self.spark, "warehouse"), source_paths
        )
