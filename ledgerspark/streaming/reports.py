"""Streaming ingestion of branch report files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.upsert import get_latest_per_key
from ledgerspark.plans import report_files
from ledgerspark.plans.report_files import REVISION_GROUP_KEY, VALID
from ledgerspark.runtime import cached, run_in_parallel
from ledgerspark.schema import REPORT, Field, Table
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming import runner
from ledgerspark.streaming.runner import AVAILABLE_NOW, MicroBatch, Trigger

_FILE_FIELDS = (
    Field("delivery_id", "bigint", required=True),
    Field("file_name", "string", required=True),
    Field("file_id", "bigint", required=True),
)
_FILE_COLUMNS = [field.name for field in _FILE_FIELDS]

# One row per report, holding all records of its latest valid revision. The array may be empty.
BRANCH_REPORTS = Table(
    "live",
    "branch_reports",
    (*_FILE_FIELDS, Field("records", f"array<struct<{REPORT.ddl}>>", required=True)),
    key=REVISION_GROUP_KEY,
)
REJECTED_REPORTS = runner.define_rejects_table(
    "branch_reports", Field("file_id", "bigint"), Field("verdict", "string")
)


def start_report_file_stream(
    warehouse: Warehouse, inbox: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest valid revision of each delivery's report files and record rejected files."""
    files = report_files.filter_report_files(inbox).select(*_FILE_COLUMNS, "content")

    def upsert_reports(batch: MicroBatch, valid_files: DataFrame) -> None:
        revisions = batch.stored_like(BRANCH_REPORTS, valid_files).union(
            valid_files.select(*BRANCH_REPORTS.columns)
        )
        batch.amend(
            BRANCH_REPORTS, get_latest_per_key(revisions, REVISION_GROUP_KEY, "file_id")
        )

    def merge_batch(batch: MicroBatch) -> None:
        with cached(report_files.validate_files(batch.rows)) as validated:
            run_in_parallel(
                warehouse.spark,
                lambda: upsert_reports(
                    batch, report_files.filter_valid_files(validated)
                ),
                lambda: batch.refuse(
                    REJECTED_REPORTS, validated.filter(f"verdict != '{VALID}'")
                ),
            )

    return runner.start(
        warehouse, "report_files", files, [BRANCH_REPORTS], merge_batch, trigger
    )


def read_branch_reports(warehouse: Warehouse) -> DataFrame:
    """Read the records from the latest valid revision of every report file received so far."""
    return report_files.explode_records(warehouse.read(BRANCH_REPORTS), *_FILE_COLUMNS)
