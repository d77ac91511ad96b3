"""Load a delivery of CSV extracts into the detail tables."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from ledgerspark.errors import RejectedFileError
from ledgerspark.functions.literals import literal
from ledgerspark.operators.constraints import breaches_as_errors, fail_on_violation
from ledgerspark.operators.joins import LookupTable
from ledgerspark.plans import cleaning, delivery_review
from ledgerspark.plans.cleaning import GOOD, INVALID
from ledgerspark.runtime import run_in_parallel, materialize_measured
from ledgerspark.schema import EXTRACTS, SNAPSHOTS, Extract, Field, Table
from ledgerspark.sources.extract_csv import ExtractFile, open_extract, steady_splits
from ledgerspark.sources.files import FileSystem
from ledgerspark.sources.run_log import LOAD_TASK
from ledgerspark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REJECTED_FILES = Table(
    "refused",
    "extract_files",
    (
        Field("file_id", "bigint", required=True),
        Field("delivery_id", "bigint", required=True),
        Field("table_name", "string", required=True),
        Field("missing_columns", "string", required=True),
    ),
)


def get_quarantine_table(extract: Extract) -> Table:
    """Return the table for an extract's raw invalid records and the run that rejected them.

    ``position`` is the line number for files in a folder and the record number for inbox files.
    """
    fields = (
        Field("run_id", "bigint", required=True),
        Field("file_name", "string", required=True),
        Field("position", "bigint", required=True),
        Field("reason", "string", required=True),
        Field("record", "string", required=True),
    )
    return Table("refused", extract.name, fields)


def save_rejected_files(warehouse: Warehouse, rejected_df: DataFrame) -> None:
    """Overwrite the table of inbox files with missing columns and log its location if non-empty."""
    if count := warehouse.replace(REJECTED_FILES, rejected_df):
        location = warehouse.location(REJECTED_FILES)
        logger.warning(
            "%d extract files lack columns; each is listed in %s", count, location
        )


def report_record_counts(extract_name: str, status_counts: Counter[str]) -> None:
    """Log the number of records read from an extract, in total and by validation status."""
    level = (
        logging.INFO
        if status_counts[GOOD] == status_counts.total()
        else logging.WARNING
    )
    summary = ", ".join(
        f"{status_counts[status]} {status}" for status in cleaning.FATES
    )
    logger.log(
        level, "%s: %d records read: %s", extract_name, status_counts.total(), summary
    )


def load_extracts(
    warehouse: Warehouse,
    folder: str,
    extracts: Sequence[Extract] = EXTRACTS,
    *,
    set_aside: bool = False,
    keep_one: bool = False,
) -> dict[str, int]:
    """Load the extracts in ``folder`` as one logged run. Returns the valid record count per table.

    Postings have no key and are fully overwritten; the other tables are upserted. A table is left
    unchanged if its extract is missing or has no valid records. All extracts are validated before
    any table is written. The load is idempotent, even after an interruption.

    Invalid records, such as those with an unclosed quote, are always quarantined (see
    :func:`get_quarantine_table`) and fail the load unless ``set_aside`` is set. ``keep_one`` keeps
    one copy of a duplicated record instead of dropping all copies.
    """
    spark = warehouse.spark
    with warehouse.log.run(LOAD_TASK, folder) as run, steady_splits(spark):
        if not FileSystem(spark, folder).exists(folder):
            raise FileNotFoundError(f"no delivery at {folder}")
        staging_tasks = (
            partial(_stage_extract, spark, folder, extract, keep_one)
            for extract in extracts
        )
        batches = [
            batch
            for batch in run_in_parallel(spark, *staging_tasks)
            if batch is not None
        ]
        batches_with_errors = [batch for batch in batches if batch.fates[INVALID]]
        is_rejected = bool(batches_with_errors) and not set_aside
        batches_to_load = (
            [] if is_rejected else [batch for batch in batches if batch.fates[GOOD]]
        )
        run_in_parallel(
            spark,
            *(partial(batch.store, warehouse) for batch in batches_to_load),
            *(
                partial(batch.keep_invalid, warehouse, run.run_id)
                for batch in batches_with_errors
            ),
        )
        if is_rejected:
            summary = ", ".join(
                f"{b.fates[INVALID]} in {b.extract.file_name}"
                for b in batches_with_errors
            )
            raise RejectedFileError(f"invalid records: {summary}")

        loaded_counts = {batch.extract.name: batch.fates[GOOD] for batch in batches}
        run.rows_loaded = sum(loaded_counts.values())
    return {extract.name: loaded_counts.get(extract.name, 0) for extract in extracts}


def load_table(warehouse: Warehouse, folder: str, extract: Extract) -> int:
    """Load one extract, quarantining invalid records. Returns the valid record count."""
    return load_extracts(warehouse, folder, [extract], set_aside=True)[extract.name]


def upsert_snapshots(warehouse: Warehouse, updates_df: DataFrame, day: date) -> Row:
    """Upsert one day's cleaned snapshots without reading or rewriting any other day.

    Logs and returns ``rows_loaded`` and the day's key counts: ``inserted``, ``updated``,
    ``unchanged`` (same values in the input) and ``untouched`` (absent from the input).
    """
    date_check = {f"snapshot of another day than {day}": f"on_date != {literal(day)}"}
    existing_df = warehouse.read(SNAPSHOTS, [day])
    updates_df = fail_on_violation(updates_df, date_check, SNAPSHOTS.key)
    with breaches_as_errors():
        counts = delivery_review.count_upsert_actions(
            existing_df, updates_df, SNAPSHOTS.key
        ).first()
    warehouse.upsert(SNAPSHOTS, updates_df, "line_no", [day])
    logger.info("snapshots of %s: %s", day, counts.asDict())
    return counts


@dataclass(frozen=True)
class _StagedExtract:
    """An extract that has been read and validated."""

    extract: Extract
    file: ExtractFile
    assessed: DataFrame
    fates: Counter[str]

    def store(self, warehouse: Warehouse) -> None:
        table = self.extract.table
        valid_df = cleaning.select_valid_rows(self.assessed, self.extract)
        if table.key:
            warehouse.upsert(table, valid_df, "line_no")
        else:
            warehouse.adopt(table, valid_df)

    def keep_invalid(self, warehouse: Warehouse, run_id: int) -> None:
        invalid_df = cleaning.with_rejection_reason(
            self.assessed.filter(f"fate = '{INVALID}'"), self.extract
        )
        reasons_df = invalid_df.selectExpr("line_no", "reason", f"{run_id} AS run_id")
        quarantine_df = self.file.locate(
            LookupTable(reasons_df, ["line_no"], self.fates[INVALID])
        )
        warehouse.append(get_quarantine_table(self.extract), quarantine_df)


def _stage_extract(
    spark: SparkSession, folder: str, extract: Extract, keep_one: bool
) -> _StagedExtract | None:
    """Validate an extract and stage it in scratch space, counting statuses in the same pass."""
    file = open_extract(spark, f"{folder}/{extract.file_name}", extract)
    if file is None:
        logger.warning("%s is absent or empty, and is skipped", extract.file_name)
        return None
    validated_df, status_counts = materialize_measured(
        cleaning.assess(file.fields(), extract, keep_one).drop("last_line_no"),
        extract.name,
        cleaning.STATUS_COUNTS_EXPR,
    )
    batch = _StagedExtract(extract, file, validated_df, Counter(status_counts))
    report_record_counts(extract.name, batch.fates)
    return batch
