"""Streaming ingestion and cleaning of extract records.

Input streams use the record schema expected by :mod:`ledgerspark.plans.cleaning`, with a
``line_no`` that is unique across the stream and increases in the order records were sent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.upsert import get_latest_per_key, upsert
from ledgerspark.plans import cleaning
from ledgerspark.runtime import cached, run_in_parallel
from ledgerspark.schema import (
    ACCOUNT_EXTRACT,
    ACCOUNTS,
    POSTING_EXTRACT,
    POSTINGS,
    Extract,
    Field,
    Table,
)
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming import runner
from ledgerspark.streaming.runner import AVAILABLE_NOW, MicroBatch, Trigger

_LINE_NO = Field("line_no", "bigint")
_REFUSAL = (_LINE_NO, Field("reason", "string"), Field("field_values", "array<string>"))

# One row per distinct valid record. Withdrawn rows remain as tombstones to catch later duplicates.
RECEIVED_POSTINGS = Table(
    "live",
    "received_postings",
    (
        _LINE_NO,
        *POSTINGS.fields,
        Field("identity", "binary", required=True),
        Field("withdrawn", "boolean", required=True),
    ),
    key=("oper_date", "identity"),
    partition="oper_date",
)
REFUSED_POSTINGS = runner.define_rejects_table("received_postings", *_REFUSAL)

RECEIVED_ACCOUNTS = Table(
    "live", "received_accounts", (*ACCOUNTS.fields, _LINE_NO), ACCOUNTS.key
)
REFUSED_ACCOUNTS = runner.define_rejects_table("received_accounts", *_REFUSAL)


def start_posting_record_stream(
    warehouse: Warehouse, records_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest valid postings, marking a posting as withdrawn if a duplicate arrives, however late.

    Duplicates share a date, so each batch is compared only with the date partitions it touches.
    """

    def merge_postings(batch: MicroBatch, valid_df: DataFrame) -> DataFrame:
        dedup_columns = ", ".join(cleaning.get_dedup_columns(valid_df, POSTING_EXTRACT))
        hash_expr = f"unhex(sha2(to_json(struct({dedup_columns})), 256)) AS identity"
        incoming_df = valid_df.selectExpr(
            "line_no", *POSTINGS.columns, hash_expr, "false AS withdrawn"
        )
        return aggregate_by(
            batch.stored_like(RECEIVED_POSTINGS, incoming_df).unionByName(incoming_df),
            [*POSTINGS.columns, "identity"],
            "min(line_no) AS line_no",
            "count(*) > 1 OR bool_or(withdrawn) AS withdrawn",
        )

    return _start_extract_stream(
        warehouse,
        records_df,
        POSTING_EXTRACT,
        RECEIVED_POSTINGS,
        merge_postings,
        trigger,
    )


def read_accepted_postings(warehouse: Warehouse) -> DataFrame:
    """Return the received postings that have not been withdrawn, with their line numbers."""
    accepted_df = warehouse.read(RECEIVED_POSTINGS).filter("NOT withdrawn")
    return accepted_df.select("line_no", *POSTINGS.columns)


def publish_postings(warehouse: Warehouse) -> int:
    """Overwrite the mart jobs' postings table with the accepted postings. Return the row count."""
    return warehouse.adopt(POSTINGS, read_accepted_postings(warehouse))


def start_account_record_stream(
    warehouse: Warehouse, records_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert account records into the history returned by :func:`read_account_history`.

    The last record sent for each key is kept, even if records arrive out of order. Duplicates are
    treated as retransmissions and do not cause the record to be dropped.
    """

    def merge_accounts(batch: MicroBatch, valid_df: DataFrame) -> DataFrame:
        incoming_df = valid_df.select(*RECEIVED_ACCOUNTS.columns)
        combined_df = batch.stored_like(RECEIVED_ACCOUNTS, incoming_df).unionByName(
            incoming_df
        )
        return get_latest_per_key(combined_df, ACCOUNTS.key, "line_no")

    return _start_extract_stream(
        warehouse,
        records_df,
        ACCOUNT_EXTRACT,
        RECEIVED_ACCOUNTS,
        merge_accounts,
        trigger,
    )


def read_account_history(warehouse: Warehouse) -> DataFrame:
    """Return the stored account versions with all received records upserted."""
    received_df = warehouse.read(RECEIVED_ACCOUNTS)
    return upsert(warehouse.read(ACCOUNTS), received_df, ACCOUNTS.key, "line_no")


def publish_accounts(warehouse: Warehouse) -> int:
    """Overwrite the mart jobs' accounts with :func:`read_account_history`. Return the row count."""
    return warehouse.adopt(ACCOUNTS, read_account_history(warehouse))


def _start_extract_stream(
    warehouse: Warehouse,
    records_df: DataFrame,
    extract: Extract,
    table: Table,
    merge_fn: Callable[[MicroBatch, DataFrame], DataFrame],
    trigger: Trigger,
) -> StreamingQuery:
    """Quarantine each batch's invalid records; upsert valid ones to ``table`` via ``merge_fn``."""
    is_undated = cleaning.is_undated(extract)
    is_invalid = cleaning.is_invalid(extract)
    rejects_table = runner.define_rejects_table(table.name, *_REFUSAL)

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = cleaning.parse_records(
            batch.rows, extract, cleaning.raw_values_expr(extract)
        )
        # Keep raw values only for rejects, since they are larger than all other columns combined.
        raw_values_expr = f"if({is_invalid}, field_values, NULL) AS field_values"
        with cached(
            parsed_df.selectExpr("* EXCEPT (field_values)", raw_values_expr)
        ) as df:
            invalid_df = cleaning.with_rejection_reason(
                df.filter(f"{is_invalid} AND NOT {is_undated}"), extract
            )
            run_in_parallel(
                warehouse.spark,
                lambda: batch.amend(
                    table, merge_fn(batch, df.filter(f"NOT {is_invalid}"))
                ),
                lambda: batch.refuse(rejects_table, invalid_df),
            )

    return runner.start(
        warehouse, table.name, records_df, [table], process_batch, trigger
    )
