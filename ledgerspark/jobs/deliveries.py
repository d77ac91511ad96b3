"""Load all inbox deliveries in a single pass, with the same result as loading them sequentially.

A delivery's success depends only on its own files, so all deliveries are validated together. Each
table is then written once, with the latest valid record per key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ledgerspark.jobs.loading import get_quarantine_table
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.joins import LookupTable
from ledgerspark.operators.running import with_running_totals, with_predecessor
from ledgerspark.plans import cleaning
from ledgerspark.plans.cleaning import GOOD, INVALID
from ledgerspark.plans.inbox import (
    select_files_to_load,
    explode_numbered_records,
    split_record_fields,
)
from ledgerspark.runtime import run_in_parallel, materialize, materialize_measured
from ledgerspark.schema import EXTRACTS, Extract, Table
from ledgerspark.sources.run_log import FAILED, LOAD_TASK, NEW_RUN_ID, SUCCESS
from ledgerspark.sources.warehouse import Warehouse


def load_inbox(warehouse: Warehouse, inbox_df: DataFrame) -> DataFrame:
    """Load and log each delivery, all-or-nothing, in ascending ``delivery_id`` order.

    A delivery fails if any of its files has missing columns or invalid records. Invalid records go
    to the table from :func:`ledgerspark.jobs.loading.get_quarantine_table`. The load is idempotent,
    even after an interruption.

    Returns one row per delivery and ``table_name`` with ``status``, ``rows_loaded``,
    ``rows_stored`` (the table's row count after that delivery) and ``rows_surviving`` (the
    delivery's rows that remain in the final table).
    """
    files_df = materialize(select_files_to_load(inbox_df), "inbox-files")

    def validate_extract(extract: Extract) -> DataFrame:
        records_df = split_record_fields(
            explode_numbered_records(files_df, extract), extract
        )
        return materialize(cleaning.assess(records_df, extract), extract.name)

    validated_dfs = run_in_parallel(
        warehouse.spark, *(partial(validate_extract, extract) for extract in EXTRACTS)
    )
    delivery_log = LookupTable.stored(
        _build_delivery_log(inbox_df, files_df, validated_dfs), ["delivery_id"]
    )

    def load_extract(extract: Extract, records_df: DataFrame) -> DataFrame:
        with_status_df = delivery_log.attach(records_df)
        _quarantine_invalid_records(
            warehouse,
            extract,
            with_status_df,
            explode_numbered_records(files_df, extract),
        )
        valid_df = with_status_df.filter(f"fate = '{GOOD}' AND status = '{SUCCESS}'")
        rows = valid_df.select("delivery_id", "line_no", *extract.columns)
        initial_count = warehouse.read(extract.table).count()
        write_table = (
            _upsert
            if extract.table.key
            else partial(_full_refresh, before=initial_count)
        )
        metrics_df = write_table(warehouse, extract.table, rows)
        all_deliveries_df = delivery_log.rows.select("delivery_id", "status").join(
            metrics_df, "delivery_id", "left"
        )
        return all_deliveries_df.fillna(0).selectExpr(
            "*", f"'{extract.name}' table_name", f"{initial_count}L before"
        )

    load_tasks = (partial(load_extract, *args) for args in zip(EXTRACTS, validated_dfs))
    metrics_df = materialize(
        union_all(run_in_parallel(warehouse.spark, *load_tasks)), "effects"
    )
    warehouse.log.record(LOAD_TASK, delivery_log.rows)
    return with_running_totals(
        metrics_df, "table_name", ["delivery_id"], "growth"
    ).selectExpr(
        "delivery_id",
        "table_name",
        "status",
        "rows_loaded",
        "CAST(before + running_total AS bigint) AS rows_stored",
        "rows_surviving",
    )


def _build_delivery_log(
    inbox_df: DataFrame, files_df: DataFrame, validated_dfs: list[DataFrame]
) -> DataFrame:
    """Build one run log entry per delivery."""
    counts_df = aggregate_by(
        union_all(
            [
                inbox_df.select("delivery_id"),
                files_df.select("delivery_id", "table_name", "missing_columns"),
                *(
                    records_df.select("delivery_id", "fate")
                    for records_df in validated_dfs
                ),
            ]
        ),
        ["delivery_id"],
        f"count_if(fate = '{GOOD}') AS good",
        f"nullif(count_if(fate = '{INVALID}'), 0) || ' invalid records' AS invalid",
        "sort_array(collect_list(table_name || '.csv lacks ' || missing_columns)) AS lacking",
    )
    is_valid = "invalid IS NULL AND size(lacking) = 0"
    return counts_df.selectExpr(
        "delivery_id",
        f"{NEW_RUN_ID} AS run_id",
        f"if({is_valid}, '{SUCCESS}', '{FAILED}') AS status",
        f"if({is_valid}, good, NULL) AS rows_loaded",
        "concat_ws('; ', 'delivery_id=' || delivery_id, invalid, lacking) AS note",
    )


def _quarantine_invalid_records(
    warehouse: Warehouse, extract: Extract, with_status_df: DataFrame, raw_df: DataFrame
) -> None:
    invalid_df = cleaning.with_rejection_reason(
        with_status_df.filter(f"fate = '{INVALID}'"), extract
    )
    quarantine_df = invalid_df.join(raw_df, ["delivery_id", "line_no"]).selectExpr(
        "*", f"'{extract.file_name}' AS file_name", "line_no AS position"
    )
    warehouse.append(get_quarantine_table(extract), quarantine_df)


def _upsert(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Upsert rows and return ``rows_loaded``, ``growth`` and ``rows_surviving`` per delivery."""
    keys_df = aggregate_by(
        rows, table.key, "min(delivery_id) AS first", "max(delivery_id) AS last"
    )
    new_keys_df = keys_df.join(warehouse.read(table), list(table.key), "anti")
    events_by_metric = {
        "rows_loaded": rows.select("delivery_id"),
        "growth": new_keys_df.selectExpr("first AS delivery_id"),
        "rows_surviving": keys_df.selectExpr("last AS delivery_id"),
    }
    flagged_df = union_all(
        df.selectExpr("*", f"1 AS {metric}") for metric, df in events_by_metric.items()
    )
    count_exprs = (f"count({metric}) AS {metric}" for metric in events_by_metric)
    metrics_df = materialize(
        aggregate_by(flagged_df, ["delivery_id"], *count_exprs), "effects"
    )
    warehouse.upsert(table, rows, "struct(delivery_id, line_no)")
    return metrics_df


def _full_refresh(
    warehouse: Warehouse, table: Table, rows: DataFrame, before: int
) -> DataFrame:
    """Overwrite the table with the latest delivery and return the same metrics as :func:`_upsert`.

    ``before`` is the table's row count before the load.
    """
    counts_df, latest_id = materialize_measured(
        aggregate_by(rows, ["delivery_id"], "count(*) AS rows_loaded"),
        "sizes",
        "max(delivery_id)",
    )
    is_latest = "false" if latest_id is None else f"delivery_id = {latest_id}"
    if latest_id is not None:
        warehouse.adopt(table, rows.filter(is_latest))
    single_group_df = counts_df.selectExpr("*", "0 AS chain")
    with_prior_df = with_predecessor(single_group_df, ["chain"], "delivery_id", "prior")
    return with_prior_df.join(
        counts_df.toDF("prior", "replaced"), "prior", "left"
    ).selectExpr(
        "delivery_id",
        "rows_loaded",
        f"rows_loaded - coalesce(replaced, {before}) AS growth",
        f"if({is_latest}, rows_loaded, 0) AS rows_surviving",
    )
