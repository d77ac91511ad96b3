"""Preview how a delivery would change the stored tables before loading it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.upsert import get_latest_per_key
from ledgerspark.periods import Period
from ledgerspark.plans import cleaning
from ledgerspark.schema import POSTING_EXTRACT, POSTINGS, TOTAL, Extract


def find_duplicate_postings(records: DataFrame) -> DataFrame:
    """Return each group of duplicate postings, with the debit amount lost if all are dropped."""
    return (
        cleaning.assess(records, POSTING_EXTRACT)
        .filter("copies > 1")
        .selectExpr(
            "line_no AS first_line_no",
            "last_line_no",
            "copies",
            "oper_date",
            f"CAST(CAST(copies AS decimal(19,0)) * debet_amount AS {TOTAL}) AS lost_debet_amount",
        )
    )


def find_duplicate_keys(records: DataFrame, extract: Extract) -> DataFrame:
    """Return (ID, date) keys shared by multiple valid records. Only the last record is loaded."""
    key_fields = [field for field in extract.fields if field.name in extract.table.key]
    key_id, key_date = (
        f.name for f in sorted(key_fields, key=lambda f: f.type == "date")
    )
    key_counts = aggregate_by(
        cleaning.clean_records(records, extract),
        [f"{key_id} AS key_id", f"{key_date} AS key_date"],
        "count(*) AS row_count",
        "min(line_no) AS first_line_no",
        "max(line_no) AS last_line_no",
    )
    return key_counts.filter("row_count > 1").selectExpr(
        f"'{extract.name}' AS table_name", "*"
    )


def preview_upsert_changes(
    stored: DataFrame, records: DataFrame, extract: Extract
) -> DataFrame:
    """Return the upsert ``action`` and ``changed_columns`` for each delivered key."""
    key = list(extract.table.key)
    value_columns = [column for column in extract.columns if column not in key]
    latest = get_latest_per_key(
        cleaning.clean_records(records, extract), key, "line_no"
    )
    existing = stored.selectExpr(*key, f"struct({', '.join(value_columns)}) AS stored")
    diff_exprs = ", ".join(
        f"if({name} <=> stored.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        latest.join(existing, key, "left")
        .selectExpr(
            "*", f"if(stored IS NULL, NULL, concat_ws(',', {diff_exprs})) AS diff"
        )
        .selectExpr(
            *key,
            "line_no",
            "CASE WHEN diff IS NULL THEN 'insert' WHEN diff = '' THEN 'unchanged'"
            " ELSE 'update' END AS action",
            "nullif(diff, '') AS changed_columns",
        )
    )


def count_upsert_actions(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row with the cleaned row count (``rows_loaded``) and key counts per upsert action."""
    row_expr = f"struct({', '.join(stored.columns)})"
    sides = stored.selectExpr(*key, f"{row_expr} AS old"), updates.selectExpr(
        *key, f"{row_expr} new", "line_no"
    )
    agg_exprs = "max(old) AS old", "max_by(new, line_no) AS new", "count(new) AS sent"
    return aggregate_by(union_all(sides), key, *agg_exprs).selectExpr(
        "coalesce(sum(sent), 0) AS rows_loaded",
        "count_if(old IS NULL) AS inserted",
        "count_if(old != new) AS updated",
        "count_if(old = new) AS unchanged",
        "count_if(sent = 0) AS untouched",
    )


def diff_postings(stored: DataFrame, delivered: DataFrame, period: Period) -> DataFrame:
    """Return the period's distinct postings whose stored and delivered counts differ."""
    return aggregate_by(
        _union_stored_and_delivered(stored, delivered, period),
        POSTINGS.columns,
        "count_if(side < 0) AS stored_copies",
        "count_if(side > 0) AS delivered_copies",
    ).filter("stored_copies != delivered_copies")


def find_changed_days(
    stored: DataFrame, delivered: DataFrame, period: Period
) -> list[date]:
    """Return the days in the period whose stored and delivered postings differ.

    Each day is reduced to a row count and a sum of 64-bit row hashes to avoid shuffling postings.
    """
    row_hash = f"xxhash64({', '.join(POSTINGS.columns)}, credit_amount IS NULL)"
    changed_days = aggregate_by(
        _union_stored_and_delivered(stored, delivered, period),
        ["oper_date"],
        "sum(side) AS count_change",
        f"sum(side * CAST({row_hash} AS decimal(20,0))) AS hash_change",
    ).filter("count_change != 0 OR hash_change != 0")
    return sorted(row.oper_date for row in changed_days.collect())


def _union_stored_and_delivered(
    stored: DataFrame, delivered: DataFrame, period: Period
) -> DataFrame:
    before = stored.selectExpr(*POSTINGS.columns, "-1 AS side")
    after = delivered.selectExpr(*POSTINGS.columns, "1 AS side")
    return before.union(after).filter(period.covers("oper_date"))
