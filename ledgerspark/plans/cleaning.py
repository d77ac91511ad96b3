"""Parse, deduplicate and validate delivered records, and report why any are rejected.

A *records* DataFrame has a ``line_no`` ordering column, one string column per extract field, and
``surplus``: any fields beyond the last column, or null if there are none. Optional columns are
``unlisted``, the values of file columns not in the table schema; ``delivery_id``, which scopes
deduplication to one delivery; and ``malformed_at``, the line of a record with an unclosed quote.

Malformed records are invalid, as their fields are unreliable. Others get the first matching status:

* ``duplicate``: another record matches in every field, with numbers compared by value;
* ``undated``: its booking or snapshot date cannot be parsed;
* ``invalid``: one of its fields violates the table schema;
* ``good``: it can be loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions import fields
from ledgerspark.operators.frames import with_pushdown_barrier, aggregate_by
from ledgerspark.schema import Extract, Field

DUPLICATE, UNDATED, INVALID, GOOD = FATES = ("duplicate", "undated", "invalid", "good")

# Aggregate expression over the output of ``assess``: the record count per status.
STATUS_COUNTS_EXPR = (
    f"map('{DUPLICATE}', coalesce(sum(if(fate = '{DUPLICATE}', copies, copies - 1)), 0), "
    + ", ".join(
        f"'{status}', count_if(fate = '{status}')"
        for status in (UNDATED, INVALID, GOOD)
    )
    + ")"
)

_EXTRA_FIELDS = ("surplus", "unlisted", "delivery_id", "malformed_at")


def parse_records(records: DataFrame, extract: Extract, *extra_exprs: str) -> DataFrame:
    """Cast each field to its type, keeping text in ``<field>_text`` where the cast may be lossy.

    The text is null when the field is missing or its typed value is exact, which is the common
    case. Two records are thus equal if and only if all their parsed columns match, so they can be
    compared on compact values. ``extra_exprs`` are additional expressions over the raw records.
    """
    extra_columns = [name for name in _EXTRA_FIELDS if name in records.columns]
    typed = records.selectExpr(
        "line_no",
        *(
            f"{_typed_value_expr(field, extract)} AS {field.name}"
            for field in extract.fields
        ),
        *(f"{name} AS {name}_raw" for name in extract.columns),
        *extra_columns,
        *extra_exprs,
    )
    with_text = typed.selectExpr(
        "*",
        *(
            f"{_residual_text_expr(field, extract)} AS {field.name}_text"
            for field in extract.fields
        ),
    )
    return with_pushdown_barrier(
        with_text.drop(*(f"{name}_raw" for name in extract.columns))
    )


def get_dedup_columns(parsed: DataFrame, extract: Extract) -> list[str]:
    """Return the columns of :func:`parse_records` that form the deduplication key."""
    extra_columns = [name for name in _EXTRA_FIELDS if name in parsed.columns]
    return [
        *extract.columns,
        *(f"{name}_text" for name in extract.columns),
        *extra_columns,
    ]


def is_undated(extract: Extract) -> str:
    """Return a SQL predicate matching parsed records whose booking or snapshot date is null."""
    return f"({extract.dated_by} IS NULL)" if extract.dated_by else "false"


def is_invalid(extract: Extract) -> str:
    """Return a SQL predicate matching parsed records that violate the table schema."""
    predicates = [
        pred
        for field in extract.fields
        for pred in _build_error_predicates(field, extract).values()
    ]
    return f"(surplus IS NOT NULL OR {' OR '.join(predicates)})"


def assess(records: DataFrame, extract: Extract, keep_one: bool = False) -> DataFrame:
    """Return one parsed row per distinct record, with its count (``copies``) and status (``fate``).

    ``line_no`` and ``last_line_no`` locate the first and last occurrence. By default every copy of
    a duplicate is rejected. ``keep_one`` treats them as retransmissions and validates the first.
    Partial aggregation merges duplicates before the shuffle, so they do not cause skew.
    """
    parsed = parse_records(records, extract)
    deduplicated = aggregate_by(
        parsed,
        get_dedup_columns(parsed, extract),
        "count(*) AS copies",
        "min(line_no) AS line_no",
        "max(line_no) AS last_line_no",
    )
    is_duplicate = "false" if keep_one else "copies > 1"
    return deduplicated.selectExpr(
        "*",
        f"CASE WHEN {_is_malformed(parsed)} THEN '{INVALID}' WHEN {is_duplicate} THEN '{DUPLICATE}'"
        f" WHEN {is_undated(extract)} THEN '{UNDATED}'"
        f" WHEN {is_invalid(extract)} THEN '{INVALID}' ELSE '{GOOD}' END AS fate",
    )


def select_valid_rows(assessed: DataFrame, extract: Extract) -> DataFrame:
    """Select ``line_no`` and the typed fields of the assessed records that passed validation."""
    return assessed.filter(f"fate = '{GOOD}'").selectExpr("line_no", *extract.columns)


def clean_records(
    records: DataFrame, extract: Extract, keep_one: bool = False
) -> DataFrame:
    """Validate the records and return ``line_no`` and the typed fields of those that pass."""
    return select_valid_rows(assess(records, extract, keep_one), extract)


def with_rejection_reason(parsed: DataFrame, extract: Extract) -> DataFrame:
    """Add a ``reason`` column to rejected records, for reporting back to the sender."""
    error_exprs = [
        f"'{field.name}: ' || {_field_error_expr(field, extract)}"
        for field in extract.fields
    ]
    reason_expr = f"concat_ws('; ', {', '.join(error_exprs)}, if(surplus IS NULL, NULL, 'surplus_fields'))"
    return parsed.selectExpr(
        "*", f"if({_is_malformed(parsed)}, 'unclosed_quote', {reason_expr}) reason"
    )


def raw_values_expr(extract: Extract) -> str:
    """Return an expression for :func:`parse_records` that keeps raw values as ``field_values``."""
    return f"array({', '.join(extract.columns)}) || coalesce(surplus, array()) AS field_values"


def get_record_statuses(records: DataFrame, extract: Extract) -> DataFrame:
    """Return the ``table_name``, ``line_no`` and status (``fate``) of every record.

    Statuses are joined back on line number, so duplicates are not concentrated in one task.
    """
    first_occurrences = assess(records, extract).select("line_no", "fate")
    return (
        records.select("line_no")
        .join(first_occurrences, "line_no", "left")
        .selectExpr(
            f"'{extract.name}' AS table_name",
            "line_no",
            f"coalesce(fate, '{DUPLICATE}') AS fate",
        )
    )


def find_field_errors(records: DataFrame, extract: Extract) -> DataFrame:
    """Return one row per field error in each invalid record, with the field's raw value.

    Duplicates have identical errors, so only invalid records need to be checked for duplicates.
    """
    parsed = parse_records(
        records, extract, f"struct({', '.join(extract.columns)}) AS delivered"
    )
    invalid = aggregate_by(
        parsed.filter(f"NOT {is_undated(extract)} AND {is_invalid(extract)}"),
        get_dedup_columns(parsed, extract),
        "count(*) AS copies",
        "min(line_no) AS line_no",
        "first(delivered) AS delivered",
    ).filter("copies = 1")
    stack_rows = [
        f"'{field.name}', {_field_error_expr(field, extract)}, delivered.{field.name}"
        for field in extract.fields
    ]
    stack_rows.append("'*', if(surplus IS NULL, NULL, 'surplus_fields'), NULL")
    return invalid.selectExpr(
        f"'{extract.name}' AS table_name",
        "line_no",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, problem, raw_value)",
    ).filter("problem IS NOT NULL")


def _is_malformed(parsed: DataFrame) -> str:
    return "malformed_at IS NOT NULL" if "malformed_at" in parsed.columns else "false"


def _typed_value_expr(field: Field, extract: Extract) -> str:
    if field.name == extract.dated_by:
        return fields.parse_day_first_date(field.name, extract.date_separator)
    if field.type == "date":
        return fields.parse_iso_date(field.name)
    if field.name in extract.clipped:
        return fields.clipped(fields.null_if_missing(field.name), field.max_length)
    if field.type == "string":
        return fields.null_if_missing(field.name)
    return fields.parse_number(field.name, field.type)


def _residual_text_expr(field: Field, extract: Extract) -> str:
    raw = f"{field.name}_raw"
    text = fields.null_if_missing(raw)
    if field.name == extract.dated_by or field.name in extract.clipped:
        return text
    if field.type == "string":
        return "CAST(NULL AS string)"
    if field.type == "date":
        return f"CASE WHEN {field.name} IS NULL THEN {text} END"
    is_lossy = f"{field.name} IS NULL OR {fields.needs_rounding(raw, field.scale)}"
    return f"CASE WHEN {is_lossy} THEN {fields.normalize_number(text)} END"


def _build_error_predicates(field: Field, extract: Extract) -> dict[str, str]:
    """Map each of a field's possible error codes to a predicate that is never null."""
    name, predicates = field.name, {}
    if field.required:
        predicates["missing"] = f"({name} IS NULL AND {name}_text IS NULL)"
    if field.type != "string":
        error_code = "bad_date" if field.type == "date" else "bad_number"
        predicates[error_code] = f"({name} IS NULL AND {name}_text IS NOT NULL)"
    elif name not in extract.clipped:
        predicates["too_long"] = (
            f"({name} IS NOT NULL AND length({name}) > {field.max_length})"
        )
    return predicates


def _field_error_expr(field: Field, extract: Extract) -> str:
    cases = [
        f"WHEN {pred} THEN '{code}'"
        for code, pred in _build_error_predicates(field, extract).items()
    ]
    return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS string)"
