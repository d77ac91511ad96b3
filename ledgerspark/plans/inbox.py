"""Decode and parse the inbox of raw branch files: one row per file, with its bytes in ``content``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions import fields, text
from ledgerspark.functions.literals import literal, format_literals
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.upsert import get_latest_per_key
from ledgerspark.schema import EXTRACT_SEPARATOR, EXTRACTS, Extract

_NON_CYRILLIC_PATTERN = r"[^\x{0400}-\x{04FF}]+"


def decode_files(inbox: DataFrame) -> DataFrame:
    """Add each file's ``encoding`` (the first that decodes the whole file) and decoded ``text``."""
    encoding = text.detect_encoding(text.is_utf8("content"), text.is_cp1251("content"))
    return inbox.selectExpr("*", f"{encoding} AS encoding").selectExpr(
        "*", f"{text.decoded('content', 'encoding')} AS text"
    )


def file_encodings(inbox: DataFrame) -> DataFrame:
    """Return each file's encoding, BOM flag, and total and Cyrillic character counts."""
    return decode_files(inbox).selectExpr(
        "file_id",
        "encoding",
        f"encoding = '{text.UTF8}' AND {text.starts_with_bom('content')} AS has_bom",
        "CAST(length(text) AS bigint) AS char_count",
        f"CAST(length(regexp_replace(text, {literal(_NON_CYRILLIC_PATTERN)}, '')) AS bigint)"
        " AS cyrillic_count",
    )


def parse_extract_files(inbox: DataFrame) -> DataFrame:
    """Parse each extract file into its data ``records`` and header metadata.

    ``positions`` holds the 1-based position of each extract column in the file, or 0 if absent.
    ``missing_columns`` lists the absent columns, and is null if there are none.
    """
    layouts = ", ".join(
        f"'{e.file_name}', array({format_literals(e.columns)})" for e in EXTRACTS
    )
    extract_files = inbox.filter(
        f"file_name IN ({format_literals(e.file_name for e in EXTRACTS)})"
    )
    header = text.parse_header("coalesce(get(lines, 0), '')", EXTRACT_SEPARATOR)
    return (
        decode_files(extract_files)
        .selectExpr(
            "file_id",
            "delivery_id",
            "substring_index(file_name, '.', 1) AS table_name",
            f"map({layouts})[file_name] AS layout",
            f"{text.lines('text')} AS lines",
        )
        .selectExpr("*", f"{header} AS header")
        .selectExpr(
            "file_id",
            "delivery_id",
            "table_name",
            "slice(lines, 2, size(lines)) AS records",
            "size(header) AS width",
            "transform(layout, name -> CAST(array_position(header, name) AS int)) AS positions",
            "nullif(array_join(array_except(layout, header), ','), '') AS missing_columns",
        )
    )


def filter_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files from :func:`parse_extract_files` that have missing columns."""
    rejected = files.filter("missing_columns IS NOT NULL")
    return rejected.select("file_id", "delivery_id", "table_name", "missing_columns")


def explode_extract_records(files: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_extract_files` into records, with fields in schema order.

    Files with missing columns are skipped.
    """
    value_expr = fields.null_if_missing("get(delivered, position - 1)")
    return (
        files.selectExpr(
            "file_id",
            "table_name",
            "positions",
            "posexplode(if(missing_columns IS NULL, records, NULL)) AS (offset, record)",
        )
        .selectExpr(
            "*",
            f"explode(array({text.split_fields('record', EXTRACT_SEPARATOR)})) AS delivered",
        )
        .selectExpr(
            "file_id",
            "offset + 1L AS record_no",
            "table_name",
            f"transform(positions, position -> {value_expr}) AS field_values",
        )
    )


def select_files_to_load(inbox: DataFrame) -> DataFrame:
    """Return the latest parsed extract file per delivery and table, if it has any records."""
    latest_files = get_latest_per_key(
        parse_extract_files(inbox), ["delivery_id", "table_name"], "file_id"
    )
    return latest_files.filter("size(records) > 0")


def explode_numbered_records(files: DataFrame, extract: Extract) -> DataFrame:
    """Return each ``record`` and its ``line_no`` from the extract's files with no missing columns."""
    valid_files = files.filter(
        f"table_name = '{extract.name}' AND missing_columns IS NULL"
    )
    records = valid_files.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (offset, record)"
    )
    return records.selectExpr("*", "offset + 1L AS line_no")


def split_record_fields(records: DataFrame, extract: Extract) -> DataFrame:
    """Split :func:`explode_numbered_records` rows into columns for :mod:`ledgerspark.plans.cleaning`."""
    extra_positions = "array_except(sequence(1, width), positions)"
    split_expr = f"{text.split_fields('record', EXTRACT_SEPARATOR)} AS sent"
    return records.selectExpr("*", split_expr).selectExpr(
        "delivery_id",
        "line_no",
        *(
            f"get(sent, positions[{i}] - 1) AS {name}"
            for i, name in enumerate(extract.columns)
        ),
        f"{fields.get_extra_fields('sent', 'width')} AS surplus",
        f"transform({extra_positions}, place -> {fields.null_if_missing('get(sent, place - 1)')}) AS unlisted",
    )


def get_delivery_status(inbox: DataFrame) -> DataFrame:
    """Report whether the latest file for each delivery and extract is ready to load."""
    latest_files = aggregate_by(
        parse_extract_files(inbox),
        ["delivery_id", "table_name"],
        "max(struct(file_id, size(records) AS record_count, missing_columns)) AS file",
    )
    expected = (
        inbox.select("delivery_id")
        .distinct()
        .selectExpr(
            "*",
            f"explode(array({format_literals(e.name for e in EXTRACTS)})) AS table_name",
        )
    )
    return expected.join(
        latest_files, ["delivery_id", "table_name"], "left"
    ).selectExpr(
        "delivery_id",
        "table_name",
        "file.file_id",
        "CASE WHEN file IS NULL THEN 'absent' WHEN file.record_count = 0 THEN 'empty'"
        " WHEN file.missing_columns IS NOT NULL THEN 'missing_columns' ELSE 'ready' END AS status",
        "coalesce(file.record_count, 0L) AS record_count",
        "if(file.record_count > 0, file.missing_columns, NULL) AS missing_columns",
    )
