"""Export trial balances as CSV, and validate and compare the hand-edited files sent back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions import fields, money, text
from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import with_pushdown_barrier, aggregate_by, union_all
from ledgerspark.operators.running import with_predecessor
from ledgerspark.operators.upsert import get_latest_per_key
from ledgerspark.runtime import materialize
from ledgerspark.schema import (
    FIGURE_TOTAL,
    FIGURES,
    MEASURES,
    REPORT,
    REPORT_SEPARATOR,
    Field,
)

VALID = "valid"

# Files with the same values in these columns are revisions of the same report.
REVISION_GROUP_KEY = ("delivery_id", "file_name")


def format_csv_lines(report: DataFrame) -> DataFrame:
    """Format one report period as CSV lines: the header, then the sorted rows.

    The result has a single partition. Its row count is bounded by the chart of accounts.
    """

    def format_field(field: Field) -> str:
        if field.type == "date":
            return f"CAST({field.name} AS string)"
        if field.type == "string":
            return text.quote_csv_field(field.name, REPORT_SEPARATOR)
        return fields.format_decimal(field.name)

    line_expr = f"concat_ws('{REPORT_SEPARATOR}', {', '.join(map(format_field, REPORT.fields))}) AS line"
    rows = report.selectExpr("ledger_account", "characteristic", line_expr)
    header_literal = literal(REPORT_SEPARATOR.join(REPORT.columns))
    header = report.sparkSession.sql(f"SELECT {header_literal} AS line")
    single_partition = union_all([header, rows]).repartition(1)
    return single_partition.sortWithinPartitions(
        "ledger_account", "characteristic"
    ).select("line")


def filter_report_files(inbox: DataFrame) -> DataFrame:
    """Return the inbox files whose names match ``f101_*.csv``."""
    return inbox.filter(
        "startswith(file_name, 'f101_') AND endswith(file_name, '.csv')"
    )


def validate_files(
    files: DataFrame, *, quoted_line_breaks: bool = False, empty_text: bool = False
) -> DataFrame:
    """Replace each file's ``content`` with its ``verdict``, ``record_count`` and typed ``records``.

    The verdict names the first failed check, or is ``valid``. Fields map to report columns by
    position. Empty fields are errors, except for string fields when ``empty_text`` is set.
    File size is bounded by the chart of accounts, so each is validated in one row, with no shuffle.
    """
    split_records = text.csv_records if quoted_line_breaks else text.lines
    metadata_columns = [column for column in files.columns if column != "content"]
    value_exprs = (
        f"{_typed_value_expr(f, i, empty_text)} AS {f.name}"
        for i, f in enumerate(REPORT.fields)
    )
    split_expr = text.split_fields("line", REPORT_SEPARATOR)
    has_null = " OR ".join(f"r.{column} IS NULL" for column in REPORT.columns)
    keys_expr = f"transform(records, r -> to_json(struct({', '.join(f'r.{c}' for c in REPORT.key)})))"
    lines_expr = f"if({text.is_utf8('content')}, {split_records(text.decode_utf8('content'))}, NULL)"
    return with_pushdown_barrier(
        files.selectExpr(*metadata_columns, f"{lines_expr} AS lines")
        .selectExpr(
            "*", f"transform(slice(lines, 2, size(lines)), line -> {split_expr}) sent"
        )
        .selectExpr(
            "*",
            f"transform(sent, delivered -> struct({', '.join(value_exprs)})) AS records",
        )
        .selectExpr(
            *metadata_columns,
            "CASE WHEN lines IS NULL THEN 'bad_encoding'"
            f" WHEN exists(sent, r -> size(r) != {len(REPORT.fields)}) THEN 'bad_field_count'"
            f" WHEN exists(records, r -> {has_null}) THEN 'bad_value'"
            f" WHEN size(array_distinct({keys_expr})) < size(records) THEN 'repeated_key'"
            f" ELSE '{VALID}' END AS verdict",
            "CAST(array_size(records) AS bigint) AS record_count",
            "records",
        )
    )


def filter_valid_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that passed :func:`validate_files`."""
    return validated_files.filter(f"verdict = '{VALID}'")


def explode_records(files: DataFrame, *columns: str) -> DataFrame:
    """Explode files into one row per record, with the file-level ``columns`` first."""
    return files.selectExpr(*columns, "inline(records)")


def consolidate_reports(valid_files: DataFrame) -> DataFrame:
    """Sum figures by report key over each file's latest valid revision, adding ``file_count``."""
    latest_records = explode_records(
        get_latest_per_key(valid_files, REVISION_GROUP_KEY, "file_id")
    )
    sum_exprs = (f"CAST(sum({name}) AS {FIGURE_TOTAL}) AS {name}" for name in FIGURES)
    return aggregate_by(
        latest_records, REPORT.key, "count(*) AS file_count", *sum_exprs
    )


def find_identity_violations(valid_files: DataFrame) -> DataFrame:
    """Return one row per record and violated accounting identity, with the ``difference``."""
    rules = {name: f"{name}_total - {name}_rub - {name}_val" for name in MEASURES}
    balance_change = money.balance_change(
        "characteristic", "turn_deb_total", "turn_cre_total"
    )
    rules["rollforward"] = f"balance_out_total - balance_in_total - {balance_change}"
    map_entries = ", ".join(
        f"'{name}', CAST({rule} AS {FIGURE_TOTAL})" for name, rule in rules.items()
    )
    differences = f"explode(map({map_entries})) AS (rule_name, difference)"
    records = explode_records(valid_files, "file_id")
    return records.selectExpr("file_id", *REPORT.key, differences).filter(
        "difference != 0"
    )


def diff_revisions(valid_files: DataFrame) -> DataFrame:
    """Return the figures that differ between each valid file and its previous valid revision.

    The files are read three times, so they are materialized to avoid reparsing.
    """
    valid_files = materialize(valid_files, "report-files")
    revision_pairs = (
        with_predecessor(
            valid_files.selectExpr(*REVISION_GROUP_KEY, "file_id AS newer"),
            REVISION_GROUP_KEY,
            "newer",
            "older",
        )
        .filter("older IS NOT NULL")
        .selectExpr("newer", "older", "explode(array(newer, older)) AS file_id")
    )
    records = explode_records(
        valid_files.join(revision_pairs, "file_id"),
        "newer",
        "older",
        "file_id = newer AS is_new",
    )
    changes = _diff_figures(records, "newer", "older")
    return changes.withColumnsRenamed({"newer": "file_id", "older": "previous_file_id"})


def diff_report_copy(report: DataFrame, report_copy: DataFrame) -> DataFrame:
    """Return the figures that differ between a report and its copy, with the ``difference``."""
    records = report.selectExpr("*", "false AS is_new").union(
        report_copy.selectExpr("*", "true")
    )
    return _diff_figures(records).selectExpr(
        "* EXCEPT (old_value, new_value)",
        "old_value AS report_value",
        "new_value AS copy_value",
        f"CAST(coalesce(new_value, 0) - coalesce(old_value, 0) AS {FIGURE_TOTAL}) AS difference",
    )


def _diff_figures(records: DataFrame, *group_columns: str) -> DataFrame:
    """Diff figures between old and ``is_new`` records, matched on ``group_columns`` and report key."""
    figures = f"array({', '.join(FIGURES)})"
    matched = aggregate_by(
        records,
        [*group_columns, *REPORT.key],
        f"max(if(is_new, NULL, {figures})) AS old",
        f"max(if(is_new, {figures}, NULL)) AS new",
    )
    stack_rows = ", ".join(
        f"'{name}', old[{i}], new[{i}]" for i, name in enumerate(FIGURES)
    )
    return (
        matched.filter("NOT old <=> new")
        .selectExpr(
            "*",
            f"stack({len(FIGURES)}, {stack_rows}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            *group_columns,
            *REPORT.key,
            "column_name",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            " ELSE 'edited' END AS change",
            "old_value",
            "new_value",
        )
    )


def _typed_value_expr(field: Field, position: int, empty_text: bool) -> str:
    raw_value = f"get(delivered, {position})"
    if field.type == "date":
        return fields.parse_iso_date(raw_value)
    if field.type == "string":
        has_valid_length = f"length({raw_value}) BETWEEN {0 if empty_text else 1} AND {field.max_length}"
        return f"if({has_valid_length}, {raw_value}, NULL)"
    return fields.parse_number(raw_value, field.type)
