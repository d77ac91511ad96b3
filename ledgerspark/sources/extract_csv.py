"""Read and write extracts as semicolon-separated CSV.

An extract is a single file or a directory of part files with the same header and encoding. Part
files are ordered by name length and then by name, so ``part-9`` precedes ``part-10``.

Files are always read line by line, in parallel splits. The first pass detects the encoding and
counts the lines in each split, so later passes can assign line numbers without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerspark.errors import MissingColumnsError, RejectedFileError
from ledgerspark.functions import fields, text
from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import LookupTable
from ledgerspark.schema import EXTRACT_SEPARATOR, Extract
from ledgerspark.sources import quoted_lines
from ledgerspark.sources.files import FileSystem

# Low bits of ``line_no`` for the line number within a part file. The high bits hold the part index.
_LINE_NO_BITS = 40
_SPLIT_KEY = ["file_name", "file_block_start", "file_block_length", "task"]
_SPLIT_OFFSET_SCHEMA = f"file_name string, {' long, '.join(_SPLIT_KEY[1:])} int, shift long, header_id long"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class ExtractFile:
    """An opened extract, with its header ``columns`` and data ``records``.

    Each row holds the raw ``record`` text, its ``file_name`` and a ``line_no`` for ordering.
    """

    extract: Extract
    columns: list[str]
    records: DataFrame

    def fields(self) -> DataFrame:
        """Split records into fields for :mod:`ledgerspark.plans.cleaning`, matched by name."""
        column_indices = [self.columns.index(name) for name in self.extract.columns]
        unlisted_indices = [
            i for i in range(len(self.columns)) if i not in column_indices
        ]
        unlisted_exprs = ", ".join(
            fields.null_if_missing(f"get(delivered, {i})") for i in unlisted_indices
        )
        split_expr = f"{text.split_fields('record', EXTRACT_SEPARATOR)} AS delivered"
        return self.records.selectExpr("*", split_expr).selectExpr(
            "line_no",
            *(
                f"nullif(get(delivered, {i}), '') AS {self.columns[i]}"
                for i in column_indices
            ),
            f"{fields.get_extra_fields('delivered', len(self.columns))} AS surplus",
            *([f"array({unlisted_exprs}) AS unlisted"] if unlisted_indices else []),
            f"if({quoted_lines.is_malformed('record')}, line_no, NULL) AS malformed_at",
        )

    def locate(self, lookup: LookupTable) -> DataFrame:
        """Join rows keyed by ``line_no`` to their raw ``record`` and its file ``position``."""
        matched_df = lookup.attach(self.records, skewed=False)
        return matched_df.selectExpr("*", f"line_no % {1 << _LINE_NO_BITS} AS position")


def open_extract(
    spark: SparkSession, path: str, extract: Extract, line_end: str = "\n"
) -> ExtractFile | None:
    """Open an extract, or return ``None`` if it is missing or has no data records.

    The line terminator is LF or CRLF, unless the header ends with a bare CR.
    """
    if not FileSystem(spark, path).exists(path):
        return None
    raw_df = spark.read.text(path, lineSep=line_end)
    first_splits_df = raw_df.filter(
        f"_metadata.file_block_start = 0 AND {_is_non_blank('value')}"
    )
    header_row = first_splits_df.selectExpr(
        f"hex({text.strip_trailing_cr('value')})"
    ).head()
    if header_row is None:
        return None
    if b"\r" in bytes.fromhex(header_row[0]):
        return open_extract(spark, path, extract, line_end="\r")
    header = f"X'{header_row[0]}'"
    lines_df = raw_df.selectExpr(
        *(f"_metadata.{name}" for name in _SPLIT_KEY[:-1]),
        "spark_partition_id() AS task",
        "monotonically_increasing_id() AS id",
        "value AS line",
    )
    splits = _summarize_splits(lines_df, header)
    records_df, record_count = _number_data_lines(lines_df, splits, path)
    if not record_count:
        return None
    valid_encodings = (
        name
        for name in (text.UTF8, text.CP1251)
        if all(split[name] for split in splits)
    )
    encoding = literal(next(valid_encodings, text.LATIN1))
    columns_expr = text.parse_header(text.decoded(header, encoding), EXTRACT_SEPARATOR)
    ((columns,),) = spark.sql(f"SELECT {columns_expr} FROM VALUES (0)").collect()
    if missing := [column for column in extract.columns if column not in columns]:
        raise MissingColumnsError(
            f"{extract.file_name} lacks the columns {', '.join(missing)}"
        )

    if any(split.opens_quote for split in splits):
        records_df = quoted_lines.joined(records_df, len(columns))
    record_expr = f"{text.decoded(text.strip_trailing_cr('line'), encoding, drop_bom=False)} AS record"
    decoded_df = records_df.filter(_is_non_blank("line")).selectExpr(
        "file_name", "line_no", record_expr
    )
    return ExtractFile(extract, columns, decoded_df)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits deterministic across passes in this context, even if the cluster scales."""
    was_unset = spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None
    if was_unset:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_MIN_PARTITIONS_SETTING)


def write_extract(records: DataFrame, path: str, extract: Extract) -> None:
    """Write records to a new directory of UTF-8 part files readable by :func:`open_extract`."""
    field_exprs = [
        text.quote_csv_field(column, EXTRACT_SEPARATOR) for column in extract.columns
    ]
    field_exprs.append(
        f"transform(surplus, field -> {text.quote_csv_field('field', EXTRACT_SEPARATOR)})"
    )
    if extract.table.key:
        records = records.orderBy("line_no")
    header = literal(EXTRACT_SEPARATOR.join(extract.columns) + "\n")
    # The low 33 bits of this ID are the row index within a partition. Each partition is one file.
    is_first_row = f"monotonically_increasing_id() % {1 << 33} = 0"
    line_expr = f"concat_ws('{EXTRACT_SEPARATOR}', {', '.join(field_exprs)})"
    lines_df = records.selectExpr(
        f"concat(if({is_first_row}, {header}, ''), {line_expr}) AS line"
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(path)


def _is_non_blank(line: str) -> str:
    return rf"(btrim({line}, ' \r') != '')"


def _summarize_splits(lines_df: DataFrame, header: str) -> list[Row]:
    """Collect per-split statistics in file order.

    The result is safe to collect, as it is no longer than Spark's own list of splits.
    """
    splits = aggregate_by(
        lines_df,
        _SPLIT_KEY,
        "count(*) AS lines",
        f"count_if({_is_non_blank('line')}) AS filled",
        "min(id) AS first_id",
        f"min(if({_is_non_blank('line')}, id, NULL)) AS first_filled",
        f"min(if({text.strip_trailing_cr('line')} = {header}, id, NULL)) AS first_header",
        f"every({text.is_utf8('line')}) AS `{text.UTF8}`",
        f"every({text.is_cp1251('line')}) AS `{text.CP1251}`",
        f"any({quoted_lines.opens('line')}) AS opens_quote",
    ).collect()
    return sorted(
        splits, key=lambda s: (len(s.file_name), s.file_name, s.file_block_start)
    )


def _number_data_lines(
    lines_df: DataFrame, splits: list[Row], path: str
) -> tuple[DataFrame, int]:
    """Return the non-header lines with a ``line_no`` column, and the count of non-blank ones."""
    offsets = []
    non_blank_count = sum(split.filled for split in splits)
    for part_index, (_, part_splits) in enumerate(
        groupby(splits, lambda split: split.file_name)
    ):
        line_no = (part_index << _LINE_NO_BITS) + 1
        awaiting_header = True
        for split in part_splits:
            offsets.append({name: split[name] for name in _SPLIT_KEY})
            offsets[-1] |= {"shift": line_no - split.first_id, "header_id": -1}
            line_no += split.lines
            if awaiting_header and split.filled:
                if split.first_filled != split.first_header:
                    raise RejectedFileError(
                        f"the parts of {path} have different headers"
                    )
                offsets[-1]["header_id"], awaiting_header = split.first_header, False
                non_blank_count -= 1
    offsets_df = lines_df.sparkSession.sql(
        f"SELECT inline(from_json({literal(json.dumps(offsets))}, 'array<struct<{_SPLIT_OFFSET_SCHEMA}>>'))"
    )
    error_expr = f"raise_error({literal(f'{path} changed, or was split anew, while it was read')})"
    numbered_df = (
        lines_df.join(F.broadcast(offsets_df), _SPLIT_KEY, "left")
        .filter("NOT id <=> header_id")
        .selectExpr(
            "file_name", f"id + coalesce(shift, {error_expr}) AS line_no", "line"
        )
    )
    return numbered_df, non_blank_count
