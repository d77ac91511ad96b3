"""Tests for the extract file queries, using Python's codecs and CSV reader as the reference."""

from __future__ import annotations

import csv
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

from ledgerspark.functions.fields import NULL_TOKENS
from ledgerspark.plans.inbox import file_encodings
from ledgerspark.queries import inbox
from ledgerspark.schema import EXTRACTS, Extract, Field
from tests.support import assert_same_rows, make_df, fetch_sql_rows

EXTRACTS_BY_FILE_NAME = {extract.file_name: extract for extract in EXTRACTS}
UNPARSEABLE = object()
INBOX_FILES_SQL = (
    "SELECT file_id, delivery_id, file_name, content FROM inbox_files ORDER BY file_id"
)


def decode(content: bytes) -> tuple[str, str]:
    for encoding, codec in (("utf-8", "utf-8-sig"), ("cp1251", "cp1251")):
        try:
            return encoding, content.decode(codec)
        except UnicodeDecodeError:
            pass
    return "latin-1", content.decode("latin-1")


def describe(file_id: int, content: bytes) -> tuple:
    encoding, text = decode(content)
    has_bom = encoding == "utf-8" and content.startswith(b"\xef\xbb\xbf")
    return (
        file_id,
        encoding,
        has_bom,
        len(text),
        sum("\u0400" <= c <= "\u04ff" for c in text),
    )


def split(line: str) -> list[str]:
    """Split a line into fields, masking bare CRs that the CSV reader would treat as line ends."""
    (values,) = csv.reader([line.replace("\r", "\ue000")], delimiter=";")
    return [value.replace("\ue000", "\r") for value in values]


def parse_inbox_files(dataset_dir: str):
    for file_id, delivery_id, file_name, content in fetch_sql_rows(
        dataset_dir, INBOX_FILES_SQL
    ):
        if extract := EXTRACTS_BY_FILE_NAME.get(file_name):
            lines = [line for line in re.split("\r?\n", decode(content)[1]) if line]
            raw_header, *records = [split(line) for line in lines] or [[]]
            header = [re.sub("[ -]", "_", name.strip()).lower() for name in raw_header]
            missing_columns = ",".join(
                column for column in extract.columns if column not in header
            )
            yield file_id, delivery_id, extract, header, records, missing_columns


def test_encodings(spark, books):
    expected = [
        describe(row[0], row[3]) for row in fetch_sql_rows(books, INBOX_FILES_SQL)
    ]
    assert_same_rows(inbox.detect_file_encodings(spark, books).collect(), expected)


def test_utf8_validation_matches_python(spark):
    # Synthetic bytes around the boundaries of valid UTF-8 sequences.
    boundary_bytes = b"\x00A\x7f\x80\x8f\x90\x98\x9f\xa0\xbb\xbf\xc0\xc1\xc2\xd0\xdf\xe0\xed\xef\xf0\xf4\xf5"
    rng = Random(6)
    files = [
        (i, bytes(rng.choices(boundary_bytes, k=rng.randrange(5))))
        for i in range(20_000)
    ]
    result_df = file_encodings(
        make_df(spark, {"file_id": "bigint", "content": "binary"}, files)
    )
    assert_same_rows(result_df.collect(), [describe(*file) for file in files])


def test_extract_records(spark, books, caplog):
    expected = []
    for file_id, _, extract, header, records, missing_columns in parse_inbox_files(
        books
    ):
        for record_no, record in enumerate([] if missing_columns else records, start=1):
            padded = record + [""] * len(header)
            values = [padded[header.index(column)] for column in extract.columns]
            values = [None if value in NULL_TOKENS else value for value in values]
            expected.append((file_id, record_no, extract.name, values))
    assert_same_rows(inbox.read_extract_files(spark, books).collect(), expected)
    assert "lack columns" in caplog.text


def test_files_with_missing_columns_are_rejected(spark, books):
    expected = [
        (*file[:2], file[2].name, file[-1])
        for file in parse_inbox_files(books)
        if file[-1]
    ]
    assert_same_rows(inbox.refused_extract_files(spark, books).collect(), expected)


def test_delivery_status(spark, books):
    expected = {
        (delivery_id, extract.name): (None, "absent", 0, None)
        for _, delivery_id, _, _ in fetch_sql_rows(books, INBOX_FILES_SQL)
        for extract in EXTRACTS
    }
    for file_id, delivery_id, extract, _, records, missing_columns in parse_inbox_files(
        books
    ):
        status = (
            "empty"
            if not records
            else "missing_columns" if missing_columns else "ready"
        )
        reported_columns = missing_columns if status == "missing_columns" else None
        expected[delivery_id, extract.name] = (
            file_id,
            status,
            len(records),
            reported_columns,
        )
    actual = inbox.check_deliveries(spark, books).collect()
    assert_same_rows(actual, [key + result for key, result in expected.items()])


def parse_field(text: str, field: Field, extract: Extract) -> tuple:
    """Parse a raw field into its deduplication value and its stored value."""
    if text in NULL_TOKENS:
        return None, UNPARSEABLE if field.required else None
    if field.name in extract.clipped:
        return text, text.strip()[: field.max_length]
    if field.type == "string":
        return text, text if len(text) <= field.max_length else UNPARSEABLE
    if field.type == "date":
        pattern = r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)"
        if field.name == extract.dated_by:
            part_patterns = r"(?P<day>\d\d?)", r"(?P<month>\d\d?)", r"(?P<year>\d{4})"
            pattern = re.escape(extract.date_separator).join(part_patterns)
        try:
            date_parts = re.fullmatch(pattern, text, re.ASCII).groupdict()
            return text, date(
                **{part: int(digits) for part, digits in date_parts.items()}
            )
        except (AttributeError, ValueError):
            return text, UNPARSEABLE
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        return text, UNPARSEABLE
    unscaled = (
        Decimal(text).scaleb(field.scale, Context(999)).to_integral_value(ROUND_HALF_UP)
    )
    limit = {"int": 2**31, "bigint": 2**63}.get(field.type, 10**18)
    return Decimal(text), (
        unscaled if -limit + bool(field.scale) <= unscaled < limit else UNPARSEABLE
    )


def get_unique_dated_records(
    extract: Extract, header: list[str], records: list[list[str]]
) -> list[dict]:
    """Parse records, dropping every copy of a duplicate and rows with an invalid business date."""
    rows = []
    for record in records:
        padded = record + [""] * (len(header) - len(record))
        dedup_key = [None if value in NULL_TOKENS else value for value in padded]
        row = {"surplus": UNPARSEABLE} if len(record) > len(header) else {}
        for field in extract.fields:
            index = header.index(field.name)
            dedup_key[index], row[field.name] = parse_field(
                padded[index], field, extract
            )
        rows.append((tuple(dedup_key), row))
    key_counts = Counter(dedup_key for dedup_key, _ in rows)
    unique_rows = (row for dedup_key, row in rows if key_counts[dedup_key] == 1)
    return [row for row in unique_rows if row.get(extract.dated_by) is not UNPARSEABLE]


def test_load_inbox_matches_sequential_delivery_loads(spark, books):
    latest_files = {(file[1], file[2]): file[3:] for file in parse_inbox_files(books)}
    last_writers = {}
    for extract in EXTRACTS:
        key = ", ".join(extract.table.key) or "row_number() OVER ()"
        last_writers[extract] = dict.fromkeys(
            fetch_sql_rows(books, f"SELECT {key} FROM {extract.name}")
        )
    expected = []
    for delivery_id in sorted(
        {row[1] for row in fetch_sql_rows(books, INBOX_FILES_SQL)}
    ):
        rows_by_extract, failed = {}, False
        for extract in EXTRACTS:
            header, records, missing_columns = latest_files.get(
                (delivery_id, extract), ([], [], "")
            )
            rows_by_extract[extract] = (
                []
                if missing_columns
                else get_unique_dated_records(extract, header, records)
            )
            failed |= bool(records and missing_columns)
            failed |= any(
                UNPARSEABLE in row.values() for row in rows_by_extract[extract]
            )
        for extract in EXTRACTS:
            rows, key = [] if failed else rows_by_extract[extract], extract.table.key
            if key:
                last_writers[extract] |= {
                    tuple(row[name] for name in key): delivery_id for row in rows
                }
            elif rows:
                last_writers[extract] = dict.fromkeys(range(len(rows)), delivery_id)
            status = "FAILED" if failed else "SUCCESS"
            expected.append(
                (delivery_id, extract, status, len(rows), len(last_writers[extract]))
            )
    assert_same_rows(
        inbox.load_inbox(spark, books).collect(),
        [
            (d, e.name, *counts, [*last_writers[e].values()].count(d))
            for d, e, *counts in expected
        ],
    )
