"""SQL expressions that parse raw text into numbers, dates and codes, returning null on failure."""

from __future__ import annotations

from ledgerspark.functions.literals import literal, format_literals
from ledgerspark.functions.text import strip

# Placeholders that source systems use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Captures the minus sign (unless the value is zero), the integer part without leading zeros and
# the fractional part without trailing zeros.
_NUMBER_PARTS_PATTERN = (
    r"\A *(?:(-)(?=[0.]*[1-9])|[+-])?0*([0-9]+)(?:\.0+|(\.[0-9]*[1-9])0*)? *\z"
)


def null_if_missing(text: str) -> str:
    """Replace missing-value placeholders with null."""
    return f"CASE WHEN {text} NOT IN ({format_literals(NULL_TOKENS)}) THEN {text} END"


def get_extra_fields(fields: str, num_columns: int | str) -> str:
    """Return the fields past ``num_columns``, with missing values as null, or null if none."""
    extra_fields = f"transform(slice({fields}, {num_columns} + 1, size({fields})), extra -> {null_if_missing('extra')})"
    return f"CASE WHEN size({fields}) > {num_columns} THEN {extra_fields} END"


def parse_number(text: str, data_type: str) -> str:
    """Parse a plain decimal number, rounding to ``data_type``; null if invalid or out of range."""
    value = f"try_cast({text} AS {data_type})"
    if not data_type.startswith("decimal"):
        rounded = f"try_cast(try_cast({text} AS decimal(20,0)) AS {data_type})"
        value = f"if(contains({text}, '.'), {rounded}, {value})"
    return f"CASE WHEN {text} RLIKE {literal(_NUMBER_PATTERN)} THEN {value} END"


def needs_rounding(text: str, scale: int) -> str:
    """Check whether a number has a non-zero digit beyond ``scale`` decimal places."""
    pattern = rf"\.[0-9]{{{scale}}}0*[1-9]"
    exceeds_scale = f"contains({text}, '.') AND octet_length(substring_index({text}, '.', -1)) > {scale}"
    return f"({exceeds_scale} AND {text} RLIKE {literal(pattern)})"


def normalize_number(text: str) -> str:
    """Convert a numeric string of any length to canonical form. Other text is unchanged."""
    return f"regexp_replace({text}, {literal(_NUMBER_PARTS_PATTERN)}, '$1$2$3')"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict YYYY-MM-DD format; null if invalid."""
    return f"CASE WHEN {text} RLIKE {literal(_ISO_DATE_PATTERN)} THEN try_cast({text} AS date) END"


def parse_day_first_date(text: str, separator: str) -> str:
    """Parse a date formatted as day, month and four-digit year; null if invalid."""
    pattern = (
        rf"\A[0-9]{{1,2}}[{separator}][0-9]{{1,2}}[{separator}](?!0000)[0-9]{{4}}\z"
    )
    sep_literal = literal(separator)
    month = (
        f"substring_index(substring_index({text}, {sep_literal}, 2), {sep_literal}, -1)"
    )
    parts = f"substring_index({text}, {sep_literal}, -1), {month}, substring_index({text}, {sep_literal}, 1)"
    parsed_date = f"try_cast(concat_ws('-', {parts}) AS date)"
    return f"CASE WHEN {text} RLIKE {literal(pattern)} THEN {parsed_date} END"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def clipped(text: str, max_length: int) -> str:
    """Trim whitespace and truncate to ``max_length`` characters; null if the result is empty."""
    return f"nullif(substring({strip(text)}, 1, {max_length}), '')"


def format_decimal(value: str) -> str:
    """Format a decimal of up to eight places losslessly, e.g. ``0.0``, ``-0.5``, ``1200.0``."""
    return f"format_number({value}, '0.0#######')"
