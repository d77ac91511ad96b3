"""SQL expressions for decoding, parsing and quoting delimited text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from ledgerspark.functions.literals import literal

UTF8 = "utf-8"
CP1251 = "cp1251"
LATIN1 = "latin-1"

# The byte range in which cp1251 and Latin-1 differ. 0x98 is undefined in cp1251.
_HIGH_BYTES = bytes(byte for byte in range(0x80, 0x100) if byte != 0x98)

_OUTER_WHITESPACE_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, {literal(_OUTER_WHITESPACE_PATTERN)}, '')"


def is_utf8(content: str) -> str:
    """Check whether the bytes are valid UTF-8."""
    return f"is_valid_utf8(CAST({content} AS string))"


def is_cp1251(content: str) -> str:
    """Check whether the bytes are valid cp1251."""
    return f"(NOT contains(CAST({content} AS binary), X'98'))"


def detect_encoding(is_valid_utf8: str, is_valid_cp1251: str) -> str:
    """Return the first valid encoding's name, falling back to Latin-1, which accepts any bytes."""
    return (
        f"CASE WHEN {is_valid_utf8} THEN '{UTF8}' WHEN {is_valid_cp1251} THEN '{CP1251}'"
        f" ELSE '{LATIN1}' END"
    )


def starts_with_bom(content: str) -> str:
    """Check whether the bytes start with the UTF-8 byte-order mark (BOM)."""
    return f"(substring({content}, 1, 3) = X'EFBBBF')"


def decode_utf8(content: str) -> str:
    """Decode UTF-8 bytes, dropping a leading BOM."""
    return f"CAST(if({starts_with_bom(content)}, substring({content}, 4), {content}) AS string)"


def redecode_as_cp1251(latin1_text: str) -> str:
    """Reinterpret Latin-1-decoded text as cp1251.

    This avoids the legacy setting that Spark requires to decode cp1251 natively.
    """
    latin1_chars, cp1251_chars = (
        literal(_HIGH_BYTES.decode(codec)) for codec in (LATIN1, CP1251)
    )
    return f"translate({latin1_text}, {latin1_chars}, {cp1251_chars})"


def decoded(content: str, encoding: str, drop_bom: bool = True) -> str:
    """Decode bytes using the encoding named by the SQL expression ``encoding``."""
    latin1 = f"decode({content}, 'ISO-8859-1')"
    utf8 = decode_utf8(content) if drop_bom else f"CAST({content} AS string)"
    return (
        f"CASE {encoding} WHEN '{UTF8}' THEN {utf8}"
        f" WHEN '{CP1251}' THEN {redecode_as_cp1251(latin1)} ELSE {latin1} END"
    )


def strip_trailing_cr(line: str) -> str:
    """Return a line as bytes, dropping the trailing CR left by splitting CRLF text on LF."""
    content = f"CAST({line} AS binary)"
    return rf"substring({content}, 1, octet_length({line}) - CAST(endswith({line}, '\r') AS int))"


def lines(text: str) -> str:
    """Split text on LF or CRLF into an array of non-empty lines."""
    return rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"


def csv_records(text: str) -> str:
    """Split text into records like :func:`lines`, preserving line breaks inside quoted fields."""
    pattern = rf"(?:(?<![^,\n]){_QUOTED_FIELD_PATTERN}|[^\r\n]|\r(?!\n))++"
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def split_fields(record: str, separator: str) -> str:
    """Split a record into an array of fields.

    A field enclosed in double quotes may contain separators and escaped (doubled) quotes, and is
    returned unquoted. Any other quote is treated as a literal character.
    """
    sep_literal = literal(separator)
    field_pattern = literal(f"({_QUOTED_FIELD_PATTERN}|[^{separator}]*+){separator}")
    quoted_pattern = literal(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return (
        f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, {sep_literal})"""
        f" ELSE transform(regexp_extract_all(concat({record}, {sep_literal}), {field_pattern}),"
        f" field -> if(field RLIKE {quoted_pattern}, {unquoted}, field)) END"
    )


def quote_csv_field(text: str, separator: str) -> str:
    """Format a CSV field, quoting it only if it contains a separator, quote or line break."""
    needs_quoting = " OR ".join(
        f"contains({text}, {literal(char)})" for char in f'{separator}"\r\n'
    )
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return f"coalesce(if({needs_quoting}, {quoted}, {text}), '')"


def parse_header(header: str, separator: str) -> str:
    """Parse a header into trimmed, lowercase names, with underscores for spaces and hyphens."""
    normalized = (
        f"translate({strip('name')}, '{ascii_uppercase} -', '{ascii_lowercase}__')"
    )
    return f"transform({split_fields(header, separator)}, name -> {normalized})"
