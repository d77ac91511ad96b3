"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

Value = str | int | float | date | None

_GREGORIAN_START = date(1582, 10, 15)


def literal(value: Value) -> str:
    """Return the SQL literal for a string, number, date or ``None``."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def format_literals(values: Iterable[Value]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def is_in(column: str, values: Sequence[Value]) -> str:
    """Build a SQL ``IN`` predicate that matches ``column`` against ``values``.

    Parquet predicate pushdown uses a hybrid Julian/Gregorian calendar and would skip rows in its
    ten-day gap in October 1582. Dates before the cutover are compared as strings to avoid pushdown.
    """
    if any(isinstance(value, date) and value < _GREGORIAN_START for value in values):
        column, values = f"concat('d', {column})", [f"d{value}" for value in values]
    return f"({column} IN ({format_literals(values) or 'NULL'}))"
