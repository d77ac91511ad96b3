"""Keys, required columns and length limits, which Parquet itself does not enforce."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from ledgerspark.errors import ConstraintError, MissingColumnsError
from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.schema import Table

_VIOLATION_PREFIX = "Constraint broken: "


def conform_to_schema(rows: DataFrame, table: Table, *also: str) -> DataFrame:
    """The table's columns in its order and types, then ``also``. An absent one is its default."""
    given = set(rows.columns)
    lacking = [
        f.name for f in table.fields if f.name not in given and f.default is None
    ]
    if lacking:
        raise MissingColumnsError(f"rows for {table} lack {', '.join(lacking)}")
    return rows.selectExpr(
        *(
            f"CAST({f.name if f.name in given else f.default} AS {f.type}) AS {f.name}"
            for f in table.fields
        ),
        *also,
    )


def column_rules(table: Table) -> dict[str, str]:
    """The name of each column constraint, with the predicate of the rows that break it."""
    rules = {}
    for field in table.fields:
        if field.required:
            rules[f"missing {field.name}"] = f"{field.name} IS NULL"
        if field.max_length:
            rules[f"too long {field.name}"] = (
                f"length({field.name}) > {field.max_length}"
            )
    return rules


def overflow_rules(table: Table) -> dict[str, str]:
    """Like :func:`column_rules`, for decimals that are wider than the table's."""
    return {
        f"{f.name} overflows": f"{f.name} IS NOT NULL AND try_cast({f.name} AS {f.type}) IS NULL"
        for f in table.fields
        if f.type.startswith("decimal")
    }


def fail_on_violation(
    rows: DataFrame, rules: Mapping[str, str], shown: Sequence[str]
) -> DataFrame:
    """The same rows, but computing them fails on one that satisfies a predicate of ``rules``.

    The check rides along with the action that uses the rows, and costs no pass of its own. The
    error names the rule and the row's ``shown`` columns.
    """
    if not rules:
        return rows
    cases = " ".join(
        f"WHEN {broken} THEN {literal(name)}" for name, broken in rules.items()
    )
    rule = f"CASE {cases} END"
    message = f"concat('{_VIOLATION_PREFIX}', {rule}, ' at ', CAST(struct({', '.join(shown)}) AS string))"
    return rows.filter(f"assert_true({rule} IS NULL, {message}) IS NULL")


def enforce_constraints(
    rows: DataFrame, table: Table, grouped_by: Sequence[str] = ()
) -> DataFrame:
    """``rows`` in the table's layout, failing on the first that breaks one of its constraints.

    The key check needs no shuffle if the rows are already partitioned by part of the key, or by
    that and the further columns ``grouped_by``, which the key must determine.
    """
    rows = conform_to_schema(rows, table, *grouped_by)
    rules = column_rules(table)
    if table.key:
        key = ", ".join([*table.key, *grouped_by])
        rows = rows.selectExpr(
            "*", f"row_number() OVER (PARTITION BY {key} ORDER BY 1) AS _copy"
        )
        rules["repeated key"] = "_copy > 1"
    named = {f"{name} in {table}": broken for name, broken in rules.items()}
    return fail_on_violation(rows, named, table.key or table.columns).drop(
        "_copy", *grouped_by
    )


@contextmanager
def breaches_as_errors() -> Iterator[None]:
    """Raise :class:`ConstraintError` where an action fails because of :func:`forbid`."""
    try:
        yield
    except PySparkException as error:
        breach = re.search(f"{_VIOLATION_PREFIX}(.*?) SQLSTATE", str(error), re.DOTALL)
        if breach is None:
            raise
        raise ConstraintError(breach.group(1)) from error


def count_violations(rows: DataFrame, table: Table) -> DataFrame:
    """One row per constraint of the table: ``table_name``, ``rule`` and ``breach_count``.

    For the key, every row beyond the first with its key counts.
    """
    counts = ", ".join(
        f"{literal(name)}, count_if({broken})"
        for name, broken in column_rules(table).items()
    )
    breaches = rows.selectExpr(f"explode(map({counts})) AS (rule, breach_count)")
    if table.key:
        repeats = aggregate_by(rows, table.key, "count(*) - 1 AS repeats")
        breaches = breaches.union(
            repeats.selectExpr("'repeated key'", "coalesce(sum(repeats), 0)")
        )
    return breaches.selectExpr(f"{literal(table.name)} AS table_name", "*")
