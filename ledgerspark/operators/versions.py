"""Operators for versioned (SCD Type 2) dimensions.

Validity intervals may overlap, nest, leave gaps or be inverted. Both bounds are inclusive, and a
null end date is open-ended. When versions overlap, the one with the latest start date takes
precedence; an older version applies again once the newer one expires. No operator here joins a
key's versions pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.running import PRECEDING_ROWS_FRAME
from ledgerspark.operators.upsert import get_latest_per_key
from ledgerspark.periods import Period

START = "data_actual_date"
END = "data_actual_end_date"

_OPEN_END = literal(date.max)

# A block of 2**22 days exceeds the full date range (years 1 to 9999).
_TOP_LEVEL = 22


def filter_effective_during(
    versions: DataFrame, period: Period, start_col: str = START, end_col: str = END
) -> DataFrame:
    """Return the versions that are effective on at least one day of ``period``."""
    first = literal(period.first)
    last = literal(period.last)
    return versions.filter(
        f"{start_col} <= {last} AND ({end_col} IS NULL OR ({end_col} >= {first} AND {end_col} >= {start_col}))"
    )


def get_versions_as_of(
    versions: DataFrame, key: str, day: date, start_col: str = START, end_col: str = END
) -> DataFrame:
    """Return the latest version effective on ``day`` for each key that has one."""
    return get_latest_per_key(
        filter_effective_during(versions, Period.day(day), start_col, end_col),
        [key],
        start_col,
    )


def build_monthly_spans(
    versions: DataFrame, key: str, months: Sequence[Period]
) -> DataFrame:
    """Split versions into the date spans during which each takes precedence.

    Each period in ``months`` must lie within a different calendar month. A span runs from
    ``valid_from`` through ``valid_to`` inside one period, and a key's spans never overlap. A fact
    row joined on the key and ``month`` therefore matches at most 31 spans, regardless of the
    length of the key's history.

    Days of the month are encoded as a bitmask, with day *d* at bit *d*. Each version keeps the days
    that no later version covers. ``contested_days`` is the mask of days with overlapping versions.
    """
    explode_months = f"inline({_month_bounds_sql(months)})"
    return _build_spans(
        versions, versions.repartition(key).selectExpr("*", explode_months), key
    )


def build_requested_spans(
    versions: DataFrame,
    key: str,
    requested_months: DataFrame,
    common_months: Sequence[Period] = (),
) -> DataFrame:
    """Like :func:`build_monthly_spans`, but for per-key months in addition to ``common_months``.

    ``requested_months`` contains the key, ``first_day`` and ``last_day``. It must have at most one
    row per key and month, and no rows for any of the ``common_months``.
    """
    months = requested_months.selectExpr(key, "first_day AS _from", "last_day AS _to")
    partitioned = versions.repartition(key)
    if not common_months:
        return _build_spans(versions, partitioned.join(months, key), key)
    months_per_key = aggregate_by(
        months.repartition(key), [key], "collect_list(struct(_from, _to)) AS _own"
    )
    explode_months = (
        f"inline({_month_bounds_sql(common_months)} || coalesce(_own, array()))"
    )
    return _build_spans(
        versions,
        partitioned.join(months_per_key, key, "left").selectExpr("*", explode_months),
        key,
    )


def _month_bounds_sql(months: Sequence[Period]) -> str:
    bounds = ", ".join(f"struct({literal(m.first)}, {literal(m.last)})" for m in months)
    return f"CAST(array({bounds}) AS array<struct<_from: date, _to: date>>)"


def _build_spans(versions: DataFrame, with_months: DataFrame, key: str) -> DataFrame:
    with_day_masks = (
        with_months.filter(f"greatest({START}, _from) <= least({END}, _to)")
        .selectExpr(
            *versions.columns,
            "trunc(_from, 'month') AS month",
            f"day(greatest({START}, _from)) AS _first",
            f"day(least({END}, _to)) AS _last",
        )
        .selectExpr("*", "shiftleft(2L, _last) - shiftleft(1L, _first) AS _days")
    )
    month_window = f"PARTITION BY {key}, month"
    later_versions_window = (
        f"{month_window} ORDER BY {START} DESC {PRECEDING_ROWS_FRAME}"
    )
    shifted_mask = "shiftright(_owned, _day)"
    span_length = f"bit_count({shifted_mask} & ~({shifted_mask} + 1))"
    return (
        with_day_masks.selectExpr(
            "*",
            f"_days & ~coalesce(bit_or(_days) OVER ({later_versions_window}), 0) AS _owned",
        )
        .selectExpr(
            "*", f"bit_or(_days & ~_owned) OVER ({month_window}) AS contested_days"
        )
        .selectExpr(
            "*", "explode(sequence(_first, if(_owned = _days, _first, _last))) AS _day"
        )
        .filter("bit_get(_owned, _day) = 1 AND bit_get(_owned, _day - 1) = 0")
        .selectExpr(
            *versions.columns,
            "month",
            "date_add(month, _day - 1) AS valid_from",
            f"date_add(month, _day + {span_length} - 2) AS valid_to",
            "contested_days",
        )
    )


def max_spans(version_count: int, months: Sequence[Period]) -> int:
    """Return an upper bound on the row count of :func:`build_monthly_spans`.

    A version starts at most one span per month, and at most one older version resumes when it ends.
    """
    return version_count * (len(months) + 1)


def with_version_counts(days: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Add version statistics to ``days``, which has one row per key and ``on_date``.

    ``version_count`` is the number of versions effective on that date. ``first_start`` and
    ``last_end`` cover all of the key's versions, including inverted ones, and are null for a key
    with no versions.
    """
    end = f"coalesce({END}, {_OPEN_END})"
    valid_flag = f"CAST({START} <= {end} AS int)"
    start_events = versions.selectExpr(
        key,
        f"{START} AS on_date",
        f"{valid_flag} AS _step",
        f"{START} AS _start",
        f"{end} AS _end",
    )
    end_events = versions.selectExpr(
        key, f"date_add({end}, 1) AS on_date", f"-{valid_flag} AS _step"
    )
    with_counts = union_all([days, start_events, end_events]).selectExpr(
        *days.columns,
        "_step",
        f"coalesce(sum(_step) OVER (PARTITION BY {key} ORDER BY on_date), 0) AS version_count",
        f"min(_start) OVER (PARTITION BY {key}) AS first_start",
        f"max(_end) OVER (PARTITION BY {key}) AS last_end",
    )
    return with_counts.filter("_step IS NULL").drop("_step")


def build_full_history_spans(versions: DataFrame, key: str) -> DataFrame:
    """Like :func:`build_monthly_spans`, but for the full history and without splitting by month.

    The applicable version can change only on a start date or on the day after an end date, so the
    cost scales with the number of versions rather than their duration.
    """
    version_window = f"PARTITION BY {key} ORDER BY {START}"
    valid_versions = (
        versions.selectExpr(
            key, START, f"coalesce({END}, {_OPEN_END}) AS _end", "struct(*) AS _row"
        )
        .filter(f"{START} <= _end")
        .selectExpr(
            key,
            START,
            "_end",
            f"struct({START}, _end, _row) AS _version",
            f"max(_end) OVER ({version_window} {PRECEDING_ROWS_FRAME}) AS _reach",
            f"lead({START}) OVER ({version_window}) AS _next_start",
        )
    )
    started = valid_versions.selectExpr(key, f"{START} AS valid_from", "_version")
    resumed = _find_latest_covering_versions(
        valid_versions.filter("_end < _reach").selectExpr(
            key, "date_add(_end, 1) AS valid_from"
        ),
        valid_versions.filter(f"{START} <= _reach OR _next_start <= _end"),
        key,
    )
    changes = aggregate_by(
        started.union(resumed), [key, "valid_from"], "max(_version) AS _version"
    )
    next_change = f"lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from)"
    return changes.selectExpr(
        "_version._row.*",
        "valid_from",
        f"least(_version._end, date_sub({next_change}, 1)) AS valid_to",
    )


def _find_latest_covering_versions(
    days: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Return a few candidate versions covering each key and ``valid_from``.

    The candidates always include the covering version with the latest start date.

    An interval is the union of its first and last aligned blocks of each length 2**level, and a
    date falls in one block per level. This allows an equi-join on blocks instead of a range join.
    """
    explode_levels = f"explode(sequence(0, {_TOP_LEVEL})) AS _level"
    blocks = (
        versions.selectExpr("*", explode_levels)
        .selectExpr(
            "*",
            f"shiftright(unix_date({START}) - 1, _level) + 1 AS _first",
            "shiftright(unix_date(_end) + 1, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            key, "_level", "explode(array(_first, _last)) AS _block", "_version"
        )
    )
    join_keys = [key, "_level", "_block"]
    return (
        days.selectExpr("*", explode_levels)
        .selectExpr("*", "shiftright(unix_date(valid_from), _level) AS _block")
        .join(aggregate_by(blocks, join_keys, "max(_version) AS _version"), join_keys)
        .select(key, "valid_from", "_version")
    )
