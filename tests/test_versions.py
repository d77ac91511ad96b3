"""Tests comparing versioned dimension operators with a brute-force daily lookup."""

from __future__ import annotations

from random import Random

import pytest

from ledgerspark.operators import versions
from ledgerspark.operators.versions import END, START
from ledgerspark.periods import Period
from tests.support import make_df, jan, collect_sorted_rows

KEYS = range(40)
TEST_PERIOD = Period(jan(-20), jan(130))


def generate_random_history(key: int) -> list[tuple]:
    rng = Random(key)
    starts = rng.sample(range(-15, 100), rng.choice([1, 2, 5, 30]))
    durations = rng.choices([-2, 0, 1, 3, 8, 31, 64, 200, None], k=len(starts))
    return [
        (key, jan(s), None if n is None else jan(s + n))
        for s, n in zip(starts, durations)
    ]


NESTED_VERSIONS = [(0, jan(depth), jan(120 - depth)) for depth in range(60)]
HISTORY = NESTED_VERSIONS + [
    row for key in KEYS[1:-1] for row in generate_random_history(key)
]


def get_active_version_starts(key, day) -> list:
    return [
        start for k, start, end in HISTORY if k == key and start <= day <= (end or day)
    ]


def expected_daily_versions(period: Period) -> list[tuple]:
    active_versions = (
        (key, day, get_active_version_starts(key, day))
        for key in KEYS
        for day in period.days()
    )
    return [
        (key, day, max(starts), len(starts) > 1)
        for key, day, starts in active_versions
        if starts
    ]


@pytest.fixture(scope="module")
def history(spark):
    return make_df(spark, {"id": "bigint", START: "date", END: "date"}, HISTORY)


def test_monthly_spans_resolve_effective_version_per_day(history):
    months = Period(jan(-7), jan(75)).months()
    spans_df = versions.build_monthly_spans(history, "id", months)
    daily_df = spans_df.selectExpr(
        "*", "explode(sequence(valid_from, valid_to)) AS day"
    ).selectExpr("id", "day", START, "bit_get(contested_days, day(day)) = 1")
    assert collect_sorted_rows(daily_df) == expected_daily_versions(
        Period(jan(-7), jan(75))
    )
    assert spans_df.count() <= versions.max_spans(len(HISTORY), months)


def test_full_history_spans_resolve_effective_version_per_day(history):
    spans = collect_sorted_rows(
        versions.build_full_history_spans(history, "id"),
        "id",
        "valid_from",
        "valid_to",
        START,
    )
    daily_versions = [
        (k, day, start)
        for k, valid_from, valid_to, start in spans
        for day in TEST_PERIOD.days()
        if valid_from <= day <= valid_to
    ]
    assert daily_versions == [row[:3] for row in expected_daily_versions(TEST_PERIOD)]


def test_versions_as_of_date(history):
    expected = [
        (key, start)
        for key, _, start, _ in expected_daily_versions(Period.day(jan(40)))
    ]
    assert (
        collect_sorted_rows(
            versions.get_versions_as_of(history, "id", jan(40)), "id", START
        )
        == expected
    )


def test_version_counts(spark, history):
    lookup_keys = [(key, day) for key in KEYS for day in TEST_PERIOD.days()[::3]]
    lookup_keys_df = make_df(spark, {"id": "bigint", "on_date": "date"}, lookup_keys)
    counts_df = versions.with_version_counts(lookup_keys_df, history, "id")
    expected = [
        (key, day, len(get_active_version_starts(key, day))) for key, day in lookup_keys
    ]
    assert collect_sorted_rows(counts_df, "id", "on_date", "version_count") == expected


def test_version_with_inverted_date_range_is_never_effective(spark):
    inverted_df = make_df(spark, {START: "date", END: "date"}, [(jan(10), jan(5))])
    assert versions.filter_effective_during(
        inverted_df, Period(jan(1), jan(31))
    ).isEmpty()
