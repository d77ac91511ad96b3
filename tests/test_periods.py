"""Tests for date ranges."""

from datetime import date

import pytest

from ledgerspark.periods import Period, group_by_month
from tests.support import jan


def test_reporting_period_is_month_to_date_as_of_previous_day():
    assert Period.reported_on(date(2018, 2, 1)) == Period(jan(1), jan(31))
    assert Period.reported_on(jan(16)) == Period(jan(1), jan(15))
    assert Period.reported_on(jan(1)) == Period(date(2017, 12, 1), jan(0))


def test_period_splits_into_months_or_steps():
    period = Period(jan(30), jan(34))
    assert period.months() == [Period(jan(30), jan(31)), Period(jan(32), jan(34))]
    assert period.steps(4) == [Period(jan(30), jan(33)), Period.day(jan(34))]


def test_group_by_month_skips_empty_months():
    days = [date.max, jan(9), date.min, jan(3)]
    assert group_by_month(days) == [
        Period.day(date.min),
        Period(jan(3), jan(9)),
        Period.day(date.max),
    ]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(jan(2), jan(1))
