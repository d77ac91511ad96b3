"""Forecast daily debit turnover per ledger account."""

from __future__ import annotations

from statistics import mean

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.periods import Period

_WEEKDAYS = range(7)


def forecast_weekly_trend(
    turnover: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Fit a level per weekday and a shared slope by least squares, then forecast over ``horizon``.

    Days in ``history`` without turnover count as 0. All ledger accounts share the same days, so the
    fit has a closed form with eight sums per account: the slope regresses amounts on the day index
    centered within its weekday, and each level is the mean amount for that weekday.
    """
    if len(history) <= len(_WEEKDAYS):
        raise ValueError(
            "a weekly pattern and a trend need more than seven days of history"
        )
    days_by_weekday = [
        range(first, len(history), len(_WEEKDAYS)) for first in _WEEKDAYS
    ]
    midpoints = [mean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean(days)) ** 2 for days in days_by_weekday for day in days
    )

    day_index = f"datediff(on_date, {literal(history.first)})"
    weekday = f"pmod({day_index}, {len(_WEEKDAYS)})"
    centered_day = f"({day_index} - array({', '.join(f'{midpoint:.1f}' for midpoint in midpoints)})[{weekday}])"
    daily_turnover = aggregate_by(
        turnover.filter(history.covers("on_date")),
        ["ledger_account", "on_date"],
        "sum(debet_amount_rub) AS amount",
    )
    levels = ", ".join(
        f"{money.total('amount', f'{weekday} = {i}', 'double')} / {len(days)}"
        for i, days in enumerate(days_by_weekday)
    )
    coefficients = aggregate_by(
        daily_turnover,
        ["ledger_account"],
        f"array({levels}) AS levels",
        f"CAST(sum(amount * {centered_day}) AS double) / {sum_of_squares} AS slope",
    )
    return coefficients.selectExpr(
        "*", f"explode({horizon.day_array()}) AS on_date"
    ).selectExpr(
        "ledger_account",
        "on_date",
        f"levels[{weekday}] + slope * {centered_day} AS forecast_rub",
    )
