"""Point-in-time lookups: an account's version and its currency's rouble rate on a given day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.functions.literals import format_literals
from ledgerspark.operators.joins import LookupTable
from ledgerspark.operators.running import merge_adjacent_spans, with_run_start
from ledgerspark.operators.versions import (
    END,
    START,
    max_spans,
    build_monthly_spans,
    build_requested_spans,
)
from ledgerspark.periods import Period, from_unix_date
from ledgerspark.runtime import run_in_parallel, materialize_measured
from ledgerspark.schema import LEG_VALUE, RATE

CREDIT, DEBIT = "credit", "debit"

_SIDES = ("debet", "credit")
_ACCOUNT_MONTH_KEY = ("account_rk", "month")
_ACCOUNT_YEAR_KEY = ("account_rk", "year")
_APPLIED_RATE_EXPR = f"coalesce(quoted_rate, CAST(1 AS {RATE})) AS rate"


def _select_account_versions(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr(
        "account_rk",
        START,
        END,
        f"{money.ledger_account('account_number')} AS ledger_account",
        "char_type",
        "currency_rk",
        f"{money.is_rouble('currency_code')} AS is_rub",
    )


def _with_month(facts: DataFrame) -> DataFrame:
    if "month" in facts.columns:
        return facts
    return facts.selectExpr("*", "trunc(on_date, 'month') AS month")


def repartition_by_account_month(facts: DataFrame) -> DataFrame:
    """The facts with their ``month``, spread as :meth:`Valuation.with_account` would shuffle them.

    They must have few rows per account and day.
    """
    return _with_month(facts).repartition(*_ACCOUNT_MONTH_KEY)


def explode_quoted_rates(rates: DataFrame, months: Sequence[Period]) -> DataFrame:
    """``rate_start`` and ``quoted_rate`` for each currency and day with a rate row in force."""
    versions = rates.select("currency_rk", START, END, "reduced_cource")
    return build_monthly_spans(versions, "currency_rk", months).selectExpr(
        "currency_rk",
        "explode(sequence(valid_from, valid_to)) AS on_date",
        f"{START} AS rate_start",
        "reduced_cource AS quoted_rate",
    )


def _build_rate_lookup(rates: DataFrame, months: Sequence[Period]) -> LookupTable:
    bound = rates.count() * sum(map(len, months))
    return LookupTable.bounded(
        explode_quoted_rates(rates, months), ["currency_rk", "on_date"], bound
    )


def _count_postings_by_month(postings: DataFrame) -> dict[Period, int]:
    """The number of postings in each calendar month that has any, in order."""
    months = postings.selectExpr("unix_date(trunc(oper_date, 'month')) AS month")
    counts = months.groupBy("month").count().collect()
    dated = sorted(row for row in counts if row.month is not None)
    return {Period.month_of(from_unix_date(first)): count for first, count in dated}


@dataclass(frozen=True)
class Valuation:
    """Account versions and rates, resolved once for the days that a job works on.

    ``spans`` that are ``deferred`` are only a plan with a loose bound, until :attr:`accounts`
    is asked for.
    """

    spans: LookupTable
    rates: LookupTable
    deferred: bool = False

    @cached_property
    def accounts(self) -> LookupTable:
        """The accounts' monthly spans, ready to be joined."""
        if not self.deferred:
            return self.spans
        return LookupTable.bounded(
            self.spans.rows, self.spans.keys, self.spans.max_rows
        )

    @classmethod
    def over(cls, period: Period, accounts: DataFrame, rates: DataFrame) -> Valuation:
        """For all accounts on the days of ``period``. Rates reach back to its eve as well.

        A span's ``open_since`` is the first day of the unbroken run of days in force around it.
        """

        def account_lookup() -> LookupTable:
            bound = max_spans(accounts.count(), period.months())
            spans = build_monthly_spans(
                _select_account_versions(accounts), "account_rk", period.months()
            )
            runs = with_run_start(
                spans.drop(START, END), "account_rk", name="open_since"
            )
            return LookupTable.bounded(runs, _ACCOUNT_MONTH_KEY, bound)

        rate_days = period if period.first == date.min else period.with_eve()
        rate_lookup = partial(_build_rate_lookup, rates, rate_days.months())
        return cls(*run_in_parallel(accounts.sparkSession, account_lookup, rate_lookup))

    @classmethod
    def for_postings(
        cls, postings: DataFrame, accounts: DataFrame, rates: DataFrame
    ) -> Valuation:
        """For the months that have postings, however far apart they lie.

        A month with more postings than there are account versions is resolved for all accounts,
        which spares shuffling its legs. Any other is resolved for the accounts with a leg in it.
        """
        # The months are whole, so that the spans of consecutive ones touch and can be merged.
        months, version_count = run_in_parallel(
            postings.sparkSession,
            partial(_count_postings_by_month, postings),
            accounts.count,
        )
        busy = [month for month, count in months.items() if count > version_count]
        posted = _with_month(split_posting_legs(postings)).select(*_ACCOUNT_MONTH_KEY)
        if busy:
            posted = posted.filter(
                f"month NOT IN ({format_literals(month.first for month in busy)})"
            )
        (wanted, count), rate_lookup = run_in_parallel(
            postings.sparkSession,
            partial(
                materialize_measured, posted.distinct(), "account-months", "count(*)"
            ),
            partial(_build_rate_lookup, rates, list(months)),
        )
        wanted = wanted.selectExpr(
            "*", "month AS first_day", "last_day(month) AS last_day"
        )
        spans = build_requested_spans(
            _select_account_versions(accounts), "account_rk", wanted, busy
        )
        # A span begins with its month, or where a version starts or has just ended.
        bound = count + (len(busy) + 2) * version_count
        lookup = LookupTable(spans.drop(START, END), _ACCOUNT_MONTH_KEY, bound)
        return cls(lookup, rate_lookup, deferred=True)

    def stored(self) -> Valuation:
        """The same valuation, computed once for the many actions that will use it."""
        stores = (
            partial(LookupTable.stored, x.rows, x.keys)
            for x in (self.spans, self.rates)
        )
        return Valuation(*run_in_parallel(self.spans.rows.sparkSession, *stores))

    def ledger_spans(self) -> LookupTable:
        """The spans, merged within a ``year`` while ``ledger_account`` and ``currency_rk`` stay.

        Most accounts then have one row a year, and none has more than one a day.
        """
        spans = self.spans.rows.selectExpr("*", "year(month) AS year")
        merged = merge_adjacent_spans(
            spans, _ACCOUNT_YEAR_KEY, ["ledger_account", "currency_rk"]
        )
        return LookupTable.bounded(merged, _ACCOUNT_YEAR_KEY, self.spans.max_rows)

    def with_account(
        self,
        facts: DataFrame,
        how: str = "inner",
        keys_like: DataFrame | None = None,
        skewed: bool = True,
    ) -> DataFrame:
        """Add the span of ``account_rk`` that covers ``on_date``; see :meth:`Lookup.attach`."""
        return self.accounts.attach(
            _with_month(facts),
            how,
            where="on_date >= valid_from AND on_date <= valid_to",
            keys_like=None if keys_like is None else _with_month(keys_like),
            skewed=skewed,
        )

    def with_rate(self, facts: DataFrame) -> DataFrame:
        """Add the ``rate_start`` and ``quoted_rate`` of ``currency_rk`` on ``on_date``, if any."""
        return self.rates.attach(facts, "left")


def collect_posting_days(postings: DataFrame) -> list[date]:
    """The days that have postings, in order. The calendar bounds their number."""
    return sorted(day for (day,) in postings.select("oper_date").distinct().collect())


def split_posting_legs(postings: DataFrame) -> DataFrame:
    """The credit and the debit leg of every posting. Each half reads only the columns it needs."""

    def legs(side: str, own: str, other: str) -> DataFrame:
        return postings.selectExpr(
            "oper_date AS on_date",
            f"{own}_account_rk AS account_rk",
            f"'{side}' AS side",
            f"{other}_account_rk AS other_account_rk",
            f"{own}_amount AS amount",
        )

    return legs(CREDIT, "credit", "debet").union(legs(DEBIT, "debet", "credit"))


def convert_legs_to_rub(postings: DataFrame, valuation: Valuation) -> DataFrame:
    """The legs whose account is in force, each converted to roubles and rounded on its own."""
    return valuation.with_rate(
        valuation.with_account(split_posting_legs(postings))
    ).selectExpr(
        "on_date AS oper_date",
        "account_rk",
        "side",
        "other_account_rk",
        "ledger_account",
        "currency_rk",
        "amount",
        _APPLIED_RATE_EXPR,
        f"{money.convert_to_roubles('amount', 'quoted_rate', LEG_VALUE)} AS amount_rub",
    )


def convert_postings_to_rub(postings: DataFrame, valuation: Valuation) -> DataFrame:
    """Every posting with ``debet_ledger``, ``debet_rub``, ``credit_ledger`` and ``credit_rub``.

    Both columns of a side are null if its account is not in force on the day. Where the accounts
    are too many to broadcast, a posting is shuffled once for each side. So its keys are not copied,
    and its amounts are converted only afterwards.
    """
    spans = valuation.ledger_spans()
    known = dated = postings.selectExpr("*", "year(oper_date) AS _year")
    for side in _SIDES:
        keys = [f"{side}_account_rk", "_year"]
        own = spans.rows.toDF(
            *keys, "_from", "_to", f"{side}_ledger", f"_{side}_currency"
        )
        known = (
            LookupTable(own, keys, spans.max_rows)
            .attach(
                known,
                "left",
                "oper_date >= _from AND oper_date <= _to",
                keys_like=dated,
            )
            .drop("_from", "_to")
        )
    valued = known
    for side in _SIDES:
        keyed = valued.selectExpr(
            "*", "oper_date AS on_date", f"_{side}_currency AS currency_rk"
        )
        value = money.convert_to_roubles(f"{side}_amount", "quoted_rate", LEG_VALUE)
        valued = valuation.with_rate(keyed).selectExpr(
            *valued.columns, f"if({side}_ledger IS NULL, NULL, {value}) AS {side}_rub"
        )
    added = (f"{side}_{name}" for side in _SIDES for name in ("ledger", "rub"))
    return valued.select(*postings.columns, *added)


def resolve_daily_rates(
    accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """The rate applied to every known currency on every day, and whether it fell back to 1."""
    currencies = (
        rates.select("currency_rk").union(accounts.select("currency_rk")).distinct()
    )
    return (
        currencies.selectExpr(
            "currency_rk", f"explode({period.day_array()}) AS on_date"
        )
        .join(
            explode_quoted_rates(rates, period.months()),
            ["currency_rk", "on_date"],
            "left",
        )
        .selectExpr(
            "currency_rk",
            "on_date",
            "rate_start",
            _APPLIED_RATE_EXPR,
            "quoted_rate IS NULL AS defaulted",
        )
    )
