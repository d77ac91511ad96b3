"""Bookkeeping conventions: account sides, currency classes and conversion to roubles."""

from __future__ import annotations

from ledgerspark.functions.literals import literal, format_literals
from ledgerspark.schema import MONEY, TOTAL

# The two sides of an account. They are spelled out because the first looks like a Latin A.
ACTIVE = "\N{CYRILLIC CAPITAL LETTER A}"
PASSIVE = "\N{CYRILLIC CAPITAL LETTER PE}"

# The rouble's numeric currency codes, before and after the 1998 redenomination.
ROUBLE_CODES = ("810", "643")

LEDGER_ACCOUNT_LENGTH = 5


def is_active(char_type: str) -> str:
    """Whether an account grows on debit. Every mark but the Cyrillic one means passive."""
    return f"({char_type} = {literal(ACTIVE)})"


def is_rouble(currency_code: str) -> str:
    """Whether an account is kept in roubles rather than in a foreign currency."""
    return f"({currency_code} IN ({format_literals(ROUBLE_CODES)}))"


def ledger_account(account_number: str) -> str:
    """The entry of the chart of accounts under which an account is kept."""
    return f"substring({account_number}, 1, {LEDGER_ACCOUNT_LENGTH})"


def balance_change(char_type: str, debit: str, credit: str) -> str:
    """How far turnover moves a balance: debit less credit if active, otherwise the reverse."""
    return f"if({is_active(char_type)}, {debit} - {credit}, {credit} - {debit})"


def convert_to_roubles(amount: str, rate: str, data_type: str = MONEY) -> str:
    """``amount`` times ``rate``, rounded once to cents, halves away from zero. No rate means 1.

    ``amount`` must be no wider than a money column: a wider product loses decimal places, and
    would be rounded twice.
    """
    converted = f"CAST({amount} * {rate} AS {data_type})"
    return f"if({rate} IS NULL, CAST({amount} AS {data_type}), {converted})"


def sum_in_cents(amount: str) -> str:
    """Aggregate: the exact sum of a money column, nulls counting 0, or null if that overflows one.

    The cents are added as three 64-bit sums of six digits each, which is much faster than the wide
    decimals of a plain sum. Only the final sum has to fit, whatever the order of the rows.
    """
    cents = f"coalesce(CAST({amount} * 100 AS bigint), 0)"
    parts = (
        f"CAST(sum({cents} DIV {unit} % {10**6}) AS decimal(19,0)) * {unit}"
        for unit in (1, 10**6, 10**12)
    )
    return f"CAST(try_cast({' + '.join(parts)} AS decimal(18,0)) * 0.01 AS {MONEY})"


def total(amount: str, where: str | None = None, data_type: str = TOTAL) -> str:
    """Aggregate: the exact sum of ``amount`` over the rows that satisfy ``where``, else 0."""
    counted = amount if where is None else f"CASE WHEN {where} THEN {amount} END"
    return f"CAST(coalesce(sum({counted}), 0) AS {data_type})"
