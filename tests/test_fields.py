"""Tests for parsing raw text fields. The malformed values are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from ledgerspark.functions import fields, text
from ledgerspark.functions.literals import literal
from ledgerspark.schema import FIGURE, MONEY
from tests.support import make_df, settings


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, inputs, data_type: str = "string") -> dict:
        df = make_df(spark, {"x": data_type}, [(value,) for value in inputs])
        return dict(
            zip(inputs, (row[0] for row in df.selectExpr(expression).collect()))
        )

    return evaluate_expression


def test_null_tokens_require_an_exact_match(evaluate):
    expected = {
        "": None,
        "NULL": None,
        "#N/A N/A": None,
        "Null": "Null",
        " NA": " NA",
        " ": " ",
    }
    assert evaluate(fields.null_if_missing("x"), expected) == expected


def test_money_rounds_half_up_and_is_null_on_overflow_or_malformed_input(evaluate):
    expected = {
        " +10 ": Decimal("10"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.004" + "9" * 60: Decimal("0"),
        "0" * 60 + "7": Decimal("7"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
    } | dict.fromkeys(
        ["1e3", ".5", "5.", "1,5", "1 000", "\t1", "1\n", "٣", "--1", "Infinity"]
    )
    assert evaluate(fields.parse_number("x", MONEY), expected) == expected


def test_integers_are_rounded_not_truncated(evaluate):
    expected = {"6.5": 7, "-6.5": -7, " 6.49 ": 6, "+007": 7, str(-(2**63)): -(2**63)}
    expected |= {f"{2**63 - 1}.4": 2**63 - 1, f"{2**63 - 1}.5": None, str(2**63): None}
    assert evaluate(fields.parse_number("x", "bigint"), expected) == expected


def test_numbers_normalize_to_the_same_string_iff_equal(evaluate):
    rng = Random(1)
    numbers = {
        rng.choice(["", " ", "+", "-"])
        + "".join(rng.choices("001", k=rng.randint(1, 3)))
        + rng.choice(["", ".0", ".10", ".1", ".01", "." + "0" * 45 + "1", ".00 "])
        for _ in range(400)
    }
    normalized = evaluate(fields.normalize_number("x"), sorted(numbers))
    assert all(
        Decimal(raw) == Decimal(canonical) for raw, canonical in normalized.items()
    )
    assert len(set(normalized.values())) == len(set(map(Decimal, numbers)))


def test_day_first_dates(evaluate):
    expected = {
        "1.2.2018": date(2018, 2, 1),
        "29.02.2016": date(2016, 2, 29),
        "1.1.0001": date.min,
    }
    expected |= dict.fromkeys(
        ["31.02.2018", "1.1.0000", "1.2.18", "1-2-2018", "1.2.2018 ", "nan"]
    )
    assert evaluate(fields.parse_day_first_date("x", "."), expected) == expected


def test_iso_dates(evaluate):
    expected = {"9999-12-31": date.max, "1582-10-10": date(1582, 10, 10)}
    expected |= dict.fromkeys(
        ["2018-1-1", "2018-01", "0000-01-01", "2018-01-01\n", "2018-02-30"]
    )
    assert evaluate(fields.parse_iso_date("x"), expected) == expected


def test_codes_are_trimmed_once_then_truncated(evaluate):
    expected = {
        "036": "036",
        " USDX": "USD",
        "\u00a0ab\t": "ab",
        "ab cd": "ab ",
        "   ": None,
    }
    assert evaluate(fields.clipped("x", 3), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_are_formatted_without_precision_loss(spark, evaluate, ansi):
    expected = {
        "0": "0.0",
        "-0.50": "-0.5",
        "1200": "1200.0",
        "0.00000001": "0.00000001",
    }
    expected["999999999999999.99999999"] = "999999999999999.99999999"
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(fields.format_decimal("x"), expected, FIGURE) == expected


def test_split_fields_round_trips_csv_writer_output(evaluate):
    rng = Random(2)
    expected = {}
    for _ in range(300):
        values = ["".join(rng.choices('a;" ж\\', k=rng.randrange(5))) for _ in range(3)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, delimiter=";", lineterminator="", quoting=quoting).writerow(
            values
        )
        expected[buffer.getvalue()] = values
    expected['"' + 'x""' * 20_000 + '";1'] = ['x"' * 20_000, "1"]
    expected['15" screen;"open;1'] = ['15" screen', '"open', "1"]
    assert evaluate(text.split_fields("x", ";"), expected) == expected


def test_header_names_are_normalized(evaluate):
    expected = {
        ' Oper Date ;"ACCOUNT-RK";CamelCase': ["oper_date", "account_rk", "camelcase"]
    }
    assert evaluate(text.parse_header("x", ";"), expected) == expected


def test_quoted_line_break_does_not_end_a_record(evaluate):
    expected = {'a,"x\ny"\r\n\nb"c,d\ne"f': ['a,"x\ny"', 'b"c,d', 'e"f']}
    assert evaluate(text.csv_records("x"), expected) == expected


@pytest.mark.parametrize(
    "value", ["it's \\ \n ж", date(1, 2, 3), -(2**63), 1e-300, None]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
