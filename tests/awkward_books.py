"""Generate a small ledger dataset covering the edge cases that the table schemas allow.

All data is synthetic, and much of the text is deliberately malformed.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from ledgerspark import schema
from ledgerspark.functions.money import ACTIVE, PASSIVE
from ledgerspark.schema import Extract, Field
from ledgerspark.sources.books import STAGING_TABLES
from tests.support import chart_row, jan

SKEWED_ACCOUNT = 5
ACCOUNTS = [-(2**63), -3, 0, *range(1, 25), 2**63 - 1]
UNKNOWN_ACCOUNTS = [900, 901, 902]
LEDGERS = ["10101", "10102", "20202", "30303", "404", "00404", " 1010", "99999"]
SIDES = [ACTIVE, PASSIVE] * 4 + [
    "A",
    ACTIVE.lower(),
    ",",
    '"',
    "\n",
    "\N{BANKNOTE WITH EURO SIGN}",
]
CURRENCY_CODES = ["810", "643", "840", "84"]
STATUSES = ["success", "SUCCESS", "SucCess"] * 3 + [
    "Failed",
    "success\n",
    "running",
    None,
]

JUNK_VALUES = [
    *(None, "", "NA", "null", "#N/A N/A", " NA", " "),
    *("\t7", "7\n", "1e3", "1,5", ".5", "5.", "--1"),
    *(
        'a;"b"',
        '"',
        '""',
        "x\r\ny",
        "x\ry",
        "\\",
        '\\"',
        "\0",
        "٣",
        "\ufeff1",
        "ж" * 200,
        "9" * 25,
    ),
]
EDGE_CASE_NUMBERS = [
    "-0",
    "+0.000",
    "0",
    "007",
    " 7 ",
    "7.0",
    "6.5",
    "-6.5",
    "7.004",
    "7.005",
    "-7.005",
]
EDGE_CASE_NUMBERS += ["9223372036854775807", "9223372036854775807.5", "2147483648"]
EDGE_CASE_CODES = [" USDX", "\u00a0ab\u2003", "   ", " NA ", "ab cd", "036", "жюля"]


def generate_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    lookups = [
        (extract.name, fields)
        for extract in schema.EXTRACTS
        if extract not in STAGING_TABLES
        for fields in _make_ragged_rows(rng, _generate_records(rng, extract, 60))
    ]
    lookups.append(("some_other_table", ["1"]))
    return {
        "ft_posting_f": _generate_postings(rng),
        "ft_balance_f": [
            (jan(day), account, rng.choice([1, 2, None]), _generate_amount(rng))
            for day in (-31, 0, 15, 31, 90, 91)
            for account in ACCOUNTS + UNKNOWN_ACCOUNTS
            if rng.random() < 0.8
        ],
        "md_account_d": [
            (
                start,
                end or date.max,
                account,
                rng.choice(LEDGERS) + rng.choice(["", "77"]),
            )
            + (rng.choice(SIDES), rng.randint(1, 4), rng.choice(CURRENCY_CODES))
            for account in ACCOUNTS
            for start, end in _generate_intervals(
                rng, 40 if account == SKEWED_ACCOUNT else 4
            )
        ],
        "md_currency_d": [
            (
                currency,
                start,
                end,
                *map(rng.choice, (["810", "840", None], ["USD", None])),
            )
            for currency in (1, 2, 3)
            for start, end in _generate_intervals(rng, 3)
        ],
        "md_exchange_rate_d": [
            (
                start,
                end,
                currency,
                rng.choice([None, "1", "1.3", "57.12345678", "0.005"]),
                None,
            )
            for currency in (2, 3, 9)
            for start, end in _generate_intervals(rng, 12)
        ],
        "md_ledger_account_s": [
            chart_row(
                10101, "A", section_number=1, ledger1_account=101, characteristic=ACTIVE
            ),
            chart_row(
                10101,
                "B",
                20,
                ledger_account_name="later",
                is_loan=1,
                pair_account="10102",
            ),
            chart_row(10102, ",", end_date=jan(3), ledger_account_name="expired"),
            chart_row(
                20202, section_number=2, characteristic=PASSIVE, ledger_account_name="x"
            ),
            chart_row(20202, None, -50),
            chart_row(30303, "A", section_number=1, ledger1_account=303),
            chart_row(404, "A", ledger_account_name="short"),
            chart_row(1010177, "A"),
        ],
        **{
            table.name: [
                (3 * i - 50, *row)
                for i, row in enumerate(_generate_records(rng, e, 300))
            ]
            for e, table in STAGING_TABLES.items()
        },
        "lookup_extract": [(i, *row) for i, row in enumerate(lookups)],
        "inbox_files": _generate_inbox(rng),
        "etl_runs": [_generate_run(rng, run_id) for run_id in range(400)],
        "posting_arrivals": [
            (i, _generate_arrival_time(rng, row[0]), *row)
            for i, row in enumerate(_generate_postings(rng))
        ],
    }


def _generate_amount(rng: Random) -> Decimal | None:
    cents = rng.choice([None, 0, 1, 115, -115, 10**12, *rng.sample(range(10**6), 12)])
    return None if cents is None else Decimal(cents) / 100


def _generate_intervals(rng: Random, max_count: int) -> list[tuple[date, date | None]]:
    starts = {
        rng.choice([-400, 0, 1, 2]),
        *rng.sample(range(-5, 95), rng.randrange(max_count)),
    }
    lengths = [-3, 0, 1, 5, 14, 30, 70, 500, None]
    return [
        (jan(start), None if length is None else jan(start + length))
        for start, length in zip(sorted(starts), rng.choices(lengths, k=len(starts)))
    ]


def _generate_postings(rng: Random) -> list[tuple]:
    accounts = ACCOUNTS[:-6] + UNKNOWN_ACCOUNTS + ACCOUNTS[-1:] + [SKEWED_ACCOUNT] * 15
    days = [
        *map(jan, range(-3, 95)),
        *[jan(1), jan(18)] * 10,
        date(1, 1, 1),
        date(9999, 12, 31),
    ]
    rows = [
        (
            rng.choice(days),
            *rng.choices(accounts, k=2),
            _generate_amount(rng),
            _generate_amount(rng),
        )
        for _ in range(900)
    ]
    recent = [row for row in rows if row[0].year == 2018]
    reversals = [
        (
            day + timedelta(days=rng.randint(0, 7)),
            debit_account,
            credit_account,
            debit_amount,
            credit_amount,
        )
        for day, credit_account, debit_account, credit_amount, debit_amount in rng.choices(
            recent[:40], k=60
        )
    ]
    chain = [
        (jan(40 + step // 3), 1001 + step, 1000 + step, 1, 1) for step in range(12)
    ]
    self_transfers = [
        (jan(30), 2000, 2000, None, None),
        (jan(30), 20, 20, 1, 1),
        (jan(31), 21, 21, 1, 1),
    ]
    return (
        rows
        + reversals
        + chain
        + self_transfers
        + reversals[:5]
        + [(jan(18), 6, SKEWED_ACCOUNT, 3, 3)] * 500
    )


def _generate_arrival_time(rng: Random, posting_date: date) -> datetime:
    day = min(max(posting_date, jan(-3)), jan(95)) + timedelta(
        rng.choice([-2, 0, 0, 1, 5, 6, 7, 60])
    )
    midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return midnight - timedelta(microseconds=rng.randrange(2))


def _generate_field_value(rng: Random, field: Field, extract: Extract) -> str | None:
    if rng.random() < 0.25 / len(extract.fields):
        return rng.choice(JUNK_VALUES)
    if field.name == extract.dated_by:
        day = jan(rng.choice([0, 0, 5, 20, 22, 31, 33]))
        parts = [
            (day.day, day.month, day.year),
            (f"{day:%d}", f"{day:%m}", day.year),
        ] * 9
        parts += [
            (31, 2, 2018),
            (1, 1, "0000"),
            (1, 1, 18),
            (10, 10, 1582),
            (2018, 1, 1),
        ]
        return extract.date_separator.join(map(str, rng.choice(parts)))
    if field.type == "date":
        days = [str(jan(day)) for day in (-100, 0, 1, 20, 45, 400)] * 6
        return rng.choice([*days, "0001-01-01", "9999-12-31", "2018-02-30", "2018-1-1"])
    if field.name in extract.clipped:
        return rng.choice(EDGE_CASE_CODES)
    if field.type == "string":
        known_values = {
            "account_number": LEDGERS,
            "char_type": SIDES,
            "currency_code": ["810", "036"],
        }
        boundary_values = ["я" * field.max_length, '"; '[: field.max_length]]
        return rng.choice(known_values.get(field.name, boundary_values))
    if field.name == "ledger_account":
        return rng.choice(LEDGERS)
    edge_cases = (
        EDGE_CASE_NUMBERS[:-1] if field.type == schema.RATE else EDGE_CASE_NUMBERS
    )
    return rng.choice(edge_cases) if rng.random() < 0.3 else str(rng.randint(1, 9))


def _generate_records(rng: Random, extract: Extract, count: int) -> list[list]:
    rows = [
        [_generate_field_value(rng, field, extract) for field in extract.fields]
        for _ in range(count)
    ]
    reformatted_duplicates = [
        [
            f"+{value}.0" if value in ("1", "2", "3") else value or "NULL"
            for value in row
        ]
        for row in rng.sample(rows, count // 10)
    ]
    rows += reformatted_duplicates + rng.choices(rows, k=count // 10)
    rng.shuffle(rows)
    return rows


def _make_ragged_rows(rng: Random, rows: list[list]) -> list[list | None]:
    first = rows[0]
    extra_field_rows = [
        first + [None],
        first + ["NA"],
        first + ["x;y"],
        first + ["z"],
        first + ["", ""],
    ]
    return (
        [row[:-1] if rng.random() < 0.1 else row for row in rows]
        + extra_field_rows
        + [None, []]
    )


def _generate_csv(rng: Random, records: list[list], separator: str) -> bytes:
    def format_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ")
        should_quote = separator in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
    text = line_ending.join(
        separator.join(map(format_field, record)) for record in records
    )
    text = rng.choice(["", "", "\n"]) + text + rng.choice(["", line_ending])
    content = text.encode(
        rng.choice(["utf-8"] * 3 + ["utf-8-sig", "cp1251"]), "replace"
    )
    return content + rng.choice(
        [b""] * 15 + [b"\x98", b"\xed\xa0\x80", b"\xc0\x80", b"\r"]
    )


def _generate_extract_file(rng: Random, extract: Extract) -> bytes:
    order = rng.sample(range(len(extract.columns)), len(extract.columns))
    order = rng.choice([order, order, order + order[:1], order[1:]])
    format_header = rng.choice(
        [str.upper, lambda name: f"\u00a0{name.title().replace('_', ' ')} "]
    )
    header = [format_header(extract.columns[i]) for i in order] + rng.choice(
        [[], ["Source-Note"]]
    )
    rows = [
        [row[i] for i in order]
        for row in _generate_records(rng, extract, rng.randrange(5))
    ]
    rows = [rng.choice([row, row, row[:-2], [*row, "note", "more"]]) for row in rows]
    return rng.choice(
        [_generate_csv(rng, [header, *rows], ";")] * 9 + [b"", b"\xef\xbb\xbf"]
    )


def _generate_report_file(rng: Random) -> bytes:
    figures = [
        "0",
        "0.0",
        "+1",
        " 1.000000004 ",
        "-2.000000005",
        "999999999999999.99999999",
    ]
    rows = [
        [
            "2017-01-01",
            "2017-01-31",
            "A",
            ledger,
            rng.choice([ACTIVE, ACTIVE, ",", '"']),
        ]
        + rng.choices(figures, [30, 5, 1, 1, 1, 1], k=12)
        for ledger in rng.sample(["10101", "NULL", " 1", "20202"], rng.randrange(5))
    ]
    if rows and rng.random() < 0.4:
        row, i = rows[0], rng.randrange(17)
        bad_value = rng.choice(
            ["", "1,5", "toolong", "2017-02-30", "999999999999999.999999995"]
        )
        rows.append(
            rng.choice(
                [row, row[:-1], [*row, ""], [*row[:i], bad_value, *row[i + 1 :]]]
            )
        )
    return _generate_csv(rng, [["any", "header"], *rows], ",")


def _generate_inbox(rng: Random) -> list[tuple]:
    files = [
        (e.file_name, _generate_extract_file(rng, e))
        for e in rng.choices(schema.EXTRACTS, k=70)
    ]
    files += [
        (rng.choice(["f101_a.csv", "f101_.csv"]), _generate_report_file(rng))
        for _ in range(70)
    ]
    files += [
        ("f101_b.csv", b""),
        ("F101_a.csv", b"x"),
        ("f1012.csv", b"x"),
        ("notes", b"\xff"),
    ]
    rng.shuffle(files)
    received_at = datetime(2018, 1, 1, tzinfo=timezone.utc)
    return [
        (i - 3, rng.randrange(9), name, received_at, content)
        for i, (name, content) in enumerate(files)
    ]


def _generate_run(rng: Random, run_id: int) -> tuple:
    day = rng.randint(0, 25)
    hours = 8 * day + rng.randint(0, 9)
    started_at = datetime(2018, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)
    finished_at = started_at + timedelta(microseconds=rng.choice([-1, 0, 0, 10**6 + 1]))
    note = f"on_date={jan(day)}"
    return (
        run_id,
        rng.choice(["fill_dm"] * 9 + ["FILL_DM"]),
        rng.choice(["dm_account_turnover", "dm_account_balance", "dm_f101_round"]),
        started_at,
        rng.choice([finished_at] * 9 + [None]),
        rng.choice(STATUSES),
        rng.choice([None, 0, 12]),
        rng.choice([note] * 9 + [f"{note} ", "on_date=2018-1-1", None]),
    )
