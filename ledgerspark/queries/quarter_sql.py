"""Common table expressions of the SQL statements, in DuckDB's dialect.

They follow the rules to the letter, with none of the plans' short cuts: versions are found by
range joins, and balances by a recursion from each day to the next.
"""

from __future__ import annotations

from ledgerspark.functions.fields import NULL_TOKENS
from ledgerspark.schema import EXTRACTS, Extract, Field
from ledgerspark.sources.books import STAGING_TABLES

ACTIVE = "chr(1040)"
IS_RUB = "currency_code IN ('810', '643')"
NULL_TOKENS_SQL = ", ".join(f"'{word}'" for word in NULL_TOKENS)
TRIM_PATTERN = r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'"

_NUMBER_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"


def is_effective_on(day: str, version: str) -> str:
    """Predicate: the row with the alias ``version`` is in force on ``day``."""
    end = f"coalesce({version}.data_actual_end_date, DATE '9999-12-31')"
    return f"{day} BETWEEN {version}.data_actual_date AND {end}"


def days(first: str, last: str) -> str:
    """Subquery: one ``on_date`` per day from ``first`` through ``last``."""
    series = f"generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({series})::DATE AS on_date)"


def as_number(text: str, data_type: str) -> str:
    """Delivered text as a number of ``data_type``, else null."""
    exact = data_type if data_type.startswith("decimal") else "DECIMAL(38,0)"
    value = f"try_cast(try_cast(trim({text}) AS {exact}) AS {data_type})"
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER_PATTERN}) THEN {value} END"


def as_date(text: str, day_first_separator: str | None = None) -> str:
    """Delivered text as a date, else null."""
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    layout = "%Y-%m-%d"
    if day_first_separator:
        shape = f"[{day_first_separator}]".join(
            ["[0-9]{1,2}", "[0-9]{1,2}", "[0-9]{4}"]
        )
        layout = day_first_separator.join(["%d", "%m", "%Y"])
    readable = f"regexp_full_match({text}, '{shape}') AND NOT contains({text}, '0000')"
    return f"CASE WHEN {readable} THEN try_strptime({text}, '{layout}')::DATE END"


def null_if_missing(text: str) -> str:
    """Delivered text, or null if it stands for a missing value."""
    return f"CASE WHEN {text} NOT IN ({NULL_TOKENS_SQL}) THEN {text} END"


def _typed_value_expr(field: Field, extract: Extract) -> str:
    text = null_if_missing(f"raw_{field.name}")
    if field.type == "date":
        return as_date(
            text, extract.date_separator if field.name == extract.dated_by else None
        )
    if field.name in extract.clipped:
        return f"nullif(regexp_replace({text}, {TRIM_PATTERN}, '', 'g')[:{field.max_length}], '')"
    return text if field.type == "string" else as_number(text, field.type)


def _comparison_expr(field: Field) -> str:
    text = null_if_missing(f"raw_{field.name}")
    if field.type in ("date", "string"):
        return text
    return f"coalesce(({as_number(text, 'decimal(38,12)')})::VARCHAR, {text})"


def field_error_expr(field: Field, extract: Extract) -> str:
    """What is wrong with a field of ``<table>_typed``, else null."""
    name = field.name
    missing = "'missing'" if field.required else "NULL"
    fault = {
        "string": f"length({name}) > {field.max_length} THEN 'too_long'",
        "date": f"{name} IS NULL THEN 'bad_date'",
    }.get(field.type, f"{name} IS NULL THEN 'bad_number'")
    return f"CASE WHEN {null_if_missing(f'raw_{name}')} IS NULL THEN {missing} WHEN {fault} END"


def assessed(extract: Extract) -> str:
    """``<table>_assessed``: each delivered record, raw and typed, with ``copies`` and ``fate``."""
    name, columns = extract.name, extract.columns
    if extract in STAGING_TABLES:
        source = f"SELECT line_no, [{', '.join(columns)}] AS f FROM {STAGING_TABLES[extract].name}"
    else:
        source = f"SELECT *, field_values AS f FROM lookup_extract WHERE table_name = '{name}'"
    raw = ", ".join(
        f"f[{at}] AS raw_{column}" for at, column in enumerate(columns, start=1)
    )
    problems = ", ".join(field_error_expr(field, extract) for field in extract.fields)
    return f"""
{name}_raw AS (
    SELECT line_no, {raw}, coalesce(f[{len(columns) + 1}:], []) AS surplus FROM ({source})
),
{name}_typed AS (
    SELECT *, {", ".join(f"{_typed_value_expr(field, extract)} AS {field.name}" for field in extract.fields)},
           [{", ".join(map(_comparison_expr, extract.fields))}]
               || [{null_if_missing("extra")} FOR extra IN surplus] AS identity
    FROM {name}_raw
),
{name}_assessed AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY identity) AS copies,
           min(line_no) OVER (PARTITION BY identity) AS first_line_no,
           CASE WHEN {f"{extract.dated_by} IS NULL" if extract.dated_by else "false"} THEN 'undated'
                WHEN len(surplus) > 0 OR coalesce({problems}) IS NOT NULL THEN 'invalid'
                ELSE 'good' END AS own_fate,
           if(copies > 1, 'duplicate', own_fate) AS fate
    FROM {name}_typed
)"""


def loaded(extract: Extract, good: str = "fate = 'good'") -> str:
    """``<table>_loaded``: the stored table after the delivered records that are ``good`` load."""
    name, table = extract.name, extract.table
    delivered = f"SELECT {', '.join(extract.columns)} FROM {name}_assessed WHERE {good}"
    if not table.key:
        merged = (
            f"{delivered} UNION ALL SELECT * FROM {name} WHERE NOT EXISTS ({delivered})"
        )
        return f"{assessed(extract)},\n{name}_loaded AS ({merged})"
    key = ", ".join(table.key)
    columns = ", ".join(
        (
            f"if(fresh.{table.key[0]} IS NULL, stored.{column}, fresh.{column}) AS {column}"
            if column in extract.columns
            else f"stored.{column}"
        )
        for column in table.columns
    )
    return f"""{assessed(extract)},
{name}_loaded AS (
    SELECT {columns}
    FROM ({delivered} QUALIFY line_no = max(line_no) OVER (PARTITION BY {key})) AS fresh
    FULL JOIN {name} AS stored USING ({key})
)"""


def source_ctes(*reloaded: Extract) -> str:
    """The marts' inputs under short names: as stored, or after the ``reloaded`` extracts load."""
    names = ("snapshots", "postings", "accounts", "currencies", "rates", "chart")
    views = (
        f"{name} AS (SELECT * FROM {extract.name}{'_loaded' if extract in reloaded else ''})"
        for name, extract in zip(names, EXTRACTS)
    )
    return ",\n".join([*map(loaded, reloaded), *views])


def turnover_ctes(postings: str = "postings", prefix: str = "") -> str:
    """``legs``, ``account_days`` with their version and rate, ``valued_legs`` and ``turnover``."""
    return f"""
{prefix}legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, 'credit' AS side,
           debet_account_rk AS other_account_rk, credit_amount AS amount
    FROM {postings}
    UNION ALL
    SELECT oper_date, debet_account_rk, 'debit', credit_account_rk, debet_amount FROM {postings}
),
{prefix}versioned_days AS (
    SELECT d.on_date, d.account_rk, a.account_number[:5] AS ledger_account, a.currency_rk,
           {IS_RUB} AS is_rub, count(*) OVER (PARTITION BY d.on_date, d.account_rk) AS version_count
    FROM (SELECT DISTINCT on_date, account_rk FROM {prefix}legs) AS d
    JOIN accounts AS a ON a.account_rk = d.account_rk AND {is_effective_on("d.on_date", "a")}
    QUALIFY a.data_actual_date = max(a.data_actual_date) OVER (PARTITION BY d.on_date, d.account_rk)
),
{prefix}day_rates AS (
    SELECT d.on_date, d.currency_rk, r.data_actual_date AS rate_start, r.reduced_cource
    FROM (SELECT DISTINCT on_date, currency_rk FROM {prefix}versioned_days) AS d
    JOIN rates AS r ON r.currency_rk = d.currency_rk AND {is_effective_on("d.on_date", "r")}
    QUALIFY rate_start = max(rate_start) OVER (PARTITION BY d.on_date, d.currency_rk)
),
{prefix}account_days AS (
    SELECT *, coalesce(reduced_cource, 1)::DECIMAL(18,8) AS rate
    FROM {prefix}versioned_days LEFT JOIN {prefix}day_rates USING (on_date, currency_rk)
),
{prefix}valued_legs AS (
    SELECT *, round(amount::DECIMAL(20,2) * rate, 2)::DECIMAL(28,2) AS amount_rub
    FROM {prefix}legs JOIN {prefix}account_days USING (on_date, account_rk)
),
{prefix}leg_sums AS (
    SELECT on_date, account_rk, count(*) AS leg_count,
           coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credits,
           coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debits,
           count(DISTINCT side) = 1 AND count(amount) = 0 AS null_sum
    FROM {prefix}legs GROUP BY ALL
),
{prefix}turnover AS MATERIALIZED (
    SELECT on_date, account_rk,
           credits::DECIMAL(18,2) AS credit_amount,
           round(credits::DECIMAL(20,2) * rate, 2)::DECIMAL(18,2) AS credit_amount_rub,
           debits::DECIMAL(18,2) AS debet_amount,
           round(debits::DECIMAL(20,2) * rate, 2)::DECIMAL(18,2) AS debet_amount_rub
    FROM {prefix}leg_sums JOIN {prefix}account_days USING (on_date, account_rk)
)"""


OPENING_CTES = f"""
opening_currencies AS (
    SELECT account_rk, coalesce(
        arg_max(currency_rk, data_actual_date) FILTER ({is_effective_on("DATE '2017-12-31'", "a")}),
        arg_min(currency_rk, data_actual_date)) AS currency_rk
    FROM accounts AS a GROUP BY ALL
),
opening AS (
    SELECT s.on_date, s.account_rk, s.balance_out,
           round(s.balance_out::DECIMAL(20,2) * coalesce(r.reduced_cource, 1)::DECIMAL(18,8), 2)
               ::DECIMAL(18,2) AS balance_out_rub
    FROM snapshots AS s
    JOIN opening_currencies AS c USING (account_rk)
    LEFT JOIN rates AS r ON r.currency_rk = c.currency_rk AND {is_effective_on("s.on_date", "r")}
    WHERE s.on_date = DATE '2017-12-31' AND s.balance_out IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.account_rk ORDER BY r.data_actual_date DESC) = 1
),
open_days AS MATERIALIZED (
    SELECT d.on_date, a.*
    FROM {days("2018-01-01", "2018-03-31")} AS d JOIN accounts AS a ON {is_effective_on("d.on_date", "a")}
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY on_date, account_rk)
)"""


def balance_ctes(prefix: str = "") -> str:
    """``balances``: the quarter's balance mart with its opening day, computed day by day."""
    return f"""
{prefix}carried (on_date, account_rk, has_row, balance_out, balance_out_rub) AS (
    SELECT DATE '2017-12-31', account_rk, on_date IS NOT NULL, balance_out, balance_out_rub
    FROM opening_currencies LEFT JOIN opening USING (account_rk)
    UNION ALL
    SELECT c.on_date + 1, c.account_rk, d.on_date IS NOT NULL,
           (if(c.has_row, c.balance_out, 0) + if(d.char_type = {ACTIVE}, 1, -1)
               * coalesce(t.debet_amount::DECIMAL(20,2) - t.credit_amount, 0))::DECIMAL(18,2),
           (if(c.has_row, c.balance_out_rub, 0) + if(d.char_type = {ACTIVE}, 1, -1)
               * coalesce(t.debet_amount_rub::DECIMAL(20,2) - t.credit_amount_rub, 0)
           )::DECIMAL(18,2)
    FROM {prefix}carried AS c
    LEFT JOIN open_days AS d ON d.account_rk = c.account_rk AND d.on_date = c.on_date + 1
    LEFT JOIN {prefix}turnover AS t ON t.account_rk = c.account_rk AND t.on_date = c.on_date + 1
    WHERE c.on_date < DATE '2018-03-31'
),
{prefix}balances AS MATERIALIZED (SELECT * EXCLUDE (has_row) FROM {prefix}carried WHERE has_row)"""


VALUED_POSTINGS_CTE = """
valued_postings AS (
    SELECT p.*, d.ledger_account AS debet_ledger, c.ledger_account AS credit_ledger,
           round(p.debet_amount::DECIMAL(20,2) * d.rate, 2) AS debet_rub,
           round(p.credit_amount::DECIMAL(20,2) * c.rate, 2) AS credit_rub
    FROM postings AS p
    LEFT JOIN account_days AS d ON d.on_date = p.oper_date AND d.account_rk = p.debet_account_rk
    LEFT JOIN account_days AS c ON c.on_date = p.oper_date AND c.account_rk = p.credit_account_rk
)"""

WITH_TURNOVER = f"WITH {source_ctes()}, {turnover_ctes()}, {VALUED_POSTINGS_CTE}"
WITH_MARTS = f"WITH RECURSIVE {source_ctes()}, {turnover_ctes()}, {OPENING_CTES}, {balance_ctes()}"
IN_JANUARY = "on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'"
IN_QUARTER = "on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'"
