"""DuckDB SQL equivalents of the trial balance queries."""

from ledgerspark.queries.quarter_sql import (
    ACTIVE,
    IN_JANUARY,
    IS_RUB,
    OPENING_CTES,
    WITH_MARTS,
    balance_ctes,
    days,
    source_ctes,
    turnover_ctes,
)
from ledgerspark.schema import EXTRACTS, FIGURES, MEASURES, REPORT

_FIGURE_SUMS = ", ".join(
    f"sum(if({condition}, {measure}, 0))::DECIMAL(23,8) AS {measure}_{suffix}"
    for measure in MEASURES
    for suffix, condition in (
        ("rub", "is_rub"),
        ("val", "NOT is_rub"),
        ("total", "true"),
    )
)


def report_ctes(end_date_filter: str = "on_date = DATE '2018-01-31'") -> str:
    """Build the ``lines`` and ``report`` CTEs for each period end matching ``end_date_filter``."""
    return f"""
periods AS (
    SELECT date_trunc('month', on_date)::DATE AS from_date, on_date AS to_date
    FROM {days("2018-01-01", "2018-03-31")} WHERE {end_date_filter}
),
latest_chart AS (
    SELECT * REPLACE (ledger_account::VARCHAR AS ledger_account) FROM chart
    QUALIFY start_date = max(start_date) OVER (PARTITION BY chart.ledger_account)
),
counted AS (
    SELECT DISTINCT p.*, a.account_rk, c.ledger_account, a.char_type AS characteristic,
           {IS_RUB} AS is_rub, c.chapter
    FROM periods AS p
    JOIN accounts AS a
      ON greatest(a.data_actual_date, p.from_date) <= least(a.data_actual_end_date, p.to_date)
    JOIN latest_chart AS c ON c.ledger_account = a.account_number[:5] AND c.chapter IS NOT NULL
),
period_turnover AS (
    SELECT to_date, account_rk, sum(debet_amount_rub) AS debits, sum(credit_amount_rub) AS credits
    FROM periods JOIN turnover ON on_date BETWEEN from_date AND to_date GROUP BY ALL
),
lines AS (
    SELECT c.*, coalesce(i.balance_out_rub, 0)::DECIMAL(38,2) AS balance_in,
           coalesce(t.debits, 0) AS turn_deb, coalesce(t.credits, 0) AS turn_cre,
           coalesce(o.balance_out_rub, 0)::DECIMAL(38,2) AS balance_out
    FROM counted AS c
    LEFT JOIN period_turnover AS t USING (to_date, account_rk)
    LEFT JOIN balances AS i ON i.account_rk = c.account_rk AND i.on_date = c.from_date - 1
    LEFT JOIN balances AS o ON o.account_rk = c.account_rk AND o.on_date = c.to_date
),
report AS (
    SELECT from_date, to_date, chapter, ledger_account, characteristic, {_FIGURE_SUMS}
    FROM lines GROUP BY ALL
)"""


JANUARY_REPORT = f"{WITH_MARTS}, {report_ctes()} SELECT * FROM report"

QUARTER_REPORTS = (
    f"{WITH_MARTS}, {report_ctes('on_date = last_day(on_date)')} SELECT * FROM report"
)

MONTH_TO_DATE_REPORTS = f"{WITH_MARTS}, {report_ctes(IN_JANUARY)} SELECT * FROM report"

CLOSED_JANUARY_REPORT = f"""
WITH RECURSIVE {source_ctes(*EXTRACTS)}, {turnover_ctes()}, {OPENING_CTES}, {balance_ctes()}, {report_ctes()}
SELECT * FROM report
"""

_WRITTEN_FIELDS = ", ".join(
    [
        "from_date",
        "to_date",
        *(
            f"""if(regexp_matches({name}, '[,"\\r\\n]'),
                '"' || replace({name}, '"', '""') || '"', {name})"""
            for name in ("chapter", "ledger_account", "characteristic")
        ),
        *(f"regexp_replace({name}::VARCHAR, '0{{1,7}}$', '')" for name in FIGURES),
    ]
)
EXPORTED_LINES = f"""
{WITH_MARTS}, {report_ctes()}
SELECT 1::BIGINT AS line_no, '{",".join(REPORT.columns)}' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY ledger_account, characteristic),
       concat_ws(',', {_WRITTEN_FIELDS})
FROM report
"""

ACCOUNT_LINES = f"""
{WITH_MARTS}, {report_ctes()}
SELECT * EXCLUDE (from_date, to_date), count(*) OVER (PARTITION BY account_rk) AS times_counted
FROM lines
"""

REPORT_SUBTOTALS = f"""
{WITH_MARTS}, {report_ctes()},
placed AS (
    SELECT r.*, coalesce(c.section_number::VARCHAR, '?') AS section,
           coalesce(c.ledger1_account::VARCHAR, '?') AS account_group
    FROM report AS r JOIN latest_chart AS c USING (ledger_account)
)
SELECT CASE grouping(chapter, section, account_group)
           WHEN 0 THEN 'group' WHEN 1 THEN 'section' WHEN 3 THEN 'chapter' ELSE 'total'
       END AS level,
       if(chapter IS NULL, '*', concat_ws('/', chapter, section, account_group)) AS node,
       characteristic, count(*) AS report_rows,
       {", ".join(f"sum({measure}_total) AS {measure}" for measure in MEASURES)}
FROM placed GROUP BY characteristic, ROLLUP (chapter, section, account_group)
"""

ROLLFORWARD_BREAKS = f"""
{WITH_MARTS}, {report_ctes()}
SELECT account_rk, ledger_account, characteristic, is_rub,
       balance_in + if(characteristic = {ACTIVE}, turn_deb - turn_cre, turn_cre - turn_deb)
           AS expected_out,
       balance_out, balance_out - expected_out AS difference, days_in_force
FROM lines
JOIN (SELECT account_rk, count(*) AS days_in_force FROM open_days WHERE {IN_JANUARY} GROUP BY ALL)
    USING (account_rk)
WHERE difference != 0
"""
