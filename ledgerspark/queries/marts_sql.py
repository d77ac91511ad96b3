"""DuckDB reference SQL for the mart queries."""

from ledgerspark.queries.quarter_sql import (
    IN_JANUARY,
    IN_QUARTER,
    IS_RUB,
    OPENING_CTES,
    WITH_MARTS,
    WITH_TURNOVER,
    balance_ctes,
    days,
    is_effective_on,
    loaded,
    source_ctes,
    turnover_ctes,
)
from ledgerspark.schema import POSTING_EXTRACT, SNAPSHOT_EXTRACT

_RELOADED_TURNOVER = (
    f"{loaded(POSTING_EXTRACT)}, {turnover_ctes('ft_posting_f_loaded', 'new_')}"
)

DAY_TURNOVER = (
    f"{WITH_TURNOVER} SELECT * FROM turnover WHERE on_date = DATE '2018-01-18'"
)

OPENING_BALANCES = f"WITH {source_ctes()}, {OPENING_CTES} SELECT * FROM opening"

FIRST_DAY_BALANCES = (
    f"{WITH_MARTS} SELECT * FROM balances WHERE on_date = DATE '2018-01-01'"
)

JANUARY_MARTS = f"""
{WITH_MARTS}
SELECT * FROM turnover RIGHT JOIN balances USING (on_date, account_rk) WHERE {IN_JANUARY}
"""

RESTATED_BALANCES = f"""
{WITH_MARTS}, {_RELOADED_TURNOVER}, {balance_ctes("new_")}
SELECT on_date, account_rk, o.balance_out AS old_balance_out,
       o.balance_out_rub AS old_balance_out_rub, n.balance_out, n.balance_out_rub
FROM balances AS o JOIN new_balances AS n USING (on_date, account_rk)
WHERE {IN_JANUARY} AND (o.balance_out != n.balance_out OR o.balance_out_rub != n.balance_out_rub)
"""

CORRECTED_TURNOVER = f"""
{WITH_TURNOVER}, {_RELOADED_TURNOVER}
SELECT * FROM turnover WHERE on_date NOT BETWEEN DATE '2018-01-20' AND DATE '2018-01-22'
UNION ALL
SELECT * FROM new_turnover WHERE on_date BETWEEN DATE '2018-01-20' AND DATE '2018-01-22'
"""

RESEEDED_BALANCES = f"""
WITH first_seeding AS ({OPENING_BALANCES}),
second_seeding AS (WITH {source_ctes(SNAPSHOT_EXTRACT)}, {OPENING_CTES} SELECT * FROM opening)
SELECT *, false AS added FROM first_seeding
UNION ALL
SELECT *, true FROM second_seeding ANTI JOIN first_seeding USING (account_rk)
"""

DAILY_RATES = f"""
WITH known AS (
    SELECT currency_rk FROM md_exchange_rate_d UNION SELECT currency_rk FROM md_account_d
),
wanted AS (SELECT * FROM known, {days("2017-12-31", "2018-03-31")})
SELECT w.currency_rk, w.on_date, r.data_actual_date AS rate_start,
       coalesce(r.reduced_cource, 1)::DECIMAL(18,8) AS rate, r.reduced_cource IS NULL AS defaulted
FROM wanted AS w
LEFT JOIN md_exchange_rate_d AS r ON r.currency_rk = w.currency_rk AND {is_effective_on("w.on_date", "r")}
QUALIFY row_number() OVER (PARTITION BY w.currency_rk, w.on_date ORDER BY rate_start DESC) = 1
"""

VALUED_LEGS = f"""
{WITH_TURNOVER}
SELECT on_date AS oper_date, account_rk, side, other_account_rk, ledger_account, currency_rk,
       amount, rate, amount_rub
FROM valued_legs
"""

OPEN_ACCOUNTS = f"""
SELECT a.account_rk, a.data_actual_date, a.account_number, a.char_type, a.{IS_RUB} AS is_rub,
       a.account_number[:5] AS ledger_account, l.ledger_account_name, c.code_iso_char
FROM md_account_d AS a
LEFT JOIN md_ledger_account_s AS l ON l.ledger_account::VARCHAR = a.account_number[:5]
    AND DATE '2018-01-18' BETWEEN l.start_date AND coalesce(l.end_date, DATE '9999-12-31')
LEFT JOIN md_currency_d AS c ON c.currency_rk = a.currency_rk
    AND {is_effective_on("DATE '2018-01-18'", "c")}
WHERE {is_effective_on("DATE '2018-01-18'", "a")}
QUALIFY row_number() OVER (PARTITION BY a.account_rk
    ORDER BY a.data_actual_date DESC, l.start_date DESC, c.data_actual_date DESC) = 1
"""

_ARRIVAL_DAY = "make_timestamp(epoch_us(arrived_at))::DATE"

NIGHTLY_MARTS = f"""
WITH RECURSIVE {source_ctes()},
in_time AS (
    SELECT * FROM posting_arrivals
    WHERE {_ARRIVAL_DAY} <= least(greatest(oper_date + 5, DATE '2018-03-28'), DATE '2018-03-31')
),
{turnover_ctes("in_time")}, {OPENING_CTES}, {balance_ctes()}
SELECT * FROM turnover RIGHT JOIN balances USING (on_date, account_rk) WHERE {IN_QUARTER}
"""

LATENESS_PROFILE = f"""
WITH {source_ctes()}, {turnover_ctes("posting_arrivals")},
late AS (
    SELECT p.*, greatest({_ARRIVAL_DAY} - oper_date, 0) AS days_late,
           round(debet_amount::DECIMAL(20,2) * rate, 2) AS debet_rub
    FROM posting_arrivals AS p
    LEFT JOIN account_days ON on_date = oper_date AND account_rk = debet_account_rk
),
late_legs AS (
    SELECT days_late, oper_date, unnest([credit_account_rk, debet_account_rk]) AS account FROM late
)
SELECT days_late, count(*) AS posting_count, coalesce(sum(debet_rub), 0) AS debet_rub,
       (SELECT avg((o.days_late <= l.days_late)::INT) FROM late AS o) AS covered_share,
       (SELECT count(*) FROM late AS o WHERE o.days_late > l.days_late) AS missed_postings,
       (SELECT count(DISTINCT (o.oper_date, account)) FROM late_legs AS o
        WHERE o.days_late > l.days_late) AS missed_account_days
FROM late AS l GROUP BY days_late
"""
