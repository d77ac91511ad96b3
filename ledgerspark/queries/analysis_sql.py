"""DuckDB SQL reference implementations of the management reports."""

from ledgerspark.queries.quarter_sql import (
    ACTIVE,
    IN_QUARTER,
    IS_RUB,
    WITH_MARTS,
    WITH_TURNOVER,
    is_effective_on,
)

MONTHLY_TURNOVER = f"""
{WITH_TURNOVER},
monthly AS (
    SELECT account_rk, date_trunc('month', on_date)::DATE AS month_start, count(*) AS active_days,
           sum(debet_amount_rub) AS debet_rub, sum(credit_amount_rub) AS credit_rub
    FROM turnover GROUP BY ALL
)
SELECT m.*, m.debet_rub + m.credit_rub - coalesce(p.debet_rub + p.credit_rub, 0) AS change_rub
FROM monthly AS m
LEFT JOIN monthly AS p
  ON p.account_rk = m.account_rk AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

TOP_ACCOUNTS = f"""
{WITH_TURNOVER},
monthly AS (
    SELECT date_trunc('month', on_date)::DATE AS month_start, ledger_account, account_rk,
           sum(debet_amount_rub) + sum(credit_amount_rub) AS turnover_rub
    FROM turnover JOIN account_days USING (on_date, account_rk) GROUP BY ALL
)
SELECT month_start, ledger_account,
       row_number() OVER (peers ORDER BY turnover_rub DESC, account_rk)::INT AS place,
       account_rk, turnover_rub, turnover_rub / nullif(sum(turnover_rub) OVER peers, 0) AS share
FROM monthly WINDOW peers AS (PARTITION BY month_start, ledger_account) QUALIFY place <= 10
"""

LEDGER_CORRESPONDENCE = f"""
{WITH_TURNOVER}
SELECT date_trunc('month', oper_date)::DATE AS month_start, debet_ledger, credit_ledger,
       count(*) AS posting_count, coalesce(sum(debet_rub), 0) AS debet_rub,
       coalesce(sum(credit_rub), 0) AS credit_rub
FROM valued_postings WHERE debet_ledger IS NOT NULL AND credit_ledger IS NOT NULL GROUP BY ALL
"""

ACCOUNT_STATEMENTS = f"""
{WITH_TURNOVER},
numbered AS (
    SELECT account_rk, row_number() OVER (PARTITION BY account_rk
               ORDER BY on_date, side, other_account_rk, amount NULLS LAST) AS entry_no,
           on_date AS oper_date, side, other_account_rk, amount
    FROM legs
)
SELECT *, sum(coalesce(if(side = 'debit', amount, -amount), 0))
              OVER (PARTITION BY account_rk ORDER BY entry_no) AS running_net
FROM numbered
"""

CURRENCY_POSITION = f"""
{WITH_MARTS}
SELECT on_date, currency_rk, count(*) AS account_count,
       sum(if(char_type = {ACTIVE}, balance_out, 0)) AS active_balance,
       sum(if(char_type = {ACTIVE}, 0, balance_out)) AS passive_balance,
       active_balance - passive_balance AS net_position,
       sum(if(char_type = {ACTIVE}, balance_out_rub, -balance_out_rub)) AS net_position_rub
FROM balances JOIN open_days USING (on_date, account_rk) GROUP BY on_date, currency_rk
"""

AVERAGE_DAILY_BALANCES = f"""
{WITH_MARTS},
monthly AS (
    SELECT account_rk, date_trunc('month', on_date)::DATE AS month_start,
           day(last_day(on_date)) AS month_days, count(*) AS days_in_force,
           (sum(balance_out_rub) * 100)::HUGEINT AS cents,
           min(balance_out_rub) AS min_rub, max(balance_out_rub) AS max_rub
    FROM balances WHERE {IN_QUARTER} GROUP BY ALL
)
SELECT account_rk, month_start, days_in_force,
       ((sign(cents) * ((2 * abs(cents) + month_days) // (2 * month_days)))::DECIMAL(20,0) * 0.01)
           ::DECIMAL(18,2) AS average_rub,
       min_rub, max_rub
FROM monthly
"""

NEGATIVE_SPELLS = f"""
{WITH_MARTS},
negative AS (
    SELECT *, on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INT AS spell
    FROM balances WHERE {IN_QUARTER} AND balance_out < 0
)
SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day, count(*) AS day_count,
       min(balance_out) AS lowest_balance,
       first(on_date ORDER BY balance_out, on_date) AS lowest_day
FROM negative GROUP BY account_rk, spell
"""

BALANCE_INTERVALS = f"""
{WITH_MARTS},
runs AS (
    SELECT *, on_date - row_number() OVER (
        PARTITION BY account_rk, balance_out, balance_out_rub ORDER BY on_date)::INT AS run
    FROM balances
)
SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day, balance_out, balance_out_rub
FROM runs GROUP BY account_rk, balance_out, balance_out_rub, run
"""

FX_REVALUATION = f"""
{WITH_MARTS}
SELECT on_date, account_rk, d.currency_rk, balance_out, balance_out_rub, r.reduced_cource AS rate,
       round(balance_out::DECIMAL(20,2) * rate, 2)::DECIMAL(38,2) AS revalued_rub,
       revalued_rub - balance_out_rub AS difference
FROM balances
JOIN open_days AS d USING (on_date, account_rk)
LEFT JOIN rates AS r ON r.currency_rk = d.currency_rk AND {is_effective_on("on_date", "r")}
WHERE on_date = last_day(on_date) AND NOT {IS_RUB}
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY r.data_actual_date DESC) = 1
"""

DORMANT_ACCOUNTS = f"""
{WITH_MARTS},
last_legs AS (
    SELECT account_rk, max(on_date) AS last_leg_date
    FROM legs WHERE on_date <= DATE '2018-03-31' GROUP BY ALL
)
SELECT account_rk, last_leg_date, on_date - last_leg_date AS idle_days, balance_out, balance_out_rub
FROM balances LEFT JOIN last_legs USING (account_rk)
WHERE on_date = DATE '2018-03-31' AND coalesce(last_leg_date < DATE '2018-01-31', true)
"""
