"""DuckDB SQL reference implementations of the audit queries."""

from ledgerspark.queries.quarter_sql import (
    IN_QUARTER,
    WITH_MARTS,
    WITH_TURNOVER,
    is_effective_on,
)

DOUBLE_ENTRY = f"""
{WITH_TURNOVER},
marked AS (SELECT *, debet_rub - credit_rub AS gap FROM valued_postings)
SELECT oper_date, count(*) AS posting_count, count(*) - count(gap) AS unvalued_count,
       count(*) FILTER (abs(gap) > 1) AS unbalanced_count,
       sum(if(gap IS NULL, 0, debet_rub)) AS debet_rub,
       sum(if(gap IS NULL, 0, credit_rub)) AS credit_rub, coalesce(sum(gap), 0) AS difference
FROM marked GROUP BY ALL
"""

DROPPED_LEGS = f"""
{WITH_TURNOVER},
lifetimes AS (
    SELECT account_rk, min(data_actual_date) AS opened, max(data_actual_end_date) AS closed
    FROM accounts GROUP BY ALL
)
SELECT on_date AS oper_date, account_rk,
       CASE WHEN opened IS NULL THEN 'unknown_account' WHEN on_date < opened THEN 'not_yet_open'
            WHEN on_date > closed THEN 'closed' ELSE 'gap' END AS reason,
       leg_count, credits AS credit_amount, debits AS debet_amount
FROM leg_sums
ANTI JOIN account_days USING (on_date, account_rk)
LEFT JOIN lifetimes USING (account_rk)
"""

TURNOVER_BREACHES = f"""
{WITH_TURNOVER},
known AS (SELECT * FROM leg_sums JOIN account_days USING (on_date, account_rk))
SELECT on_date, account_rk, 'several_versions' AS problem, version_count, leg_count
FROM known WHERE version_count > 1
UNION ALL
SELECT on_date, account_rk, 'null_sum', version_count, leg_count FROM known WHERE null_sum
"""

RATE_FALLBACKS = f"""
{WITH_TURNOVER},
exposed AS (
    SELECT on_date, currency_rk, if(rate_start IS NULL, 'no_rate', 'null_rate') AS reason,
           count(*) AS account_count, sum(credit_amount) AS credit_amount,
           sum(debet_amount) AS debet_amount
    FROM turnover JOIN account_days USING (on_date, account_rk)
    WHERE NOT is_rub AND reduced_cource IS NULL GROUP BY ALL
)
SELECT *, (SELECT arg_max(reduced_cource, data_actual_date) FROM rates AS r
           WHERE r.currency_rk = e.currency_rk AND r.data_actual_date <= e.on_date
             AND r.reduced_cource IS NOT NULL) AS last_known_rate
FROM exposed AS e
"""

RATE_SPIKES = f"""
{WITH_TURNOVER},
quotes AS (
    SELECT currency_rk, data_actual_date AS rate_start,
           lag(reduced_cource) OVER history AS previous_rate,
           lead(reduced_cource) OVER history AS next_rate
    FROM rates WHERE reduced_cource > 0
    WINDOW history AS (PARTITION BY currency_rk ORDER BY data_actual_date)
)
SELECT on_date, currency_rk, rate, previous_rate, count(*) AS account_count,
       sum(debet_amount_rub) + sum(credit_amount_rub) AS turnover_rub,
       turnover_rub - sum(round(debet_amount::DECIMAL(20,2) * previous_rate, 2))
           - sum(round(credit_amount::DECIMAL(20,2) * previous_rate, 2)) AS overstated_rub
FROM turnover
JOIN account_days USING (on_date, account_rk)
JOIN quotes USING (currency_rk, rate_start)
WHERE (rate >= 3 * previous_rate AND rate >= 3 * next_rate)
   OR (3 * rate <= previous_rate AND 3 * rate <= next_rate)
GROUP BY on_date, currency_rk, rate, previous_rate
"""

REVERSALS = """
WITH candidates AS (
    SELECT * FROM ft_posting_f
    WHERE credit_account_rk != debet_account_rk AND credit_amount > 0 AND debet_amount > 0
)
SELECT p.*, count(*) AS mirror_count, min(m.oper_date) AS first_mirror_date
FROM (SELECT *, count(*) AS copies FROM candidates GROUP BY ALL) AS p
JOIN candidates AS m
  ON m.credit_account_rk = p.debet_account_rk AND m.credit_amount = p.debet_amount
 AND m.debet_account_rk = p.credit_account_rk AND m.debet_amount = p.credit_amount
 AND m.oper_date - p.oper_date BETWEEN 0 AND 5
GROUP BY ALL
"""

MONETARY_UNIT_SAMPLE = f"""
{WITH_TURNOVER},
laid_out AS (
    SELECT *, sum((amount_rub * 100)::HUGEINT) OVER (
        ORDER BY on_date, account_rk, other_account_rk, amount ROWS UNBOUNDED PRECEDING) AS reach
    FROM valued_legs WHERE side = 'debit' AND amount_rub > 0
),
draws AS (
    SELECT n::INT AS draw_no,
           ((2 * n - 1) * (SELECT max(reach) FROM laid_out) + 1999) // 2000 AS cent
    FROM generate_series(1, 1000) AS numbers (n)
)
SELECT draw_no, on_date AS oper_date, account_rk AS debet_account_rk,
       other_account_rk AS credit_account_rk, amount AS debet_amount, amount_rub
FROM draws ASOF JOIN laid_out ON cent <= reach
"""

SNAPSHOT_RECONCILIATION = f"""
{WITH_MARTS}
SELECT on_date, account_rk, s.balance_out AS snapshot_balance, b.balance_out AS mart_balance,
       s.balance_out::DECIMAL(38,2) - b.balance_out AS difference,
       CASE WHEN b.balance_out IS NULL THEN 'no_mart_row'
            WHEN s.balance_out IS NULL THEN 'no_amount'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM snapshots AS s LEFT JOIN balances AS b USING (on_date, account_rk) WHERE {IN_QUARTER}
"""

VERSION_ISSUES = """
WITH reached AS (
    SELECT v.account_rk, v.data_actual_date, v.data_actual_end_date AS ends,
           max(e.data_actual_end_date) AS reach
    FROM md_account_d AS v
    LEFT JOIN md_account_d AS e ON e.account_rk = v.account_rk
        AND e.data_actual_date < v.data_actual_date AND e.data_actual_date <= e.data_actual_end_date
    GROUP BY ALL
)
SELECT account_rk, data_actual_date,
       CASE WHEN ends < data_actual_date THEN 'inverted'
            WHEN data_actual_date <= reach THEN 'overlap'
            WHEN data_actual_date > reach + 1 THEN 'gap' END AS issue,
       CASE issue WHEN 'overlap' THEN least(ends, reach) - data_actual_date + 1
            WHEN 'gap' THEN data_actual_date - reach - 1 END AS day_count
FROM reached WHERE issue IS NOT NULL
"""

REFERENCE_ISSUES = """
WITH sides AS (
    SELECT ledger_account::VARCHAR AS number, characteristic FROM md_ledger_account_s
    QUALIFY start_date = max(start_date) OVER (PARTITION BY ledger_account)
)
SELECT account_rk, data_actual_date, 'unknown_ledger' AS issue
FROM md_account_d ANTI JOIN sides ON number = account_number[:5]
UNION ALL
SELECT account_rk, data_actual_date, 'bad_char_type'
FROM md_account_d WHERE char_type NOT IN (chr(1040), chr(1055))
UNION ALL
SELECT account_rk, data_actual_date, 'side_mismatch'
FROM md_account_d JOIN sides ON number = account_number[:5] WHERE characteristic != char_type
UNION ALL
SELECT account_rk, data_actual_date, 'unknown_currency'
FROM md_account_d ANTI JOIN md_currency_d USING (currency_rk)
UNION ALL
SELECT account_rk, data_actual_date, 'code_mismatch'
FROM md_account_d ANTI JOIN md_currency_d USING (currency_rk, currency_code)
WHERE currency_rk IN (SELECT currency_rk FROM md_currency_d WHERE currency_code IS NOT NULL)
"""

COMPACT_VERSIONS = f"""
WITH cuts AS (
    SELECT account_rk, data_actual_date AS cut FROM md_account_d
    UNION
    SELECT account_rk, data_actual_end_date + 1 FROM md_account_d
),
stretches AS (
    SELECT *, lead(cut) OVER (PARTITION BY account_rk ORDER BY cut) AS next_cut FROM cuts
),
decided AS (
    SELECT s.*, a.account_number, a.char_type, a.currency_rk, a.currency_code
    FROM stretches AS s
    JOIN md_account_d AS a ON a.account_rk = s.account_rk AND {is_effective_on("s.cut", "a")}
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY s.account_rk, cut)
),
runs AS (
    SELECT *, next_cut - sum(next_cut - cut) OVER (
        PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code
        ORDER BY cut)::INT AS run
    FROM decided
)
SELECT min(cut) AS data_actual_date, max(next_cut) - 1 AS data_actual_end_date,
       account_rk, account_number, char_type, currency_rk, currency_code
FROM runs GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run
"""
