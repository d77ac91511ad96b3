"""DuckDB reference SQL for the models that have exact results.

The other models and the estimates are tested against brute-force results, within error bounds.
"""

UNKNOWN_FUNDS = """
WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT DISTINCT debet_account_rk AS payer, credit_account_rk AS payee, oper_date
    FROM ft_posting_f WHERE debet_amount > 0
),
arrivals (account_rk, on_date, hops) USING KEY (account_rk, on_date) AS (
    SELECT DISTINCT payee, oper_date, 1
    FROM transfers WHERE payer NOT IN (SELECT account_rk FROM md_account_d)
    UNION ALL
    SELECT DISTINCT t.payee, t.oper_date, a.hops + 1
    FROM arrivals AS a
    JOIN transfers AS t ON t.payer = a.account_rk AND t.oper_date >= a.on_date
    ANTI JOIN recurring.arrivals AS seen ON seen.account_rk = t.payee AND seen.on_date = t.oper_date
)
SELECT account_rk, min(on_date) AS first_reached, min(hops) AS min_hops
FROM arrivals SEMI JOIN md_account_d USING (account_rk) GROUP BY ALL
"""

UNUSUAL_DEBITS = """
WITH debits AS (SELECT *, ln(debet_amount) AS size FROM ft_posting_f WHERE debet_amount > 0),
profiles AS (
    SELECT debet_account_rk, avg(size) AS usual, stddev_samp(size) AS deviation
    FROM debits WHERE oper_date < DATE '2018-03-01'
    GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT debet_amount) > 1
)
SELECT oper_date, debet_account_rk, credit_account_rk, debet_amount, count(*) AS copies,
       (size - usual) / deviation AS score
FROM debits JOIN profiles USING (debet_account_rk)
WHERE oper_date >= DATE '2018-03-01' AND score > 3 GROUP BY ALL
"""
