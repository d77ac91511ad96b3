"""DuckDB reference SQL for the loading queries."""

from __future__ import annotations

from ledgerspark import schema
from ledgerspark.queries.quarter_sql import assessed, loaded, field_error_expr
from ledgerspark.schema import EXTRACTS, POSTING_EXTRACT, Extract

_UNION_ALL = "\nUNION ALL\n"
_WITH_VALIDATED = "WITH " + ",".join(map(assessed, EXTRACTS))
_SOURCE_TABLES = (*schema.DETAIL_TABLES, schema.RUNS)


def _loaded_table_sql(extract: Extract) -> str:
    return f"WITH {loaded(extract)} SELECT * FROM {extract.name}_loaded"


LOADED_POSTINGS = _loaded_table_sql(POSTING_EXTRACT)
LOADED_SNAPSHOTS = _loaded_table_sql(schema.SNAPSHOT_EXTRACT)
LOADED_ACCOUNTS = _loaded_table_sql(schema.ACCOUNT_EXTRACT)
LOADED_CURRENCIES = _loaded_table_sql(schema.CURRENCY_EXTRACT)
LOADED_RATES = _loaded_table_sql(schema.RATE_EXTRACT)
LOADED_CHART = _loaded_table_sql(schema.CHART_EXTRACT)

TABLE_SIZES = """
SELECT * FROM (VALUES
    ('ds', 'ft_balance_f', 4, (SELECT count(*) FROM ft_balance_f)),
    ('ds', 'ft_posting_f', 5, (SELECT count(*) FROM ft_posting_f)),
    ('ds', 'md_account_d', 7, (SELECT count(*) FROM md_account_d)),
    ('ds', 'md_currency_d', 5, (SELECT count(*) FROM md_currency_d)),
    ('ds', 'md_exchange_rate_d', 5, (SELECT count(*) FROM md_exchange_rate_d)),
    ('ds', 'md_ledger_account_s', 28, (SELECT count(*) FROM md_ledger_account_s)),
    ('dm', 'dm_account_turnover_f', 6, 0),
    ('dm', 'dm_account_balance_f', 4, 0),
    ('dm', 'dm_f101_round_f', 17, 0),
    ('dm', 'dm_f101_round_f_v2', 17, 0),
    ('logs', 'etl_runs', 8, (SELECT count(*) FROM etl_runs))
) AS sizes (schema_name, table_name, column_count, row_count)
"""

_CONSTRAINT_CHECKS = [
    *(
        (table, f"missing {field.name}", f"count(*) - count({field.name})")
        for table in _SOURCE_TABLES
        for field in table.fields
        if field.required
    ),
    *(
        (
            table,
            f"too long {f.name}",
            f"count(*) FILTER (length({f.name}) > {f.max_length})",
        )
        for table in _SOURCE_TABLES
        for f in table.fields
        if f.max_length
    ),
    *(
        (table, "repeated key", f"count(*) - count(DISTINCT ({', '.join(table.key)}))")
        for table in _SOURCE_TABLES
        if table.key
    ),
]
CONSTRAINT_BREACHES = _UNION_ALL.join(
    f"SELECT '{table.name}' AS table_name, '{rule}' AS rule, {count_expr} AS breach_count"
    f" FROM {table.name}"
    for table, rule, count_expr in _CONSTRAINT_CHECKS
)

_EXTRACT_COUNTS = _UNION_ALL.join(
    f"""SELECT '{e.name}' AS table_name, count(*) FILTER (fate = 'good') AS good,
        count(*) FILTER (fate = 'invalid') AS invalid, (SELECT count(*) FROM {e.name}) AS before,
        (SELECT count(*) FROM {e.name}_loaded) AS afterwards FROM {e.name}_assessed"""
    for e in EXTRACTS
)
LOAD_ATTEMPTS = f"""
WITH {",".join(map(loaded, EXTRACTS))},
counts AS (SELECT *, sum(invalid) OVER () = 0 AS sound FROM ({_EXTRACT_COUNTS}))
SELECT 1 AS attempt, table_name, if(sound, 'SUCCESS', 'FAILED') AS status,
       if(sound, good, 0) AS rows_loaded, if(sound, afterwards, before) AS rows_stored
FROM counts
UNION ALL
SELECT 2, table_name, 'SUCCESS', good, afterwards FROM counts
"""

RECORD_FATES = _WITH_VALIDATED + _UNION_ALL.join(
    f" SELECT '{e.name}' AS table_name, line_no, fate FROM {e.name}_assessed"
    for e in EXTRACTS
)

_FIELD_CHECKS = _UNION_ALL.join(
    f"""SELECT '{e.name}' AS table_name, line_no, '{name}' AS column_name, {error_expr} AS problem,
        {raw_expr} AS raw_value FROM {e.name}_assessed WHERE fate = 'invalid'"""
    for e in EXTRACTS
    for name, error_expr, raw_expr in [
        *(
            (field.name, field_error_expr(field, e), f"raw_{field.name}")
            for field in e.fields
        ),
        ("*", "if(len(surplus) > 0, 'surplus_fields', NULL)", "NULL"),
    ]
)
FIELD_PROBLEMS = (
    f"{_WITH_VALIDATED} SELECT * FROM ({_FIELD_CHECKS}) WHERE problem IS NOT NULL"
)

REPEATED_KEYS = _WITH_VALIDATED + _UNION_ALL.join(
    f""" SELECT '{name}' AS table_name, {key_id} AS key_id, {key_date} AS key_date,
        count(*) AS row_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
        FROM {name}_assessed WHERE fate = 'good' GROUP BY ALL HAVING count(*) > 1"""
    for name, key_id, key_date in [
        ("ft_balance_f", "account_rk", "on_date"),
        ("md_account_d", "account_rk", "data_actual_date"),
        ("md_currency_d", "currency_rk", "data_actual_date"),
        ("md_exchange_rate_d", "currency_rk", "data_actual_date"),
        ("md_ledger_account_s", "ledger_account", "start_date"),
    ]
)

DUPLICATE_POSTINGS = f"""
WITH {assessed(POSTING_EXTRACT)}
SELECT first_line_no, max(line_no) AS last_line_no, copies, oper_date,
       sum(debet_amount) AS lost_debet_amount
FROM ft_posting_f_assessed WHERE copies > 1 GROUP BY ALL
"""

FIRST_POSTING_COPIES = f"""
WITH {assessed(POSTING_EXTRACT)}
SELECT line_no, {", ".join(POSTING_EXTRACT.columns)}
FROM ft_posting_f_assessed WHERE line_no = first_line_no AND own_fate = 'good'
"""

ACCOUNT_CHANGES = f"""
WITH {assessed(schema.ACCOUNT_EXTRACT)},
latest AS (
    SELECT * FROM md_account_d_assessed WHERE fate = 'good'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY data_actual_date, account_rk)
),
compared AS (
    SELECT data_actual_date, account_rk, line_no, s.account_number IS NULL AS is_new,
           nullif(concat_ws(',',
               if(n.data_actual_end_date != s.data_actual_end_date, 'data_actual_end_date', NULL),
               if(n.account_number != s.account_number, 'account_number', NULL),
               if(n.char_type != s.char_type, 'char_type', NULL),
               if(n.currency_rk != s.currency_rk, 'currency_rk', NULL),
               if(n.currency_code != s.currency_code, 'currency_code', NULL)
           ), '') AS changed_columns
    FROM latest AS n LEFT JOIN md_account_d AS s USING (data_actual_date, account_rk)
)
SELECT data_actual_date, account_rk, line_no,
       CASE WHEN is_new THEN 'insert' WHEN changed_columns IS NULL THEN 'unchanged'
            ELSE 'update' END AS action,
       changed_columns
FROM compared
"""

POSTING_DIFFERENCES = f"""
WITH {assessed(POSTING_EXTRACT)},
both_sides AS (
    SELECT *, true AS is_stored FROM ft_posting_f
    UNION ALL
    SELECT {", ".join(POSTING_EXTRACT.columns)}, false
    FROM ft_posting_f_assessed WHERE fate = 'good'
)
SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored_copies,
       count(*) FILTER (NOT is_stored) AS delivered_copies
FROM both_sides WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
GROUP BY ALL HAVING stored_copies != delivered_copies
"""

SNAPSHOT_DAY_COUNTS = f"""
WITH {loaded(schema.SNAPSHOT_EXTRACT)},
sent AS (
    SELECT on_date, account_rk, count(*) AS times
    FROM ft_balance_f_assessed WHERE fate = 'good' GROUP BY ALL
),
keys AS (
    SELECT on_date, times, n.balance_out,
           CASE WHEN times IS NULL THEN 'untouched' WHEN o.account_rk IS NULL THEN 'inserted'
                WHEN o.currency_rk IS DISTINCT FROM n.currency_rk
                  OR o.balance_out IS DISTINCT FROM n.balance_out THEN 'updated'
                ELSE 'unchanged' END AS fate
    FROM ft_balance_f_loaded AS n
    LEFT JOIN ft_balance_f AS o USING (on_date, account_rk)
    LEFT JOIN sent USING (on_date, account_rk)
)
SELECT on_date, coalesce(sum(times), 0)::BIGINT AS rows_loaded,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'updated') AS updated,
       count(*) FILTER (fate = 'unchanged') AS unchanged,
       count(*) FILTER (fate = 'untouched') AS untouched,
       coalesce(sum(balance_out), 0) AS balance_total
FROM keys GROUP BY ALL
"""
