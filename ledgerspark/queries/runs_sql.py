"""DuckDB SQL equivalents of the run history queries."""

from ledgerspark.queries.quarter_sql import days

MART_DAY_STATES = f"""
WITH computed AS (
    SELECT on_date, max(finished_at) FILTER (task_id = 'dm_account_turnover') AS turnover_at,
           max(finished_at) FILTER (task_id = 'dm_account_balance') AS balance_at
    FROM {days("2018-01-01", "2018-03-31")}
    LEFT JOIN etl_runs
      ON note = 'on_date=' || on_date AND dag_id = 'fill_dm' AND lower(status) = 'success'
    GROUP BY ALL
)
SELECT *, CASE WHEN turnover_at IS NULL OR balance_at IS NULL THEN 'missing'
               WHEN EXISTS (SELECT 1 FROM computed AS e WHERE e.on_date <= c.on_date
                   AND (c.balance_at < e.turnover_at OR c.balance_at < e.balance_at)) THEN 'stale'
               ELSE 'current' END AS state
FROM computed AS c
"""

RUN_SUMMARY = """
SELECT make_timestamp(epoch_us(started_at))::DATE AS run_day, dag_id, task_id,
       count(*) AS run_count,
       count(*) FILTER (lower(status) = 'success') AS succeeded,
       count(*) FILTER (lower(status) = 'failed') AS failed,
       run_count - succeeded - failed AS unfinished,
       coalesce(sum(rows_loaded) FILTER (lower(status) = 'success'), 0)::BIGINT AS rows_loaded,
       max(epoch_us(finished_at) - epoch_us(started_at)) FILTER (finished_at >= started_at)
           AS longest_micros
FROM etl_runs GROUP BY run_day, dag_id, task_id
"""
