"""DuckDB SQL equivalents of the streaming queries' final results."""

from ledgerspark.queries.inbox_sql import WITH_REPORT_FILES
from ledgerspark.queries.quarter_sql import WITH_MARTS, WITH_TURNOVER, assessed, loaded
from ledgerspark.queries.reports_sql import report_ctes
from ledgerspark.schema import ACCOUNT_EXTRACT, POSTING_EXTRACT

ALL_TURNOVER = f"{WITH_TURNOVER} SELECT * FROM turnover"

CLOSING_BALANCES = f"""
{WITH_MARTS} SELECT * EXCLUDE (on_date) FROM balances WHERE on_date = DATE '2018-03-31'
"""

FINAL_JANUARY_REPORT = f"{WITH_MARTS}, {report_ctes()} SELECT * FROM report"

ACCEPTED_POSTINGS = f"""
WITH {assessed(POSTING_EXTRACT)}
SELECT line_no, {", ".join(POSTING_EXTRACT.columns)} FROM ft_posting_f_assessed WHERE fate = 'good'
"""

_VALID_BEFORE_DEDUP = "own_fate = 'good'"
ACCOUNT_HISTORY = f"WITH {loaded(ACCOUNT_EXTRACT, _VALID_BEFORE_DEDUP)} SELECT * FROM md_account_d_loaded"

LATEST_BRANCH_REPORTS = f"""
{WITH_REPORT_FILES}
SELECT * FROM valid
WHERE file_id IN (SELECT max(file_id) FROM valid_files GROUP BY delivery_id, file_name)
"""
