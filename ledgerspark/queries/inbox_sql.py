"""DuckDB reference SQL for the report file queries.

The extract file queries need single-byte encodings, so they are tested against Python's codecs.
"""

from ledgerspark.queries.quarter_sql import as_date, as_number
from ledgerspark.schema import FIGURE, FIGURES, MEASURES

_TYPED_FIGURES = ", ".join(
    f"{as_number(f'f[{idx}]', FIGURE)} AS {name}"
    for idx, name in enumerate(FIGURES, start=6)
)

WITH_REPORT_FILES = rf"""
WITH files AS (
    SELECT file_id, delivery_id, file_name,
           regexp_replace(try(decode(content)), '^\x{{FEFF}}', '') AS body
    FROM inbox_files WHERE starts_with(file_name, 'f101_') AND ends_with(file_name, '.csv')
),
file_lines AS (
    SELECT file_id, unnest([l FOR l IN regexp_split_to_array(body, '\r?\n') IF l != ''][2:]) AS line
    FROM files
),
split AS (
    SELECT file_id,
           [if(regexp_full_match(x, '"([^"]|"")*"'), replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM file_lines
),
records AS MATERIALIZED (
    SELECT file_id, f, {as_date("f[1]")} AS from_date, {as_date("f[2]")} AS to_date,
           f[3] AS chapter, f[4] AS ledger_account, f[5] AS characteristic, {_TYPED_FIGURES}
    FROM split
),
verdicts AS MATERIALIZED (
    SELECT file_id, delivery_id, file_name,
           CASE WHEN bool_or(body IS NULL) THEN 'bad_encoding'
                WHEN bool_or(len(f) != 17) THEN 'bad_field_count'
                WHEN bool_or(list_contains(f, '') OR from_date IS NULL OR to_date IS NULL
                    OR length(chapter) > 1 OR length(ledger_account) > 5
                    OR length(characteristic) > 1 OR list_count([{", ".join(FIGURES)}]) < 12)
                    FILTER (f IS NOT NULL) THEN 'bad_value'
                WHEN count(f) > count(DISTINCT (to_date, ledger_account, characteristic))
                    THEN 'repeated_key'
                ELSE 'valid' END AS verdict,
           if(bool_or(body IS NULL), NULL, count(f)) AS record_count
    FROM files LEFT JOIN records USING (file_id) GROUP BY file_id, delivery_id, file_name
),
valid_files AS (SELECT delivery_id, file_name, file_id FROM verdicts WHERE verdict = 'valid'),
valid AS (SELECT * EXCLUDE (f) FROM valid_files JOIN records USING (file_id))"""

REPORT_VERDICTS = (
    f"{WITH_REPORT_FILES} SELECT file_id, verdict, record_count FROM verdicts"
)

LAST_VALID_REPORT = f"""
{WITH_REPORT_FILES}
SELECT * EXCLUDE (delivery_id, file_name, file_id)
FROM valid WHERE file_id = (SELECT max(file_id) FROM valid_files)
"""

BROKEN_IDENTITIES = f"""
{WITH_REPORT_FILES},
differences AS (
    SELECT file_id, to_date, ledger_account, characteristic,
           {", ".join(f"({m}_total - {m}_rub - {m}_val)::DECIMAL(38,8) AS {m}" for m in MEASURES)},
           (balance_out_total - balance_in_total - if(characteristic = chr(1040), 1, -1)
               * (turn_deb_total - turn_cre_total))::DECIMAL(38,8) AS rollforward
    FROM valid
)
SELECT * FROM differences
UNPIVOT (difference FOR rule_name IN ({", ".join(MEASURES)}, rollforward)) WHERE difference != 0
"""

REVISION_CHANGES = f"""
{WITH_REPORT_FILES},
revisions AS (
    SELECT n.file_id, max(o.file_id) AS previous_file_id
    FROM valid_files AS n JOIN valid_files AS o USING (delivery_id, file_name)
    WHERE o.file_id < n.file_id GROUP BY ALL
),
cells AS (
    SELECT file_id AS source_id, to_date, ledger_account, characteristic, column_name, figure
    FROM valid UNPIVOT (figure FOR column_name IN ({", ".join(FIGURES)}))
)
SELECT file_id, previous_file_id, to_date, ledger_account, characteristic, column_name,
       CASE WHEN o.figure IS NULL THEN 'added' WHEN n.figure IS NULL THEN 'removed'
            ELSE 'edited' END AS change,
       o.figure AS old_value, n.figure AS new_value
FROM (SELECT * FROM revisions JOIN cells ON source_id = previous_file_id) AS o
FULL JOIN (SELECT * FROM revisions JOIN cells ON source_id = file_id) AS n
    USING (file_id, previous_file_id, to_date, ledger_account, characteristic, column_name)
WHERE o.figure IS DISTINCT FROM n.figure
"""

CONSOLIDATED_REPORT = f"""
{WITH_REPORT_FILES}
SELECT to_date, ledger_account, characteristic, count(*) AS file_count,
       {", ".join(f"sum({name}) AS {name}" for name in FIGURES)}
FROM valid
WHERE file_id IN (SELECT max(file_id) FROM valid_files GROUP BY delivery_id, file_name)
GROUP BY ALL
"""
