"""DuckDB reference queries over the tables of a data folder, giving the expected final output of each stream.

Streams with the same result as a batch job are validated against that job's query in `laborcost.plans.sql`.
"""

from laborcost.operators.sql import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_VALUE_COLUMNS,
    VALID_EMPLOYEE_DROPS,
    SPAN,
    upsert_csv_rows,
    eligible_timesheets,
    last_sheets,
)

TIMESHEETS_AFTER_CSV_SQL = f"FROM {upsert_csv_rows('timesheets')}"

_CHANGED_COLUMN_NAMES = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER w, '{name}', NULL)"
    for name in EMPLOYEE_VALUE_COLUMNS
)

EMPLOYEE_FEED_SQL = f"""
SELECT arrival_no, drop_date, {EMPLOYEE_COLUMNS}, if(is_new, 'new', 'updated') AS change_type,
    if(is_new, NULL, changed) AS changed_columns
FROM (
    SELECT *, row_number() OVER w = 1 AS is_new, concat_ws(',', {_CHANGED_COLUMN_NAMES}) AS changed
    FROM (FROM employees UNION ALL BY NAME FROM {VALID_EMPLOYEE_DROPS})
    WINDOW w AS (PARTITION BY employee_id ORDER BY drop_date NULLS FIRST, arrival_no)
)
WHERE arrival_no IS NOT NULL AND (is_new OR changed <> '')
"""

DAILY_HOURS_SQL = f"""
SELECT branch_id, work_date, count(*) AS sheet_count, sum(minutes)::DOUBLE / 60 AS hours
FROM {eligible_timesheets(timesheets=last_sheets("timesheets_staging"))} WHERE branch_id IS NOT NULL GROUP BY ALL
"""

MISSING_TIME_ALERTS_SQL = f"""
SELECT *, missing_rows::DOUBLE / received AS missing_share, received >= 20 AND missing_rows > received / 10 AS alert
FROM (
    SELECT date_trunc('week', ingest_date)::DATE AS week_start, branch_id, count(*) AS received,
        count(*) FILTER ({SPAN} IS NULL) AS missing_rows
    FROM timesheets_staging LEFT JOIN employees USING (employee_id) GROUP BY ALL
)
"""
