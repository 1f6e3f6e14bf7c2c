"""DuckDB reference queries that compute each batch job's expected output from the tables in a data directory."""

from laborcost.operators.sql import (
    COST_COLUMNS,
    CSV_LINE_STATUSES,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_VALUE_COLUMNS,
    EMPLOYEES_AFTER_DROPS,
    VALID_EMPLOYEE_DROPS,
    VALID_TIMESHEET_DROPS,
    HAS_VALID_TIMES,
    IS_EMPLOYED,
    MINUTES,
    TIMESHEET_COLUMNS,
    TIMESHEET_VALUE_COLUMNS,
    TIMESHEETS_AFTER_DROPS,
    upsert_csv_rows,
    cost_table,
    eligible_timesheets,
    csv_as_drops,
    accepted_csv_rows,
    is_paid,
    last_employees,
    last_sheets,
    minute,
    month,
    status,
    daily_snapshots,
    upsert,
    with_normalized_times,
)

BRANCH_MONTH_COST_SQL = cost_table()

CLEAN_EMPLOYEES_SQL = f"FROM {last_employees('employees_staging')}"

CLEAN_TIMESHEETS_SQL = f"FROM {last_sheets('timesheets_staging')}"

ARCHIVE_COST_SQL = cost_table(
    last_employees("employees_staging"), last_sheets("timesheets_staging")
)

RESTORED_COST_SQL = cost_table(
    last_employees("employees_staging", "ingest_date <= DATE '2024-06-30'"),
    last_sheets("timesheets_staging", "ingest_date <= DATE '2024-06-30'"),
)

EMPLOYEES_AFTER_DROPS_SQL = f"FROM {EMPLOYEES_AFTER_DROPS}"

TIMESHEETS_AFTER_DROPS_SQL = f"FROM {TIMESHEETS_AFTER_DROPS}"

COST_AFTER_DROPS_SQL = cost_table(EMPLOYEES_AFTER_DROPS, TIMESHEETS_AFTER_DROPS)

MERGED_EXPORT_SQL = f"""
WITH export AS {with_normalized_times(last_sheets("timesheets_staging", HAS_VALID_TIMES))},
statuses AS (
    SELECT timesheet_id, {status("timesheet_id", TIMESHEET_VALUE_COLUMNS)} AS status
    FROM export d FULL JOIN {with_normalized_times("timesheets")} s USING (timesheet_id)
)
FROM export JOIN statuses USING (timesheet_id) WHERE status IN ('new', 'updated')
UNION ALL
FROM timesheets JOIN statuses USING (timesheet_id) WHERE status IN ('unchanged', 'retained')
"""

_LINE_NUMBERS = """(
    SELECT arrival_no, row_number() OVER (PARTITION BY file_id ORDER BY arrival_no) AS line_no FROM drop_lines
)"""

STAGED_EMPLOYEES_SQL = f"""
SELECT file_id, line_no, drop_date, {EMPLOYEE_COLUMNS}
FROM {accepted_csv_rows("employees")} JOIN {_LINE_NUMBERS} USING (arrival_no)
"""

STAGED_TIMESHEETS_SQL = f"""
SELECT file_id, line_no, drop_date, {TIMESHEET_COLUMNS}
FROM {accepted_csv_rows("timesheets")} JOIN {_LINE_NUMBERS} USING (arrival_no)
"""

QUARANTINED_LINES_SQL = f"""
SELECT arrival_no, file_id, verdict AS reason, line FROM {CSV_LINE_STATUSES} WHERE verdict NOT IN ('accepted', 'blank')
"""

EMPLOYEES_AFTER_CSV_SQL = f"FROM {upsert_csv_rows('employees')}"

COST_AFTER_CSV_SQL = f"""
WITH staff AS {upsert_csv_rows("employees")}, sheets AS {upsert_csv_rows("timesheets")}
{cost_table("staff", "sheets")}
"""

COST_FROM_CSV_ONLY_SQL = f"""
WITH staff AS {upsert_csv_rows("employees", stored="false")}, sheets AS {upsert_csv_rows("timesheets", stored="false")}
{cost_table("staff", "sheets")}
"""

ARCHIVE_INVENTORY_SQL = """
SELECT file_id, target_table, drop_date, count(arrival_no) AS line_count,
    coalesce(sum(length(line)), 0)::BIGINT AS char_count
FROM drop_files LEFT JOIN drop_lines USING (file_id) GROUP BY ALL
"""


def _cost_by_day(comparison_op: str) -> str:
    """Build SQL for the full cost table after each day's drops, or before them if `comparison_op` is '<'."""
    return f"""(
        WITH staff AS {daily_snapshots("employees", "sent_staff", "employee_id", comparison_op, "drop_days")},
        sheets AS {daily_snapshots("timesheets", "sent_sheets", "timesheet_id", comparison_op, "drop_days")},
        worked AS (
            SELECT day, branch_id, {month("work_date")} AS month_start, sum({MINUTES}) AS minutes
            FROM sheets JOIN staff USING (day, employee_id) WHERE {IS_EMPLOYED} GROUP BY ALL
        )
        SELECT day, branch_id, month_start, minutes, coalesce(sum(salary), 0)::BIGINT AS pay
        FROM worked JOIN staff USING (day, branch_id) WHERE {is_paid()} GROUP BY ALL
    )"""


def _cost_history(employee_drops: str, timesheet_drops: str) -> str:
    return f"""
        WITH sent_staff AS {employee_drops}, sent_sheets AS {timesheet_drops},
        drop_days AS (SELECT drop_date AS day FROM sent_staff UNION SELECT drop_date FROM sent_sheets)
        SELECT day AS drop_date, {COST_COLUMNS}
        FROM (
            SELECT day, branch_id, month_start, later.pay, later.minutes
            FROM {_cost_by_day("<=")} later FULL JOIN {_cost_by_day("<")} earlier USING (day, branch_id, month_start)
            WHERE later.pay IS DISTINCT FROM earlier.pay OR later.minutes IS DISTINCT FROM earlier.minutes
        )
    """


COST_HISTORY_SQL = _cost_history(VALID_EMPLOYEE_DROPS, VALID_TIMESHEET_DROPS)

CSV_COST_HISTORY_SQL = _cost_history(
    csv_as_drops("employees"), csv_as_drops("timesheets")
)


def _cost_received_by(day: str) -> str:
    return f"""
        WITH staff AS {upsert_csv_rows("employees", received_by=day)}, sheets AS {upsert_csv_rows("timesheets", received_by=day)}
        {cost_table("staff", "sheets")}
    """


COST_FROM_LANDED_FILES_SQL = _cost_received_by("2025-01-07")

OVERWRITTEN_THEN_APPENDED_SQL = f"""
SELECT DATE '2025-01-03' AS run_date, * FROM ({_cost_received_by("2025-01-03")})
UNION ALL
FROM ({_cost_history(csv_as_drops("employees", "received"), csv_as_drops("timesheets", "received"))})
WHERE drop_date > '2025-01-03'
"""

STAFFING_BY_HOUR_SQL = f"""
WITH staff AS {upsert_csv_rows("employees")}, sheets AS {upsert_csv_rows("timesheets")},
shifts AS MATERIALIZED (SELECT *, {minute("checkin")} AS first FROM {eligible_timesheets("staff", "sheets")} WHERE span > 0)
SELECT branch_id, year(work_date)::INT AS year, month(work_date)::INT AS month, hour::INT AS hour_of_day,
    sum(covered)::BIGINT AS staffed_minutes, count(DISTINCT employee_id) AS employee_count
FROM (
    SELECT *, least(first + span, hour * 60 + 60) - greatest(first, hour * 60) AS covered
    FROM (SELECT *, unnest(range(24)) AS hour FROM shifts)
)
WHERE covered > 0 AND branch_id IS NOT NULL GROUP BY ALL
"""

_ALL_VALUES = ", ".join(EMPLOYEE_VALUE_COLUMNS + TIMESHEET_VALUE_COLUMNS)
_TABLES = (
    ("employees", "employee_id", EMPLOYEE_VALUE_COLUMNS),
    ("timesheets", "timesheet_id", TIMESHEET_VALUE_COLUMNS),
)


def _normalize_rows(target: str, relation: str) -> str:
    return with_normalized_times(relation) if target == "timesheets" else relation


def _last_changes(target: str, key: str, value_columns: tuple[str, ...]) -> str:
    versions = _normalize_rows(
        target,
        f"(FROM {target} UNION ALL BY NAME FROM {csv_as_drops(target, 'received')})",
    )
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in value_columns
    )
    return f"""(
        SELECT '{target}' AS target, {key} AS id, {", ".join(value_columns)},
            max(if(is_change, drop_date, NULL)) OVER (PARTITION BY {key}) AS changed_on
        FROM (
            SELECT *, row_number() OVER w = 1 OR {has_changed} AS is_change, lead(true) OVER w IS NULL AS is_last
            FROM {versions} WINDOW w AS (PARTITION BY {key} ORDER BY drop_date NULLS FIRST)
        )
        QUALIFY is_last
    )"""


ROWS_AFTER_DELIVERIES_SQL = f"""
SELECT target, id, {_ALL_VALUES}, changed_on
FROM ({" UNION ALL BY NAME ".join(_last_changes(*table) for table in _TABLES)})
"""


def _repaired_rows(target: str, key: str, value_columns: tuple[str, ...]) -> str:
    select_latest, drops = (
        (last_sheets, VALID_TIMESHEET_DROPS)
        if target == "timesheets"
        else (last_employees, VALID_EMPLOYEE_DROPS)
    )
    before_withdrawal, after_withdrawal = (
        _normalize_rows(
            target,
            upsert(
                target,
                select_latest(drops, date_filter, "drop_date DESC, arrival_no DESC"),
                key,
            ),
        )
        for date_filter in ("true", "drop_date <> '2025-01-09'")
    )
    return f"""(
        SELECT '{target}' AS target, s.{key} AS id, if(d.{key} IS NULL, 'removed', 'reverted') AS action,
            d.* EXCLUDE ({key})
        FROM {before_withdrawal} s LEFT JOIN {after_withdrawal} d ON s.{key} = d.{key} WHERE {status(key, value_columns)} <> 'unchanged'
    )"""


REPAIRED_ROWS_SQL = f"""
SELECT target, id, action, {_ALL_VALUES} FROM ({" UNION ALL BY NAME ".join(_repaired_rows(*table) for table in _TABLES)})
"""
