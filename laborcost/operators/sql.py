"""DuckDB SQL fragments for the business rules, used by the `sql` modules alongside the jobs and reports.

This reference implementation favors simplicity over scalability and shares no logic with the Spark code.
The tests compare the results of the two. Functions that take table names return a parenthesized subquery.
"""

from __future__ import annotations

EMPLOYEE_VALUE_COLUMNS = ("branch_id", "salary", "join_date", "resign_date")
TIMESHEET_VALUE_COLUMNS = ("employee_id", "work_date", "checkin", "checkout")
EMPLOYEE_COLUMNS = ", ".join(("employee_id", *EMPLOYEE_VALUE_COLUMNS))
TIMESHEET_COLUMNS = ", ".join(("timesheet_id", *TIMESHEET_VALUE_COLUMNS))

YEAR_MONTH = "year(month_start)::INT AS year, month(month_start)::INT AS month"
IS_EMPLOYED = "(work_date >= join_date AND coalesce(work_date < resign_date, true))"


def parse_clock_time(expr: str) -> str:
    """Return SQL that formats a valid clock time as HH:MM:SS and yields null otherwise."""
    padded = f"lpad(trim({expr}, ' '), 8, '0')"
    matches_format = (
        f"regexp_full_match({expr}, ' *[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9] *')"
    )
    return f"(CASE WHEN {matches_format} AND {padded} <= '24:00:00' THEN {padded} END)"


def normalize_time(expr: str) -> str:
    """Return SQL that normalizes a time for comparison. Blanks become null and malformed values are unchanged."""
    return f"(CASE WHEN trim({expr}, ' ') <> '' THEN coalesce({parse_clock_time(expr)}, {expr}) END)"


def minute(expr: str) -> str:
    """Return SQL that converts a clock time to minutes since midnight, or null if it is invalid."""
    return f"({parse_clock_time(expr)}[1:2]::INT * 60 + {parse_clock_time(expr)}[4:5]::INT)"


def month(date_expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def per_hour(amount: str = "pay", minutes: str = "minutes") -> str:
    """Return SQL for an hourly rate, falling back to the amount itself when minutes is zero."""
    return f"({amount})::DOUBLE / if({minutes} = 0, 1, ({minutes})::DOUBLE / 60)"


SPAN = f"({minute('checkout')} - {minute('checkin')})"
MINUTES = f"(CASE WHEN {SPAN} IS NULL THEN 480 WHEN {SPAN} > 0 THEN {SPAN} ELSE 0 END)"
HAS_VALID_TIMES = " AND ".join(
    f"({parse_clock_time(column)} IS NOT NULL OR {normalize_time(column)} IS NULL)"
    for column in ("checkin", "checkout")
)
COST_COLUMNS = f"""branch_id, {YEAR_MONTH}, pay AS total_salary_per_month,
    minutes::DOUBLE / 60 AS total_hours_per_branch, {per_hour()} AS cost_per_hour"""
CALENDAR = f"""(
    SELECT unnest(generate_series({month("min(work_date)")}, max(work_date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM timesheets
)"""


def is_paid(month_start: str = "month_start") -> str:
    """Return a predicate for whether an employee is paid in the given month."""
    return f"(join_date <= last_day({month_start}) AND coalesce(resign_date >= {month_start}, true))"


def eligible_timesheets(
    employees: str = "employees", timesheets: str = "timesheets"
) -> str:
    """Select timesheets within the employment period, with employee columns, `span`, `minutes` and `month_start`."""
    return f"""(
        SELECT *, {SPAN} AS span, {MINUTES} AS minutes, {month("work_date")} AS month_start
        FROM {timesheets} t JOIN {employees} e USING (employee_id) WHERE {IS_EMPLOYED}
    )"""


def with_pay(monthly_query: str, employees: str = "employees") -> str:
    """Add the total `pay` to each branch-month row, excluding rows with a null branch."""
    return f"""(
        SELECT m.*, (
            SELECT coalesce(sum(salary), 0)::BIGINT FROM {employees} e
            WHERE e.branch_id = m.branch_id AND {is_paid("m.month_start")}
        ) AS pay
        FROM ({monthly_query}) m WHERE m.branch_id IS NOT NULL
    )"""


def branch_months(employees: str = "employees", timesheets: str = "timesheets") -> str:
    """Aggregate `minutes` and `pay` for each branch-month that has an eligible timesheet."""
    eligible = eligible_timesheets(employees, timesheets)
    return with_pay(
        f"SELECT branch_id, month_start, sum(minutes) AS minutes FROM {eligible} GROUP BY ALL",
        employees,
    )


def cost_table(employees: str = "employees", timesheets: str = "timesheets") -> str:
    """Return the SELECT statement that computes the cost table from employees and timesheets."""
    return f"SELECT {COST_COLUMNS} FROM {branch_months(employees, timesheets)}"


def last_employees(
    rows: str, where: str = "true", order: str = "arrival_no DESC"
) -> str:
    """Deduplicate by `employee_id`, keeping the first row in `order` (the latest arrival by default)."""
    return f"""(
        SELECT {EMPLOYEE_COLUMNS} FROM {rows} WHERE employee_id IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY {order}) = 1
    )"""


def last_sheets(rows: str, where: str = "true", order: str = "arrival_no DESC") -> str:
    """Deduplicate by `timesheet_id`, keeping the first row in `order` (the latest arrival by default)."""
    return f"""(
        SELECT {TIMESHEET_COLUMNS} FROM {rows} WHERE timesheet_id IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY timesheet_id ORDER BY {order}) = 1
    )"""


def with_normalized_times(rows: str) -> str:
    """Select timesheets with `checkin` and `checkout` normalized for comparison."""
    time_exprs = ", ".join(
        f"{normalize_time(column)} AS {column}" for column in ("checkin", "checkout")
    )
    return f"(SELECT * REPLACE ({time_exprs}) FROM {rows})"


def upsert(stored: str, updates: str, key: str) -> str:
    """Select the result of upserting `updates`, which must have one row per key, into `stored`."""
    return f"(FROM {updates} UNION ALL FROM {stored} WHERE {key} NOT IN (SELECT {key} FROM {updates}))"


def status(
    key: str, value_columns: tuple[str, ...], new: str = "d", old: str = "s"
) -> str:
    """Return SQL that classifies joined `new` and `old` rows as new, retained, updated or unchanged."""
    has_changed = " OR ".join(
        f"{new}.{column} IS DISTINCT FROM {old}.{column}" for column in value_columns
    )
    return f"""(
        CASE WHEN {old}.{key} IS NULL THEN 'new' WHEN {new}.{key} IS NULL THEN 'retained'
             WHEN {has_changed} THEN 'updated' ELSE 'unchanged' END
    )"""


VALID_TIMESHEET_DROPS = with_normalized_times(
    f"(FROM timesheet_drops WHERE timesheet_id IS NOT NULL AND {HAS_VALID_TIMES})"
)
VALID_EMPLOYEE_DROPS = "(FROM employee_drops WHERE employee_id IS NOT NULL)"
DEDUPED_EMPLOYEE_DROPS = last_employees(
    "employee_drops", order="drop_date DESC, arrival_no DESC"
)
DEDUPED_TIMESHEET_DROPS = last_sheets(
    VALID_TIMESHEET_DROPS, order="drop_date DESC, arrival_no DESC"
)
EMPLOYEES_AFTER_DROPS = upsert("employees", DEDUPED_EMPLOYEE_DROPS, "employee_id")
TIMESHEETS_AFTER_DROPS = upsert("timesheets", DEDUPED_TIMESHEET_DROPS, "timesheet_id")
DROP_DAYS = "(SELECT drop_date AS day FROM employee_drops UNION SELECT drop_date FROM timesheet_drops)"


def daily_snapshots(
    stored: str, drops: str, key: str, comparison_op: str, days: str = DROP_DAYS
) -> str:
    """Select a table snapshot per `day`: after that day's drops if `comparison_op` is '<=', before them if '<'."""
    return f"""(
        SELECT day, r.* EXCLUDE (drop_date, arrival_no)
        FROM {days} JOIN (FROM {stored} UNION ALL BY NAME FROM {drops}) r
            ON r.drop_date IS NULL OR r.drop_date {comparison_op} day
        QUALIFY row_number() OVER (PARTITION BY day, {key} ORDER BY drop_date DESC NULLS LAST, arrival_no DESC) = 1
    )"""


CSV_FILES = """(
    SELECT *,
        CASE WHEN expected IS NULL THEN 'unknown_target'
             WHEN names IS NULL OR NOT list_contains(names, expected[1]) THEN 'no_key'
             WHEN len(list_distinct(names)) < len(names) THEN 'repeated_column'
             WHEN NOT list_has_all(expected, names) THEN 'unknown_column' ELSE 'ok' END AS status
    FROM (
        SELECT *, [trim(name, ' "') FOR name IN string_split(header_line, ',')] AS names,
            CASE target_table
                WHEN 'employees' THEN ['employee_id', 'branch_id', 'salary', 'join_date', 'resign_date']
                WHEN 'timesheets' THEN ['timesheet_id', 'employee_id', 'date', 'checkin', 'checkout']
            END AS expected
        FROM drop_files
    )
)"""

# One row per field of each record in a valid file. Valid values never contain commas, so a plain split is enough.
CSV_FIELDS = f"""(
    SELECT *,
        CASE WHEN name IN ('checkin', 'checkout') THEN {parse_clock_time("text")}
             WHEN name LIKE '%date' THEN
                 if(regexp_full_match(text, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') AND text >= '0001',
                    try_cast(text AS DATE)::VARCHAR, NULL)
             WHEN regexp_full_match(text, '-?[0-9]+([.]0)?') THEN try_cast(split_part(text, '.', 1) AS BIGINT)::VARCHAR
        END AS value
    FROM (
        SELECT *, nullif(trim(regexp_replace(trim(field, ' '), '^"([^"]*)"$', '\\1'), ' '), '') AS text
        FROM (
            SELECT arrival_no, file_id, drop_date, target_table, expected[1] AS key_name,
                unnest(names) AS name, unnest(string_split(line, ',')) AS field
            FROM drop_lines JOIN {CSV_FILES} USING (file_id) WHERE status = 'ok' AND trim(line, ' ') <> ''
        )
    )
)"""

CSV_LINE_STATUSES = f"""(
    SELECT l.*, if(coalesce(trim(line, ' '), '') = '', 'blank', coalesce(verdict, 'bad_file')) AS verdict
    FROM drop_lines l LEFT JOIN (
        SELECT arrival_no,
            CASE WHEN bool_or(name IS NULL OR field IS NULL OR (text IS NOT NULL AND value IS NULL)) THEN 'malformed'
                 WHEN bool_or(name = key_name AND text IS NULL) THEN 'null_key' ELSE 'accepted' END AS verdict
        FROM {CSV_FIELDS} GROUP BY arrival_no
    ) USING (arrival_no)
)"""

# Maps each table's columns to their CSV header names and SQL types.
CSV_COLUMNS = {
    "employees": {
        "employee_id": ("employee_id", "BIGINT"),
        "branch_id": ("branch_id", "BIGINT"),
        "salary": ("salary", "BIGINT"),
        "join_date": ("join_date", "DATE"),
        "resign_date": ("resign_date", "DATE"),
    },
    "timesheets": {
        "timesheet_id": ("timesheet_id", "BIGINT"),
        "employee_id": ("employee_id", "BIGINT"),
        "work_date": ("date", "DATE"),
        "checkin": ("checkin", "VARCHAR"),
        "checkout": ("checkout", "VARCHAR"),
    },
}

FILE_RECEIVED_DATES = (
    "(SELECT file_id, min(received_date) AS received FROM file_deliveries GROUP BY ALL)"
)


def accepted_csv_rows(target: str) -> str:
    """Select a table's accepted CSV lines as typed rows, with `sent` listing the CSV columns each line supplied."""
    column_exprs = ", ".join(
        f"(max(value) FILTER (name = '{csv_name}'))::{sql_type} AS {column}"
        for column, (csv_name, sql_type) in CSV_COLUMNS[target].items()
    )
    return f"""(
        SELECT arrival_no, file_id, drop_date, list(name) AS sent, {column_exprs}
        FROM {CSV_FIELDS} SEMI JOIN (FROM {CSV_LINE_STATUSES} WHERE verdict = 'accepted') USING (arrival_no)
        WHERE target_table = '{target}' GROUP BY arrival_no, file_id, drop_date
    )"""


def upsert_csv_rows(
    target: str, stored: str = "true", received_by: str | None = None
) -> str:
    """Select the table's rows matching `stored` with its CSV rows upserted, up to `received_by` if given."""
    key, latest_value_aggs, merged_columns = _csv_merge_clauses(target)
    received_filter = (
        f"JOIN {FILE_RECEIVED_DATES} USING (file_id) WHERE received <= '{received_by}'"
        if received_by
        else ""
    )
    return f"""(
        SELECT {key}, {merged_columns}
        FROM (FROM {target} WHERE {stored}) s
        FULL JOIN (SELECT {key}, {latest_value_aggs} FROM {accepted_csv_rows(target)} {received_filter} GROUP BY {key}) d USING ({key})
    )"""


def csv_as_drops(target: str, date_column: str = "drop_date") -> str:
    """For each key and day with an accepted CSV line, select the full row after applying all lines up to that day.

    `date_column` is either 'drop_date' or 'received', the date on which the line's file arrived.
    """
    key, latest_value_aggs, merged_columns = _csv_merge_clauses(target)
    return f"""(
        WITH lines AS (FROM {accepted_csv_rows(target)} LEFT JOIN {FILE_RECEIVED_DATES} USING (file_id))
        SELECT day AS drop_date, 0 AS arrival_no, {key}, {merged_columns}
        FROM (
            SELECT day, {key}, {latest_value_aggs}
            FROM (SELECT DISTINCT {date_column} AS day, {key} FROM lines) JOIN lines USING ({key})
            WHERE {date_column} <= day GROUP BY day, {key}
        ) d LEFT JOIN {target} s USING ({key})
    )"""


def _csv_merge_clauses(target: str) -> tuple[str, str, str]:
    """Return the key, aggregates for each column's latest supplied value, and SQL merging those with stored values."""
    key, *value_columns = CSV_COLUMNS[target]
    latest_value_aggs = ", ".join(
        f"(list([{column}] ORDER BY drop_date, file_id, arrival_no) "
        f"FILTER (list_contains(sent, '{CSV_COLUMNS[target][column][0]}')))[-1] AS {column}"
        for column in value_columns
    )
    return (
        key,
        latest_value_aggs,
        ", ".join(
            f"if(d.{column} IS NULL, s.{column}, d.{column}[1]) AS {column}"
            for column in value_columns
        ),
    )
