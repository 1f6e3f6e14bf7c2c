"""DuckDB SQL for every report, querying the tables in a data folder. Sections follow the report module order."""

from laborcost.operators.sql import (
    CALENDAR,
    COST_COLUMNS,
    CSV_FILES,
    CSV_LINE_STATUSES,
    DROP_DAYS,
    DEDUPED_EMPLOYEE_DROPS,
    EMPLOYEE_VALUE_COLUMNS,
    EMPLOYEES_AFTER_DROPS,
    VALID_EMPLOYEE_DROPS,
    VALID_TIMESHEET_DROPS,
    IS_EMPLOYED,
    MINUTES,
    DEDUPED_TIMESHEET_DROPS,
    TIMESHEET_VALUE_COLUMNS,
    TIMESHEETS_AFTER_DROPS,
    SPAN,
    YEAR_MONTH,
    branch_months,
    parse_clock_time,
    eligible_timesheets,
    is_paid,
    last_employees,
    last_sheets,
    minute,
    month,
    per_hour,
    status,
    daily_snapshots,
    with_normalized_times,
    with_pay,
)

_STORED_TIMESHEETS = with_normalized_times("timesheets")
_PAID_MONTHS = f"(FROM {CALENDAR} JOIN employees ON {is_paid()})"


def _duplicates(target: str, key: str, value_columns: tuple[str, ...]) -> str:
    return f"""
        SELECT '{target}' AS target, {key} AS id, count(*) AS copies,
            count(DISTINCT struct_pack({", ".join(value_columns)})) AS versions, min(ingest_date) AS first_ingest_date,
            max(ingest_date) AS last_ingest_date, max(arrival_no) AS kept_arrival_no
        FROM {target}_staging WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """


def _differs_from_previous(value_columns: tuple[str, ...]) -> str:
    return " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in value_columns
    )


def _changed_fields(
    target: str, stored: str, incoming: str, key: str, value_columns: tuple[str, ...]
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{target}' AS target, {key} AS id, '{name}' AS column_name,
            s.{name}::VARCHAR AS old_value, d.{name}::VARCHAR AS new_value
        FROM {incoming} d JOIN {stored} s USING ({key}) WHERE s.{name} IS DISTINCT FROM d.{name}"""
        for name in value_columns
    )


def _daily_change_counts(
    target: str,
    stored: str,
    raw: str,
    valid: str,
    key: str,
    value_columns: tuple[str, ...],
) -> str:
    return f"""(
        WITH winners AS (
            FROM {valid} QUALIFY row_number() OVER (PARTITION BY drop_date, {key} ORDER BY arrival_no DESC) = 1
        ),
        outcomes AS (
            SELECT arrival_no, {status(key, value_columns)} AS outcome
            FROM winners d
            LEFT JOIN {daily_snapshots(stored, valid, key, "<")} s ON s.day = d.drop_date AND s.{key} = d.{key}
        ),
        fates AS (
            SELECT drop_date AS day,
                coalesce(outcome, if(arrival_no IN (SELECT arrival_no FROM {valid}), 'superseded', 'rejected')) AS fate
            FROM {raw} LEFT JOIN outcomes USING (arrival_no)
        )
        SELECT day AS drop_date, '{target}' AS target, count(fate) AS received,
            count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'superseded') AS superseded,
            count(*) FILTER (fate = 'new') AS new_rows, count(*) FILTER (fate = 'updated') AS updated_rows,
            count(*) FILTER (fate = 'unchanged') AS unchanged_rows
        FROM {DROP_DAYS} LEFT JOIN fates USING (day) GROUP BY day
    )"""


def _merged_days(timesheets: str, group_by: str) -> str:
    return f"""(
        SELECT {group_by}, count(*) AS sheet_count, min({parse_clock_time("checkin")}) AS checkin, max({parse_clock_time("checkout")}) AS checkout
        FROM {timesheets} WHERE employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY {group_by}
    )"""


# Raw archive

DUPLICATE_KEYS_SQL = f"""
{_duplicates("employees", "employee_id", EMPLOYEE_VALUE_COLUMNS)}
UNION ALL {_duplicates("timesheets", "timesheet_id", TIMESHEET_VALUE_COLUMNS)}
"""

STAGING_RECONCILIATION_SQL = f"""
SELECT ingest_month, fate, count(*) AS row_count, sum(minutes)::BIGINT AS total_minutes
FROM (
    SELECT {month("ingest_date")} AS ingest_month, {MINUTES} AS minutes,
        CASE WHEN timesheet_id IS NULL THEN 'no_id'
             WHEN arrival_no < max(arrival_no) OVER (PARTITION BY timesheet_id) THEN 'superseded'
             WHEN {IS_EMPLOYED} AND branch_id IS NOT NULL THEN 'counted' ELSE 'excluded' END AS fate
    FROM timesheets_staging LEFT JOIN {last_employees("employees_staging")} USING (employee_id)
)
GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT {YEAR_MONTH}, kind, count(*) AS row_count, count(*) FILTER (delay > 1) AS over_1_day,
    count(*) FILTER (delay > 7) AS over_7_days, count(*) FILTER (delay > 30) AS over_30_days,
    count(*) FILTER (ingest_date > last_day(month_start)) AS after_month_end, max(delay)::INT AS max_delay_days
FROM (
    SELECT ingest_date, {month("work_date")} AS month_start, ingest_date - work_date AS delay,
        CASE WHEN row_number() OVER w = 1 THEN 'first'
             WHEN {_differs_from_previous(TIMESHEET_VALUE_COLUMNS)} THEN 'correction' ELSE 'repeat' END AS kind
    FROM timesheets_staging WHERE timesheet_id IS NOT NULL
    WINDOW w AS (PARTITION BY timesheet_id ORDER BY arrival_no)
)
WHERE month_start IS NOT NULL GROUP BY ALL
"""

LATEST_ORDER_LINES_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity,
    count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST,
        l_quantity DESC NULLS LAST
)
"""

# Cost analysis

COST_TREND_SQL = f"""
WITH costs AS (SELECT *, {per_hour()} AS cost FROM {branch_months()}),
earlier AS (
    SELECT c.branch_id, c.month_start, p.cost, p.pay, p.minutes, datediff('month', p.month_start, c.month_start) AS back
    FROM costs c JOIN costs p ON p.branch_id = c.branch_id AND p.month_start <= c.month_start
)
SELECT branch_id, {YEAR_MONTH}, max(cost) FILTER (back = 0) AS cost_per_hour,
    max(cost) FILTER (back = 1) AS previous_month_cost, max(cost) FILTER (back = 12) AS previous_year_cost,
    {per_hour("sum(pay) FILTER (back < 3)", "sum(minutes) FILTER (back < 3)")} AS three_month_cost
FROM earlier GROUP BY branch_id, month_start
"""

COST_CHANGE_BREAKDOWN_SQL = f"""
WITH months AS (
    SELECT branch_id, month_start, pay / heads AS pay_each, minutes / 60 / heads AS hours_each
    FROM {branch_months()}
    JOIN (SELECT branch_id, month_start, count(*) AS heads FROM {_PAID_MONTHS} GROUP BY ALL)
        USING (branch_id, month_start)
    WHERE minutes > 0
),
paired AS (
    SELECT c.branch_id, c.month_start, p.pay_each / p.hours_each AS neither, c.pay_each / p.hours_each AS pay_moved,
        p.pay_each / c.hours_each AS hours_moved, c.pay_each / c.hours_each AS all_moved
    FROM months c JOIN months p ON p.branch_id = c.branch_id AND p.month_start + INTERVAL 1 MONTH = c.month_start
)
SELECT branch_id, {YEAR_MONTH}, neither AS previous_cost, all_moved AS cost_per_hour,
    ((pay_moved - neither) + (all_moved - hours_moved)) / 2 AS salary_effect,
    ((hours_moved - neither) + (all_moved - pay_moved)) / 2 AS hours_effect
FROM paired
"""

COST_ROLLUP_SQL = f"""
WITH months AS (SELECT branch_id, {YEAR_MONTH}, pay, minutes FROM {branch_months()})
SELECT level, branch_id, year, month, sum(pay)::BIGINT AS total_salary, sum(minutes)::DOUBLE / 60 AS total_hours,
    {per_hour("sum(pay)", "sum(minutes)")} AS cost_per_hour
FROM (
    SELECT 'branch_year' AS level, branch_id, year, pay, minutes FROM months
    UNION ALL BY NAME SELECT 'branch' AS level, branch_id, pay, minutes FROM months
    UNION ALL BY NAME SELECT 'company_month' AS level, year, month, pay, minutes FROM months
    UNION ALL BY NAME SELECT 'company_year' AS level, year, pay, minutes FROM months
    UNION ALL BY NAME SELECT 'company' AS level, pay, minutes FROM months
)
GROUP BY level, branch_id, year, month
"""

COSTLIEST_BRANCHES_SQL = f"""
SELECT {YEAR_MONTH},
    (row_number() OVER (PARTITION BY month_start ORDER BY pay / minutes DESC, branch_id))::INT AS cost_rank, branch_id,
    {per_hour()} AS cost_per_hour, {per_hour("sum(pay) OVER w", "sum(minutes) OVER w")} AS company_cost_per_hour
FROM {branch_months()} WHERE minutes > 0
WINDOW w AS (PARTITION BY month_start)
QUALIFY cost_rank <= 10
"""

COST_OUTLIERS_SQL = f"""
WITH costs AS (SELECT *, {per_hour()} AS cost_per_hour FROM {branch_months()} WHERE minutes > 0),
medians AS (SELECT branch_id, median(cost_per_hour) AS median_cost FROM costs GROUP BY ALL HAVING count(*) >= 6),
spreads AS (
    SELECT branch_id, median_cost, median(abs(cost_per_hour - median_cost)) AS deviation
    FROM costs JOIN medians USING (branch_id) GROUP BY ALL
)
SELECT branch_id, {YEAR_MONTH}, cost_per_hour, median_cost, (cost_per_hour - median_cost) / deviation AS score
FROM costs JOIN spreads USING (branch_id) WHERE deviation > abs(median_cost) / 1e6 AND abs(score) > 5
"""

# Cost under alternative rules

_CAPPED_MONTHS = f"""
SELECT branch_id, month_start, sum(least(worked, 480)) AS minutes, sum(greatest(worked - 480, 0)) AS removed
FROM (SELECT branch_id, month_start, employee_id, work_date, sum(minutes) AS worked FROM {eligible_timesheets()} GROUP BY ALL)
GROUP BY ALL
"""

COST_CAPPED_HOURS_SQL = f"SELECT {COST_COLUMNS}, removed::DOUBLE / 60 AS hours_over_cap FROM {with_pay(_CAPPED_MONTHS)}"

_MERGED_MONTHS = f"""
SELECT branch_id, month_start, sum(least({MINUTES}, 480)) AS minutes
FROM {_merged_days(eligible_timesheets(), "branch_id, month_start, employee_id, work_date")} GROUP BY ALL
"""

COST_MERGED_DAYS_SQL = f"SELECT {COST_COLUMNS} FROM {with_pay(_MERGED_MONTHS)}"

_OVERNIGHT_MONTHS = f"""
SELECT branch_id, month_start, sum(coalesce(if(span < 0, span + 1440, span), 480)) AS minutes,
    sum(if(span < 0, span + 1440, 0)) AS overnight
FROM {eligible_timesheets()} GROUP BY ALL
"""

COST_WITH_OVERNIGHT_SHIFTS_SQL = f"""
SELECT {COST_COLUMNS}, overnight::DOUBLE / 60 AS overnight_hours FROM {with_pay(_OVERNIGHT_MONTHS)}
"""

COST_PRORATED_SQL = f"""
WITH days AS (
    SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS work_date
    FROM {branch_months()}
),
months AS (
    SELECT branch_id, month_start, minutes, pay,
        coalesce(sum(salary), 0)::DOUBLE / day(last_day(month_start)) AS prorated
    FROM days JOIN employees USING (branch_id) WHERE {IS_EMPLOYED} GROUP BY branch_id, month_start, minutes, pay
)
SELECT branch_id, {YEAR_MONTH}, minutes::DOUBLE / 60 AS hours, prorated AS prorated_salary,
    {per_hour("prorated")} AS prorated_cost_per_hour, {per_hour()} AS cost_per_hour
FROM months
"""

_HOURLY_MONTHS = f"""
WITH weekdays AS (
    SELECT month_start, count(*) FILTER (isodow(day) <= 5) AS weekdays
    FROM (SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS day FROM {CALENDAR})
    GROUP BY ALL
)
SELECT branch_id, month_start, sum(coalesce(salary, 0)::HUGEINT * minutes)::DOUBLE / 60 / (8 * weekdays) AS hourly_pay
FROM {eligible_timesheets()} JOIN weekdays USING (month_start) GROUP BY branch_id, month_start, weekdays
"""

HOURLY_PAY_COMPARISON_SQL = f"""
SELECT branch_id, {YEAR_MONTH}, pay AS monthly_pay, hourly_pay, hourly_pay / nullif(pay, 0) AS hourly_to_monthly
FROM {with_pay(_HOURLY_MONTHS)}
"""

# Pending drops

VALIDATED_FILES_SQL = f"""
SELECT file_id, status,
    if(status = 'ok', coalesce(array_to_string(list_sort([c FOR c IN expected IF c NOT IN names]), ','), ''), NULL)
        AS absent_columns,
    coalesce(accepted, 0) AS accepted_lines, coalesce(total - accepted - blank, 0) AS rejected_lines,
    coalesce(blank, 0) AS blank_lines
FROM {CSV_FILES} LEFT JOIN (
    SELECT file_id, count(*) AS total, count(*) FILTER (verdict = 'accepted') AS accepted,
        count(*) FILTER (verdict = 'blank') AS blank
    FROM {CSV_LINE_STATUSES} GROUP BY ALL
) USING (file_id)
"""

EMPLOYEE_STATUSES_SQL = f"""
SELECT employee_id, {status("employee_id", EMPLOYEE_VALUE_COLUMNS)} AS status
FROM {DEDUPED_EMPLOYEE_DROPS} d FULL JOIN employees s USING (employee_id)
"""

CHANGE_SUMMARY_SQL = f"""
WITH statuses AS (
    SELECT 'employees' AS target, status FROM ({EMPLOYEE_STATUSES_SQL})
    UNION ALL
    SELECT 'timesheets', {status("timesheet_id", TIMESHEET_VALUE_COLUMNS)}
    FROM {DEDUPED_TIMESHEET_DROPS} d FULL JOIN {_STORED_TIMESHEETS} s USING (timesheet_id)
)
SELECT target, count(*) FILTER (status = 'new') AS new_rows, count(*) FILTER (status = 'updated') AS updated_rows,
    count(*) FILTER (status = 'unchanged') AS unchanged_rows, count(*) FILTER (status = 'retained') AS retained_rows
FROM (VALUES ('employees'), ('timesheets')) targets (target) LEFT JOIN statuses USING (target) GROUP BY target
"""

CHANGED_TIMESHEETS_SQL = f"""
SELECT d.*, {status("timesheet_id", TIMESHEET_VALUE_COLUMNS)} AS status
FROM {DEDUPED_TIMESHEET_DROPS} d LEFT JOIN {_STORED_TIMESHEETS} s USING (timesheet_id) WHERE status <> 'unchanged'
"""

CHANGED_FIELDS_SQL = f"""
WITH sheet_drop AS {DEDUPED_TIMESHEET_DROPS}, stored_sheets AS {_STORED_TIMESHEETS}
{_changed_fields("employees", "employees", DEDUPED_EMPLOYEE_DROPS, "employee_id", EMPLOYEE_VALUE_COLUMNS)}
UNION ALL {_changed_fields("timesheets", "stored_sheets", "sheet_drop", "timesheet_id", TIMESHEET_VALUE_COLUMNS)}
"""

CHANGE_DETECTION_LOG_SQL = f"""
SELECT *, bool_or(new_rows + updated_rows > 0) OVER (PARTITION BY drop_date) AS rebuild
FROM (
    {_daily_change_counts("employees", "employees", "employee_drops", VALID_EMPLOYEE_DROPS, "employee_id", EMPLOYEE_VALUE_COLUMNS)}
    UNION ALL
    {_daily_change_counts("timesheets", _STORED_TIMESHEETS, "timesheet_drops", VALID_TIMESHEET_DROPS, "timesheet_id", TIMESHEET_VALUE_COLUMNS)}
)
"""

AFFECTED_BRANCH_MONTHS_SQL = f"""
WITH staff_after AS {EMPLOYEES_AFTER_DROPS}, sheets_after AS {TIMESHEETS_AFTER_DROPS},
either_staff AS (FROM employees UNION ALL FROM staff_after),
sheet_versions AS (
    FROM (FROM timesheets UNION ALL FROM sheets_after) SEMI JOIN ({CHANGED_TIMESHEETS_SQL}) USING (timesheet_id)
),
moved AS (
    SELECT branch_id FROM either_staff JOIN ({EMPLOYEE_STATUSES_SQL}) USING (employee_id)
    WHERE status IN ('new', 'updated')
)
SELECT branch_id, {YEAR_MONTH}
FROM (
    SELECT branch_id, {month("work_date")} AS month_start FROM sheet_versions JOIN either_staff USING (employee_id)
    UNION SELECT branch_id, month_start FROM {eligible_timesheets()} SEMI JOIN moved USING (branch_id)
    UNION SELECT branch_id, month_start FROM {eligible_timesheets("staff_after", "sheets_after")} SEMI JOIN moved USING (branch_id)
)
WHERE branch_id IS NOT NULL AND month_start IS NOT NULL
"""

# History

EMPLOYEE_HISTORY_SQL = f"""
WITH daily AS (
    FROM employees_staging WHERE employee_id IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY employee_id, ingest_date)
),
starts AS (
    FROM daily WINDOW w AS (PARTITION BY employee_id ORDER BY ingest_date)
    QUALIFY row_number() OVER w = 1 OR {_differs_from_previous(EMPLOYEE_VALUE_COLUMNS)}
)
SELECT employee_id, (row_number() OVER v)::INT AS version, ingest_date AS valid_from,
    lead(ingest_date) OVER v AS valid_to, {", ".join(EMPLOYEE_VALUE_COLUMNS)}
FROM starts WINDOW v AS (PARTITION BY employee_id ORDER BY ingest_date)
"""

POINT_IN_TIME_COST_SQL = f"""
WITH employments AS (SELECT employee_id, join_date, resign_date FROM {last_employees("employees_staging")}),
postings AS (
    SELECT employee_id, month_start, branch_id, salary
    FROM (SELECT employee_id, month_start FROM {CALENDAR} JOIN employments ON {is_paid()})
    JOIN employees_staging USING (employee_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id, month_start
        ORDER BY if(ingest_date <= last_day(month_start), arrival_no, NULL) DESC NULLS LAST, arrival_no
    )
),
worked AS (
    SELECT branch_id, month_start, sum(minutes) AS minutes
    FROM {eligible_timesheets("employments")} JOIN postings USING (employee_id, month_start) GROUP BY ALL
),
paid AS (SELECT branch_id, month_start, coalesce(sum(salary), 0)::BIGINT AS pay FROM postings GROUP BY ALL)
SELECT {COST_COLUMNS} FROM worked JOIN paid USING (branch_id, month_start)
"""

COST_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT {month("work_date")} AS month_start FROM timesheets_staging),
staff AS (
    FROM months JOIN employees_staging ON ingest_date <= last_day(month_start) WHERE employee_id IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY month_start, employee_id)
),
sheets AS (
    FROM months JOIN timesheets_staging ON ingest_date <= last_day(month_start) WHERE timesheet_id IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY month_start, timesheet_id)
),
worked AS (
    SELECT branch_id, month_start, sum({MINUTES}) AS minutes FROM sheets JOIN staff USING (month_start, employee_id)
    WHERE {month("work_date")} = month_start AND {IS_EMPLOYED} GROUP BY ALL
),
closing AS (
    SELECT branch_id, month_start, minutes, coalesce(sum(salary), 0)::BIGINT AS pay
    FROM worked JOIN staff USING (month_start, branch_id) WHERE {is_paid()} GROUP BY ALL
)
SELECT branch_id, {YEAR_MONTH},
    c.pay AS closing_pay, c.minutes::DOUBLE / 60 AS closing_hours, {per_hour("c.pay", "c.minutes")} AS closing_cost,
    f.pay AS final_pay, f.minutes::DOUBLE / 60 AS final_hours, {per_hour("f.pay", "f.minutes")} AS final_cost
FROM closing c
FULL JOIN {branch_months(last_employees("employees_staging"), last_sheets("timesheets_staging"))} f
    USING (branch_id, month_start)
"""

# Hours

WORKED_MINUTES_SQL = f"""
SELECT timesheet_id, CASE WHEN {SPAN} > 0 THEN 'measured' WHEN {SPAN} <= 0 THEN 'invalid' ELSE 'default' END AS basis,
    {MINUTES} AS minutes
FROM timesheets
"""

EMPLOYEE_MONTH_HOURS_SQL = f"""
SELECT employee_id, branch_id, {YEAR_MONTH}, count(*) AS sheet_count, sum(minutes)::DOUBLE / 60 AS total_hours_per_month
FROM {eligible_timesheets()} GROUP BY ALL
UNION ALL
SELECT employee_id, branch_id, NULL, NULL, 0, 8 FROM employees ANTI JOIN {eligible_timesheets()} USING (employee_id)
"""

BRANCH_MONTH_HOURS_SQL = f"""
SELECT branch_id, {YEAR_MONTH}, count(*) AS sheet_count, count(DISTINCT employee_id) AS employee_count,
    count(*) FILTER (minutes = 0) AS zero_sheets, sum(if(span IS NULL, 0, minutes))::DOUBLE / 60 AS measured_hours,
    (8 * count(*) FILTER (span IS NULL))::DOUBLE AS default_hours, sum(minutes)::DOUBLE / 60 AS total_hours,
    default_hours / nullif(total_hours, 0) AS default_share
FROM {eligible_timesheets()} WHERE branch_id IS NOT NULL GROUP BY branch_id, month_start
"""

MERGED_WORK_DAYS_SQL = f"""
SELECT employee_id, work_date, sheet_count, checkin AS first_checkin, checkout AS last_checkout, {MINUTES} AS minutes
FROM {_merged_days("timesheets", "employee_id, work_date")}
"""

OVERLAPPING_TIMESHEETS_SQL = f"""
WITH taken AS (
    SELECT employee_id, work_date, {minute("checkin")} AS opens, {minute("checkout")} AS closes,
        count(*) OVER (PARTITION BY employee_id, work_date) AS sheet_count
    FROM timesheets WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND {SPAN} > 0
    QUALIFY sheet_count > 1
),
covered AS (
    SELECT employee_id, work_date, sheet_count, minute, count(*) AS sheets
    FROM (SELECT *, unnest(range(opens, closes)) AS minute FROM taken) GROUP BY ALL
)
SELECT employee_id, work_date, sheet_count, sum(sheets)::BIGINT AS summed_minutes, count(*)::INT AS covered_minutes,
    sum(sheets - 1)::BIGINT AS double_counted_minutes, max(sheets) AS peak_sheets
FROM covered GROUP BY ALL HAVING max(sheets) > 1
"""

ATTENDANCE_GAPS_SQL = f"""
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days
FROM (
    SELECT employee_id, branch_id, work_date + 1 AS gap_start,
        lead(work_date) OVER (PARTITION BY employee_id ORDER BY work_date) - 1 AS gap_end
    FROM {eligible_timesheets()}
)
WHERE gap_days >= 14
"""

# Payroll

MONTH_CALENDAR_SQL = f"""
SELECT month_start, count(timesheet_id) AS sheet_count
FROM {CALENDAR} LEFT JOIN timesheets ON {month("work_date")} = month_start GROUP BY ALL
"""

EMPLOYEE_ACTIVE_MONTHS_SQL = f"""
SELECT employee_id, branch_id, salary,
    unnest(generate_series({month("join_date")}, paid_until, INTERVAL 1 MONTH))::DATE AS active_month
FROM (SELECT *, coalesce(resign_date, (SELECT max(work_date) FROM timesheets)) AS paid_until FROM employees)
"""

BRANCH_MONTH_SALARY_SQL = f"""
SELECT branch_id, {YEAR_MONTH}, count(employee_id) AS paid_employees,
    coalesce(sum(salary), 0)::BIGINT AS total_salary_per_month
FROM {CALENDAR} LEFT JOIN employees ON {is_paid()} GROUP BY ALL
"""

PAYROLL_MOVEMENT_SQL = f"""
SELECT branch_id, {YEAR_MONTH}, count(*) FILTER (NOT joins) AS carried_over, count(*) FILTER (joins) AS joiners,
    count(*) FILTER (leaves) AS leavers, coalesce(sum(salary) FILTER (NOT joins), 0)::BIGINT AS carried_over_salary,
    coalesce(sum(salary) FILTER (joins), 0)::BIGINT AS joiner_salary,
    coalesce(sum(salary) FILTER (leaves), 0)::BIGINT AS leaver_salary
FROM (SELECT *, join_date >= month_start AS joins, resign_date <= last_day(month_start) AS leaves FROM {_PAID_MONTHS})
WHERE branch_id IS NOT NULL GROUP BY ALL
"""

UNREPORTED_BRANCH_PAYROLL_SQL = f"""
SELECT {YEAR_MONTH}, coalesce(sum(salary), 0)::BIGINT AS total_salary,
    coalesce(sum(salary) FILTER (reported), 0)::BIGINT AS reported_salary,
    coalesce(sum(salary) FILTER (branch_id IS NOT NULL AND reported IS NULL), 0)::BIGINT AS silent_branch_salary,
    coalesce(sum(salary) FILTER (branch_id IS NULL), 0)::BIGINT AS no_branch_salary,
    count(DISTINCT branch_id) FILTER (reported IS NULL) AS silent_branches
FROM {CALENDAR} LEFT JOIN employees ON {is_paid()}
LEFT JOIN (SELECT DISTINCT branch_id, month_start, true AS reported FROM {eligible_timesheets()}) USING (branch_id, month_start)
GROUP BY ALL
"""

EMPLOYEE_COST_PER_HOUR_SQL = f"""
SELECT employee_id, {YEAR_MONTH}, branch_id, salary, coalesce(minutes, 0)::DOUBLE / 60 AS hours,
    {per_hour("salary", "coalesce(minutes, 0)")} AS cost_per_hour
FROM {_PAID_MONTHS}
LEFT JOIN (SELECT employee_id, month_start, sum(minutes) AS minutes FROM {eligible_timesheets()} GROUP BY ALL)
    USING (employee_id, month_start)
"""

PAID_WITHOUT_TIMESHEETS_SQL = f"""
SELECT employee_id, {YEAR_MONTH}, branch_id, salary,
    (row_number() OVER (PARTITION BY employee_id, run ORDER BY month_start))::INT AS months_in_a_row
FROM (
    SELECT *, 12 * year(month_start) + month(month_start) - row_number() OVER w AS run
    FROM {_PAID_MONTHS} ANTI JOIN {eligible_timesheets()} USING (employee_id, month_start)
    WINDOW w AS (PARTITION BY employee_id ORDER BY month_start)
)
"""

# Data quality

_QUALITY_COUNTS = f"""
    count(*) AS sheet_count, count(*) FILTER ({parse_clock_time("checkin")} IS NULL) AS missing_checkin,
    count(*) FILTER ({parse_clock_time("checkout")} IS NULL) AS missing_checkout, count(*) FILTER ({SPAN} IS NULL) AS missing_any,
    missing_any::DOUBLE / nullif(sheet_count, 0) AS missing_share, count(*) FILTER ({SPAN} <= 0) AS invalid_sheets,
    count(*) FILTER ({SPAN} > 480) AS long_sheets, count(*) FILTER (e.employee_id IS NULL) AS orphan_sheets
FROM timesheets t LEFT JOIN employees e ON e.employee_id = t.employee_id
"""

TIMESHEET_QUALITY_SQL = f"""
SELECT coalesce(strftime(work_date, '%Y-%m'), 'undated') AS period, {_QUALITY_COUNTS} GROUP BY period
UNION ALL SELECT 'all', {_QUALITY_COUNTS}
"""

EMPLOYEE_QUALITY_SQL = """
WITH counted AS (
    SELECT e.*, (SELECT count(*) FROM timesheets t WHERE t.employee_id = e.employee_id) AS sheet_count FROM employees e
)
SELECT employee_id, 'no_branch' AS problem, sheet_count FROM counted WHERE branch_id IS NULL
UNION ALL SELECT employee_id, 'no_salary', sheet_count FROM counted WHERE salary IS NULL
UNION ALL SELECT employee_id, 'no_join_date', sheet_count FROM counted WHERE join_date IS NULL
UNION ALL SELECT employee_id, 'salary_not_positive', sheet_count FROM counted WHERE salary <= 0
UNION ALL SELECT employee_id, 'no_employed_day', sheet_count FROM counted WHERE resign_date <= join_date
UNION ALL SELECT employee_id, 'no_sheets', sheet_count FROM counted WHERE sheet_count = 0
"""

EXCLUDED_TIMESHEETS_SQL = f"""
SELECT timesheet_id, t.employee_id, work_date,
    CASE WHEN e.employee_id IS NULL THEN 'unknown_employee' WHEN work_date IS NULL THEN 'no_work_date'
         WHEN join_date IS NULL THEN 'no_join_date' WHEN work_date < join_date THEN 'before_joining'
         WHEN work_date >= resign_date THEN 'after_resigning' ELSE 'no_branch' END AS reason,
    {MINUTES} AS minutes
FROM timesheets t LEFT JOIN employees e ON e.employee_id = t.employee_id
WHERE timesheet_id NOT IN (SELECT timesheet_id FROM {eligible_timesheets()} WHERE branch_id IS NOT NULL)
"""
