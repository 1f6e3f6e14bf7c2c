"""Check reports against hand-calculated results for a small company. All data, including invalid rows, is synthetic.

Branch 1 has employee 1 throughout, and employee 2 from 15 January until resigning on 1 March. They work 8 + 2 and
8 hours in January, 8 and 0 in February, and none in March. Branch 2 pays employee 3, who has no timesheets, and
employee 4 has no branch. A timesheet with an unknown employee ID extends the calendar back to December, which has
no payroll.
"""

from __future__ import annotations

import pytest

from laborcost import EMPLOYEES, TIMESHEETS
from laborcost.reports import (
    archive,
    cost_analysis,
    cost_variants,
    drops,
    history,
    hours,
    payroll,
    quality,
)
from laborcost.streaming import change_feed, monitors
from tests.support import assert_rows, make_dataframe, write_data_folder

WAREHOUSE_ROWS = {
    "employees": [
        (1, 1, 1840, "2024-01-01", None),
        (2, 1, 920, "2024-01-15", "2024-03-01"),
        (3, 2, 500, "2024-02-10", None),
        (4, None, 70, "2024-03-20", "2024-03-20"),
    ],
    "timesheets": [
        (1, 1, "2024-01-02", "08:00:30", "16:00:10"),
        (2, 1, "2024-01-02", "17:00:00", "19:00:00"),
        (3, 2, "2024-01-15", "9:00:00", None),
        (4, 1, "2024-02-05", None, None),
        (5, 2, "2024-02-05", "22:00:00", "06:00:00"),
        (6, 2, "2024-03-01", "08:00:00", "17:00:00"),
        (7, 9, "2023-12-29", "08:00:00", "09:00:00"),
    ],
}

PENDING_ROWS = {
    "employee_drops": [
        ("2025-01-01", 1, 1, 1, 2000, "2024-01-01", None),
        ("2025-01-01", 2, 1, 1, 1840, "2024-01-01", None),
        ("2025-01-01", 3, None, 1, 1, None, None),
        ("2025-01-02", 4, 2, 2, 920, "2024-01-15", None),
        ("2025-01-02", 5, 5, 3, 100, "2025-01-01", None),
    ],
    "timesheet_drops": [
        ("2025-01-01", 1, 3, 2, "2024-01-15", "09:00:00", " "),
        ("2025-01-03", 2, 4, 1, "2024-04-05", None, None),
        ("2025-01-03", 3, 4, 1, "2024-05-05", "noon", None),
    ],
    "drop_files": [
        (1, "2025-01-01", "employees", '"salary", employee_id'),
        (2, "2025-01-01", "timesheets", "date"),
        (3, "2025-01-01", "rotas", "employee_id"),
    ],
    "drop_lines": [
        (1, 1, "5,1"),
        (2, 1, "5.5,1"),
        (3, 1, "5,"),
        (4, 1, " "),
        (5, 2, "2025-01-01"),
        (6, 2, None),
    ],
}

# The employee changes branch with a raise in February. The first timesheet is resent, then corrected after January closed.
STAGING_ROWS = {
    "employees_staging": [
        (1, "2024-01-01", 1, 1, 800, "2024-01-01", None),
        (2, "2024-01-20", 1, 1, 800, "2024-01-01", None),
        (3, "2024-02-10", 1, 2, 1600, "2024-01-01", None),
    ],
    "timesheets_staging": [
        (1, "2024-01-02", 1, 1, "2024-01-02", None, None),
        (2, "2024-01-04", 1, 1, "2024-01-02", None, None),
        (3, "2024-02-12", 1, 1, "2024-01-02", "08:00:00", "12:00:00"),
        (4, "2024-02-13", 2, 1, "2024-02-12", "08:00:00", "18:00:00"),
        (5, "2024-02-13", 3, 9, "2024-02-01", "08:00:00", "09:00:00"),
        *[
            (arrival_seq, "2024-03-05", None, 3, None, None, None)
            for arrival_seq in range(10, 30)
        ],
    ],
}

NULL_VALUES = (None, None, None)

EXPECTED = {
    drops.run_validate_drop_files: [
        (1, "ok", "branch_id,join_date,resign_date", 1, 2, 1),
        (2, "no_key", None, 0, 1, 1),
        (3, "unknown_target", None, 0, 0, 0),
    ],
    drops.run_change_summary: [("employees", 1, 1, 1, 2), ("timesheets", 0, 1, 1, 5)],
    drops.run_changed_fields: [
        ("employees", 2, "branch_id", "1", "2"),
        ("employees", 2, "resign_date", "2024-03-01", None),
        ("timesheets", 4, "work_date", "2024-02-05", "2024-04-05"),
    ],
    drops.run_change_gate_log: [
        ("2025-01-01", "employees", 3, 1, 1, 0, 0, 1, False),
        ("2025-01-01", "timesheets", 1, 0, 0, 0, 0, 1, False),
        ("2025-01-02", "employees", 2, 0, 0, 1, 1, 0, True),
        ("2025-01-02", "timesheets", 0, 0, 0, 0, 0, 0, True),
        ("2025-01-03", "employees", 0, 0, 0, 0, 0, 0, True),
        ("2025-01-03", "timesheets", 2, 1, 0, 0, 1, 0, True),
    ],
    drops.run_affected_branch_months: [
        (1, 2024, 1),
        (1, 2024, 2),
        (1, 2024, 4),
        (2, 2024, 1),
        (2, 2024, 2),
        (2, 2024, 3),
    ],
    hours.run_employee_month_hours: [
        (1, 1, 2024, 1, 2, 10),
        (1, 1, 2024, 2, 1, 8),
        (2, 1, 2024, 1, 1, 8),
        (2, 1, 2024, 2, 1, 0),
        (3, 2, None, None, 0, 8),
        (4, None, None, None, 0, 8),
    ],
    hours.run_branch_month_hours: [
        (1, 2024, 1, 3, 2, 0, 10, 8, 18, 8 / 18),
        (1, 2024, 2, 2, 2, 1, 0, 8, 8, 1),
    ],
    hours.run_merged_work_days: [
        (1, "2024-01-02", 2, "08:00:30", "19:00:00", 660),
        (1, "2024-02-05", 1, None, None, 480),
        (2, "2024-01-15", 1, "09:00:00", None, 480),
        (2, "2024-02-05", 1, "22:00:00", "06:00:00", 0),
        (2, "2024-03-01", 1, "08:00:00", "17:00:00", 540),
        (9, "2023-12-29", 1, "08:00:00", "09:00:00", 60),
    ],
    payroll.run_branch_month_salary: [
        (None, 2023, 12, 0, 0),
        *[(1, 2024, month, 2, 2760) for month in (1, 2, 3)],
        *[(2, 2024, month, 1, 500) for month in (2, 3)],
        (None, 2024, 3, 1, 70),
    ],
    payroll.run_payroll_movement: [
        (1, 2024, 1, 0, 2, 0, 0, 2760, 0),
        (1, 2024, 2, 2, 0, 0, 2760, 0, 0),
        (1, 2024, 3, 2, 0, 1, 2760, 0, 920),
        (2, 2024, 2, 0, 1, 0, 0, 500, 0),
        (2, 2024, 3, 1, 0, 0, 500, 0, 0),
    ],
    payroll.run_unreported_branch_payroll: [
        (2023, 12, 0, 0, 0, 0, 0),
        (2024, 1, 2760, 2760, 0, 0, 0),
        (2024, 2, 3260, 2760, 500, 0, 1),
        (2024, 3, 3330, 0, 3260, 70, 2),
    ],
    payroll.run_employee_cost_per_hour: [
        (1, 2024, 1, 1, 1840, 10, 184),
        (1, 2024, 2, 1, 1840, 8, 230),
        (1, 2024, 3, 1, 1840, 0, 1840),
        (2, 2024, 1, 1, 920, 8, 115),
        *[(2, 2024, month, 1, 920, 0, 920) for month in (2, 3)],
        *[(3, 2024, month, 2, 500, 0, 500) for month in (2, 3)],
        (4, 2024, 3, None, 70, 0, 70),
    ],
    payroll.run_paid_without_sheets: [
        (1, 2024, 3, 1, 1840, 1),
        (2, 2024, 3, 1, 920, 1),
        (3, 2024, 2, 2, 500, 1),
        (3, 2024, 3, 2, 500, 2),
        (4, 2024, 3, None, 70, 1),
    ],
    # January has 23 weekdays, so the two employees' hourly rates are 10 and 5; February has 21.
    cost_variants.run_hourly_pay_comparison: [
        (1, 2024, 1, 2760, 140, 140 / 2760),
        (1, 2024, 2, 2760, 1840 / 21, 1840 / 21 / 2760),
    ],
    cost_analysis.run_cost_trend: [
        (1, 2024, 1, 2760 / 18, None, None, 2760 / 18),
        (1, 2024, 2, 345, 2760 / 18, None, 5520 / 26),
    ],
    cost_analysis.run_cost_rollup: [
        ("branch_year", 1, 2024, None, 5520, 26, 5520 / 26),
        ("branch", 1, None, None, 5520, 26, 5520 / 26),
        ("company_month", None, 2024, 1, 2760, 18, 2760 / 18),
        ("company_month", None, 2024, 2, 2760, 8, 345),
        ("company_year", None, 2024, None, 5520, 26, 5520 / 26),
        ("company", None, None, None, 5520, 26, 5520 / 26),
    ],
    quality.run_timesheet_quality: [
        ("2023-12", 1, 0, 0, 0, 0, 0, 0, 1),
        ("2024-01", 3, 0, 1, 1, 1 / 3, 0, 0, 0),
        ("2024-02", 2, 1, 1, 1, 1 / 2, 1, 0, 0),
        ("2024-03", 1, 0, 0, 0, 0, 0, 1, 0),
        ("all", 7, 1, 2, 2, 2 / 7, 1, 1, 1),
    ],
    quality.run_employee_quality: [
        (3, "no_sheets", 0),
        (4, "no_sheets", 0),
        (4, "no_branch", 0),
        (4, "no_employed_day", 0),
    ],
    archive.run_duplicate_key_report: [
        ("employees", 1, 3, 2, "2024-01-01", "2024-02-10", 3),
        ("timesheets", 1, 3, 2, "2024-01-02", "2024-02-12", 3),
    ],
    archive.run_staging_reconciliation: [
        ("2024-01-01", "superseded", 2, 960),
        ("2024-02-01", "counted", 2, 840),
        ("2024-02-01", "excluded", 1, 60),
        ("2024-03-01", "no_id", 20, 9600),
    ],
    archive.run_late_arrival_profile: [
        (2024, 1, "first", 1, 0, 0, 0, 0, 0),
        (2024, 1, "repeat", 1, 1, 0, 0, 0, 2),
        (2024, 1, "correction", 1, 1, 1, 1, 1, 41),
        (2024, 2, "first", 2, 1, 1, 0, 0, 12),
    ],
    history.run_employee_history: [
        (1, 1, "2024-01-01", "2024-02-10", 1, 800, "2024-01-01", None),
        (1, 2, "2024-02-10", None, 2, 1600, "2024-01-01", None),
    ],
    history.run_cost_with_history: [
        (1, 2024, 1, 800, 10, 80),
        (2, 2024, 2, 1600, 8, 200),
    ],
    history.run_cost_restatement: [
        (1, 2024, 1, 800, 8, 100, *NULL_VALUES),
        (2, 2024, 1, *NULL_VALUES, 1600, 4, 400),
        (2, 2024, 2, 1600, 10, 160, 1600, 10, 160),
    ],
    change_feed.run_stream_employee_changes: [
        (1, "2025-01-01", 1, 1, 2000, "2024-01-01", None, "updated", "salary"),
        (2, "2025-01-01", 1, 1, 1840, "2024-01-01", None, "updated", "salary"),
        (
            4,
            "2025-01-02",
            2,
            2,
            920,
            "2024-01-15",
            None,
            "updated",
            "branch_id,resign_date",
        ),
        (5, "2025-01-02", 5, 3, 100, "2025-01-01", None, "new", None),
    ],
    monitors.run_stream_missing_time_alerts: [
        ("2024-01-01", 1, 2, 2, 1, False),
        ("2024-02-12", 1, 2, 0, 0, False),
        ("2024-02-12", None, 1, 0, 0, False),
        ("2024-03-04", 2, 20, 20, 1, True),
    ],
}


@pytest.fixture(scope="module")
def small_company(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("small"),
        **WAREHOUSE_ROWS,
        **PENDING_ROWS,
        **STAGING_ROWS,
    )


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, small_company, report):
    assert_rows(report(spark, small_company), EXPECTED[report])


def test_breakdown_effects_sum_to_cost_change(spark):
    # Average salary rises from 800 to 1200, and headcount per hour worked from 1/8 to 2/8.
    employees_df = make_dataframe(
        spark,
        EMPLOYEES.schema,
        [(1, 1, 800, "2024-01-01", None), (2, 1, 1600, "2024-02-01", None)],
    )
    timesheets_df = make_dataframe(
        spark,
        TIMESHEETS.schema,
        [(month, 1, f"2024-0{month}-05", None, None) for month in (1, 2)],
    )
    assert_rows(
        cost_analysis.cost_change_breakdown(employees_df, timesheets_df),
        [(1, 2024, 2, 100, 100 + 75 + 125, 75, 125)],
    )


def test_detects_outlier_month_in_branch_cost(spark):
    # The costs are 100, 120, 120, 150, 200 and 1200: the median is 135 and the median absolute deviation is 25.
    employees_df = make_dataframe(
        spark, EMPLOYEES.schema, [(1, 1, 1200, "2024-01-01", None)]
    )
    monthly_hours = enumerate([12, 10, 10, 8, 6, 1], 1)
    timesheets_df = make_dataframe(
        spark,
        TIMESHEETS.schema,
        [
            (month, 1, f"2024-0{month}-05", "0:00:00", f"{hour}:00:00")
            for month, hour in monthly_hours
        ],
    )
    assert_rows(
        cost_analysis.cost_outliers(employees_df, timesheets_df),
        [(1, 2024, 6, 1200, 135, (1200 - 135) / 25)],
    )
