"""Check the cost table and reports against hand-calculated results for a small company."""

from __future__ import annotations

import pytest

from laborcost import EMPLOYEES, TIMESHEETS, HoursPolicy, branch_month_cost
from laborcost.reports import cost_analysis, cost_variants, hours, payroll, quality
from tests.support import assert_rows, make_dataframe

EMPLOYEE_ROWS = [
    (1, 1, 100, "2020-01-15", None),
    (
        2,
        1,
        200,
        "2020-02-01",
        "2020-03-01",
    ),  # resigns on 1 March: paid for that month, but no hours count
    (3, 2, 300, "2020-01-01", "2020-02-10"),
    (
        4,
        3,
        400,
        "2020-01-01",
        None,
    ),  # has no timesheets, so the branch has no cost rows
    (5, 2, 500, "2021-01-01", None),  # joins after the last timesheet
    (6, 4, 600, "2020-02-20", "2020-01-10"),  # resigns before joining
    (7, 5, 700, "2020-01-01", None),  # has only an invalid timesheet
]

TIMESHEET_ROWS = [
    (101, 1, "2020-01-20", "08:00:10", "17:30:59"),
    (102, 1, "2020-01-21", None, "17:00:00"),
    (103, 1, "2020-01-10", "08:00:00", "17:00:00"),
    (104, 2, "2020-02-03", "09:00:00", "17:20:00"),
    (105, 2, "2020-02-28", None, None),
    (106, 2, "2020-03-01", "09:00:00", "17:00:00"),
    (107, 1, "2020-03-02", "22:00:00", "06:00:00"),
    (108, 3, "2020-01-31", "08:00:00", "18:00:00"),
    (109, 3, "2020-02-09", "09:00:30", "09:00:59"),
    (110, 3, "2020-02-10", "09:00:00", "17:00:00"),
    (111, 7, "2020-01-05", "18:00:00", "09:00:00"),
    (112, 999, "2020-04-15", "09:00:00", "17:00:00"),
    (113, 1, "2020-01-20", "18:00:00", "19:00:00"),
]


@pytest.fixture(scope="module")
def company(spark):
    return make_dataframe(spark, EMPLOYEES.schema, EMPLOYEE_ROWS), make_dataframe(
        spark, TIMESHEETS.schema, TIMESHEET_ROWS
    )


def test_cost_table(company):
    assert_rows(
        branch_month_cost(*company),
        [
            (1, 2020, 1, 100, 18.5, 100 / 18.5),
            (1, 2020, 2, 300, 980 / 60, 300 * 60 / 980),
            (1, 2020, 3, 300, 0.0, 300.0),
            (2, 2020, 1, 300, 10.0, 30.0),
            (2, 2020, 2, 300, 0.0, 300.0),
            (5, 2020, 1, 700, 0.0, 700.0),
        ],
    )


@pytest.mark.parametrize(
    ("policy", "january", "march"),
    [
        (HoursPolicy(daily_cap=480), 16.0, 0.0),
        (HoursPolicy(merge_days=True), 19.0, 0.0),
        (HoursPolicy(credit_overnight=True), 18.5, 8.0),
        (HoursPolicy(merge_days=True, credit_overnight=True, daily_cap=420), 14.0, 7.0),
    ],
)
def test_hours_under_each_policy(company, policy, january, march):
    cost_df = branch_month_cost(*company, policy).filter("branch_id = 1 AND month != 2")
    assert_rows(
        cost_df.select("month", "total_hours_per_branch"), [(1, january), (3, march)]
    )


def test_unknown_employee_timesheet_extends_calendar(company):
    expected_rows = [
        ("2020-01-01", 6),
        ("2020-02-01", 4),
        ("2020-03-01", 2),
        ("2020-04-01", 1),
    ]
    assert_rows(payroll.build_month_calendar(company[1]), expected_rows)


def test_active_months_span_join_through_resign_month(company):
    month_counts_df = (
        payroll.employee_active_months(*company).groupBy("employee_id").count()
    )
    assert_rows(month_counts_df, [(1, 4), (2, 2), (3, 2), (4, 4), (7, 4)])


def test_excluded_timesheets_include_reason(company):
    excluded_df = quality.excluded_timesheets(*company).select("timesheet_id", "reason")
    expected_rows = [
        (103, "before_joining"),
        (106, "after_resigning"),
        (110, "after_resigning"),
        (112, "unknown_employee"),
    ]
    assert_rows(excluded_df, expected_rows)


def test_salary_is_prorated_by_days_employed(company):
    prorated_df = cost_variants.cost_prorated(*company).filter("branch_id < 5")[
        "branch_id", "month", "prorated_salary"
    ]
    assert_rows(
        prorated_df,
        [
            (1, 1, 100 * 17 / 31),
            (1, 2, 300.0),
            (1, 3, 100.0),
            (2, 1, 300.0),
            (2, 2, 300 * 9 / 29),
        ],
    )


def test_cost_ranking_breaks_ties_by_branch_id(spark):
    shift_minutes = [7, 11, 13, 21, 49]
    employees_df = make_dataframe(
        spark,
        EMPLOYEES.schema,
        [(n, n, 1_000_003 * n, "2020-01-01", None) for n in shift_minutes],
    )
    timesheets_df = make_dataframe(
        spark,
        TIMESHEETS.schema,
        [(n, n, "2020-01-02", "08:00:00", f"08:{n:02}:00") for n in shift_minutes],
    )
    ranked_df = cost_analysis.costliest_branches(
        employees_df, timesheets_df, top=4
    ).select("cost_rank", "branch_id")
    assert_rows(ranked_df, enumerate(shift_minutes[:4], start=1))


def test_adjacent_timesheets_do_not_overlap(spark):
    shifts = [
        (1, "08:00:00", "12:00:59"),
        (1, "12:00:00", "13:00:00"),
        (2, "08:00:00", "12:00:00"),
    ]
    shifts += [
        (2, "11:00:00", "13:00:00"),
        (2, "11:30:00", "11:40:00"),
        (2, "15:00:00", "16:00:00"),
    ]
    timesheets_df = make_dataframe(
        spark,
        TIMESHEETS.schema,
        [
            (n, employee_id, "2020-01-02", *times)
            for n, (employee_id, *times) in enumerate(shifts)
        ],
    )
    assert_rows(
        hours.find_overlapping_timesheets(timesheets_df),
        [(2, "2020-01-02", 4, 430, 360, 70, 3)],
    )


@pytest.mark.parametrize(
    ("min_days", "lengths"),
    [(1, [8, 24, 40]), (8, [8, 24, 40]), (9, [24, 40]), (41, [])],
)
def test_attendance_gap_threshold_is_inclusive(company, min_days, lengths):
    assert_rows(
        hours.attendance_gaps(*company, min_days).select("gap_days"),
        [(days,) for days in lengths],
    )
