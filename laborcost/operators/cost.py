"""Hourly labour cost: a branch's total monthly salary divided by the hours worked there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.functions.months import year_and_month
from laborcost.functions.rates import hours, hourly_rate
from laborcost.operators.hours import (
    DEFAULT_HOURS_POLICY,
    HoursPolicy,
    filter_branch_employees,
    compute_credited_work,
)
from laborcost.operators.payroll import get_pay_periods, with_pay

COST_KEY = ("branch_id", "year", "month")


def compute_branch_months(
    employees: DataFrame,
    timesheets: DataFrame,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
) -> DataFrame:
    """Compute `minutes`, `plain_minutes` and `pay` for each branch and `month_start` with an eligible timesheet."""
    branch_employees = filter_branch_employees(employees)
    return aggregate_monthly_totals(
        compute_credited_work(branch_employees, timesheets, policy), branch_employees
    )


def aggregate_monthly_totals(
    credited_work: DataFrame, branch_employees: DataFrame
) -> DataFrame:
    """Sum credited work per branch and month, and add the total pay of the branch's employees.

    Pay is added after the aggregation, so it does not depend on how many timesheets an employee has.
    """
    monthly = credited_work.groupBy("branch_id", "month_start").agg(
        F.sum("minutes").alias("minutes"), F.sum("plain_minutes").alias("plain_minutes")
    )
    return with_pay(monthly, get_pay_periods(branch_employees))


def cost_columns() -> list[Column]:
    """Return the cost table's columns, derived from `branch_id`, `month_start`, `pay` and `minutes`."""
    return [
        F.col("branch_id"),
        *year_and_month(),
        F.col("pay").alias("total_salary_per_month"),
        hours("minutes").alias("total_hours_per_branch"),
        hourly_rate("pay", "minutes").alias("cost_per_hour"),
    ]


def branch_month_cost(
    employees: DataFrame,
    timesheets: DataFrame,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
) -> DataFrame:
    """Build the cost table: salary, hours and cost per hour for each branch and month with an eligible timesheet."""
    return compute_branch_months(employees, timesheets, policy).select(*cost_columns())
