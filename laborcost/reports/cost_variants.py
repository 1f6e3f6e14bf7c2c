"""Sensitivity analysis: the cost table under alternative hours and salary rules, to quantify each simplification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.functions.months import count_weekdays, year_and_month
from laborcost.functions.rates import hours, hourly_rate
from laborcost.functions.shifts import STANDARD_DAY_MINUTES
from laborcost.operators.cost import (
    branch_month_cost,
    compute_branch_months,
    cost_columns,
)
from laborcost.operators.hours import (
    HoursPolicy,
    filter_branch_employees,
    get_eligible_timesheets,
)
from laborcost.operators.payroll import get_pay_periods, with_pay
from laborcost.sources.inputs import read_stored


def cost_capped_hours(
    employees: DataFrame, timesheets: DataFrame, cap: int = STANDARD_DAY_MINUTES
) -> DataFrame:
    """Compute cost with each employee-day capped at `cap` minutes, and report the hours over the cap."""
    monthly = compute_branch_months(employees, timesheets, HoursPolicy(daily_cap=cap))
    return monthly.select(
        *cost_columns(),
        hours(F.col("plain_minutes") - F.col("minutes")).alias("hours_over_cap"),
    )


def cost_merged_days(
    employees: DataFrame, timesheets: DataFrame, cap: int = STANDARD_DAY_MINUTES
) -> DataFrame:
    """Compute cost with each employee-day's timesheets merged into one interval, then capped at `cap` minutes."""
    return branch_month_cost(
        employees, timesheets, HoursPolicy(merge_days=True, daily_cap=cap)
    )


def cost_with_overnight_shifts(
    employees: DataFrame, timesheets: DataFrame
) -> DataFrame:
    """Compute cost with overnight shifts credited to their start date, and report the hours this adds."""
    monthly = compute_branch_months(
        employees, timesheets, HoursPolicy(credit_overnight=True)
    )
    return monthly.select(
        *cost_columns(),
        hours(F.col("minutes") - F.col("plain_minutes")).alias("overnight_hours"),
    )


def cost_prorated(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Compute cost with joiner and leaver salaries prorated by days employed, alongside the unprorated cost.

    Only an employee's first and last month can be partial, so the days not employed in those are deducted from the
    full payroll. Amounts are kept as exact salary-times-days values until the final division.
    """
    days_before_joining = F.datediff("join_date", "first_month")
    days_after_leaving = F.datediff(
        F.add_months("last_month", 1), F.greatest("resign_date", "join_date")
    )
    partial_months = F.array(
        F.struct(
            F.col("first_month").alias("month_start"), days_before_joining.alias("days")
        ),
        F.struct(
            F.col("last_month").alias("month_start"), days_after_leaving.alias("days")
        ),
    )
    deductions = (
        get_pay_periods(employees)
        .select("branch_id", "salary", F.inline(partial_months))
        .groupBy("branch_id", "month_start")
        .agg(
            F.sum(F.col("salary").cast("decimal(20)") * F.col("days")).alias("unearned")
        )
    )
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    prorated_pay = (
        F.col("pay").cast("decimal(20)") * days_in_month
        - F.coalesce("unearned", F.lit(0))
    ).cast("double") / days_in_month
    return (
        compute_branch_months(employees, timesheets)
        .join(deductions, ["branch_id", "month_start"], "left")
        .select(
            "branch_id",
            *year_and_month(),
            hours("minutes").alias("hours"),
            prorated_pay.alias("prorated_salary"),
            hourly_rate(prorated_pay, "minutes").alias("prorated_cost_per_hour"),
            hourly_rate("pay", "minutes").alias("cost_per_hour"),
        )
    )


def hourly_pay_comparison(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Compare each branch's monthly payroll with the cost of paying the same employees by the hour.

    The hourly rate is the salary divided by the month's standard hours: one standard day per weekday (Mon-Fri).
    """
    branch_employees = filter_branch_employees(employees)
    monthly = (
        get_eligible_timesheets(branch_employees, timesheets)
        .groupBy("branch_id", "month_start")
        .agg(
            F.coalesce(
                F.sum(F.col("salary").cast("double") * F.col("minutes")), F.lit(0)
            ).alias("salary_minutes")
        )
    )
    standard_minutes = (
        count_weekdays(F.col("month_start"), F.add_months("month_start", 1))
        * STANDARD_DAY_MINUTES
    )
    hourly_pay = F.col("salary_minutes") / standard_minutes
    return with_pay(monthly, get_pay_periods(branch_employees)).select(
        "branch_id",
        *year_and_month(),
        F.col("pay").alias("monthly_pay"),
        hourly_pay.alias("hourly_pay"),
        F.try_divide(hourly_pay, "pay").alias("hourly_to_monthly"),
    )


def run_cost_capped_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost from the stored tables with work days capped at eight hours."""
    return cost_capped_hours(*read_stored(spark, data_dir))


def run_cost_merged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost from the stored tables with same-day timesheets merged, then capped at eight hours."""
    return cost_merged_days(*read_stored(spark, data_dir))


def run_cost_with_overnight_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost from the stored tables with overnight shifts credited."""
    return cost_with_overnight_shifts(*read_stored(spark, data_dir))


def run_cost_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost from the stored tables with salaries prorated by day."""
    return cost_prorated(*read_stored(spark, data_dir))


def run_hourly_pay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly versus hourly pay from the stored tables."""
    return hourly_pay_comparison(*read_stored(spark, data_dir))
