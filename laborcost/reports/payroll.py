"""Monthly payroll reports: paid employees, branch totals, and reconciliation against timesheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborcost.functions.columns import sum_where
from laborcost.functions.months import truncate_to_month, month_range, year_and_month
from laborcost.functions.rates import hours, hourly_rate
from laborcost.operators.hours import (
    filter_branch_employees,
    get_eligible_timesheets,
    aggregate_employee_months,
)
from laborcost.operators.payroll import (
    Calendar,
    compute_branch_payroll,
    get_pay_periods,
)
from laborcost.sources.inputs import read_input, read_stored


def build_month_calendar(timesheets: DataFrame) -> DataFrame:
    """Return every month from the earliest to the latest work date with its timesheet count, which may be 0."""
    counts = timesheets.groupBy(
        truncate_to_month("work_date").alias("month_start")
    ).agg(F.count("*").alias("sheet_count"))
    return (
        Calendar.of(timesheets)
        .months()
        .join(counts, "month_start", "left")
        .fillna(0, "sheet_count")
    )


def employee_active_months(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return one row per employee and paid month. Open-ended employment runs through the last timesheet month."""
    periods = get_pay_periods(employees).withColumn(
        "last_month", F.coalesce("last_month", Calendar.of(timesheets).last)
    )
    months = month_range(F.col("first_month"), F.col("last_month"))
    return periods.select(
        "employee_id", "branch_id", "salary", F.explode(months).alias("active_month")
    )


def branch_month_salary(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return payroll per branch and calendar month. A month with no paid employees gets one row of zeros."""
    calendar = Calendar.of(timesheets)
    payroll = compute_branch_payroll(employees, calendar)
    # Avoid an outer join on month, which would shuffle every branch's row for a month into one partition.
    missing_months = calendar.months().subtract(
        payroll.select("month_start").distinct()
    )
    monthly = payroll.unionByName(missing_months, allowMissingColumns=True)
    return monthly.fillna(0, ["paid_employees", "pay"]).select(
        "branch_id",
        *year_and_month(),
        "paid_employees",
        F.col("pay").alias("total_salary_per_month"),
    )


def payroll_movement(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return the headcount and salary of carried-over employees, joiners and leavers per branch and month."""
    return compute_branch_payroll(
        filter_branch_employees(employees), Calendar.of(timesheets)
    ).select(
        "branch_id",
        *year_and_month(),
        (F.col("paid_employees") - F.col("joiners")).alias("carried_over"),
        "joiners",
        "leavers",
        (F.col("pay") - F.col("joiner_salary")).alias("carried_over_salary"),
        "joiner_salary",
        "leaver_salary",
    )


def unreported_branch_payroll(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Split each month's payroll into the salary included in the cost table and the salary excluded from it.

    The cost table excludes branches with no eligible timesheets that month, and employees without a branch.
    """
    calendar = Calendar.of(timesheets)
    join_keys = ["branch_id", "month_start"]
    reported = (
        get_eligible_timesheets(filter_branch_employees(employees), timesheets)
        .groupBy(*join_keys)
        .count()
    )
    has_branch = F.col("branch_id").isNotNull()
    is_reported = F.col("count").isNotNull()
    totals = (
        compute_branch_payroll(employees, calendar)
        .join(reported, join_keys, "left")
        .groupBy("month_start")
        .agg(
            F.sum("pay").alias("total_salary"),
            sum_where(is_reported, "pay").alias("reported_salary"),
            sum_where(has_branch & ~is_reported, "pay").alias("silent_branch_salary"),
            sum_where(~has_branch, "pay").alias("no_branch_salary"),
            F.count_if(has_branch & ~is_reported).alias("silent_branches"),
        )
    )
    monthly = calendar.months().join(totals, "month_start", "left").fillna(0)
    return monthly.select(*year_and_month(), *totals.drop("month_start").columns)


def employee_cost_per_hour(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Compute salary per hour worked for each employee and paid calendar month, as a drill-down of branch cost."""
    minutes = F.coalesce("minutes", F.lit(0))
    return _get_paid_months(employees, timesheets).select(
        "employee_id",
        *year_and_month(),
        "branch_id",
        "salary",
        hours(minutes).alias("hours"),
        hourly_rate("salary", minutes).alias("cost_per_hour"),
    )


def paid_without_sheets(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return paid employee-months with no eligible timesheets, numbered within each streak of consecutive months."""
    unreported = _get_paid_months(employees, timesheets).filter(
        F.col("sheet_count").isNull()
    )
    window = Window.partitionBy("employee_id").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1).eqNullSafe(
        F.col("month_start")
    )
    streaks = unreported.withColumn(
        "run_start", F.when(~is_consecutive, F.col("month_start"))
    )
    position = (
        F.months_between("month_start", F.max("run_start").over(window)).cast("int") + 1
    )
    return streaks.select(
        "employee_id",
        *year_and_month(),
        "branch_id",
        "salary",
        position.alias("months_in_a_row"),
    )


def run_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting calendar from the stored timesheets."""
    return build_month_calendar(read_input(spark, data_dir, "timesheets"))


def run_employee_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's paid months from the stored tables."""
    return employee_active_months(*read_stored(spark, data_dir))


def run_branch_month_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payroll per branch and month from the stored tables."""
    return branch_month_salary(*read_stored(spark, data_dir))


def run_payroll_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report joiners and leavers per branch and month from the stored tables."""
    return payroll_movement(*read_stored(spark, data_dir))


def run_unreported_branch_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payroll against the cost table, using the stored tables."""
    return unreported_branch_payroll(*read_stored(spark, data_dir))


def run_employee_cost_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost per hour for each employee and paid month from the stored tables."""
    return employee_cost_per_hour(*read_stored(spark, data_dir))


def run_paid_without_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid employee-months with no eligible timesheets in the stored tables."""
    return paid_without_sheets(*read_stored(spark, data_dir))


def _get_paid_months(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return each employee's paid calendar months; `sheet_count` and `minutes` are null if no timesheet is eligible."""
    paid_months = Calendar.of(timesheets).expand(get_pay_periods(employees))
    return paid_months.join(
        aggregate_employee_months(employees, timesheets),
        ["employee_id", "month_start"],
        "left",
    )
