"""Reports on hours worked, from individual timesheets to branch-month aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborcost.functions.clock import format_seconds
from laborcost.functions.columns import add_pushdown_barrier
from laborcost.functions.months import year_and_month
from laborcost.functions.rates import hours
from laborcost.functions.shifts import STANDARD_DAY_MINUTES, minutes_basis
from laborcost.operators.hours import (
    HoursPolicy,
    filter_branch_employees,
    get_eligible_timesheets,
    aggregate_employee_months,
    with_minutes,
    parse_time_columns,
    aggregate_work_days,
)
from laborcost.operators.skew import repartition_and_apply
from laborcost.sources.inputs import read_input, read_stored


def compute_timesheet_minutes(timesheets: DataFrame) -> DataFrame:
    """Return each timesheet's credited minutes and their basis: measured, default, or zero for invalid times."""
    return with_minutes(timesheets).select(
        "timesheet_id", minutes_basis(F.col("span")).alias("basis"), "minutes"
    )


def employee_month_hours(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Aggregate hours per employee and month.

    An employee with no eligible timesheets gets one row with a null month and a default of one standard day.
    """
    return employees.join(
        aggregate_employee_months(employees, timesheets), "employee_id", "left"
    ).select(
        "employee_id",
        "branch_id",
        *year_and_month(),
        F.coalesce("sheet_count", F.lit(0)).alias("sheet_count"),
        hours(F.coalesce("minutes", F.lit(STANDARD_DAY_MINUTES))).alias(
            "total_hours_per_month"
        ),
    )


def branch_month_hours(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Aggregate hours per branch and month, split into measured hours and defaults imputed for missing times."""
    agg_exprs = {
        "sheet_count": F.count("*"),
        "zero_sheets": F.count_if(F.col("minutes") == 0),
        "default_minutes": F.count_if(F.col("span").isNull()) * STANDARD_DAY_MINUTES,
        "minutes": F.sum("minutes"),
    }
    return (
        get_eligible_timesheets(filter_branch_employees(employees), timesheets)
        .groupBy("branch_id", "month_start", "employee_id")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .groupBy("branch_id", "month_start")
        .agg(
            F.count("*").alias("employee_count"),
            *[F.sum(name).alias(name) for name in agg_exprs],
        )
        .select(
            "branch_id",
            *year_and_month(),
            "sheet_count",
            "employee_count",
            "zero_sheets",
            hours(F.col("minutes") - F.col("default_minutes")).alias("measured_hours"),
            hours("default_minutes").alias("default_hours"),
            hours("minutes").alias("total_hours"),
            F.try_divide("default_minutes", "minutes").alias("default_share"),
        )
    )


def merge_work_days(timesheets: DataFrame) -> DataFrame:
    """Merge each employee-day into one interval from first check-in to last check-out to avoid double counting."""
    return aggregate_work_days(timesheets, HoursPolicy(merge_days=True)).select(
        "employee_id",
        "work_date",
        "sheet_count",
        format_seconds(F.col("first_checkin")).alias("first_checkin"),
        format_seconds(F.col("last_checkout")).alias("last_checkout"),
        "minutes",
    )


def find_overlapping_timesheets(timesheets: DataFrame) -> DataFrame:
    """Return the employee-days on which measured timesheets overlap, with the double-counted minutes.

    Uses a sweep line instead of a self-join: a running sum of check-in and check-out events gives the number of open
    timesheets. Events are grouped by minute, so an employee-day has at most 1441 rows regardless of timesheet count.
    """
    key_cols = ["employee_id", "work_date"]
    keyed = timesheets.filter("employee_id IS NOT NULL AND work_date IS NOT NULL")
    measured = add_pushdown_barrier(
        parse_time_columns(keyed), "checkin", "checkout"
    ).filter(F.col("checkin") < F.col("checkout"))

    def compute_overlap_stats(df: DataFrame) -> DataFrame:
        events = (
            df.select(
                *key_cols,
                F.posexplode(F.array("checkout", "checkin")).alias("opens", "minute"),
            )
            .groupBy(*key_cols, "minute")
            .agg(
                F.sum("opens").alias("opened"),
                F.sum(F.col("opens") * 2 - 1).alias("change"),
            )
        )
        window = Window.partitionBy(*key_cols).orderBy("minute")
        intervals = events.withColumns(
            {
                "open": F.sum("change").over(window),
                "length": F.lead("minute").over(window) - F.col("minute"),
            }
        )
        return intervals.groupBy(*key_cols).agg(
            F.sum("opened").alias("sheet_count"),
            F.sum(F.col("open") * F.col("length")).alias("summed_minutes"),
            F.sum(F.when(F.col("open") > 0, F.col("length")))
            .cast("int")
            .alias("covered_minutes"),
            F.max("open").alias("peak_sheets"),
        )

    daily_stats = repartition_and_apply(
        measured, *key_cols, then=compute_overlap_stats, profile=keyed
    )
    return daily_stats.filter(F.col("peak_sheets") > 1).select(
        *key_cols,
        "sheet_count",
        "summed_minutes",
        "covered_minutes",
        (F.col("summed_minutes") - F.col("covered_minutes")).alias(
            "double_counted_minutes"
        ),
        "peak_sheets",
    )


def attendance_gaps(
    employees: DataFrame, timesheets: DataFrame, min_days: int = 14
) -> DataFrame:
    """Find gaps of at least `min_days` days between an employee's consecutive eligible timesheets.

    No such gap fits inside a bucket of `min_days + 1` days, so each bucket is pre-aggregated to its first and last
    work date.
    """
    if min_days < 1:
        raise ValueError(f"a gap is at least one day long, got {min_days}")
    date_bucket = F.floor(F.unix_date("work_date") / (min_days + 1)).alias("block")
    bucket_bounds = (
        get_eligible_timesheets(employees, timesheets)
        .groupBy("employee_id", "branch_id", date_bucket)
        .agg(
            F.min("work_date").alias("first_day"), F.max("work_date").alias("last_day")
        )
    )
    next_work_date = F.lead("first_day").over(
        Window.partitionBy("employee_id").orderBy("block")
    )
    gaps = bucket_bounds.select(
        "employee_id",
        "branch_id",
        F.date_add("last_day", 1).alias("gap_start"),
        F.date_sub(next_work_date, 1).alias("gap_end"),
    )
    return gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("gap_days") >= min_days
    )


def run_worked_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credited minutes of every stored timesheet."""
    return compute_timesheet_minutes(read_input(spark, data_dir, "timesheets"))


def run_employee_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours per employee and month from the stored tables."""
    return employee_month_hours(*read_stored(spark, data_dir))


def run_branch_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measured and default hours per branch and month from the stored tables."""
    return branch_month_hours(*read_stored(spark, data_dir))


def run_merged_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored timesheets merged into one interval per employee and day."""
    return merge_work_days(read_input(spark, data_dir, "timesheets"))


def run_overlapping_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the employee-days on which stored timesheets overlap."""
    return find_overlapping_timesheets(read_input(spark, data_dir, "timesheets"))


def run_attendance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report absences of two weeks or more in the stored tables."""
    return attendance_gaps(*read_stored(spark, data_dir))
