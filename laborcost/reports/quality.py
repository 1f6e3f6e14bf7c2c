"""Data quality reports on missing or inconsistent values in the clean tables that silently distort the cost table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.functions.months import truncate_to_month
from laborcost.functions.shifts import STANDARD_DAY_MINUTES
from laborcost.operators.hours import join_employees, with_minutes, parse_time_columns
from laborcost.sources.inputs import read_stored


def timesheet_quality(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Count timesheets with a missing time, an invalid or overlong duration, or an unknown employee.

    Returns one row per month with timesheets, an 'undated' row if any lack a work date, and always an 'all' row.
    """
    duration = F.col("checkout") - F.col("checkin")
    metrics = {
        "sheet_count": F.count("*"),
        "missing_checkin": F.count_if(F.col("checkin").isNull()),
        "missing_checkout": F.count_if(F.col("checkout").isNull()),
        "missing_any": F.count_if(duration.isNull()),
        "invalid_sheets": F.count_if(duration <= 0),
        "long_sheets": F.count_if(duration > STANDARD_DAY_MINUTES),
        "orphan_sheets": F.count_if(F.col("is_known").isNull()),
    }
    monthly_df = (
        join_employees(
            parse_time_columns(timesheets),
            _with_known_flag(employees.select("employee_id")),
            how="left",
        )
        .groupBy(truncate_to_month("work_date").alias("month_start"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    period = F.coalesce(
        F.substring_index(F.col("month_start").cast("string"), "-", 2), F.lit("undated")
    )
    all_period_df = timesheets.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("period")
    )
    totals_df = (
        monthly_df.withColumn("period", F.explode(F.array(period, F.lit("all"))))
        .unionByName(all_period_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics])
    )
    return totals_df.select(
        "period",
        "sheet_count",
        "missing_checkin",
        "missing_checkout",
        "missing_any",
        F.try_divide("missing_any", "sheet_count").alias("missing_share"),
        "invalid_sheets",
        "long_sheets",
        "orphan_sheets",
    )


def employee_quality(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return one row per employee and failed check, with the employee's timesheet count."""
    failure_conditions = {
        "no_branch": F.col("branch_id").isNull(),
        "no_salary": F.col("salary").isNull(),
        "no_join_date": F.col("join_date").isNull(),
        "salary_not_positive": F.col("salary") <= 0,
        "no_employed_day": F.col("resign_date") <= F.col("join_date"),
        "no_sheets": F.col("sheet_count") == 0,
    }
    failures = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
    counts_df = timesheets.groupBy("employee_id").agg(F.count("*").alias("sheet_count"))
    joined_df = employees.join(counts_df, "employee_id", "left").fillna(
        0, "sheet_count"
    )
    return joined_df.select(
        "employee_id", F.explode(failures).alias("problem"), "sheet_count"
    )


def excluded_timesheets(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return the timesheets excluded from the cost table, each with its minutes and first matching reason."""
    work_date = F.col("work_date")
    reason = (
        F.when(F.col("is_known").isNull(), "unknown_employee")
        .when(work_date.isNull(), "no_work_date")
        .when(F.col("join_date").isNull(), "no_join_date")
        .when(work_date < F.col("join_date"), "before_joining")
        .when(work_date >= F.col("resign_date"), "after_resigning")
        .when(F.col("branch_id").isNull(), "no_branch")
    )
    joined_df = join_employees(
        with_minutes(timesheets), _with_known_flag(employees), how="left"
    )
    classified_df = joined_df.select(
        "timesheet_id", "employee_id", "work_date", reason.alias("reason"), "minutes"
    )
    return classified_df.filter(F.col("reason").isNotNull())


def run_timesheet_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the timesheet quality report on the stored tables."""
    return timesheet_quality(*read_stored(spark, data_dir))


def run_employee_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the employee quality checks on the stored tables."""
    return employee_quality(*read_stored(spark, data_dir))


def run_excluded_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored timesheets that are excluded from the cost table."""
    return excluded_timesheets(*read_stored(spark, data_dir))


def _with_known_flag(employees: DataFrame) -> DataFrame:
    return employees.withColumn("is_known", F.lit(True))
