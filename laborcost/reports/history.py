"""Version history and point-in-time cost from the raw archive, which retains rows that the clean tables overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborcost.functions.months import truncate_to_month, year_and_month
from laborcost.functions.rates import hours, hourly_rate
from laborcost.operators.cost import cost_columns
from laborcost.operators.dedup import deduplicate_latest
from laborcost.operators.history import is_valid_in, get_month_end_versions
from laborcost.operators.hours import (
    filter_branch_employees,
    aggregate_employee_months,
    join_employees,
    with_minutes,
    filter_within_employment,
)
from laborcost.operators.payroll import get_pay_periods, with_pay
from laborcost.schemas import ARCHIVE_ORDER, EMPLOYEES
from laborcost.sources.inputs import read_archive, read_input


def build_employee_history(employee_archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its ingest date until the next one's (exclusive).

    Only an employee's last row of each day is kept, which also bounds the window to one row per day.
    """
    daily = deduplicate_latest(
        employee_archive, ["employee_id", "ingest_date"], ARCHIVE_ORDER
    )
    window = Window.partitionBy("employee_id").orderBy("ingest_date")
    values = F.struct(*EMPLOYEES.values)
    versions = daily.withColumn(
        "is_repeat", values.eqNullSafe(F.lag(values).over(window))
    ).filter(~F.col("is_repeat"))
    return versions.select(
        "employee_id",
        F.row_number().over(window).alias("version"),
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(window).alias("valid_to"),
        *EMPLOYEES.values,
    )


def compute_point_in_time_cost(
    employee_archive: DataFrame, timesheets: DataFrame
) -> DataFrame:
    """Compute cost using branch and salary as of each month end, so raises and transfers do not alter past months.

    Months before an employee's first row use that first row. Join and resign dates are always the latest known.
    """
    initial_versions = (
        employee_archive.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            *[
                F.min_by(name, "arrival_no").alias(name)
                for name in ("branch_id", "salary")
            ],
            *[
                F.max_by(name, "arrival_no").alias(name)
                for name in ("join_date", "resign_date")
            ],
            F.add_months(truncate_to_month(F.min("ingest_date")), -1).alias(
                "valid_through"
            ),
        )
    )
    employment_dates = initial_versions.select(
        "employee_id", "join_date", "resign_date"
    )
    month_end_versions = get_month_end_versions(
        employee_archive.drop("join_date", "resign_date"), "employee_id"
    )
    employee_versions = filter_branch_employees(
        month_end_versions.join(employment_dates, "employee_id").unionByName(
            initial_versions, allowMissingColumns=True
        )
    )
    monthly = (
        aggregate_employee_months(employment_dates, timesheets)
        .join(employee_versions, "employee_id")
        .filter(is_valid_in(F.col("month_start")))
        .groupBy("branch_id", "month_start")
        .agg(F.sum("minutes").alias("minutes"))
    )
    periods = get_pay_periods(
        employee_versions, F.col("valid_from"), F.col("valid_through")
    )
    return with_pay(monthly, periods).select(*cost_columns())


def compute_cost_restatement(
    employee_archive: DataFrame, timesheet_archive: DataFrame
) -> DataFrame:
    """Compare each branch-month's figures as of month end ('closing') with its current figures ('final').

    All closing figures are computed in one pass, using the validity range of each timesheet and employee version.
    """
    is_current = F.col("valid_through").isNull()
    employee_versions = filter_branch_employees(
        get_month_end_versions(employee_archive, "employee_id")
    )
    timesheet_versions = (
        get_month_end_versions(
            with_minutes(timesheet_archive).drop("span"), "timesheet_id"
        )
        .withColumns(
            {
                "in_closing": is_valid_in(truncate_to_month("work_date")),
                "in_final": is_current,
            }
        )
        .drop("valid_from", "valid_through")
        .filter("in_closing OR in_final")
    )
    snapshot_filters = {
        "closing": F.col("in_closing") & is_valid_in(F.col("month_start")),
        "final": F.col("in_final") & is_current,
    }
    snapshot_periods = {
        "closing": get_pay_periods(
            employee_versions, F.col("valid_from"), F.col("valid_through")
        ),
        "final": get_pay_periods(employee_versions.filter(is_current)),
    }
    monthly = (
        filter_within_employment(
            join_employees(
                timesheet_versions, employee_versions, profile=timesheet_archive
            )
        )
        .filter(snapshot_filters["closing"] | snapshot_filters["final"])
        .groupBy("branch_id", "month_start")
        .agg(
            *[
                F.sum(F.when(condition, F.col("minutes"))).alias(f"{snapshot}_minutes")
                for snapshot, condition in snapshot_filters.items()
            ]
        )
    )
    metric_cols = []
    for snapshot, periods in snapshot_periods.items():
        minutes = F.col(f"{snapshot}_minutes")
        pay = F.col(f"{snapshot}_pay")
        monthly = with_pay(monthly, periods).withColumn(
            f"{snapshot}_pay", F.when(minutes.isNotNull(), F.col("pay"))
        )
        metric_cols += [
            pay,
            hours(minutes).alias(f"{snapshot}_hours"),
            hourly_rate(pay, minutes).alias(f"{snapshot}_cost"),
        ]
    return monthly.select("branch_id", *year_and_month(), *metric_cols)


def run_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the version history of every employee in the archive."""
    return build_employee_history(read_input(spark, data_dir, "employees_staging"))


def run_cost_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost for the stored timesheets using point-in-time employee records from the archive."""
    archive = read_input(spark, data_dir, "employees_staging")
    return compute_point_in_time_cost(
        archive, read_input(spark, data_dir, "timesheets")
    )


def run_cost_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows in the archives changed each month's cost after month-end close."""
    return compute_cost_restatement(*read_archive(spark, data_dir))
