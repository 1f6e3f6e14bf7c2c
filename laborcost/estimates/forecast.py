"""Forecast each branch's hours and cost per hour from historical timesheets and the staff roster."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.functions.columns import lookup
from laborcost.functions.months import (
    truncate_to_month,
    month_range,
    count_weekdays,
    year_and_month,
)
from laborcost.functions.rates import hours, hourly_rate
from laborcost.operators.hours import filter_branch_employees, aggregate_employee_months
from laborcost.operators.payroll import get_pay_periods
from laborcost.sources.folders import materialize
from laborcost.sources.inputs import read_stored

# Exponential decay factor: the weight of each historical month relative to the following month.
_DECAY = 0.8

# Prior weight, in weekdays, that shrinks an employee's run rate toward the branch's. New hires use the prior alone.
_BRANCH_PRIOR_DAYS = 2.0


def forecast_branch_hours(
    employees: DataFrame, timesheets: DataFrame, start: date, months: int = 3
) -> DataFrame:
    """Forecast `months` months, beginning with the month of `start`, for branches active in the preceding month.

    Hours are the product of each employee's rostered weekdays, their run rate (recent minutes per weekday) and the
    company-wide seasonal factor, which accounts for known hires, resignations and short months. All timesheets
    before the first forecast month are training data; later ones only populate `actual_hours`.
    """
    first_month = truncate_to_month(F.lit(start))
    last_month = F.add_months(first_month, months - 1)
    is_past = F.col("month_start") < first_month
    history_start = timesheets.agg(
        F.unix_date(F.least(truncate_to_month(F.min("work_date")), first_month))
    ).first()[0]
    roster = materialize(
        _build_monthly_roster(
            filter_branch_employees(employees),
            timesheets,
            F.date_from_unix_date(F.lit(history_start)),
            last_month,
        )
    )
    seasonal_factor = lookup(
        _compute_seasonal_factors(roster.filter(is_past)), F.month("month_start"), 1.0
    )
    roster = roster.withColumn("days", F.col("weekdays") * seasonal_factor)

    run_rates = _compute_employee_run_rates(roster.filter(is_past), first_month)
    branch_months = _compute_branch_run_rates(run_rates).withColumn(
        "month_start", F.explode(month_range(first_month, last_month))
    )
    forecast_inputs = branch_months.join(
        _aggregate_forecast_months(roster.filter(~is_past), run_rates),
        ["branch_id", "month_start"],
        "left",
    )
    forecast_minutes = F.col("own_minutes") + F.col("days_at_branch_pace") * F.col(
        "branch_pace"
    )
    return forecast_inputs.fillna(0).select(
        "branch_id",
        *year_and_month(),
        "pay",
        hours("minutes").alias("actual_hours"),
        hours(forecast_minutes).alias("forecast_hours"),
        hourly_rate("pay", forecast_minutes).alias("forecast_cost"),
    )


def run_forecast_branch_hours(
    spark: SparkSession, data_dir: str, start: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast one quarter from the stored tables, with actual hours for comparison."""
    return forecast_branch_hours(*read_stored(spark, data_dir), start)


def _build_monthly_roster(
    employees: DataFrame, timesheets: DataFrame, start_month: Column, end_month: Column
) -> DataFrame:
    """Return one row per employee and paid month in the range, with `weekdays` employed and `minutes` worked."""
    month = F.col("month_start")
    employee_months = aggregate_employee_months(
        employees, timesheets.filter(F.col("work_date") <= F.last_day(end_month))
    )
    weekdays = count_weekdays(
        F.greatest(month, "join_date"), F.least(F.add_months(month, 1), "resign_date")
    )
    return (
        get_pay_periods(employees, start_month, end_month)
        .withColumn(
            "month_start",
            F.explode(month_range(F.col("first_month"), F.col("last_month"))),
        )
        .join(employee_months, ["employee_id", "month_start"], "left")
        .select(
            "employee_id",
            "branch_id",
            "month_start",
            "salary",
            "minutes",
            weekdays.alias("weekdays"),
        )
        .fillna(0, ["salary", "minutes"])
    )


def _compute_seasonal_factors(history: DataFrame) -> dict[int, float]:
    """Return minutes per rostered weekday for each calendar month with work, normalized by the mean of those months.

    Years are weighted by minutes worked, so an outlier timesheet dated before the records began has little effect.
    """
    rates_by_month = defaultdict(list)
    for month, minutes, weekdays in sorted(
        history.groupBy("month_start").sum("minutes", "weekdays").collect()
    ):
        if minutes and weekdays:
            rates_by_month[month.month].append((minutes / weekdays, minutes))
    mean_rates = {
        month: fmean(*zip(*weighted_rates))
        for month, weighted_rates in rates_by_month.items()
    }
    return {
        month: rate / fmean(mean_rates.values()) for month, rate in mean_rates.items()
    }


def _compute_employee_run_rates(history: DataFrame, first_month: Column) -> DataFrame:
    """Return each employee's exponentially weighted minutes and days, and whether they worked in the latest month."""
    month = F.col("month_start")
    age_months = F.months_between(first_month, month) - 1
    weight = F.pow(F.lit(_DECAY), age_months)
    # Months before any recorded work predate the timesheet data, so they carry no information about run rates.
    first_worked_month = history.filter(F.col("minutes") > 0).agg(F.min(month)).scalar()
    return (
        history.filter(month >= first_worked_month)
        .groupBy("employee_id", "branch_id")
        .agg(
            F.sum(weight * F.col("minutes")).alias("past_minutes"),
            F.sum(weight * F.col("days")).alias("past_days"),
            F.bool_or((age_months == 0) & (F.col("minutes") > 0)).alias("is_working"),
        )
    )


def _compute_branch_run_rates(run_rates: DataFrame) -> DataFrame:
    """Return the median run rate per active branch. Rates are truncated to whole minutes to keep cardinality low."""
    branches = run_rates.groupBy("branch_id").agg(
        F.median(F.try_divide("past_minutes", "past_days").cast("long")).alias(
            "branch_pace"
        ),
        F.bool_or("is_working").alias("is_working"),
    )
    return branches.filter("is_working")


def _aggregate_forecast_months(
    future_roster: DataFrame, run_rates: DataFrame
) -> DataFrame:
    """Sum per branch-month the actuals, the minutes at employee run rates, and the days to forecast at the branch rate."""
    scale = F.col("days") / (F.coalesce("past_days", F.lit(0.0)) + _BRANCH_PRIOR_DAYS)
    return (
        future_roster.join(run_rates, ["employee_id", "branch_id"], "left")
        .groupBy("branch_id", "month_start")
        .agg(
            F.sum("salary").alias("pay"),
            F.sum("minutes").alias("minutes"),
            F.sum(scale * F.col("past_minutes")).alias("own_minutes"),
            F.sum(scale * _BRANCH_PRIOR_DAYS).alias("days_at_branch_pace"),
        )
    )
