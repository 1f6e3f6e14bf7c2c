"""Compute credited minutes of work from timesheets.

A timesheet is *eligible* if it is dated within the employee's employment period: from the join date (inclusive) to
the resign date (exclusive). Timesheets with no date or an unknown employee are never eligible.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.functions.clock import parse_hhmmss, minute_of_day, second_of_day
from laborcost.functions.columns import add_pushdown_barrier
from laborcost.functions.months import truncate_to_month
from laborcost.functions.shifts import MINUTES_PER_DAY, is_employed_on, worked_minutes
from laborcost.operators.skew import join_lookup
from laborcost.schemas import TIMESHEETS


@dataclass(frozen=True)
class HoursPolicy:
    """Optional rules for crediting time. By default, each timesheet is credited independently and in full.

    Attributes:
        merge_days: Credit an employee's day once, from its first check-in to its last check-out.
        credit_overnight: Treat a check-out before the check-in as an overnight shift instead of an error.
        daily_cap: Maximum minutes credited per employee per day.
    """

    merge_days: bool = False
    credit_overnight: bool = False
    daily_cap: int | None = None

    @property
    def is_by_day(self) -> bool:
        """Whether the policy requires aggregating timesheets per employee and day."""
        return self.merge_days or self.daily_cap is not None


DEFAULT_HOURS_POLICY = HoursPolicy()


def parse_time_columns(
    timesheets: DataFrame, convert_time: Callable[[str], Column] = minute_of_day
) -> DataFrame:
    """Parse `checkin` and `checkout` from strings to numbers, by default the minute of the day."""
    parsed = timesheets.withColumns(
        {name: parse_hhmmss(name) for name in TIMESHEETS.clock_columns}
    )
    return parsed.withColumns(
        {name: convert_time(name) for name in TIMESHEETS.clock_columns}
    )


def with_minutes(timesheets: DataFrame) -> DataFrame:
    """Replace `checkin` and `checkout` with `span` (negative for overnight shifts) and the worked `minutes`.

    All duration rules derive from these columns, so the time strings are parsed once and never shuffled.
    """
    spans = parse_time_columns(timesheets).withColumn(
        "span", F.col("checkout") - F.col("checkin")
    )
    return spans.drop("checkin", "checkout").withColumn(
        "minutes", worked_minutes(F.col("span"))
    )


def join_employees(
    timesheets: DataFrame,
    employees: DataFrame,
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join timesheets to employees, handling skew on `employee_id`. See `join_lookup` for `profile`."""
    return join_lookup(
        timesheets,
        employees,
        "employee_id",
        spread_by="timesheet_id",
        how=how,
        profile=profile,
    )


def filter_branch_employees(employees: DataFrame) -> DataFrame:
    """Keep employees assigned to a branch; only they are included in branch-level metrics."""
    return employees.filter(F.col("branch_id").isNotNull())


def filter_within_employment(employee_work: DataFrame) -> DataFrame:
    """Filter work already joined to employees to the employment period, and add `month_start`."""
    return employee_work.filter(is_employed_on(F.col("work_date"))).withColumn(
        "month_start", truncate_to_month("work_date")
    )


def get_eligible_timesheets(
    employees: DataFrame, timesheets: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Return eligible timesheets with `span`, `minutes`, `month_start` and the employee's columns."""
    return filter_within_employment(
        join_employees(with_minutes(timesheets), employees, profile=profile)
    )


def measured_sheets(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return eligible timesheets of branch employees whose duration is measured rather than imputed or invalid."""
    eligible = add_pushdown_barrier(
        get_eligible_timesheets(filter_branch_employees(employees), timesheets), "span"
    )
    return eligible.filter(F.col("span") > 0).withColumn("minutes", F.col("span"))


def aggregate_employee_months(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Aggregate eligible timesheets into `sheet_count` and `minutes` per employee and `month_start`."""
    grouped = get_eligible_timesheets(employees, timesheets).groupBy(
        "employee_id", "month_start"
    )
    return grouped.agg(
        F.count("*").alias("sheet_count"), F.sum("minutes").alias("minutes")
    )


def aggregate_work_days(
    timesheets: DataFrame, policy: HoursPolicy = DEFAULT_HOURS_POLICY
) -> DataFrame:
    """Aggregate timesheets to one row per employee and day, regardless of eligibility.

    `first_checkin` and `last_checkout` are in seconds since midnight. `minutes` is the daily total credited under
    the policy, and `plain_minutes` is the total with no policy rules applied.
    """
    parsed = parse_time_columns(
        timesheets.filter("employee_id IS NOT NULL AND work_date IS NOT NULL"),
        second_of_day,
    )
    span = _span_minutes_from_seconds("checkin", "checkout")
    daily = parsed.groupBy("employee_id", "work_date").agg(
        F.count("*").alias("sheet_count"),
        F.min("checkin").alias("first_checkin"),
        F.max("checkout").alias("last_checkout"),
        F.sum(worked_minutes(span)).alias("plain_minutes"),
        F.sum(_credited_minutes(span, policy)).alias("minutes"),
    )
    if policy.merge_days:
        daily = daily.withColumn(
            "minutes",
            _credited_minutes(
                _span_minutes_from_seconds("first_checkin", "last_checkout"), policy
            ),
        )
    if policy.daily_cap is not None:
        daily = daily.withColumn("minutes", F.least("minutes", F.lit(policy.daily_cap)))
    return daily


def compute_credited_work(
    employees: DataFrame,
    timesheets: DataFrame,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return eligible work with the `minutes` credited under the policy and the `plain_minutes` without it.

    The grain is one row per timesheet, or per employee and day if the policy has a daily rule.
    """
    if policy.is_by_day:
        return filter_within_employment(
            aggregate_work_days(timesheets, policy).join(employees, "employee_id")
        )
    return get_eligible_timesheets(employees, timesheets, profile).withColumns(
        {
            "plain_minutes": F.col("minutes"),
            "minutes": _credited_minutes(F.col("span"), policy),
        }
    )


def _span_minutes_from_seconds(checkin: str, checkout: str) -> Column:
    return F.expr(f"{checkout} div 60 - {checkin} div 60").cast("int")


def _credited_minutes(span: Column, policy: HoursPolicy) -> Column:
    if policy.credit_overnight:
        span = F.when(span < 0, span + MINUTES_PER_DAY).otherwise(span)
    return worked_minutes(span)
