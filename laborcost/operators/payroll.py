"""Employee pay periods and monthly payroll totals per branch.

An employee is paid a full salary for every month from the join month through the resign month, with or
without timesheets. A null salary contributes nothing, and employees with no join date are never paid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborcost.functions.columns import sum_where
from laborcost.functions.months import truncate_to_month, month_range


@dataclass(frozen=True)
class Calendar:
    """The reporting calendar: every month from the earliest to the latest date across all timesheets."""

    bounds: DataFrame

    @classmethod
    def of(cls, timesheets: DataFrame) -> Calendar:
        """Build a calendar from timesheets. It is evaluated lazily and reads only `work_date`."""
        first = truncate_to_month(F.min("work_date"))
        last = truncate_to_month(F.max("work_date"))
        return cls(
            timesheets.agg(
                F.struct(first.alias("first"), last.alias("last")).alias("bounds")
            )
        )

    @property
    def first(self) -> Column:
        """The first month as a scalar subquery; null if no timesheet has a date."""
        return self.bounds.scalar()["first"]

    @property
    def last(self) -> Column:
        """The last month as a scalar subquery; null if no timesheet has a date."""
        return self.bounds.scalar()["last"]

    def months(self) -> DataFrame:
        """Return one `month_start` row per calendar month."""
        months = month_range(F.col("bounds.first"), F.col("bounds.last"))
        return self.bounds.select(F.explode(months).alias("month_start"))

    def expand(self, periods: DataFrame) -> DataFrame:
        """Explode each period into one row per calendar `month_start` from `first_month` through `last_month`, if any."""
        first = F.greatest("first_month", self.first)
        last = F.least("last_month", self.last)
        months = F.when(self.last.isNotNull(), month_range(first, last))
        return periods.withColumn("month_start", months).withColumn(
            "month_start", F.explode("month_start")
        )


def get_pay_periods(
    employees: DataFrame,
    valid_from: Column | None = None,
    valid_through: Column | None = None,
) -> DataFrame:
    """Return employees with at least one paid month, adding `first_month` and `last_month` (null if open-ended).

    `valid_from` and `valid_through` clip the period to the row's validity range; a null bound is open-ended.
    """
    join_month = truncate_to_month("join_date")
    resign_month = truncate_to_month("resign_date")
    periods = employees.filter(F.col("join_date").isNotNull()).withColumns(
        {
            "first_month": (
                join_month if valid_from is None else F.greatest(join_month, valid_from)
            ),
            "last_month": (
                resign_month
                if valid_through is None
                else F.least(resign_month, valid_through)
            ),
        }
    )
    return periods.filter("last_month IS NULL OR first_month <= last_month")


def with_pay(
    monthly: DataFrame, periods: DataFrame, group_cols: Sequence[str] = ("branch_id",)
) -> DataFrame:
    """Add `pay`, the total salary due, to rows that are unique by `group_cols` and `month_start`.

    To avoid exploding employees into months, each contributes a positive delta when pay starts and a negative one
    after it ends. A running sum gives each month's payroll. A window partition holds at most two rows per month.
    """
    salary = F.col("salary")
    start_delta = F.struct(
        F.col("first_month").alias("month_start"), salary.alias("_step")
    )
    end_delta = F.struct(
        F.add_months("last_month", 1).alias("month_start"), (-salary).alias("_step")
    )
    deltas = (
        periods.filter(salary.isNotNull())
        .select(*group_cols, F.inline(F.array(start_delta, end_delta)))
        .filter(F.col("month_start").isNotNull())
        .groupBy(*group_cols, "month_start")
        .agg(F.sum("_step").alias("_step"))
    )
    running_total = F.sum("_step").over(
        Window.partitionBy(*group_cols).orderBy("month_start")
    )
    return (
        monthly.unionByName(deltas, allowMissingColumns=True)
        .withColumn("pay", F.coalesce(running_total, F.lit(0)))
        .filter(F.col("_step").isNull())
        .drop("_step")
    )


def compute_branch_payroll(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute payroll for each branch (including null) and calendar month with at least one paid employee.

    The result has `paid_employees` and their `pay`, plus the month's `joiners` and `leavers` among them with their
    `joiner_salary` and `leaver_salary`. Running totals are computed over the months in which someone joins or
    leaves, then forward-filled up to the next such month.
    """
    is_leaving = F.col("is_leaving") == 1
    movement_aggs = {
        "joiners": F.count_if(~is_leaving),
        "leavers": F.count_if(is_leaving),
        "joiner_salary": sum_where(~is_leaving, "salary"),
        "leaver_salary": sum_where(is_leaving, "salary"),
    }
    monthly_movements = (
        get_pay_periods(employees)
        .select(
            "branch_id",
            "salary",
            F.posexplode(F.array("first_month", "last_month")).alias(
                "is_leaving", "moved"
            ),
        )
        .filter(F.col("moved").isNotNull())
        .groupBy("branch_id", F.col("moved").alias("first_month"))
        .agg(*[agg_expr.alias(name) for name, agg_expr in movement_aggs.items()])
    )
    branch_window = Window.partitionBy("branch_id").orderBy("first_month")
    running_totals = monthly_movements.withColumns(
        {
            "staying": F.sum(F.col("joiners") - F.col("leavers")).over(branch_window),
            "staying_salary": F.sum(
                F.col("joiner_salary") - F.col("leaver_salary")
            ).over(branch_window),
            "last_month": F.add_months(F.lead("first_month").over(branch_window), -1),
        }
    )
    is_movement_month = F.col("month_start") == F.col("first_month")
    return (
        calendar.expand(running_totals)
        .withColumns(
            {
                name: F.when(is_movement_month, F.col(name)).otherwise(0)
                for name in movement_aggs
            }
        )
        .select(
            "branch_id",
            "month_start",
            (F.col("staying") + F.col("leavers")).alias("paid_employees"),
            (F.col("staying_salary") + F.col("leaver_salary")).alias("pay"),
            *movement_aggs,
        )
        .filter(F.col("paid_employees") > 0)
    )
