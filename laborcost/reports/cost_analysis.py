"""Cost-per-hour analysis: trends, rollups, rankings and per-branch outliers.

Windows here operate on one row per branch-month, so their size does not grow with timesheet or employee counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from laborcost.functions.months import year_and_month
from laborcost.functions.rates import hours, hourly_rate
from laborcost.operators.cost import compute_branch_months
from laborcost.operators.levels import roll_up
from laborcost.operators.payroll import Calendar, compute_branch_payroll
from laborcost.sources.inputs import read_stored

# A spread this small relative to the median is floating-point noise and would produce false outliers.
_SPREAD_EPSILON = 1e-6


def cost_trend(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return each branch-month's cost per hour with the prior-month, prior-year and rolling three-month values."""
    month_window = _branch_month_window()
    rolling_window = month_window.rangeBetween(-2, 0)
    cost = hourly_rate("pay", "minutes")
    return compute_branch_months(employees, timesheets).select(
        "branch_id",
        *year_and_month(),
        cost.alias("cost_per_hour"),
        F.max(cost)
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_month_cost"),
        F.max(cost)
        .over(month_window.rangeBetween(-12, -12))
        .alias("previous_year_cost"),
        hourly_rate(
            F.sum("pay").over(rolling_window), F.sum("minutes").over(rolling_window)
        ).alias("three_month_cost"),
    )


def cost_change_breakdown(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Decompose each branch's month-over-month change in cost per hour into a salary effect and an hours effect.

    Cost is pay per employee times employees per hour. Each factor's change is weighted by the other's mean over the
    two months, so the two effects sum exactly to the total change. Both months must have hours.
    """
    join_keys = ["branch_id", "month_start"]
    headcount = compute_branch_payroll(employees, Calendar.of(timesheets)).select(
        *join_keys, "paid_employees"
    )
    factors = {
        "salary": F.col("pay") / F.col("paid_employees"),
        "heads": F.col("paid_employees") / hours("minutes"),
    }
    prior = {
        name: F.max(factor).over(_branch_month_window().rangeBetween(-1, -1))
        for name, factor in factors.items()
    }
    delta = {name: factors[name] - prior[name] for name in factors}
    mean = {name: (factors[name] + prior[name]) / 2 for name in factors}
    return (
        compute_branch_months(employees, timesheets)
        .filter(F.col("minutes") > 0)
        .join(headcount, join_keys)
        .select(
            "branch_id",
            *year_and_month(),
            (prior["salary"] * prior["heads"]).alias("previous_cost"),
            hourly_rate("pay", "minutes").alias("cost_per_hour"),
            (delta["salary"] * mean["heads"]).alias("salary_effect"),
            (delta["heads"] * mean["salary"]).alias("hours_effect"),
        )
        .filter(F.col("previous_cost").isNotNull())
    )


def cost_rollup(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Roll up cost per hour from branch-year to company level, always as total pay divided by total hours."""
    return roll_up(
        compute_branch_months(employees, timesheets),
        ["branch_year", "branch", "company_month", "company_year", "company"],
        F.sum("pay").alias("total_salary"),
        hours(F.sum("minutes")).alias("total_hours"),
        hourly_rate(F.sum("pay"), F.sum("minutes")).alias("cost_per_hour"),
    )


def costliest_branches(
    employees: DataFrame, timesheets: DataFrame, top: int = 10
) -> DataFrame:
    """Return each month's `top` branches by cost per hour, with the company rate. Ties go to the lower branch id.

    Spark applies the per-month rank limit within each task before shuffling by month.
    """
    branch_months = compute_branch_months(employees, timesheets).filter(
        F.col("minutes") > 0
    )
    # Use a single division of integers so that equal costs yield identical floating-point values.
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc(F.col("pay") / F.col("minutes")), "branch_id"
    )
    top_branches = branch_months.withColumn(
        "cost_rank", F.row_number().over(rank_window)
    ).filter(F.col("cost_rank") <= top)
    company_cost = branch_months.groupBy("month_start").agg(
        hourly_rate(F.sum("pay"), F.sum("minutes")).alias("company_cost_per_hour")
    )
    return top_branches.join(company_cost, "month_start").select(
        *year_and_month(),
        "cost_rank",
        "branch_id",
        hourly_rate("pay", "minutes").alias("cost_per_hour"),
        "company_cost_per_hour",
    )


def cost_outliers(
    employees: DataFrame,
    timesheets: DataFrame,
    threshold: float = 5,
    min_months: int = 6,
) -> DataFrame:
    """Return the months whose cost is more than `threshold` median absolute deviations from the branch median.

    Branches with fewer than `min_months` months of work, or with near-zero spread, are excluded.
    """
    branch_window = Window.partitionBy("branch_id")
    residual = F.col("cost_per_hour") - F.col("median_cost")
    scored = (
        compute_branch_months(employees, timesheets)
        .filter(F.col("minutes") > 0)
        .withColumn("cost_per_hour", hourly_rate("pay", "minutes"))
        .withColumns(
            {
                "months": F.count("*").over(branch_window),
                "median_cost": F.median("cost_per_hour").over(branch_window),
            }
        )
        .withColumn("deviation", F.median(F.abs(residual)).over(branch_window))
        .withColumn("score", F.try_divide(residual, "deviation"))
    )
    is_comparable = (F.col("months") >= min_months) & (
        F.col("deviation") > F.abs("median_cost") * _SPREAD_EPSILON
    )
    outliers = scored.filter(is_comparable & (F.abs("score") > threshold))
    return outliers.select(
        "branch_id", *year_and_month(), "cost_per_hour", "median_cost", "score"
    )


def run_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost trend from the stored tables."""
    return cost_trend(*read_stored(spark, data_dir))


def run_cost_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month cost changes by driver from the stored tables."""
    return cost_change_breakdown(*read_stored(spark, data_dir))


def run_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost at every aggregation level above branch-month from the stored tables."""
    return cost_rollup(*read_stored(spark, data_dir))


def run_costliest_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's top ten branches by cost per hour from the stored tables."""
    return costliest_branches(*read_stored(spark, data_dir))


def run_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report branch-month cost outliers in the stored tables."""
    return cost_outliers(*read_stored(spark, data_dir))


def _branch_month_window() -> WindowSpec:
    """Return a per-branch window ordered by month index, so range frame offsets are calendar months, not rows."""
    return Window.partitionBy("branch_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
