"""Approximate distinct counts, quantiles and heavy hitters using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.operators.hours import (
    filter_branch_employees,
    get_eligible_timesheets,
    measured_sheets,
)
from laborcost.operators.levels import roll_up
from laborcost.sources.inputs import read_input, read_stored

# 2**15 HyperLogLog registers give a standard error of 0.6% and near-exact counts for small groups.
_HLL_PRECISION = 15

# Limits the relative rank error of quantiles to 1/1000.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (10, 50, 90, 99)

# Pre-merge the per-partition sketches into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def approx_active_employees(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Estimate distinct employees with an eligible timesheet, per branch and company-wide, by month and year.

    One HLL sketch is built per branch-month; the other rollup levels merge those sketches.
    """
    monthly_sketches = (
        get_eligible_timesheets(filter_branch_employees(employees), timesheets)
        .groupBy("branch_id", "month_start")
        .agg(F.hll_sketch_agg("employee_id", _HLL_PRECISION).alias("people"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("people")).alias(
        "active_employees"
    )
    return roll_up(
        monthly_sketches,
        ["branch_month", "branch_year", "company_month", "company_year"],
        estimate,
    )


def approx_shift_quantiles(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Estimate measured shift-length quantiles per branch and year, to evaluate the eight-hour default and cap."""
    quantiles = F.percentile_approx(
        "minutes", [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        measured_sheets(employees, timesheets)
        .groupBy("branch_id", F.year("work_date").alias("year"))
        .agg(F.count("*").alias("sheet_count"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}": F.col("quantiles")[index] for index, p in enumerate(_PERCENTILES)}
        )
        .drop("quantiles")
    )


def approx_frequent_employee_ids(
    timesheets: DataFrame, support: float = 0.001
) -> DataFrame:
    """Find heavy-hitter employee IDs in a single pass, without keeping a count for every ID.

    The result includes every ID with a relative frequency of at least `support`, and none below half of that. The
    frequent-items sketch has a frequency error of at most 3.5 / capacity, which is kept below `support` / 4. The
    filter threshold is the midpoint of the two bounds.
    """
    capacity = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    merged_sketch = (
        timesheets.filter(F.col("employee_id").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(employee_id, {capacity})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    return (
        merged_sketch.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows"
        )
        .filter(F.col("count") >= F.col("total_rows") * (0.75 * support))
        .toDF("employee_id", "estimated_rows", "total_rows")
    )


def run_approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active employee counts from the stored tables."""
    return approx_active_employees(*read_stored(spark, data_dir))


def run_approx_shift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shift-length quantiles from the stored tables."""
    return approx_shift_quantiles(*read_stored(spark, data_dir))


def run_approx_busiest_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which employee IDs account for at least 0.1% of the staged timesheets."""
    return approx_frequent_employee_ids(
        read_input(spark, data_dir, "timesheets_staging")
    )
