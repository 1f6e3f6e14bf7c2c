"""Decompose cost per hour into branch effects and company-wide month effects."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborcost.functions.columns import lookup
from laborcost.functions.months import year_and_month
from laborcost.functions.rates import hourly_rate
from laborcost.operators.cost import compute_branch_months
from laborcost.sources.folders import materialize
from laborcost.sources.inputs import read_stored


def branch_season_effects(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Estimate the expected cost of each branch-month with pay and hours as a branch factor times a month factor.

    The factors are the exact least-squares fit of log cost. Given the month effects, each branch effect is
    the branch's mean residual, so only the month effects need to be solved for.
    """
    costs = materialize(
        compute_branch_months(employees, timesheets)
        .filter((F.col("pay") > 0) & (F.col("minutes") > 0))
        .select(
            "branch_id",
            "month_start",
            hourly_rate("pay", "minutes").alias("cost_per_hour"),
        )
    )
    month_effect = lookup(_fit_month_effects(costs), F.col("month_start"), 0.0)
    branch_effect = F.avg(F.log("cost_per_hour") - month_effect).over(
        Window.partitionBy("branch_id")
    )
    expected_cost = F.exp(branch_effect + month_effect).alias("expected_cost")
    return costs.select("branch_id", *year_and_month(), "cost_per_hour", expected_cost)


def run_branch_season_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and expected cost of every branch-month in the stored tables."""
    return branch_season_effects(*read_stored(spark, data_dir))


def _fit_month_effects(costs: DataFrame) -> dict[date, float]:
    """Solve the normal equations with the branch effects partialled out (Frisch-Waugh-Lovell theorem).

    Spark aggregates one equation per month over all branches, so the collected size depends only on the month count.
    """
    months = sorted(
        row.month_start for row in costs.select("month_start").distinct().collect()
    )
    if not months:
        return {}
    branches = costs.groupBy("branch_id").agg(
        F.collect_list(
            F.struct("month_start", F.log("cost_per_hour").alias("log_cost"))
        ).alias("own"),
        F.collect_list("month_start").alias("present"),
        F.avg(F.log("cost_per_hour")).alias("mean"),
    )
    weights = F.transform(
        F.lit(months),
        lambda month: F.array_contains("present", month).cast("int") / F.size("own"),
    )
    within_branch = branches.withColumn("weights", array_to_vector(weights)).select(
        "weights", "mean", F.inline("own")
    )
    equations = within_branch.groupBy("month_start").agg(
        F.count("*").alias("branches"),
        Summarizer.sum(F.col("weights")).alias("weights"),
        F.sum(F.col("log_cost") - F.col("mean")).alias("excess"),
    )
    rows = sorted(equations.collect(), key=lambda row: row.month_start)
    matrix = np.diag([row.branches for row in rows]) - np.array(
        [row.weights.toArray() for row in rows]
    )
    # The effects are identified only up to an additive constant; every solution gives the same fitted values.
    effects = np.linalg.lstsq(matrix, [row.excess for row in rows], rcond=1e-12)[0]
    return dict(zip(months, effects.tolist()))
