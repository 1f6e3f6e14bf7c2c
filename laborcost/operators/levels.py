"""Aggregation levels for reporting, from branch-month up to the company total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.functions.months import year_and_month

DIMENSIONS = ("branch_id", "year", "month")

LEVELS = {
    "branch_month": ("branch_id", "year", "month"),
    "branch_year": ("branch_id", "year"),
    "branch": ("branch_id",),
    "company_month": ("year", "month"),
    "company_year": ("year",),
    "company": (),
}


def roll_up(monthly: DataFrame, levels: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Aggregate rows that have `branch_id` and `month_start` to several levels in one shuffle.

    The result contains `level`, the dimensions (null where rolled up) and the aggregates.
    """
    level = F.coalesce(
        *[F.when(F.grouping_id() == _grouping_id(name), name) for name in levels]
    ).alias("level")
    grouped = monthly.select("*", *year_and_month()).groupingSets(
        [list(LEVELS[name]) for name in levels], *DIMENSIONS
    )
    aggregated = grouped.agg(level, *agg_exprs)
    return aggregated.select("level", *aggregated.drop("level").columns)


def _grouping_id(level: str) -> int:
    """Return Spark's `grouping_id` for a level: one bit per dimension, set where it is rolled up."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(DIMENSIONS))
        if name not in LEVELS[level]
    )
