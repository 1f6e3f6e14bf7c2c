"""Rules for credited minutes and timesheet eligibility.

A timesheet's *span* is check-out minus check-in in integer minutes, or null unless both are valid clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a standard working day, also the default for a timesheet with a missing time.
STANDARD_DAY_MINUTES = 8 * 60
MINUTES_PER_DAY = 24 * 60


def worked_minutes(span: Column) -> Column:
    """Return the minutes credited for a span, defaulting nulls to a standard day and clamping negatives to 0."""
    return F.greatest(F.coalesce(span, F.lit(STANDARD_DAY_MINUTES)), F.lit(0))


def minutes_basis(span: Column) -> Column:
    """Return which `worked_minutes` rule applies: 'default', 'invalid' or 'measured'."""
    return (
        F.when(span.isNull(), "default")
        .when(span <= 0, "invalid")
        .otherwise("measured")
    )


def is_employed_on(date: Column) -> Column:
    """Return whether the date is on or after the row's `join_date` and before its `resign_date`, if any."""
    resign_date = F.col("resign_date")
    return (date >= F.col("join_date")) & (resign_date.isNull() | (date < resign_date))
