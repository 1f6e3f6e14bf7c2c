"""Column expressions for hours and hourly rates.

Time is summed as integer minutes and divided once at the end, so results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours(minutes: Column | str) -> Column:
    """Convert minutes to fractional hours."""
    return F.try_divide(minutes, F.lit(60.0))


def hourly_rate(amount: Column | str, minutes: Column | str) -> Column:
    """Compute the amount per hour worked. If no time was worked, return the full amount, as if for one hour."""
    return F.coalesce(F.try_divide(amount, hours(minutes)), amount)
