"""Calendar arithmetic. A month is represented by the date of its first day, so no time zone is involved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_range(start: Column, end: Column) -> Column:
    """Return an array of months from `start` to `end` inclusive. An empty range is null and explodes to no rows."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def year_and_month(date: Column | str = "month_start") -> list[Column]:
    """Extract the `year` and `month` output columns from a date."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def count_weekdays(start: Column, end: Column) -> Column:
    """Count weekdays (Monday to Friday) from `start` inclusive to `end` exclusive. The result is never negative."""
    return F.greatest(
        _count_weekdays_before(end) - _count_weekdays_before(start), F.lit(0)
    )


def _count_weekdays_before(date: Column) -> Column:
    # The Unix epoch, 1970-01-01, is three days after a Monday.
    full_weeks = F.floor((F.unix_date(date) + 3) / 7)
    return full_weeks * 5 + F.least(F.weekday(date), F.lit(5))
