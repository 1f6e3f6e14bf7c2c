"""Parse and validate times of day, which the feeds deliver as strings.

A *clock time* is H:MM:SS or HH:MM:SS in ASCII digits, from 0:00:00 to 24:00:00, with optional surrounding spaces.
Null and blank strings mean that the time was not recorded. Anything else is *malformed*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_TIME_PATTERN = r"\A *(?:(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]|24:00:00) *\z"


def is_clock_time(text: Column) -> Column:
    """Return whether the text is a valid clock time. The result is never null."""
    return text.isNotNull() & text.rlike(CLOCK_TIME_PATTERN)


def is_malformed(text: Column) -> Column:
    """Return whether the text is non-null, non-blank and not a valid clock time. The result is never null."""
    return text.isNotNull() & ~is_clock_time(text) & (F.trim(text) != "")


def parse_clock_time(text: Column) -> Column:
    """Return a valid clock time as HH:MM:SS, or null for any other input."""
    return F.when(text.rlike(CLOCK_TIME_PATTERN), F.lpad(F.trim(text), 8, "0"))


def zero_pad_time(text: Column) -> Column:
    """Format a time like `parse_clock_time` without revalidating it. The input must not be malformed."""
    return F.when(F.trim(text) != "", F.lpad(F.trim(text), 8, "0"))


def normalise_time(text: Column) -> Column:
    """Normalise a time to HH:MM:SS for storage and comparison. Blanks become null; malformed text is unchanged."""
    return parse_clock_time(text).when(F.trim(text) != "", text)


def parse_hhmmss(col_name: str) -> Column:
    """Parse a string column into an HHMMSS integer for `minute_of_day` or `second_of_day` to validate and convert.

    This runs twice per timesheet, and a regex match would cost more than the rest of the scan, so a fast path
    parses the common eight-byte format by position. Its cast accepts only digits: the first byte cannot be a sign
    or padding, and the appended zero rules out trailing padding.
    """
    quoted_col = f"`{col_name}`"
    digit_pairs = ", ".join(
        f"substr(binary({quoted_col}), {start}, 2)" for start in (1, 4, 7)
    )
    return F.expr(f"""
        CASE
            WHEN octet_length({quoted_col}) = 8 AND locate(':', {quoted_col}) = 3 AND locate(':', {quoted_col}, 4) = 6
                AND {quoted_col} BETWEEN '0' AND '3'
                THEN int(try_cast(string(concat({digit_pairs}, binary('0'))) AS INT) div 10)
            WHEN {quoted_col} RLIKE r'{CLOCK_TIME_PATTERN}' THEN int(replace({quoted_col}, ':', ''))
        END""")


def minute_of_day(digits: str) -> Column:
    """Convert a `parse_hhmmss` column to minutes since midnight, truncating seconds. Invalid times become null."""
    return _when_valid_time(digits, f"{digits} div 10000 * 60 + {digits} div 100 % 100")


def second_of_day(digits: str) -> Column:
    """Convert a `parse_hhmmss` column to seconds since midnight. Invalid times become null."""
    return _when_valid_time(
        digits,
        f"{digits} div 10000 * 3600 + {digits} div 100 % 100 * 60 + {digits} % 100",
    )


def format_seconds(total_seconds: Column) -> Column:
    """Format seconds since midnight as HH:MM:SS, preserving nulls."""
    hours, minutes, seconds = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (
            F.floor(total_seconds / 3600),
            F.floor(total_seconds / 60) % 60,
            total_seconds % 60,
        )
    )
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def _when_valid_time(digits: str, value_expr: str) -> Column:
    is_in_range = (
        f"{digits} <= 240000 AND {digits} % 10000 < 6000 AND {digits} % 100 < 60"
    )
    return F.expr(f"CASE WHEN {is_in_range} THEN int({value_expr}) END")
