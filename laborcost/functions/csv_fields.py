"""CSV field parsing and strict type validation.

Spark's CSV reader is too permissive for payroll: it accepts '2025-1-5' as a date and pads short lines with nulls,
and nulls are meaningful here (for example, a cancelled resignation). These expressions accept only the agreed
formats, so anything else can be rejected with its original text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

# Spreadsheets and pandas write integers as '12.0' when the column has missing values.
INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Possessive quantifiers match fields of any length without recursion.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of raw fields. Commas inside quoted fields are not treated as delimiters."""
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")),
        F.lit(rf"\G( *+{_QUOTED_FIELD_PATTERN} *+|[^,]*+),"),
        1,
    )
    return F.when(line.contains('"'), tokens).otherwise(F.split(line, ","))


def clean_field(field: Column) -> Column:
    """Unquote a field and trim spaces inside and outside the quotes. Empty values become null."""
    trimmed = F.trim(field)
    is_quoted = trimmed.startswith('"') & trimmed.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    unquoted = F.trim(
        F.replace(
            trimmed.substr(F.lit(2), F.length(trimmed) - 2), F.lit('""'), F.lit('"')
        )
    )
    return F.nullif(F.when(is_quoted, unquoted).otherwise(trimmed), F.lit(""))


def has_stray_quote(field: Column) -> Column:
    """Return whether a field has an unclosed or misplaced quote, as in a multiline record."""
    return field.contains('"') & ~F.trim(field).rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")


def try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast the text to `data_type`, returning null if it is invalid for that type."""
    if isinstance(data_type, IntegralType):
        return F.when(
            text.rlike(INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(data_type),
        )
    if isinstance(data_type, DateType):
        return F.when(text.rlike(DATE_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_header(header: Column) -> Column:
    """Parse a header line into an array of column names, stripping surrounding spaces and quotes."""
    return F.transform(F.split(header, ","), lambda name: F.btrim(name, F.lit(' "')))
