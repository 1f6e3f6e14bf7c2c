"""Validate CSV headers against a table schema and parse each line using its own file's header.

The column expressions depend only on the table and take thousands of JVM calls to build. They are cached to avoid
rebuilding them for every day of a backlog or micro-batch of a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from laborcost.functions.clock import parse_clock_time
from laborcost.functions.columns import any_of, add_pushdown_barrier
from laborcost.functions.csv_fields import (
    clean_field,
    has_stray_quote,
    parse_header,
    split_fields,
    try_cast_field,
)
from laborcost.operators.skew import join_lookup
from laborcost.schemas import ABSENT, TARGET_TABLES, TableSpec, check_reserved_columns

OK = "ok"

# Line rejection reasons, in order of precedence.
REASONS = BAD_FILE, MALFORMED, NULL_KEY = "bad_file", "malformed", "null_key"

# Header metadata needed to parse a line: the field count, and the field index of each table column
# (-1 if absent). `positions` is null for a rejected file.
LAYOUT_COLUMNS = ("width", "positions")


def validate_headers(
    files: DataFrame, specs: Sequence[TableSpec] = TARGET_TABLES
) -> DataFrame:
    """Validate each file's `header_line` against its `target_table`, adding `status`, `absent_columns` and the layout.

    A header is 'ok' if it includes the target's key and has no duplicate or unknown columns. Columns may appear
    in any order, and non-key columns may be omitted.
    """
    header_names, status, details = _header_checks(tuple(specs))
    return (
        files.withColumn("_names", header_names)
        .withColumn("status", status)
        .withColumns(details)
        .drop("_names")
    )


def with_layout(
    lines: DataFrame, validated_files: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each line to its file's `drop_date`, `target_table` and layout from `validate_headers`."""
    layouts = validated_files.select(
        "file_id", "drop_date", "target_table", *LAYOUT_COLUMNS
    )
    return join_lookup(lines, layouts, "file_id", spread_by="arrival_no", how=how)


def is_record() -> Column:
    """Return whether `line` contains anything other than spaces. The result is never null."""
    return F.col("line").isNotNull() & (F.trim("line") != "")


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the non-blank lines for one table using their layout columns.

    Adds the table's columns, `_absent` and `reason`, which is null for an accepted line. Only rejected lines
    keep their raw text. An invalid field rejects the whole line instead of being silently coerced to null.
    """
    check_reserved_columns([*lines.columns, "reason"], spec.columns)
    typed = _with_field_texts(lines.filter(is_record()), len(spec.columns)).withColumns(
        {f"_value_{slot}": value for slot, value in enumerate(_typed_values(spec))}
    )
    output_cols = _parsed_columns(spec)
    temp_cols = set(typed.columns) - set(lines.columns)
    parsed = add_pushdown_barrier(
        typed.withColumns(output_cols).drop(*LAYOUT_COLUMNS, *temp_cols), *output_cols
    )
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def validate_lines(
    lines: DataFrame, specs: Sequence[TableSpec] = TARGET_TABLES
) -> DataFrame:
    """Validate lines for any mix of tables in one pass, adding only `reason` (null for accepted or blank lines)."""
    split_lines = _with_field_texts(lines, max(len(spec.columns) for spec in specs))
    reason = F.when(F.col("positions").isNull(), BAD_FILE).otherwise(
        _select_by_target_table(
            specs, lambda spec: _rejection_reason(spec, _typed_values(spec))
        )
    )
    return add_pushdown_barrier(
        split_lines.select(*lines.columns, F.when(is_record(), reason).alias("reason")),
        "reason",
    )


@cache
def _header_checks(
    specs: tuple[TableSpec, ...],
) -> tuple[Column, Column, dict[str, Column]]:
    """Build the expressions for a header's `_names`, `status` and detail columns, in dependency order."""
    header_names = F.col("_names")
    expected = _select_by_target_table(specs, lambda spec: F.lit(spec.csv_columns))
    key_names = _select_by_target_table(
        specs, lambda spec: F.lit([spec.csv_names.get(name, name) for name in spec.key])
    )
    status = (
        F.when(expected.isNull(), "unknown_target")
        .when(
            header_names.isNull()
            | (F.size(F.array_except(key_names, header_names)) > 0),
            "no_key",
        )
        .when(
            F.size(F.array_distinct(header_names)) < F.size(header_names),
            "repeated_column",
        )
        .when(F.size(F.array_except(header_names, expected)) > 0, "unknown_column")
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    details = {
        "absent_columns": F.when(
            is_ok,
            F.array_join(F.array_sort(F.array_except(expected, header_names)), ","),
        ),
        "width": F.size(header_names),
        "positions": F.when(
            is_ok,
            F.transform(
                expected,
                lambda name: F.array_position(header_names, name).cast("int") - 1,
            ),
        ),
    }
    return parse_header(F.col("header_line")), status, details


def _select_by_target_table(
    specs: Sequence[TableSpec], build_expr: Callable[[TableSpec], Column]
) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("target_table") == spec.name, build_expr(spec))
            for spec in specs
        ]
    )


def _with_field_texts(lines: DataFrame, num_columns: int) -> DataFrame:
    """Split each line into `_fields` and add `_text_<n>`, the field text for the table's nth column."""
    texts = {f"_text_{slot}": _field_text_at(slot) for slot in range(num_columns)}
    return lines.withColumn("_fields", split_fields(F.col("line"))).withColumns(texts)


@cache
def _field_text_at(slot: int) -> Column:
    return clean_field(F.get("_fields", F.get("positions", slot)))


@cache
def _parsed_columns(spec: TableSpec) -> dict[str, Column]:
    """Build the columns that `parse_lines` adds from the typed values in `_value_<n>`."""
    slots = range(len(spec.columns))
    values = [F.col(f"_value_{slot}") for slot in slots]
    absent = F.array(
        *[
            F.when(F.col("positions")[slot] < 0, spec.columns[slot]).otherwise("")
            for slot in slots
        ]
    )
    return {
        **dict(zip(spec.columns, values)),
        ABSENT: F.array_remove(absent, ""),
        "reason": _rejection_reason(spec, values),
    }


@cache
def _typed_values(spec: TableSpec) -> list[Column]:
    texts = [F.col(f"_text_{slot}") for slot in range(len(spec.columns))]
    return [
        (
            parse_clock_time(text)
            if field.name in spec.clock_columns
            else try_cast_field(text, field.dataType)
        )
        for text, field in zip(texts, spec.schema)
    ]


def _rejection_reason(spec: TableSpec, values: Sequence[Column]) -> Column:
    texts = [F.col(f"_text_{slot}") for slot in range(len(values))]
    has_invalid_field = any_of(
        text.isNotNull() & value.isNull() for text, value in zip(texts, values)
    )
    # Only plain strings need a stray quote check; other types already fail to parse if they contain a quote.
    if any(
        isinstance(field.dataType, StringType) and field.name not in spec.clock_columns
        for field in spec.schema
    ):
        has_invalid_field |= F.exists("_fields", has_stray_quote)
    has_null_key = any_of(texts[spec.columns.index(name)].isNull() for name in spec.key)
    return (
        F.when(F.col("positions").isNull(), BAD_FILE)
        .when((F.size("_fields") != F.col("width")) | has_invalid_field, MALFORMED)
        .when(has_null_key, NULL_KEY)
    )
