"""Tests for deduplication and for change detection between incoming rows and their target table."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laborcost import EMPLOYEES, TIMESHEETS, TableSpec
from laborcost.operators import changes
from laborcost.operators.dedup import deduplicate_latest, deduplicate_latest_per_column
from laborcost.schemas import SchemaMismatchError, drop_schema
from tests.support import assert_rows, make_dataframe

NULLABLE_SMALL_INTS = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS),
        max_size=40,
    ),
    st.integers(1, 5),
)
def test_dedup_keeps_entire_latest_row_regardless_of_partitioning(
    spark, rows, partitions
):
    sequenced_rows = [(*row, arrival_seq) for arrival_seq, row in enumerate(rows)]
    input_df = make_dataframe(
        spark, "id long, a long, b long, arrival long", sequenced_rows
    ).repartition(partitions)
    latest_by_key = {row[0]: row for row in sequenced_rows if row[0] is not None}
    assert_rows(
        deduplicate_latest(input_df, ["id"], ["arrival"]), latest_by_key.values()
    )


def test_dedup_orders_null_lowest_and_nan_highest(spark):
    rows = [(1, 1, None, 9.0), (1, 1, 0, 1.0), (1, None, 0, 0.0)]
    rows += [(1, 2, 0, math.inf), (1, 2, 0, math.nan), (1, 2, 0, None)]
    input_df = make_dataframe(spark, "id long, line long, day long, size double", rows)
    deduplicated_df = deduplicate_latest(
        input_df, ["id", "line"], ["day", "size"], count_as="copies"
    )
    assert_rows(deduplicated_df, [(1, 1, 0, 1.0, 2), (1, 2, 0, math.nan, 3)])


def test_dedup_per_column_keeps_latest_provided_value(spark):
    rows = [(1, 1, 10, 20, None, ["c"]), (1, 2, None, None, None, ["b", "c"])]
    input_df = make_dataframe(
        spark,
        "id long, arrival long, a long, b long, c long, _absent array<string>",
        rows,
    )
    assert_rows(
        deduplicate_latest_per_column(input_df, ["id"], ["arrival"]),
        [(1, None, 20, None, ["c"])],
    )


def test_merge_assigns_one_status_per_key(spark):
    target_rows = [
        (1, 1, 100, "2020-01-15", None),
        (2, 1, 200, "2020-02-01", None),
        (3, 2, 300, "2020-01-01", "2020-02-10"),
    ]
    target_rows += [(4, 3, 400, "2020-01-01", None)]
    source_rows = [
        (2, 1, 200, "2020-02-01", "2020-03-01"),
        (3, 2, 300, "2020-01-01", None),
        target_rows[3],
    ]
    source_rows += [
        (5, 2, 500, "2020-03-01", None),
        (5, 2, 550, "2020-03-01", None),
        (6, None, None, None, None),
    ]
    source_df = make_dataframe(
        spark,
        drop_schema(EMPLOYEES),
        [
            ("2020-03-02", arrival_seq, *row)
            for arrival_seq, row in enumerate(source_rows)
        ],
    )
    merged_df = changes.merge(
        make_dataframe(spark, EMPLOYEES.schema, target_rows),
        changes.get_latest_valid_rows(source_df, EMPLOYEES),
        EMPLOYEES,
    )
    expected_rows = [
        target_rows[0],
        source_rows[0],
        source_rows[1],
        target_rows[3],
        source_rows[4],
        source_rows[5],
    ]
    statuses = ["retained", "updated", "updated", "unchanged", "new", "new"]
    assert_rows(
        merged_df, [(*row, status) for row, status in zip(expected_rows, statuses)]
    )


def test_times_are_normalized_and_invalid_update_does_not_supersede_valid_row(spark):
    target_df = make_dataframe(
        spark,
        TIMESHEETS.schema,
        [(key, 7, "2024-01-02", "08:05:00", None) for key in (1, 2, 3)],
    )
    # The malformed time is synthetic.
    updates = [
        (1, " 8:05:00", " "),
        (2, "08:05:01", None),
        (3, "9:00:00", ""),
        (3, "9h30", None),
    ]
    rows = [
        ("2025-01-01", arrival_seq, key, 7, "2024-01-02", *times)
        for arrival_seq, (key, *times) in enumerate(updates)
    ]
    changed_df = changes.get_pending_changes(
        target_df, make_dataframe(spark, drop_schema(TIMESHEETS), rows), TIMESHEETS
    )
    assert_rows(
        changed_df.select("timesheet_id", "checkin", "checkout"),
        [(2, "08:05:01", None), (3, "09:00:00", None)],
    )


def test_merge_supports_composite_keys_and_arbitrary_column_names(spark):
    schema = "`site.id` long, code string, is_new_hire boolean, `unit price` double, status string"
    target_df = make_dataframe(
        spark, schema, [(1, code, True, math.nan, "open") for code in "abc"]
    )
    source_rows = [
        (math.nan, " open ", "a", 1),
        (math.nan, "Open", "b", 1),
        (1.0, None, "a", 2),
    ]
    source_df = make_dataframe(
        spark,
        "`unit price` double, status string, code string, `site.id` int",
        source_rows,
    )
    assert_rows(
        changes.merge(
            target_df,
            source_df,
            TableSpec("items", target_df.schema, ("site.id", "code")),
        ),
        [
            (1, "a", True, math.nan, "open", "unchanged"),
            (1, "b", True, math.nan, "Open", "updated"),
            (1, "c", True, math.nan, "open", "retained"),
            (2, "a", None, 1.0, None, "new"),
        ],
    )


@pytest.mark.parametrize(
    "columns",
    ["employee_id long, bonus long", "salary long", "employee_id long, salary double"],
)
def test_compare_rejects_unknown_column_missing_key_or_lossy_cast(spark, columns):
    with pytest.raises(SchemaMismatchError):
        changes.compare(
            make_dataframe(spark, EMPLOYEES.schema, []),
            make_dataframe(spark, columns, []),
            EMPLOYEES,
        )


def test_table_spec_rejects_key_missing_from_schema():
    with pytest.raises(SchemaMismatchError):
        TableSpec("employees", EMPLOYEES.schema, ("badge",))
