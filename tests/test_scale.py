"""Scalability tests covering partition balance under data skew and physical plan structure."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from laborcost import TIMESHEETS, branch_month_cost
from laborcost.cli import REPORTS
from laborcost.operators.history import get_month_end_versions
from laborcost.operators.skew import (
    PREVIOUS,
    repartition_with_salt,
    can_broadcast,
    repartition_and_apply,
    find_hot_keys,
    join_lookup,
    with_previous_row,
)
from laborcost.reports.archive import find_duplicate_keys
from laborcost.reports.cost_analysis import costliest_branches
from laborcost.reports.hours import find_overlapping_timesheets
from laborcost.sources.inputs import read_input, read_stored
from laborcost.sources.keyed import KeyedTable
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    shared_data_dir,
)

NUM_ROWS = 60_000


def make_skewed_df(spark, hot_key):
    """Return a DataFrame with one third of its rows on the hot key and non-contiguous arrival numbers."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 1000 + 10)
    return spark.range(NUM_ROWS).select(
        key.alias("key"), F.expr("id * 997 AS arrival"), F.expr("id % 5 AS day")
    )


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("hot", [7, None])
def test_detects_only_the_hot_key(spark, hot):
    assert list(find_hot_keys(make_skewed_df(spark, hot), "key")) == [hot]


def test_salt_counts_scale_with_key_frequency_and_stay_bounded(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 2800) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        salt_counts = find_hot_keys(df, "key")
    assert len(salt_counts) > 2000 and salt_counts[-1] > 20_000 / 3
    assert sum(salt_counts.values()) < 8 * 20_000


def test_can_broadcast_respects_session_threshold(spark):
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(spark.range(10**12))


@pytest.mark.parametrize("hot", [7, None])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, without_broadcast, hot
):
    facts_df = make_skewed_df(spark, hot)
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        unsalted_df = facts_df.join(lookup_df, "key", "left")
        salted_df = join_lookup(
            facts_df, lookup_df, "key", spread_by="arrival", how="left"
        )
        assert get_max_partition_size(unsalted_df) > NUM_ROWS / 3
        assert get_max_partition_size(salted_df) < NUM_ROWS / 5
        assert_rows(salted_df, collect_sorted_rows(unsalted_df))


def test_skew_operators_split_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 7).repartition(8, "arrival")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_size(repartition_and_apply(df, "key")) < NUM_ROWS / 5
        assert (
            get_max_partition_size(
                repartition_with_salt(df, "key", spread_by="arrival")
            )
            < NUM_ROWS / 5
        )
        lagged_df = with_previous_row(df, "key", ["arrival"], ["day"])
        assert (
            get_max_partition_size(lagged_df.filter(F.col(PREVIOUS).isNotNull()))
            < NUM_ROWS / 5
        )


def test_two_level_aggregation_shuffles_unskewed_data_once(spark):
    df = repartition_and_apply(make_skewed_df(spark, 7).filter("key != 7"), "key")
    assert (
        get_physical_plan(
            df.groupBy("key", "day").count().groupBy("key").max("count")
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("badge_sheets", [0, 400_000])
def test_overlap_detection_scales_partition_count_with_input_size(
    spark, tmp_path, badge_sheets
):
    timesheets_df = spark.range(-badge_sheets, 1_600_000).selectExpr(
        "id AS timesheet_id",
        "if(id < 0, -1, id div 2) AS employee_id",
        "DATE '2020-01-02' AS work_date",
        "if(id % 2 = 0, '08:00:00', '11:00:00') AS checkin",
        "'12:00:00' AS checkout",
    )
    timesheets_df.write.parquet(str(tmp_path / "timesheets.parquet"))
    expected_hot_key_row = (
        badge_sheets,
        150 * badge_sheets,
        240,
        150 * badge_sheets - 240,
        badge_sheets,
        1,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        overlaps_df = find_overlapping_timesheets(
            read_input(spark, str(tmp_path), "timesheets")
        )
        assert get_max_partition_size(overlaps_df) < 250_000
        counts_df = overlaps_df.groupBy(overlaps_df.columns[2:]).count()
        assert_rows(
            counts_df,
            [
                (2, 300, 240, 60, 2, 800_000),
                *([expected_hot_key_row] if badge_sheets else []),
            ],
        )


@pytest.mark.parametrize("hot", [-1, None])
@pytest.mark.parametrize("hot_rows", [600_000, 1_500_000])
def test_repartition_and_apply_bounds_partition_size_under_skew(spark, hot, hot_rows):
    key = F.when(F.col("id") < hot_rows, hot).otherwise(F.col("id"))
    df = spark.range(3_000_000, numPartitions=2).select(key.alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        counts_df = repartition_and_apply(
            df,
            "key",
            then=lambda partitioned_df: partitioned_df.groupBy("key").agg(
                F.count("*").alias("size")
            ),
        )
        assert get_max_partition_size(counts_df) < 500_000
        assert_rows(
            counts_df.groupBy("size").count(),
            [(1, 3_000_000 - hot_rows), (hot_rows, 1)],
        )


def test_archive_aggregations_are_correct_for_hot_key(spark):
    archive_df = spark.range(NUM_ROWS).selectExpr(
        "id AS arrival_no",
        "if(id < 2, DATE '2020-01-05', DATE '2020-04-05') AS ingest_date",
        "if(id IN (1, 2), 8L, 7L) AS timesheet_id",
        "id % 2 AS employee_id",
        "DATE '2020-01-02' AS work_date",
        "'08:00:00' AS checkin",
        "'12:00:00' AS checkout",
    )
    duplicates_df = find_duplicate_keys(archive_df, TIMESHEETS).select(
        "id", "copies", "versions", "kept_arrival_no"
    )
    assert_rows(duplicates_df, [(7, NUM_ROWS - 2, 2, NUM_ROWS - 1), (8, 2, 2, 2)])
    versions_df = get_month_end_versions(archive_df, "timesheet_id").select(
        "timesheet_id", "valid_from", "valid_through"
    )
    validity_periods = [("2020-01-01", "2020-03-01"), ("2020-04-01", None)]
    assert_rows(
        versions_df,
        [
            (timesheet_id, *period)
            for timesheet_id in (7, 8)
            for period in validity_periods
        ],
    )


@pytest.mark.parametrize("order", [["arrival"], ["day", "arrival"]])
def test_with_previous_row_matches_window_lag_under_skew(spark, order):
    df = make_skewed_df(spark, 7)
    expected_df = df.select(
        "arrival", F.lag("arrival").over(Window.partitionBy("key").orderBy(*order))
    )
    assert_rows(
        with_previous_row(df, "key", order, ["arrival"]).select(
            "arrival", f"{PREVIOUS}.arrival"
        ),
        collect_sorted_rows(expected_df),
    )


def test_cost_query_scans_timesheets_once_with_column_pruning(spark):
    plan = get_physical_plan(
        branch_month_cost(*read_stored(spark, shared_data_dir("sf0.001")))
    )
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "checkin" in line
    ]
    assert "timesheet_id" not in scan
    assert "IsNotNull(work_date)" in scan


def test_time_strings_are_not_shuffled_when_employees_cannot_be_broadcast(
    spark, without_broadcast
):
    cost_df = branch_month_cost(*read_stored(spark, shared_data_dir("sf0.001")))
    plan = spark._jvm.PythonSQLUtils.explainString(
        cost_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "Broadcast" not in plan
    assert shuffle_inputs and not any(
        "checkin" in columns for columns in shuffle_inputs
    )


def test_top_branches_limit_is_applied_before_shuffle_by_month(spark):
    plan = get_physical_plan(
        costliest_branches(*read_stored(spark, shared_data_dir("sf0.001")))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [name for name, report in REPORTS.items() if ".reports." in report.__module__],
)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(spark, name):
    plan = get_physical_plan(
        REPORTS[name](*read_stored(spark, shared_data_dir("sf0.001")))
    )
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)


def test_upsert_does_not_shuffle_bucketed_base(spark, without_broadcast, tmp_path):
    timesheets_df = read_input(spark, shared_data_dir("sf0.001"), "timesheets")
    updates_df = timesheets_df.filter("checkin < '07'").withColumn(
        "checkin", F.lit("07:00:00")
    )
    table = KeyedTable(spark, str(tmp_path), TIMESHEETS)
    table.replace(timesheets_df)
    table.upsert(updates_df)

    plan_lines = get_physical_plan(table.compare(updates_df)).splitlines()
    (base_scan_index,) = [
        index for index, line in enumerate(plan_lines) if "Bucketed: true" in line
    ]
    semi_join_index = max(
        index
        for index, line in enumerate(plan_lines[:base_scan_index])
        if "LeftSemi" in line
    )
    assert not any(
        "Exchange" in line for line in plan_lines[semi_join_index:base_scan_index]
    )
