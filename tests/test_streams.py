"""Tests for streaming jobs under failures, duplicate deliveries and out-of-order files."""

from __future__ import annotations

import os

import pytest

from laborcost import EMPLOYEES, TIMESHEETS, Warehouse
from laborcost.operators.changes import get_rejected_rows
from laborcost.plans.sql import TIMESHEETS_AFTER_DROPS_SQL
from laborcost.schemas import archive_schema, drop_schema
from laborcost.sources.inputs import read_input
from laborcost.streaming import change_feed, monitors, upserts
from laborcost.streaming.sql import (
    DAILY_HOURS_SQL,
    EMPLOYEE_FEED_SQL,
    MISSING_TIME_ALERTS_SQL,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    stopping_at,
    write_csv,
)


@pytest.fixture
def live(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), sequenced=True)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def append_to_source_dir(df, source_dir):
    df.write.mode("append").parquet(source_dir)


def test_upserts_handle_out_of_order_data_failure_and_redelivery(
    spark, live, inbox, awkward_data
):
    live.adopt(awkward_data)
    drops_df = read_input(spark, awkward_data, "timesheet_drops")
    append_to_source_dir(drops_df.filter("drop_date > '2025-01-03'"), inbox)
    with stopping_at(upserts, "ingest_drops", after=True):
        upserts.start_timesheet_upserts(live, inbox).awaitTermination()
    for date_filter in ("drop_date <= '2025-01-03'", "drop_date = '2025-01-01'"):
        append_to_source_dir(drops_df.filter(date_filter), inbox)
        upserts.start_timesheet_upserts(live, inbox).awaitTermination()

    assert_matches_sql(live.read_clean()[1], TIMESHEETS_AFTER_DROPS_SQL, awkward_data)
    assert_rows(
        live.quarantine(live.timesheets, "drops").read(),
        collect_sorted_rows(get_rejected_rows(drops_df, TIMESHEETS)),
    )


def test_row_streams_require_sequenced_warehouse(warehouse, inbox):
    with pytest.raises(ValueError, match="sequenced"):
        upserts.start_timesheet_upserts(warehouse, inbox)


def test_csv_stream_continues_after_rejected_and_late_files(warehouse, tmp_path, inbox):
    # The file with no key column and the malformed time are synthetic test data.
    write_csv(
        tmp_path / "inbox/2025-01-02/2.csv",
        "checkin,timesheet_id",
        "9:00:00,1",
        "noon,2",
    )
    write_csv(tmp_path / "inbox/2025-01-02/3.csv", "employee_id", "7")
    with stopping_at(upserts, "apply_staged"):
        upserts.start_csv_upserts(warehouse, inbox).awaitTermination()

    query = upserts.start_csv_upserts(warehouse, inbox, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(warehouse.timesheets.read(), [(1, None, None, "09:00:00", None)])
        late_file = write_csv(
            tmp_path / "upload", "timesheet_id,date,checkin", "1,2025-01-01,8:00:00"
        )
        os.utime(late_file, (0, 86_400))
        late_file.rename(tmp_path / "inbox/2025-01-02/1.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        warehouse.timesheets.read(), [(1, None, "2025-01-01", "09:00:00", None)]
    )
    quarantined_df = warehouse.quarantine(warehouse.timesheets, "csv").read()
    assert_rows(
        quarantined_df.select("reason"), [("bad_file",), ("malformed",), ("no_key",)]
    )


def test_cost_stream_handles_late_arriving_employee_and_skips_unchanged_rows(
    spark, live, inbox
):
    def run_cost_stream(drop_date, employees, timesheets):
        for spec, rows in ((EMPLOYEES, employees), (TIMESHEETS, timesheets)):
            append_to_source_dir(
                make_dataframe(
                    spark, drop_schema(spec), [(drop_date, 1, *row) for row in rows]
                ),
                f"{inbox}/{spec.name}",
            )
        upserts.start_cost_updates(
            live, f"{inbox}/employees", f"{inbox}/timesheets"
        ).awaitTermination()

    employee = (7, 3, 800, "2024-01-01", None)
    timesheet = (1, 7, "2024-12-30", None, None)
    run_cost_stream("2025-01-01", [], [timesheet])
    assert_rows(live.cost.read(), [])
    run_cost_stream("2025-01-02", [employee], [])
    assert_rows(live.cost.read(), [(3, 2024, 12, 800, 8.0, 100.0)])
    published_version = live.cost.latest()
    run_cost_stream("2025-01-03", [employee], [timesheet])
    assert live.cost.latest() == published_version


@pytest.mark.parametrize("after", [False, True])
def test_employee_feed_emits_each_change_exactly_once_after_failure(
    spark, live, inbox, awkward_data, after
):
    live.adopt(awkward_data)
    drops_df = read_input(spark, awkward_data, "employee_drops")
    append_to_source_dir(
        drops_df.filter(
            "drop_date < '2025-01-03' OR (drop_date = '2025-01-03' AND arrival_no < 4000000)"
        ),
        inbox,
    )
    with stopping_at(change_feed, "ingest_drops", after):
        change_feed.start_employee_feed(live, inbox).awaitTermination()
    append_to_source_dir(drops_df, inbox)
    change_feed.start_employee_feed(live, inbox).awaitTermination()
    assert_matches_sql(
        change_feed.employee_feed_table(live).read(), EMPLOYEE_FEED_SQL, awkward_data
    )
    assert_rows(change_feed.out_of_order_table(live).read(), [])


def test_employee_feed_quarantines_and_counts_out_of_order_rows(
    spark, live, inbox, caplog
):
    earlier_row, later_row = (
        ("2025-01-01", arrival_no, 7, 3, 800 + arrival_no, None, None)
        for arrival_no in (1, 2)
    )
    for rows in ([later_row], [earlier_row, later_row]):
        append_to_source_dir(make_dataframe(spark, drop_schema(EMPLOYEES), rows), inbox)
        change_feed.start_employee_feed(live, inbox).awaitTermination()
    assert_rows(change_feed.employee_feed_table(live).read().select("salary"), [(802,)])
    assert_rows(
        change_feed.out_of_order_table(live).read(), [(*earlier_row, "out_of_order")]
    )
    assert "1 employee rows came out of order" in caplog.text


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    ("start", "read", "statement"),
    [
        (monitors.start_daily_hours, monitors.daily_hours, DAILY_HOURS_SQL),
        (
            monitors.start_missing_time_alerts,
            monitors.missing_time_alerts,
            MISSING_TIME_ALERTS_SQL,
        ),
    ],
    ids=["daily_hours", "missing_times"],
)
def test_streaming_totals_are_exact_after_failure(
    spark, live, inbox, awkward_data, start, read, statement, after
):
    live.adopt(awkward_data)
    archive_df = read_input(spark, awkward_data, "timesheets_staging")
    append_to_source_dir(archive_df.filter("hash(arrival_no) > 0"), inbox)
    with stopping_at(monitors, "add_to_totals", after):
        start(live, inbox).awaitTermination()
    append_to_source_dir(archive_df.filter("hash(arrival_no) <= 0"), inbox)
    start(live, inbox).awaitTermination()
    assert_matches_sql(read(live), statement, awkward_data)


def test_daily_hours_excludes_days_with_no_remaining_timesheets(spark, live, inbox):
    live.employees.upsert(
        make_dataframe(
            spark,
            drop_schema(EMPLOYEES),
            [("2024-01-01", 1, 7, 3, 800, "2024-01-01", None)],
        )
    )
    for arrival_no, day in enumerate(["2024-05-06", "2024-05-07"]):
        append_to_source_dir(
            make_dataframe(
                spark,
                archive_schema(TIMESHEETS),
                [(arrival_no, day, 1, 7, day, "08:00:00", "09:30:00")],
            ),
            inbox,
        )
        monitors.start_daily_hours(live, inbox).awaitTermination()
        assert_rows(monitors.daily_hours(live), [(3, day, 1, 1.5)])
