"""Tests for batch job outputs, skipped work, reporting and failure recovery."""

from __future__ import annotations

import shutil
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from laborcost import EMPLOYEES, TIMESHEETS, HoursPolicy, Warehouse, branch_month_cost
from laborcost.plans import cost_history, csv_ingest, daily, work_totals
from laborcost.plans.cost_history import (
    append_daily_cost,
    append_daily_cost_from_csv,
    read_daily_history,
)
from laborcost.plans.cost_table import RefreshResult, rebuild_cost, refresh_cost
from laborcost.plans.daily import daily_increment, run_daily_increment_from_drops
from laborcost.plans.full_snapshot import full_snapshot
from laborcost.plans.ingest import (
    ingest_employees_and_timesheets,
    ingest_drops,
    merge_export,
    merge_into_any_table,
)
from laborcost.plans.results import CostHistory, UserMart, WriteMode
from laborcost.plans.sql import (
    COST_AFTER_DROPS_SQL,
    COST_HISTORY_SQL,
    TIMESHEETS_AFTER_DROPS_SQL,
)
from laborcost.schemas import SchemaMismatchError, drop_schema
from laborcost.sources.inputs import read_drops, read_input
from laborcost.sources.keyed import ChangeCounts
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    stopping_at,
    write_csv,
    write_data_folder,
)


@pytest.fixture
def drop_folders(tmp_path):
    """Write the first day's CSV drops, including one row with a deliberately invalid salary."""
    employees_dir = tmp_path / "employees"
    timesheets_dir = tmp_path / "timesheets"
    write_csv(
        employees_dir / "2025-01-01.csv",
        "employee_id,branch_id,salary,join_date",
        "1,3,800,2024-01-01",
        "2,3,x,",
    )
    write_csv(
        timesheets_dir / "2025-01-01.csv",
        "timesheet_id,employee_id,date",
        "10,1,2024-12-30",
    )
    return str(employees_dir), str(timesheets_dir)


@pytest.fixture
def two_branches(spark, warehouse):
    """Return a warehouse with a published cost table for two branches, each with January and February timesheets."""
    warehouse.employees.replace(
        make_dataframe(
            spark, EMPLOYEES.schema, [(n, n, 800, "2024-01-01", None) for n in (1, 2)]
        )
    )
    timesheets = [
        (10 * n + month, n, f"2024-0{month}-05", None, None)
        for n in (1, 2)
        for month in (1, 2)
    ]
    warehouse.timesheets.replace(make_dataframe(spark, TIMESHEETS.schema, timesheets))
    rebuild_cost(warehouse)
    return warehouse


def test_daily_job_runs_full_then_skipped_then_partial_refresh(
    spark, tmp_path, drop_folders
):
    root = tmp_path / "warehouse"
    warehouse = Warehouse(
        spark,
        str(root),
        employees_table="staff",
        timesheets_table="clockings",
        cost_table="rates",
    )

    first_run = daily_increment(warehouse, *drop_folders)
    assert (
        first_run.employees.counts,
        first_run.employees.quarantined,
        first_run.cost,
    ) == (ChangeCounts(new=1), 1, RefreshResult.FULL)
    assert_rows(warehouse.cost.read(), [(3, 2024, 12, 800, 8.0, 100.0)])
    assert all(
        (root / name).is_dir()
        for name in ("clean/staff", "clean/clockings", "mart/rates")
    )

    mtimes_before = get_file_mtimes(root)
    assert daily_increment(warehouse, *drop_folders).cost == RefreshResult.NOT_NEEDED
    assert get_file_mtimes(root) == mtimes_before

    write_csv(
        tmp_path / "timesheets/2025-01-02.csv",
        "timesheet_id,checkin,checkout",
        "10,8:00:00,12:00:00",
    )
    third_run = daily_increment(warehouse, *drop_folders, partial=True)
    assert (third_run.employees.counts, third_run.timesheets.counts) == (
        ChangeCounts(),
        ChangeCounts(updated=1),
    )
    assert third_run.cost == RefreshResult.PARTIAL
    assert_rows(warehouse.cost.read(), [(3, 2024, 12, 800, 4.0, 200.0)])


def test_unchanged_rows_skip_cost_refresh_and_quarantine_write(
    warehouse, tmp_path, drop_folders
):
    daily_increment(warehouse, *drop_folders)
    write_csv(tmp_path / "employees/2025-01-02.csv", "salary,employee_id", "800.0,1")
    with patch.object(csv_ingest, "set_aside") as mock_quarantine:
        report = daily_increment(warehouse, *drop_folders)
    assert (report.employees.counts, report.cost) == (
        ChangeCounts(unchanged=1),
        RefreshResult.NOT_NEEDED,
    )
    mock_quarantine.assert_not_called()


def test_daily_job_upserts_on_configured_key(spark, tmp_path, drop_folders):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), timesheets_key=["employee_id", "work_date"]
    )
    write_csv(
        tmp_path / "timesheets/2025-01-02.csv",
        "timesheet_id,employee_id,date",
        "11,1,2024-12-30",
    )
    daily_increment(warehouse, *drop_folders)
    assert_rows(warehouse.timesheets.read(), [(11, 1, "2024-12-30", None, None)])


@pytest.mark.parametrize("step", ["apply_both", "refresh_cost"])
def test_failed_daily_job_completes_on_rerun(spark, warehouse, drop_folders, step):
    with stopping_at(daily, step):
        daily_increment(warehouse, *drop_folders)
    restarted = Warehouse(spark, warehouse.folder.location)
    daily_increment(restarted, *drop_folders)
    assert_rows(restarted.cost.read(), [(3, 2024, 12, 800, 8.0, 100.0)])
    assert restarted.quarantine(restarted.employees, "csv").read().count() == 1


def test_timesheets_are_not_published_before_employees(warehouse, drop_folders):
    with stopping_at(warehouse.employees, "publish"):
        daily_increment(warehouse, *drop_folders)
    assert not warehouse.timesheets.exists()
    report = daily_increment(warehouse, *drop_folders)
    assert report.employees.counts == report.timesheets.counts == ChangeCounts(new=1)


def test_restart_without_new_changes_rebuilds_stale_cost_table_once(
    spark, warehouse, tmp_path, awkward_data
):
    drops = read_drops(spark, awkward_data)
    warehouse.adopt(awkward_data)
    rebuild_cost(warehouse)
    assert all(
        report.counts.changed and report.quarantined
        for report in ingest_employees_and_timesheets(warehouse, *drops)
    )

    restarted = Warehouse(spark, warehouse.folder.location)
    report = run_daily_increment_from_drops(restarted, *drops)
    assert not report.employees.counts.changed and not report.timesheets.counts.changed
    assert report.cost == RefreshResult.FULL
    assert_matches_sql(restarted.cost.read(), COST_AFTER_DROPS_SQL, awkward_data)

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        run_daily_increment_from_drops(restarted, *drops).cost
        == RefreshResult.NOT_NEEDED
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_cost_table_is_written_sorted_by_branch_and_month(
    warehouse, tmp_path, awkward_data
):
    warehouse.adopt(awkward_data)
    rebuild_cost(warehouse)
    files = sorted(tmp_path.glob("warehouse/mart/*/data/*/part-*"))
    keys = [
        (row["branch_id"], row["year"], row["month"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    assert keys and keys == sorted(keys)


def test_partial_refresh_preserves_unaffected_rows_and_removes_empty_months(
    spark, two_branches
):
    sentinel_df = two_branches.cost.read().selectExpr(
        "* EXCEPT (cost_per_hour)", "-1D AS cost_per_hour"
    )
    two_branches.cost.replace(sentinel_df)
    two_branches.timesheets.upsert(
        make_dataframe(spark, TIMESHEETS.schema, [(11, 1, "2024-03-05", None, None)])
    )
    two_branches.employees.upsert(
        make_dataframe(spark, EMPLOYEES.schema, [(3, 2, 800, "2024-02-20", None)])
    )

    assert refresh_cost(two_branches) == RefreshResult.PARTIAL
    cost_df = two_branches.cost.read().select("branch_id", "month", "cost_per_hour")
    assert_rows(cost_df, [(1, 2, -1.0), (1, 3, 100.0), (2, 1, -1.0), (2, 2, 200.0)])


def test_policy_change_or_table_replacement_triggers_full_rebuild(two_branches):
    capped_policy = HoursPolicy(daily_cap=60)
    assert [refresh_cost(two_branches, capped_policy) for _ in range(2)] == [
        RefreshResult.FULL,
        RefreshResult.NOT_NEEDED,
    ]
    two_branches.employees.replace(
        two_branches.employees.read().filter("employee_id = 1")
    )
    assert refresh_cost(two_branches, capped_policy) == RefreshResult.FULL
    assert_rows(
        two_branches.cost.read(),
        [(1, 2024, month, 800, 1.0, 800.0) for month in (1, 2)],
    )


def test_cost_table_built_from_different_source_tables_is_stale(spark, two_branches):
    other_warehouse = Warehouse(
        spark, two_branches.folder.location, employees_table="temps"
    )
    other_warehouse.employees.replace(
        two_branches.employees.read().filter("employee_id = 1")
    )
    assert (
        other_warehouse.employees.latest().number
        == two_branches.employees.latest().number
    )
    assert refresh_cost(other_warehouse) == RefreshResult.FULL


def test_salary_branch_and_timesheet_updates_refresh_without_scanning_stored_timesheets(
    spark, warehouse, tmp_path
):
    employees = [(n, n, 800, "2024-01-01", None) for n in (1, 2, 3)]
    timesheets = [(n, n, "2024-01-05", None, None) for n in (1, 2, 3)]
    warehouse.adopt(
        write_data_folder(
            tmp_path / "given", employees=employees, timesheets=timesheets
        )
    )
    refresh_cost(warehouse)
    warehouse.employees.upsert(
        make_dataframe(
            spark,
            "employee_id long, branch_id long, salary long",
            [(1, 1, 900), (2, 3, 800)],
        )
    )
    warehouse.timesheets.upsert(
        make_dataframe(
            spark, TIMESHEETS.schema, [(3, 3, "2024-01-05", "08:00:00", "10:00:00")]
        )
    )

    # Corrupt the file so that any read of the stored timesheets fails.
    (tmp_path / "given/timesheets.parquet").write_text("not Parquet")
    assert refresh_cost(warehouse) == RefreshResult.PARTIAL
    assert_rows(
        warehouse.cost.read(),
        [(1, 2024, 1, 900, 8.0, 112.5), (3, 2024, 1, 1600, 10.0, 160.0)],
    )


def test_partial_refresh_skips_row_groups_between_distant_date_changes(
    spark, warehouse, tmp_path
):
    employees = [(1, 1, 800, "2020-01-10", None), (2, 2, 800, "2024-01-10", None)]
    data_dir = write_data_folder(tmp_path / "given", employees=employees)
    path = tmp_path / "given/timesheets.parquet"
    timesheets = [
        (1, 1, "2020-01-05", None, None),
        (2, 1, "2022-01-05", None, None),
        (3, 2, "2024-01-05", None, None),
    ]
    pq.write_table(
        make_arrow_table(TIMESHEETS.schema, timesheets), path, row_group_size=1
    )
    warehouse.adopt(data_dir)
    refresh_cost(warehouse)
    warehouse.employees.upsert(
        make_dataframe(
            spark,
            "employee_id long, join_date date",
            [(1, "2020-01-01"), (2, "2024-01-01")],
        )
    )

    # Corrupt the middle row group so that any read of the 2022 timesheet fails.
    date_chunk = pq.read_metadata(path).row_group(1).column(2)
    with path.open("r+b") as file:
        file.seek(date_chunk.dictionary_page_offset)
        file.write(b"\xff" * date_chunk.total_compressed_size)
    assert refresh_cost(warehouse) == RefreshResult.PARTIAL
    assert_rows(
        warehouse.cost.read()["year", "cost_per_hour"],
        [(2020, 100.0), (2022, 100.0), (2024, 100.0)],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.timesheets.read().collect()


@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 6))), st.integers(1, 5))
def test_covering_ranges_include_all_periods_and_exclude_widest_gaps(
    starts_and_lengths, max_ranges
):
    periods = [(start, start + length) for start, length in starts_and_lengths]
    ranges = work_totals.compute_covering_ranges(periods, max_ranges)
    required_days, covered_days = (
        {day for start, end in intervals for day in range(start, end + 1)}
        for intervals in (periods, ranges)
    )
    gaps = (
        "".join(" " if day in required_days else "x" for day in range(70))
        .strip("x")
        .split()
    )
    assert required_days <= covered_days and len(ranges) <= max_ranges
    assert len(covered_days - required_days) == sum(
        sorted(map(len, gaps), reverse=True)[max_ranges - 1 :]
    )


@pytest.mark.parametrize(
    "policy",
    [HoursPolicy(credit_overnight=True), HoursPolicy(merge_days=True, daily_cap=480)],
)
def test_successive_partial_refreshes_match_full_rebuilds(
    spark, warehouse, awkward_data, policy, monkeypatch
):
    monkeypatch.setattr(work_totals, "MAX_PARTS", 2)
    warehouse.adopt(awkward_data)
    rebuild_cost(warehouse, policy)
    for day in ("2025-01-02", "2025-01-04", "2025-01-05"):
        ingest_employees_and_timesheets(
            warehouse,
            *[
                df.filter(f"drop_date = '{day}'")
                for df in read_drops(spark, awkward_data)
            ],
        )
        assert refresh_cost(warehouse, policy) == RefreshResult.PARTIAL
        assert_rows(
            warehouse.cost.read(),
            collect_sorted_rows(branch_month_cost(*warehouse.read_clean(), policy)),
        )


def test_append_mode_resumed_after_failure_matches_single_run(
    spark, warehouse, tmp_path, awkward_data
):
    drops = read_drops(spark, awkward_data)
    warehouse.adopt(awkward_data)
    with stopping_at(cost_history, "refresh_cost"):
        append_daily_cost(
            warehouse, *[df.filter("drop_date <= '2025-01-02'") for df in drops]
        )
    first_run_mtimes = get_file_mtimes(tmp_path / "warehouse/mart")

    append_daily_cost(warehouse, *drops)
    assert_matches_sql(read_daily_history(warehouse), COST_HISTORY_SQL, awkward_data)
    assert_matches_sql(
        warehouse.timesheets.read(), TIMESHEETS_AFTER_DROPS_SQL, awkward_data
    )
    assert (
        first_run_mtimes
        and first_run_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )

    mtimes_before = get_file_mtimes(tmp_path)
    append_daily_cost(warehouse, *drops)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_append_mode_handles_late_data_and_mistyped_date_without_data_loss(
    spark, warehouse, tmp_path
):
    def append_drops(employees, timesheets):
        mtimes_before = get_file_mtimes(tmp_path)
        drops = make_dataframe(
            spark, drop_schema(EMPLOYEES), employees
        ), make_dataframe(spark, drop_schema(TIMESHEETS), timesheets)
        append_daily_cost(warehouse, *drops)
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    def make_timesheet_row(drop_date, arrival_no):
        return drop_date, arrival_no, arrival_no, 1, "2024-12-30", None, None

    append_drops([("2025-01-02", 2, 1, 3, 2400, "2024-01-01", None)], [])
    append_drops(
        [("2025-01-02", 1, 1, 3, 5, "2024-01-01", None)],
        [make_timesheet_row("2025-01-02", 1)],
    )
    assert_rows(
        read_daily_history(warehouse), [("2025-01-03", 3, 2024, 12, 2400, 8.0, 300.0)]
    )
    append_drops([], [make_timesheet_row("2925-01-03", 2)])
    append_drops([], [make_timesheet_row("2025-01-04", 3)])
    for cost_df in (CostHistory(warehouse).current(), warehouse.cost.read()):
        assert_rows(cost_df, [(3, 2024, 12, 2400, 24.0, 100.0)])


def test_append_mode_applies_second_file_for_processed_day(
    warehouse, tmp_path, drop_folders
):
    append_daily_cost_from_csv(warehouse, *drop_folders)
    write_csv(tmp_path / "employees/2025-01-01-2.csv", "employee_id,salary", "1,1600")
    append_daily_cost_from_csv(warehouse, *drop_folders)
    assert_rows(
        read_daily_history(warehouse)["drop_date", "cost_per_hour"],
        [("2025-01-01", 100), ("2025-01-02", 200)],
    )
    assert (
        warehouse.employees.latest().notes["staging_version"]
        == warehouse.staging(warehouse.employees).latest().number
    )


def test_write_modes_share_progress_across_failure_and_cost_table_deletion(
    spark, warehouse, tmp_path, drop_folders
):
    def run_daily_job(day, mode):
        reopened = Warehouse(spark, warehouse.folder.location)
        options = {
            "run_date": date(2025, 1, day),
            "mode": mode,
            "result_table": "result",
        }
        daily_increment(reopened, *drop_folders, HoursPolicy(daily_cap=240), **options)
        return collect_sorted_rows(
            reopened.table("mart", "result")
            .read()
            .select("run_date", "branch_id", "cost_per_hour")
        )

    with stopping_at(daily, "refresh_cost", after=True):
        run_daily_job(1, WriteMode.APPEND)
    assert run_daily_job(1, WriteMode.APPEND) == [("2025-01-01", 3, 200)]
    assert (
        run_daily_job(2, WriteMode.OVERWRITE)
        == run_daily_job(3, WriteMode.APPEND)
        == [("2025-01-02", 3, 200)]
    )
    write_csv(tmp_path / "employees/2025-01-09.csv", "employee_id,branch_id", "1,4")
    shutil.rmtree(tmp_path / "warehouse/mart/branch_month_cost")
    assert run_daily_job(4, WriteMode.APPEND) == [
        ("2025-01-02", 3, 200),
        ("2025-01-04", 3, None),
        ("2025-01-04", 4, 200),
    ]


def test_user_mart_rebuilds_on_data_or_query_change_and_is_preserved_on_failure(
    spark, two_branches, tmp_path
):
    mart = UserMart(
        "heads",
        write_csv(
            tmp_path / "heads.sql",
            "SELECT count(*) AS heads, '{}' AS note FROM {employees}",
        ),
    )
    assert [mart.refresh(two_branches) for _ in range(2)] == [
        RefreshResult.FULL,
        RefreshResult.NOT_NEEDED,
    ]
    for expected in (RefreshResult.FULL, RefreshResult.NOT_NEEDED):
        two_branches.employees.upsert(make_dataframe(spark, "employee_id long", [(9,)]))
        assert mart.refresh(two_branches) == expected

    write_csv(
        mart.query_file,
        "SELECT assert_true(timesheet_id < 0) IS NULL AS fails FROM {timesheets}",
    )
    with pytest.raises(PySparkException):
        mart.refresh(two_branches)
    assert_rows(two_branches.table("mart", "heads").read(), [(3, "{}")])
    write_csv(mart.query_file, "SELECT count(*) AS sheets FROM {timesheets}")
    assert mart.refresh(two_branches) == RefreshResult.FULL
    assert_rows(two_branches.table("mart", "heads").read(), [(4,)])


def test_append_mode_applies_csv_update_to_timesheet_with_malformed_stored_time(
    spark, two_branches, tmp_path
):
    # The malformed time is synthetic test data.
    two_branches.timesheets.replace(
        make_dataframe(spark, TIMESHEETS.schema, [(11, 1, "2024-01-05", "8h30", None)])
    )
    employees_csv = write_csv(tmp_path / "staff-2025-01-01.csv", "employee_id")
    timesheets_csv = write_csv(
        tmp_path / "sheets-2025-01-01.csv", "timesheet_id,employee_id", "11,2"
    )
    append_daily_cost_from_csv(two_branches, str(employees_csv), str(timesheets_csv))

    assert_rows(two_branches.timesheets.read(), [(11, 2, "2024-01-05", "8h30", None)])
    assert_rows(
        two_branches.cost_history.read().select("branch_id", "cost_per_hour"),
        [(1, None), (2, 100.0)],
    )


def test_full_snapshot_quarantines_null_keys_and_supports_as_of_date(
    warehouse, tmp_path
):
    employees = [
        (1, "2024-01-01", 7, 100, 1_000_000),
        (2, "2024-02-01", 7, 99, 1_500_000),
    ]
    employees += [(3, "2024-03-01", 7, 98, 2_500_000), (4, "2024-01-01", None, 1, 1)]
    data_dir = write_data_folder(
        tmp_path / "archive",
        employees_staging=[(*row, "2024-01-01", None) for row in employees],
        timesheets_staging=[
            (1, "2024-01-03", 50, 7, "2024-01-02", "08:00:00", "18:00:00")
        ],
    )
    archive_mtimes = get_file_mtimes(tmp_path / "archive")

    assert_rows(
        full_snapshot(warehouse, data_dir), [(98, 2024, 1, 2_500_000, 10.0, 250_000.0)]
    )
    assert_rows(
        full_snapshot(warehouse, data_dir, as_of=date(2024, 2, 1)),
        [(99, 2024, 1, 1_500_000, 10.0, 150_000.0)],
    )
    assert_rows(warehouse.employees.read(), [(7, 99, 1_500_000, "2024-01-01", None)])
    quarantined_df = warehouse.quarantine(warehouse.employees, "archive").read()
    assert_rows(quarantined_df.select("arrival_no", "reason"), [(4, "null_key")])
    assert get_file_mtimes(tmp_path / "archive") == archive_mtimes


def test_merge_report_matches_written_rows(spark, warehouse, awkward_data):
    warehouse.adopt(awkward_data)
    export_df = read_input(spark, awkward_data, "timesheets_staging").drop(
        "ingest_date"
    )
    merged_df, report = merge_export(warehouse, warehouse.timesheets, export_df)
    assert_rows(merged_df.groupBy("_status").count(), vars(report.counts).items())
    assert_rows(
        warehouse.timesheets.read(), collect_sorted_rows(merged_df.drop("_status"))
    )
    assert (
        report.quarantined
        == warehouse.quarantine(warehouse.timesheets, "export").read().count()
        > 0
    )


def test_generic_merge_handles_duplicate_keys_null_keys_and_varying_columns(
    spark, warehouse
):
    warehouse.table("clean", "branches").replace(
        make_dataframe(spark, "code string, city string, rent long", [("A", "Ely", 1)])
    )
    rents_df = make_dataframe(
        spark,
        "code string, rent long, sent long",
        [("A", 3, 1), ("A", 2, 2), (None, 9, 3)],
    )
    cities_df = make_dataframe(
        spark, "city string, code string", [("Rye", "B"), ("Rye", "B"), ("Usk", None)]
    )
    merge_into_any_table(warehouse, "branches", ["code"], rents_df, order=["sent"])
    merged_df, _ = merge_into_any_table(warehouse, "branches", ["code"], cities_df)

    assert_rows(merged_df, [("A", "Ely", 2, "retained"), ("B", "Rye", None, "new")])
    quarantined_df = warehouse.table("quarantine", "branches_export").read()
    assert_rows(
        quarantined_df.select("rent", "city", "reason"),
        [(9, None, "null_key"), (None, "Usk", "null_key")],
    )


def test_drop_with_unknown_column_is_rejected_before_any_write(
    spark, two_branches, tmp_path
):
    drop_df = make_dataframe(
        spark,
        "drop_date date, arrival_no long, employee_id long, bonus long",
        [("2025-01-01", 1, None, 5)],
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(SchemaMismatchError, match="bonus"):
        ingest_drops(two_branches, two_branches.employees, drop_df)
    with pytest.raises(SchemaMismatchError, match="bonus"):
        merge_into_any_table(
            two_branches,
            "employees",
            ["employee_id"],
            drop_df.select("employee_id", "bonus"),
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
