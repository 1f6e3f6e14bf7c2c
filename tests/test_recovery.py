"""Tests for restoring from the raw zone and rolling back a day's drops."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from laborcost import EMPLOYEES, TIMESHEETS, Warehouse
from laborcost.plans import recovery
from laborcost.plans.daily import run_daily_increment_from_drops, ingest_delivery
from laborcost.plans.recovery import restore_from_raw_zone, withdraw_day
from laborcost.schemas import drop_schema
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_dataframe,
    stopping_at,
    write_csv,
    write_data_folder,
)


@pytest.fixture
def opened(warehouse, tmp_path):
    """Return a warehouse seeded with one employee and one timesheet, with the source files deleted."""
    seed_rows = {
        "employees": [(1, 3, 800, "2024-01-01", None)],
        "timesheets": [(1, 1, "2024-12-30", None, None)],
    }
    warehouse.adopt(write_data_folder(tmp_path / "given", **seed_rows), keep_copy=True)
    shutil.rmtree(tmp_path / "given")
    return warehouse


def apply_employee_drops(warehouse, *rows):
    drops = [
        (f"2025-01-0{day}", arrival_no, employee_id, 3, salary, "2024-01-01", None)
        for day, arrival_no, employee_id, salary in rows
    ]
    spark = warehouse.spark
    run_daily_increment_from_drops(
        warehouse,
        make_dataframe(spark, drop_schema(EMPLOYEES), drops),
        make_dataframe(spark, drop_schema(TIMESHEETS), []),
    )


def test_restore_requires_only_initial_snapshot_and_files_received_by_cutoff(
    spark, opened, tmp_path
):
    source_dirs = [tmp_path / "inbox/employees", tmp_path / "inbox/timesheets"]
    write_csv(source_dirs[0] / "2025-01-09.csv", "employee_id,salary", "1,1600")
    write_csv(
        source_dirs[1] / "2025-01-02.csv",
        "timesheet_id,employee_id,date",
        "2,1,2024-12-31",
    )
    ingest_delivery(opened, *map(str, source_dirs), date(2025, 1, 2))
    write_csv(source_dirs[0] / "2025-01-01.csv", "employee_id,branch_id", "1,4")
    ingest_delivery(opened, *map(str, source_dirs), date(2025, 1, 3))

    for directory in [
        tmp_path / "inbox",
        tmp_path / "warehouse/clean",
        *tmp_path.glob("warehouse/raw/*_staging"),
    ]:
        shutil.rmtree(directory)
    raw_zone_mtimes = get_file_mtimes(tmp_path / "warehouse/raw")
    reopened = Warehouse(spark, opened.folder.location)
    assert_rows(
        restore_from_raw_zone(reopened, date(2025, 1, 2)),
        [(3, 2024, 12, 1600, 16.0, 100.0)],
    )
    assert_rows(reopened.employees.read(), [(1, 3, 1600, "2024-01-01", None)])
    assert get_file_mtimes(tmp_path / "warehouse/raw") == raw_zone_mtimes


def test_rollback_preserves_later_changes_and_prevents_reapplying_the_day(
    opened, tmp_path
):
    drops = [(2, 1, 1, 8000), (2, 2, 2, 8000), (2, 3, 3, 8000), (3, 4, 3, 400)]
    apply_employee_drops(opened, *drops)
    repaired_df = withdraw_day(opened, date(2025, 1, 2))
    assert_rows(
        repaired_df.select("id", "action", "salary"),
        [(1, "reverted", 800), (2, "removed", None)],
    )
    assert_rows(opened.cost.read(), [(3, 2024, 12, 1200, 8.0, 150.0)])

    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows(withdraw_day(opened, date(2025, 1, 2)), [])
    assert get_file_mtimes(tmp_path) == mtimes_before

    apply_employee_drops(opened, *drops, (1, 0, 4, 100))
    assert_rows(
        opened.employees.read().select("employee_id", "salary"),
        [(1, 800), (3, 400), (4, 100)],
    )
    assert opened.staging(opened.employees).read().count() == 5


def test_failed_rollback_completes_on_rerun(opened):
    apply_employee_drops(opened, (2, 1, 1, 8000))
    with stopping_at(recovery, "refresh_cost"):
        withdraw_day(opened, date(2025, 1, 2))
    withdraw_day(opened, date(2025, 1, 2))
    assert_rows(opened.cost.read(), [(3, 2024, 12, 800, 8.0, 100.0)])


def test_recovery_rejects_tables_not_built_from_raw_zone(spark, warehouse):
    warehouse.employees.replace(
        make_dataframe(spark, EMPLOYEES.schema, [(1, 3, 800, None, None)])
    )
    for recover in (restore_from_raw_zone, withdraw_day):
        with pytest.raises(ValueError, match="raw zone"):
            recover(warehouse, date(2025, 1, 2))
    assert not warehouse.timesheets.exists()
