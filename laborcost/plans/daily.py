"""Daily job: upsert employees and timesheets, then refresh the results if anything has changed.

Every step commits atomically and derives its remaining work from table state, so any failure can be recovered
from by rerunning the same job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.operators.changes import union_tables
from laborcost.operators.hours import DEFAULT_HOURS_POLICY, HoursPolicy
from laborcost.plans.cost_table import RefreshResult, rebuild_cost, refresh_cost
from laborcost.plans.csv_ingest import load_employees_and_timesheets
from laborcost.plans.ingest import IngestReport
from laborcost.plans.results import CostHistory, UserMart, WriteMode
from laborcost.plans.staging import apply_both, stage_employees_and_timesheets
from laborcost.schemas import TARGET_TABLES
from laborcost.session import run_concurrently
from laborcost.sources.csv_export import as_csv_files, as_deliveries
from laborcost.sources.inputs import (
    read_csv_drops,
    read_deliveries,
    read_drops,
    read_stored,
)
from laborcost.sources.keyed import WRITTEN_IN, KeyedTable
from laborcost.sources.warehouse import Warehouse

STAFFING_BY_HOUR = UserMart(
    "staffing_by_hour", resources.files(__package__) / "staffing_by_hour.sql"
)


@dataclass(frozen=True)
class DailyRunReport:
    """Per-table results of a daily run."""

    employees: IngestReport
    timesheets: IngestReport
    cost: RefreshResult
    mart: RefreshResult | None = None


def daily_increment(
    warehouse: Warehouse,
    employees_csv: str,
    timesheets_csv: str,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
    partial: bool = False,
    *,
    run_date: date | None = None,
    mode: WriteMode | None = None,
    result_table: str | None = None,
    mart: UserMart | None = None,
) -> DailyRunReport:
    """Run the daily job on CSV files. Each location is a file or a folder; previously loaded files are skipped.

    New files are first copied into the raw zone. They are applied in this run regardless of their dates, without
    overwriting data from files sent after them. Employees are written before timesheets. The warehouse supplies the
    names and keys of the tables and the name of the cost table, which is always brought up to date.

    Args:
        partial: Recompute only the affected branch-months instead of the whole cost table.
        run_date: The date recorded as the files' received date; defaults to today.
        mode: If set, also append to or overwrite a dated result table; see `CostHistory`.
        result_table: The name of that table; defaults to the cost table's name with a `_history` suffix.
        mart: An optional user-defined mart to refresh as well.
    """
    run_date = run_date or date.today()
    history = CostHistory(warehouse, result_table)
    if mode == WriteMode.APPEND:
        history.open(policy, partial)
    employee_report, timesheet_report = ingest_delivery(
        warehouse, employees_csv, timesheets_csv, run_date
    )
    refresh_result = refresh_cost(warehouse, policy, partial)
    if mode:
        history.write(WriteMode(mode), run_date)
    return DailyRunReport(
        employee_report,
        timesheet_report,
        refresh_result,
        mart.refresh(warehouse) if mart else None,
    )


def run_daily_increment_from_drops(
    warehouse: Warehouse,
    employee_drops: DataFrame,
    timesheet_drops: DataFrame,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
    partial: bool = False,
) -> DailyRunReport:
    """Run the daily job on drops that are already parsed into columns."""
    employee_report, timesheet_report = _upsert_clean_tables(
        warehouse,
        stage_employees_and_timesheets(warehouse, employee_drops, timesheet_drops),
    )
    return DailyRunReport(
        employee_report, timesheet_report, refresh_cost(warehouse, policy, partial)
    )


def ingest_delivery(
    warehouse: Warehouse, employees_csv: str, timesheets_csv: str, received: date
) -> list[IngestReport]:
    """Run the ingestion phase of the daily job: land and stage new files, then upsert both tables."""
    load_reports = load_employees_and_timesheets(
        warehouse, employees_csv, timesheets_csv, received
    )
    return _upsert_clean_tables(
        warehouse, [report.quarantined for report in load_reports]
    )


def run_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the pending CSV drops, exported as files, and return the cost table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    with as_csv_files(*read_csv_drops(spark, data_dir), TARGET_TABLES) as locations:
        daily_increment(warehouse, *locations)
    return warehouse.cost.read()


def run_user_mart(
    spark: SparkSession, data_dir: str, mart: UserMart = STAFFING_BY_HOUR
) -> DataFrame:
    """Run the daily job with a user-defined mart (staffing by hour by default) and return the mart's rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    with as_csv_files(*read_csv_drops(spark, data_dir), TARGET_TABLES) as locations:
        daily_increment(warehouse, *locations, mart=mart)
    return warehouse.table("mart", mart.name).read()


def run_write_modes(
    spark: SparkSession, data_dir: str, overwrite_on: date = date(2025, 1, 3)
) -> DataFrame:
    """Run the daily job per delivery date, appending except on `overwrite_on`, and return the dated result table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    with as_deliveries(*read_deliveries(spark, data_dir), [overwrite_on]) as deliveries:
        for run_date, locations in deliveries.items():
            mode = WriteMode.OVERWRITE if run_date == overwrite_on else WriteMode.APPEND
            daily_increment(
                warehouse,
                *locations,
                partial=True,
                run_date=run_date,
                mode=mode,
                result_table="daily_cost",
            )
    return warehouse.table("mart", "daily_cost").read().drop("run_no")


def run_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files in order of received date and return all rows with the date each last changed."""
    warehouse = Warehouse.scratch(spark, data_dir)
    versions_by_table: dict[KeyedTable, dict[date, int]] = {
        warehouse.employees: {},
        warehouse.timesheets: {},
    }
    with as_deliveries(*read_deliveries(spark, data_dir)) as deliveries:
        for received_date, locations in deliveries.items():
            ingest_delivery(warehouse, *locations, received_date)
            for table, version_by_date in versions_by_table.items():
                version_by_date[received_date] = table.latest().number
    return union_tables(
        *(
            (table.spec, _with_last_change_date(table, version_by_date))
            for table, version_by_date in versions_by_table.items()
        )
    )


def run_restart_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery on a copy: stop a daily run after its upserts, rerun it and return the cost table.

    The two runs share only the persisted tables. The second finds no rows left to change, detects that the
    cost table is stale relative to the clean tables, and rebuilds it.
    """
    interrupted_warehouse = Warehouse.scratch(spark)
    employees, timesheets = read_stored(spark, data_dir)
    run_concurrently(
        spark,
        lambda: interrupted_warehouse.employees.replace(employees),
        lambda: interrupted_warehouse.timesheets.replace(timesheets),
    )
    rebuild_cost(interrupted_warehouse)
    _upsert_clean_tables(
        interrupted_warehouse,
        stage_employees_and_timesheets(
            interrupted_warehouse, *read_drops(spark, data_dir)
        ),
    )

    restarted_warehouse = Warehouse(spark, interrupted_warehouse.folder.location)
    run_daily_increment_from_drops(restarted_warehouse, *read_drops(spark, data_dir))
    return restarted_warehouse.cost.read()


def _upsert_clean_tables(
    warehouse: Warehouse, quarantined: Sequence[int]
) -> list[IngestReport]:
    table_names = warehouse.employees.spec.name, warehouse.timesheets.spec.name
    return [
        IngestReport(*report_fields).logged()
        for report_fields in zip(table_names, quarantined, apply_both(warehouse))
    ]


def _with_last_change_date(
    table: KeyedTable, version_by_date: dict[date, int]
) -> DataFrame:
    """Return the table's rows with `changed_on`, derived from its change sets and each day's final version."""
    key_columns = list(table.spec.key)
    current_version = table.latest()
    candidate_dates = [
        F.when(F.max(WRITTEN_IN) <= version, day)
        for day, version in version_by_date.items()
    ]
    changes = table.changes_since(current_version.notes["replaced_in"], current_version)
    last_change_dates = changes.groupBy(*key_columns).agg(
        F.coalesce(*candidate_dates, F.lit(None).cast("date")).alias("changed_on")
    )
    return table.read(current_version).join(last_change_dates, key_columns, "left")
