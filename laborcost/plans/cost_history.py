"""Process pending drops day by day in append mode, adding each day's changed cost rows to a history table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from laborcost.operators.hours import DEFAULT_HOURS_POLICY, HoursPolicy
from laborcost.plans.cost_table import refresh_cost
from laborcost.plans.csv_ingest import load_employees_and_timesheets
from laborcost.plans.results import CostHistory, WriteMode
from laborcost.plans.staging import (
    apply_both,
    get_pending_days,
    stage_employees_and_timesheets,
)
from laborcost.schemas import TARGET_TABLES
from laborcost.sources.csv_export import as_csv_files
from laborcost.sources.inputs import read_csv_drops, read_drops
from laborcost.sources.warehouse import Warehouse


def append_daily_cost(
    warehouse: Warehouse,
    employee_drops: DataFrame,
    timesheet_drops: DataFrame,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
) -> None:
    """Stage new drop rows, then run `append_staged_days`. Reruns are idempotent."""
    stage_employees_and_timesheets(warehouse, employee_drops, timesheet_drops)
    append_staged_days(warehouse, policy)


def append_daily_cost_from_csv(
    warehouse: Warehouse,
    employees_csv: str,
    timesheets_csv: str,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
) -> None:
    """Load new employee and timesheet CSV files, then run `append_staged_days`."""
    load_employees_and_timesheets(warehouse, employees_csv, timesheets_csv)
    append_staged_days(warehouse, policy)


def append_staged_days(
    warehouse: Warehouse, policy: HoursPolicy = DEFAULT_HOURS_POLICY
) -> None:
    """For each drop date, upsert the staged rows, refresh the cost table incrementally and append the changes.

    Late-arriving rows for a date that was already appended are still applied, in the order they were sent. Their
    changes are recorded under the next open date, and changes from future-dated rows under today's date. History
    for earlier dates is never rewritten, and a date without changes adds no rows.
    """
    history = CostHistory(warehouse)
    tables = (warehouse.employees, warehouse.timesheets)
    history.open(policy, partial=True)
    # Checkpoint the in-progress date before its upserts, so a run that fails after them resumes under the same date.
    pending_dates = set().union(
        *(get_pending_days(warehouse, table) for table in tables)
    )
    in_progress_date = _get_metadata_date(history, "in_hand")
    for drop_date in sorted(
        pending_dates | {in_progress_date} if in_progress_date else pending_dates
    ):
        last_closed_date = _get_metadata_date(history, "closed") or date.min
        history.table.annotate(in_hand=drop_date.isoformat())
        apply_both(warehouse, drop_date)
        refresh_cost(warehouse, policy)
        posting_date = min(drop_date, date.today())
        history.write(
            WriteMode.APPEND, max(posting_date, last_closed_date + timedelta(1))
        )
        history.table.annotate(
            in_hand=None,
            closed=max(
                drop_date if drop_date == posting_date else last_closed_date,
                last_closed_date,
            ).isoformat(),
        )


def run_append_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending drops day by day in append mode and return the history."""
    warehouse = Warehouse.scratch(spark, data_dir)
    append_daily_cost(warehouse, *read_drops(spark, data_dir))
    return read_daily_history(warehouse)


def run_append_daily_cost_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending drops from CSV files day by day in append mode and return the history."""
    warehouse = Warehouse.scratch(spark, data_dir)
    with as_csv_files(*read_csv_drops(spark, data_dir), TARGET_TABLES) as locations:
        append_daily_cost_from_csv(warehouse, *locations)
    return read_daily_history(warehouse)


def read_daily_history(warehouse: Warehouse) -> DataFrame:
    """Return the rows appended by `append_staged_days`, with the date they were recorded under as `drop_date`."""
    return (
        warehouse.cost_history.read()
        .withColumnRenamed("run_date", "drop_date")
        .drop("run_no")
    )


def _get_metadata_date(history: CostHistory, name: str) -> date | None:
    iso_date = history.table.latest().notes.get(name)
    return date.fromisoformat(iso_date) if iso_date else None
