"""Publish the cost table and keep it in sync with the clean tables.

Each version of the cost table records the versions of the clean tables that it was computed from. Staleness is
determined from this metadata rather than from the current run's changes, so if a run fails between its upserts
and the rebuild, the next run recovers.
"""

from __future__ import annotations

import logging
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.functions.months import truncate_to_month
from laborcost.operators.changes import to_signed_deltas
from laborcost.operators.cost import COST_KEY, cost_columns, aggregate_monthly_totals
from laborcost.operators.hours import (
    DEFAULT_HOURS_POLICY,
    HoursPolicy,
    filter_branch_employees,
)
from laborcost.operators.payroll import get_pay_periods, with_pay
from laborcost.operators.skew import join_lookup
from laborcost.plans.ingest import ingest_employees_and_timesheets
from laborcost.plans.work_totals import SourceSnapshot, work_totals
from laborcost.session import run_concurrently
from laborcost.sources.folders import materialize, temporary_folder
from laborcost.sources.inputs import read_drops
from laborcost.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshResult(StrEnum):
    """The type of refresh performed to bring a result up to date."""

    NOT_NEEDED = "not needed"
    PARTIAL = "partial"
    FULL = "full"


def rebuild_cost(
    warehouse: Warehouse, policy: HoursPolicy = DEFAULT_HOURS_POLICY
) -> None:
    """Rebuild the entire cost table directly from the timesheets, ordered by branch, year and month."""
    snapshot = SourceSnapshot.current(warehouse, policy)
    employees = filter_branch_employees(warehouse.employees.read(snapshot.employees))
    _publish(
        snapshot,
        aggregate_monthly_totals(snapshot.work(employees), employees).select(
            *cost_columns()
        ),
    )


def refresh_cost(
    warehouse: Warehouse,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
    partial: bool = True,
) -> RefreshResult:
    """Refresh the cost table if it is missing or the clean tables have changed since it was computed.

    Args:
        partial: Recompute only the affected branch-months when the changed rows are known, and read their hours
            from `work_totals` instead of the timesheets. Only the first such refresh scans all timesheets.
    """
    snapshot = SourceSnapshot.current(warehouse, policy)
    cost_metadata = warehouse.cost.latest().notes
    result = RefreshResult.FULL
    if snapshot.are_in(cost_metadata):
        result = RefreshResult.NOT_NEEDED
    elif not partial:
        rebuild_cost(warehouse, policy)
    elif changes := snapshot.changes_since(cost_metadata):
        _refresh_incrementally(snapshot, *changes)
        result = RefreshResult.PARTIAL
    else:
        employees = filter_branch_employees(
            warehouse.employees.read(snapshot.employees)
        )
        _publish(
            snapshot,
            _compute_cost_from_totals(work_totals(snapshot), employees, F.lit(True)),
        )
    log.info("cost table refresh: %s", result)
    return result


def is_cost_current(warehouse: Warehouse) -> bool:
    """Return whether the cost table reflects every change to the clean tables, whichever hours policy it used."""
    metadata = warehouse.cost.latest().notes
    return "setup" in metadata and SourceSnapshot.current(
        warehouse, HoursPolicy(**metadata["setup"][-1])
    ).are_in(metadata)


def compute_refresh_scope(
    employees: DataFrame, employee_deltas: DataFrame, timesheet_deltas: DataFrame
) -> DataFrame:
    """Return the affected months per branch: those listed in `months`, plus every month from `since` onward.

    The deltas contain the old and new versions of changed rows. An employee change affects its branch from the join
    month onward. A timesheet change affects its month in the employee's current branch; any previous branch is
    covered by the employee's own change.
    """
    employee_scope = employee_deltas.select(
        "branch_id", truncate_to_month("join_date").alias("since")
    )
    timesheet_months = timesheet_deltas.select(
        "employee_id", truncate_to_month("work_date").alias("month_start")
    ).distinct()
    timesheet_scope = timesheet_months.join(employees, "employee_id").select(
        "branch_id", "month_start"
    )
    return (
        filter_branch_employees(
            employee_scope.unionByName(timesheet_scope, allowMissingColumns=True)
        )
        .groupBy("branch_id")
        .agg(
            F.min("since").alias("since"), F.collect_set("month_start").alias("months")
        )
    )


def run_branch_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cost table for the stored employees and timesheets."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_cost(warehouse)
    return warehouse.cost.read()


def run_incremental_cost_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cost table, apply the pending drops, refresh only the affected rows and return the table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    refresh_cost(warehouse)
    ingest_employees_and_timesheets(warehouse, *read_drops(spark, data_dir))
    refresh_cost(warehouse)
    return warehouse.cost.read()


def _refresh_incrementally(
    snapshot: SourceSnapshot, employee_changes: DataFrame, timesheet_changes: DataFrame
) -> None:
    warehouse = snapshot.warehouse
    employees = warehouse.employees.read(snapshot.employees)
    existing_cost = warehouse.cost.read()
    employee_deltas = to_signed_deltas(employee_changes, warehouse.employees.spec)
    timesheet_deltas = to_signed_deltas(timesheet_changes, warehouse.timesheets.spec)
    with temporary_folder(warehouse.spark) as temp_dir:
        totals, scope = run_concurrently(
            warehouse.spark,
            lambda: work_totals(snapshot),
            lambda: materialize(
                compute_refresh_scope(employees, employee_deltas, timesheet_deltas),
                temp_dir.path("scope"),
            ),
        )
        scoped_employees = join_lookup(
            employees, scope, "branch_id", spread_by="employee_id"
        )
        recomputed_cost = _compute_cost_from_totals(
            totals, scoped_employees, _is_in_scope(F.col("month_start"))
        )
        unaffected_cost = existing_cost.join(scope, "branch_id", "left").filter(
            ~_is_in_scope(F.make_date("year", "month", F.lit(1)))
        )
        _publish(
            snapshot,
            unaffected_cost.select(*existing_cost.columns).union(recomputed_cost),
        )


def _compute_cost_from_totals(
    totals: DataFrame, employees: DataFrame, predicate: Column
) -> DataFrame:
    """Compute cost rows from `work_totals`. A shared employee ID has only a few rows per month, so causes no skew."""
    by_branch_month = (
        totals.join(employees, "employee_id")
        .filter(predicate)
        .groupBy("branch_id", "month_start")
    )
    monthly_totals = by_branch_month.agg(
        F.sum("entries").alias("entries"), F.sum("minutes").alias("minutes")
    ).filter("entries > 0")
    return with_pay(monthly_totals, get_pay_periods(employees)).select(*cost_columns())


def _publish(snapshot: SourceSnapshot, cost: DataFrame) -> None:
    snapshot.warehouse.cost.replace(cost.orderBy(*COST_KEY), **snapshot.notes)


def _is_in_scope(month: Column) -> Column:
    return F.coalesce(
        (month >= F.col("since")) | F.array_contains("months", month), F.lit(False)
    )
