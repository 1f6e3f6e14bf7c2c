"""Ingest parsed incremental drops and full exports into the clean tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from laborcost.operators.changes import (
    STATUS,
    validate_drop_schema,
    get_rejected_rows,
    get_latest_valid_rows,
)
from laborcost.plans.quarantine import set_aside
from laborcost.schemas import ARCHIVE_ORDER, TableSpec
from laborcost.session import run_concurrently
from laborcost.sources.inputs import read_input
from laborcost.sources.keyed import ChangeCounts, KeyedTable
from laborcost.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Change counts and the number of newly quarantined rows for a batch ingested into a table."""

    table: str
    quarantined: int
    counts: ChangeCounts

    def logged(self) -> IngestReport:
        """Log this report and return it."""
        log.info("%s: %s, %d quarantined", self.table, self.counts, self.quarantined)
        return self


def ingest_drops(
    warehouse: Warehouse, table: KeyedTable, drops_df: DataFrame, **metadata: Any
) -> IngestReport:
    """Upsert the latest valid row per key, by `drop_date` and `arrival_no`, without combining values across rows.

    Rows with a null key or a malformed time are quarantined. Drops with columns not in the table schema are
    rejected before anything is written. Reapplying the same drops is idempotent.
    """
    latest_df = get_latest_valid_rows(drops_df, table.spec)
    rejected_df = get_rejected_rows(drops_df, table.spec)
    validate_drop_schema(table.spec, latest_df)
    quarantined_count, change_counts = run_concurrently(
        warehouse.spark,
        lambda: set_aside(warehouse.quarantine(table, "drops"), rejected_df),
        lambda: table.upsert(latest_df, **metadata),
    )
    return IngestReport(table.spec.name, quarantined_count, change_counts).logged()


def ingest_employees_and_timesheets(
    warehouse: Warehouse, employee_drops_df: DataFrame, timesheet_drops_df: DataFrame
) -> list[IngestReport]:
    """Run `ingest_drops` concurrently for the employees and timesheets tables."""
    return run_concurrently(
        warehouse.spark,
        lambda: ingest_drops(warehouse, warehouse.employees, employee_drops_df),
        lambda: ingest_drops(warehouse, warehouse.timesheets, timesheet_drops_df),
    )


def merge_export(
    warehouse: Warehouse,
    table: KeyedTable,
    export_df: DataFrame,
    order: Sequence[str] = ARCHIVE_ORDER,
) -> tuple[DataFrame, IngestReport]:
    """Merge a batch similar in size to the target table, such as a full re-export, and report the differences.

    Deduplicates to the latest valid row per key by `order`. Omitted columns keep their existing values; a batch
    with unknown columns is rejected before anything is written. Returns the merged rows, each with a `_status`
    of new, updated, unchanged or retained, and the ingest report.
    """
    latest_df = get_latest_valid_rows(export_df, table.spec, order)
    rejected_df = get_rejected_rows(export_df, table.spec)
    validate_drop_schema(table.spec, latest_df)
    quarantined_count, (merged_df, change_counts) = run_concurrently(
        warehouse.spark,
        lambda: set_aside(warehouse.quarantine(table, "export"), rejected_df),
        lambda: table.merge(latest_df),
    )
    return (
        merged_df,
        IngestReport(table.spec.name, quarantined_count, change_counts).logged(),
    )


def merge_into_any_table(
    warehouse: Warehouse,
    table_name: str,
    key_columns: Sequence[str],
    drop_df: DataFrame,
    order: Sequence[str] = (),
) -> tuple[DataFrame, IngestReport]:
    """Run `merge_export` on any clean table, given its name and key columns. The schema is read from the table.

    If `order` is empty, the row that sorts highest by value is kept for each key, so the result is deterministic.
    """
    spec = TableSpec(
        table_name,
        warehouse.table("clean", table_name).read().schema,
        tuple(key_columns),
    )
    default_order = [column for column in spec.columns if column in drop_df.columns]
    return merge_export(
        warehouse, warehouse.keyed("clean", spec), drop_df, order or default_order
    )


def run_ingest_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending employee drops and return the updated employees table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingest_drops(
        warehouse, warehouse.employees, read_input(spark, data_dir, "employee_drops")
    )
    return warehouse.employees.read()


def run_ingest_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending timesheet drops and return the updated timesheets table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingest_drops(
        warehouse, warehouse.timesheets, read_input(spark, data_dir, "timesheet_drops")
    )
    return warehouse.timesheets.read()


def run_merge_full_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full timesheet archive into the timesheets table and return every row with its merge status."""
    warehouse = Warehouse.scratch(spark, data_dir)
    export_df = read_input(spark, data_dir, "timesheets_staging").drop("ingest_date")
    merged_df, _ = merge_export(warehouse, warehouse.timesheets, export_df)
    return merged_df.withColumnRenamed(STATUS, "status")
