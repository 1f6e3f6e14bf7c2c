"""Rebuild the clean tables and the cost table from all received data, optionally as of an earlier date."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.operators.changes import has_null_key
from laborcost.operators.dedup import deduplicate_latest
from laborcost.operators.hours import DEFAULT_HOURS_POLICY, HoursPolicy
from laborcost.plans.cost_table import rebuild_cost
from laborcost.plans.csv_ingest import load_csv
from laborcost.plans.quarantine import set_aside
from laborcost.plans.staging import replace_from_staging
from laborcost.schemas import ARCHIVE_ORDER, TARGET_TABLES
from laborcost.session import run_concurrently
from laborcost.sources.csv_export import as_csv_files
from laborcost.sources.inputs import read_archive, read_csv_drops, read_input
from laborcost.sources.keyed import KeyedTable
from laborcost.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_table(warehouse: Warehouse, table: KeyedTable, archive: DataFrame) -> int:
    """Overwrite a clean table with the latest archive row for each key, leaving values unchanged.

    Rows with a null key are quarantined. Returns the number of newly quarantined rows.
    """
    spec = table.spec
    null_key_rows = archive.filter(has_null_key(spec)).withColumn(
        "reason", F.lit("null_key")
    )
    quarantined_count, _ = run_concurrently(
        warehouse.spark,
        lambda: set_aside(warehouse.quarantine(table, "archive"), null_key_rows),
        lambda: table.replace(
            deduplicate_latest(
                archive.select(*ARCHIVE_ORDER, *spec.columns), spec.key, ARCHIVE_ORDER
            )
        ),
    )
    log.info(
        "%s: rebuilt from the archive, %d rows without a key quarantined",
        spec.name,
        quarantined_count,
    )
    return quarantined_count


def full_snapshot(
    warehouse: Warehouse,
    archive_dir: str,
    as_of: date | None = None,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
) -> DataFrame:
    """Rebuild both clean tables and the cost table from the archive in `archive_dir` and return the cost table.

    Args:
        as_of: Use only rows received on or before this date, for a point-in-time restore.
    """
    employees, timesheets = (
        archive.filter(F.col("ingest_date") <= as_of) if as_of else archive
        for archive in read_archive(warehouse.spark, archive_dir)
    )
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_table(warehouse, warehouse.employees, employees),
        lambda: rebuild_table(warehouse, warehouse.timesheets, timesheets),
    )
    rebuild_cost(warehouse, policy)
    return warehouse.cost.read()


def full_snapshot_from_csv(
    warehouse: Warehouse,
    employees_csv: str,
    timesheets_csv: str,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
) -> DataFrame:
    """Load CSV files into staging, rebuild all three tables from all staged data and return the cost table.

    Use this for the initial load of a warehouse, or to restore lost tables even if old files have been deleted.
    """

    def load_and_rebuild(table: KeyedTable, location: str) -> None:
        load_csv(warehouse, table, location)
        replace_from_staging(warehouse, table)

    run_concurrently(
        warehouse.spark,
        lambda: load_and_rebuild(warehouse.employees, employees_csv),
        lambda: load_and_rebuild(warehouse.timesheets, timesheets_csv),
    )
    rebuild_cost(warehouse, policy)
    return warehouse.cost.read()


def run_full_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables from the whole archive and return the cost table."""
    return full_snapshot(Warehouse.scratch(spark), data_dir)


def run_full_snapshot_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables from only the CSV drops, read as files, and return the cost table."""
    with as_csv_files(*read_csv_drops(spark, data_dir), TARGET_TABLES) as locations:
        return full_snapshot_from_csv(Warehouse.scratch(spark), *locations)


def run_restore_from_raw(
    spark: SparkSession, data_dir: str, day: date = date(2024, 6, 30)
) -> DataFrame:
    """Restore all tables to their state as of `day` and return the cost table."""
    return full_snapshot(Warehouse.scratch(spark), data_dir, as_of=day)


def run_dedup_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean employees table from its archive and return it."""
    warehouse = Warehouse.scratch(spark)
    rebuild_table(
        warehouse, warehouse.employees, read_input(spark, data_dir, "employees_staging")
    )
    return warehouse.employees.read()


def run_dedup_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean timesheets table from its archive and return it."""
    warehouse = Warehouse.scratch(spark)
    rebuild_table(
        warehouse,
        warehouse.timesheets,
        read_input(spark, data_dir, "timesheets_staging"),
    )
    return warehouse.timesheets.read()
