"""Ingest CSV drops into the clean tables in three restartable steps: land the files, stage their rows, upsert."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.functions.columns import columns
from laborcost.operators.csv_lines import (
    LAYOUT_COLUMNS,
    OK,
    validate_headers,
    parse_lines,
    with_layout,
)
from laborcost.operators.dedup import deduplicate_latest_per_column
from laborcost.plans.ingest import IngestReport
from laborcost.plans.quarantine import set_aside
from laborcost.plans.staging import apply_staged, publish_day_partitions
from laborcost.schemas import (
    CSV_ORDER,
    EMPLOYEES,
    TIMESHEETS,
    TableSpec,
    staging_schema,
)
from laborcost.session import run_concurrently
from laborcost.sources.csv_export import as_csv_files
from laborcost.sources.csv_files import list_files, read_lines
from laborcost.sources.folders import written
from laborcost.sources.inputs import read_csv_drops
from laborcost.sources.keyed import KeyedTable
from laborcost.sources.tables import Table
from laborcost.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for a CSV load.

    Attributes:
        files: Number of new files read.
        refused: Number of those files rejected entirely because of an invalid header.
        quarantined: Number of lines quarantined, including the headers of rejected files.
    """

    files: int = 0
    refused: int = 0
    quarantined: int = 0


def load_csv(
    warehouse: Warehouse, table: KeyedTable, location: str, received: date | None = None
) -> LoadReport:
    """Land and stage the new CSV files under a location; see `load_files`."""
    return load_files(
        warehouse, table, list_files(warehouse.spark.read, location), received
    )


def load_employees_and_timesheets(
    warehouse: Warehouse,
    employees_csv: str,
    timesheets_csv: str,
    received: date | None = None,
) -> list[LoadReport]:
    """Run `load_csv` for employees and timesheets concurrently."""
    return run_concurrently(
        warehouse.spark,
        lambda: load_csv(warehouse, warehouse.employees, employees_csv, received),
        lambda: load_csv(warehouse, warehouse.timesheets, timesheets_csv, received),
    )


def load_files(
    warehouse: Warehouse,
    table: KeyedTable,
    file_listing: DataFrame,
    received: date | None = None,
) -> LoadReport:
    """Copy new files from the listing into the raw zone and stage the copies. `received` defaults to today.

    Rejected lines are quarantined with their path and line number. So are all lines of a rejected file, whose header
    gets its validation status as the reason. The staging table commits the last staged landing number in the same
    version as its rows, so each file is staged exactly once.
    """
    spec = table.spec
    landed_files = warehouse.landed_files(table)
    staging = warehouse.staging(table)
    landed_files.land(file_listing, received or date.today())
    landing_version = landed_files.latest()
    staging_version = staging.latest()
    if landing_version.number == (
        last_staged_landing := staging_version.notes.get("landing", 0)
    ):
        return LoadReport()
    files, num_tasks = landed_files.files(landing_version, after=last_staged_landing)
    validated_files = _validate_headers(files, spec)
    parsed = parse_files(files, num_tasks, spec)
    counts = validated_files.agg(F.count("*"), F.count_if(F.col("status") != OK))
    (file_count, rejected_file_count), partitions = run_concurrently(
        warehouse.spark, counts.first, lambda: _write_records(staging, parsed)
    )

    quarantine = warehouse.quarantine(table, "csv")
    quarantined_count = 0
    rejected_folders = [partitions.pop("day=none")] if "day=none" in partitions else []
    if rejected_file_count or rejected_folders or not quarantine.exists():
        quarantined_count = set_aside(
            quarantine,
            _build_quarantine_rows(
                staging.read_folders(rejected_folders, parsed.schema), validated_files
            ),
        )
    publish_day_partitions(
        staging, staging_version, partitions, landing=landing_version.number
    )
    report = LoadReport(file_count, rejected_file_count, quarantined_count)
    log.log(
        logging.WARNING if rejected_file_count else logging.INFO,
        "%s: %s",
        spec.name,
        report,
    )
    return report


def parse_files(files: DataFrame, tasks: int, spec: TableSpec) -> DataFrame:
    """Parse landed files into records with `parse_lines`, using each file's own header.

    `arrival_no` is a record's 1-based position among all non-header lines with the same drop date and file ID.
    """
    lines = read_lines(
        _validate_headers(files, spec),
        tasks,
        "drop_date",
        "file_id",
        "lines_before",
        "path",
        *LAYOUT_COLUMNS,
    )
    numbered_lines = lines.withColumn(
        "arrival_no", F.col("lines_before") + F.col("line_no") - 1
    ).drop("lines_before")
    return parse_lines(numbered_lines.filter(F.col("line_no") > 1), spec)


def ingest_csv(warehouse: Warehouse, table: KeyedTable, location: str) -> IngestReport:
    """Load the new CSV files under a location and upsert their rows into any keyed table."""
    load_report = load_csv(warehouse, table, location)
    return IngestReport(
        table.spec.name, load_report.quarantined, apply_staged(warehouse, table)
    ).logged()


def ingest_archived_csv(
    warehouse: Warehouse, table: KeyedTable, files: DataFrame, lines: DataFrame
) -> IngestReport:
    """Upsert the table's CSV drops directly from DataFrames of files and lines, such as those in the raw archive."""
    spec = table.spec
    validated_files = validate_headers(
        files.filter(F.col("target_table") == spec.name), [spec]
    )
    with written(parse_lines(with_layout(lines, validated_files), spec)) as parsed:
        rejected_lines = parsed.filter(F.col("reason").isNotNull()).select(
            *CSV_ORDER, "reason", "line"
        )
        quarantined_count, upsert_counts = run_concurrently(
            warehouse.spark,
            lambda: set_aside(
                warehouse.quarantine(table, "archived_csv"), rejected_lines
            ),
            lambda: table.upsert(
                deduplicate_latest_per_column(
                    select_accepted_rows(parsed, spec), spec.key, CSV_ORDER
                )
            ),
        )
    return IngestReport(spec.name, quarantined_count, upsert_counts).logged()


def select_accepted_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter out rejected records and project the rest to the staging schema."""
    return parsed.filter(F.col("reason").isNull()).select(
        *columns(staging_schema(spec).names)
    )


def run_load_employees_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending employee drops from CSV files and return the staging table."""
    return _stage_from_files(spark, data_dir, EMPLOYEES)


def run_load_timesheets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending timesheet drops from CSV files and return the staging table."""
    return _stage_from_files(spark, data_dir, TIMESHEETS)


def run_ingest_employees_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending employee CSV drops, which may contain a subset of columns, and return the employees."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingest_archived_csv(
        warehouse, warehouse.employees, *read_csv_drops(spark, data_dir)
    )
    return warehouse.employees.read()


def _write_records(staging: Table, parsed: DataFrame) -> dict[str, str]:
    """Write records in a single pass, partitioned by day. Rejected ones go to `day=none`, which is never published."""
    is_rejected = F.col("reason").isNotNull()
    day_partition = F.when(is_rejected, "none").otherwise(
        F.col("drop_date").cast("string")
    )
    return staging.write_partitions(
        parsed.withColumn("path", F.when(is_rejected, F.col("path"))),
        {"day": day_partition},
    )


def _build_quarantine_rows(
    rejected_lines: DataFrame, validated_files: DataFrame
) -> DataFrame:
    """Union rejected lines with the headers of rejected files, each with its source position, reason and text."""
    rejected_files = validated_files.filter(F.col("status") != OK)
    headers = rejected_files.select(
        "drop_date",
        "file_id",
        "lines_before",
        "path",
        F.lit(1),
        "status",
        "header_line",
    )
    return rejected_lines.select(*CSV_ORDER, "path", "line_no", "reason", "line").union(
        headers
    )


def _validate_headers(files: DataFrame, spec: TableSpec) -> DataFrame:
    return validate_headers(files.withColumn("target_table", F.lit(spec.name)), [spec])


def _stage_from_files(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    table = warehouse.keyed("clean", spec)
    with as_csv_files(*read_csv_drops(spark, data_dir), [spec]) as (location,):
        load_csv(warehouse, table, location)
    line_no = F.col("arrival_no").alias("line_no")
    return (
        warehouse.staging(table)
        .read()
        .select("file_id", line_no, "drop_date", *spec.columns)
    )
