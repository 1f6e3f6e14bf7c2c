"""Stage valid rows in typed tables partitioned by drop date, and upsert them into the clean tables.

A clean table is its initial snapshot with the staged rows applied in the order they were sent. It records which
staging parts have been applied, so progress is tracked per part rather than by a date watermark: a row
may arrive any number of days early or late.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.functions.clock import zero_pad_time
from laborcost.functions.columns import column, columns
from laborcost.operators.changes import (
    validate_drop_schema,
    compare,
    is_rejected,
    get_rejected_rows,
)
from laborcost.operators.dedup import deduplicate_latest_per_column
from laborcost.plans.quarantine import set_aside
from laborcost.schemas import ABSENT, CSV_ORDER, DROP_ORDER, TableSpec, staging_schema
from laborcost.session import run_concurrently
from laborcost.sources.keyed import ChangeCounts, KeyedTable
from laborcost.sources.tables import Table, TableVersion
from laborcost.sources.warehouse import Warehouse


def publish_day_partitions(
    staging: Table,
    current_version: TableVersion,
    day_partitions: Mapping[str, str],
    **notes: Any,
) -> None:
    """Commit `day` partitions from `write_partitions`. Each part is named for its day and the version that adds it."""
    new_parts = {
        f"{partition}/{current_version.number + 1}": folder
        for partition, folder in day_partitions.items()
    }
    staging.publish(
        current_version,
        current_version.schema,
        {**current_version.parts, **new_parts},
        **notes,
    )


def stage_drops(warehouse: Warehouse, table: KeyedTable, drops_df: DataFrame) -> int:
    """Stage parsed drops with a null `file_id`, skipping rows whose feed position is already staged.

    Rows with a null key or a malformed time are quarantined. Returns the number of newly quarantined rows.
    """
    spec = table.spec
    staging = warehouse.staging(table)
    validate_drop_schema(spec, drops_df.drop(*DROP_ORDER))
    current_version = staging.latest()
    valid_df = drops_df.filter(~is_rejected(drops_df, spec))
    if current_version.notes.get("holds_drops"):
        drop_dates = {
            row.drop_date for row in drops_df.select("drop_date").distinct().collect()
        }
        existing_df = staging.read(
            _parts(
                current_version, lambda part: _parse_partition_date(part) in drop_dates
            )
        ).filter(F.col("file_id").isNull())
        valid_df = valid_df.join(existing_df, list(DROP_ORDER), "left_anti")
    normalized_times = {
        name: zero_pad_time(column(name))
        for name in spec.clock_columns
        if name in drops_df.columns
    }
    missing_columns = F.array(
        *[F.lit(name) for name in spec.columns if name not in drops_df.columns]
    ).cast("array<string>")
    staged_df = valid_df.withColumns({**normalized_times, ABSENT: missing_columns}).to(
        staging_schema(spec)
    )
    quarantined_count, written_partitions = run_concurrently(
        warehouse.spark,
        lambda: set_aside(
            warehouse.quarantine(table, "drops"), get_rejected_rows(drops_df, spec)
        ),
        lambda: staging.write_partitions(staged_df, {"day": F.col("drop_date")}),
    )
    if written_partitions:
        publish_day_partitions(
            staging, current_version, written_partitions, holds_drops=True
        )
    return quarantined_count


def stage_employees_and_timesheets(
    warehouse: Warehouse, employee_drops_df: DataFrame, timesheet_drops_df: DataFrame
) -> list[int]:
    """Run `stage_drops` for employees and timesheets concurrently."""
    return run_concurrently(
        warehouse.spark,
        lambda: stage_drops(warehouse, warehouse.employees, employee_drops_df),
        lambda: stage_drops(warehouse, warehouse.timesheets, timesheet_drops_df),
    )


def read_staged_rows(
    warehouse: Warehouse, table: KeyedTable, predicate: Callable[[date], bool]
) -> DataFrame:
    """Read the staged rows whose drop date matches `predicate`, pruning all other partitions."""
    staging = warehouse.staging(table)
    return staging.read(
        _parts(staging.latest(), lambda part: predicate(_parse_partition_date(part)))
    )


def get_pending_days(warehouse: Warehouse, table: KeyedTable) -> set[date]:
    """Return the drop dates with staged rows that have not been applied to the table."""
    return set(
        map(
            _parse_partition_date,
            _get_unapplied_parts(
                _get_active_staging_version(warehouse, table), table.latest()
            ),
        )
    )


def apply_staged(
    warehouse: Warehouse, table: KeyedTable, through: date = date.max
) -> ChangeCounts:
    """Upsert unapplied staged rows with a drop date on or before `through`, using the latest value per column.

    Usually only new rows are read. If rows arrive late, those sent after them are replayed to keep their precedence.
    """
    return _prepare_staged_upsert(warehouse, table, through)()


def apply_both(warehouse: Warehouse, through: date = date.max) -> list[ChangeCounts]:
    """Apply staged rows to both employees and timesheets, as in `apply_staged`.

    Changes are computed concurrently. Employees are committed first, so a timesheet is never visible before the
    employee delivered with it.
    """
    tables = warehouse.employees, warehouse.timesheets
    prepared_upserts = run_concurrently(
        warehouse.spark,
        *(
            partial(_prepare_staged_upsert, warehouse, table, through)
            for table in tables
        ),
    )
    return [commit() for commit in prepared_upserts]


def replace_from_staging(warehouse: Warehouse, table: KeyedTable) -> None:
    """Rebuild the table by applying all active staged rows to its initial snapshot, if the raw zone has one."""
    staging_version = _get_active_staging_version(warehouse, table)
    merged_df = merge_staged_rows(
        warehouse.opening_state(table).read(),
        warehouse.staging(table).read(staging_version),
        table.spec,
    )
    table.replace(
        merged_df, staging_version=staging_version.number, follows_raw_zone=True
    )


def merge_staged_rows(
    initial_df: DataFrame, staged_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the full table that would result from upserting `staged_df` into `initial_df`."""
    latest_df = deduplicate_latest_per_column(staged_df, spec.key, CSV_ORDER)
    table_columns = columns(spec.columns)
    unaffected_df = initial_df.join(
        staged_df.select(*columns(spec.key)).distinct(), list(spec.key), "left_anti"
    )
    return (
        compare(initial_df, latest_df, spec.unsequenced)
        .select(*table_columns)
        .union(unaffected_df.select(*table_columns))
    )


def _prepare_staged_upsert(
    warehouse: Warehouse, table: KeyedTable, through: date
) -> Callable[[], ChangeCounts]:
    staging_version = _get_active_staging_version(warehouse, table)
    table_version = table.latest()
    unapplied_parts = _get_unapplied_parts(staging_version, table_version)
    if not (
        due_parts := {
            part for part in unapplied_parts if _parse_partition_date(part) <= through
        }
    ):
        return ChangeCounts
    first_day = min(map(_parse_partition_date, due_parts))
    deferred_parts = unapplied_parts - due_parts
    pruned_version = _parts(
        staging_version,
        lambda part: _parse_partition_date(part) >= first_day
        and part not in deferred_parts,
    )
    staged_df = warehouse.staging(table).read(pruned_version)
    if deferred_parts:
        progress = {
            "also_applied": sorted(
                due_parts.union(table_version.notes.get("also_applied", ()))
            )
        }
    else:
        progress = {"staging_version": staging_version.number, "also_applied": []}
    return table.prepare_upsert(
        deduplicate_latest_per_column(staged_df, table.spec.key, CSV_ORDER), **progress
    )


def _get_active_staging_version(
    warehouse: Warehouse, table: KeyedTable
) -> TableVersion:
    """Return the latest version of the staging table, excluding withdrawn days."""
    withdrawn_days = warehouse.withdrawn_days()
    return _parts(
        warehouse.staging(table).latest(),
        lambda part: _parse_partition_date(part) not in withdrawn_days,
    )


def _get_unapplied_parts(
    staging_version: TableVersion, table: TableVersion
) -> set[str]:
    newer_parts = {
        part
        for part in staging_version.parts
        if int(part.partition("/")[2]) > table.notes.get("staging_version", 0)
    }
    return newer_parts.difference(table.notes.get("also_applied", ()))


def _parts(version: TableVersion, predicate: Callable[[str], bool]) -> TableVersion:
    return replace(
        version,
        parts={
            part: folder for part, folder in version.parts.items() if predicate(part)
        },
    )


def _parse_partition_date(part: str) -> date:
    return date.fromisoformat(part.partition("/")[0].removeprefix("day="))
