"""Point-in-time restore and rollback of a single day's drops, using only the warehouse's raw zone.

The raw zone holds each table's initial snapshot and everything the daily and append jobs have received since. It
does not include rows that were merged, streamed or upserted into a table directly.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.operators.changes import STATUS, UPDATED, compare, union_tables
from laborcost.operators.hours import DEFAULT_HOURS_POLICY, HoursPolicy
from laborcost.plans.cost_table import rebuild_cost, refresh_cost
from laborcost.plans.csv_ingest import select_accepted_rows, parse_files
from laborcost.plans.daily import run_daily_increment_from_drops, ingest_delivery
from laborcost.plans.staging import apply_staged, merge_staged_rows, read_staged_rows
from laborcost.session import run_concurrently
from laborcost.sources.csv_export import as_deliveries
from laborcost.sources.folders import materialize
from laborcost.sources.inputs import read_deliveries, read_drops
from laborcost.sources.keyed import KeyedTable
from laborcost.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def restore_from_raw_zone(
    warehouse: Warehouse, day: date, policy: HoursPolicy = DEFAULT_HOURS_POLICY
) -> DataFrame:
    """Rebuild employees, timesheets and cost from the files received through `day`; return the cost table.

    Landed files are reparsed, so this works even if the tables, staging and source files are all lost. Drops
    received as rows have no file and are read from staging by drop date. The raw zone is not modified,
    and the next daily run reapplies the later files.
    """
    _check_raw_zone_lineage(warehouse)
    is_active = ~F.col("drop_date").isin(warehouse.withdrawn_days())

    def restore_table(table: KeyedTable) -> None:
        spec = table.spec
        landed_files = warehouse.landed_files(table)
        staging = warehouse.staging(table)
        files_df, num_tasks = landed_files.files(landed_files.latest())
        replay_df = select_accepted_rows(
            parse_files(
                files_df.filter((F.col("received") <= day) & is_active), num_tasks, spec
            ),
            spec,
        )
        if staging.latest().notes.get("holds_drops"):
            drops_df = read_staged_rows(
                warehouse, table, lambda drop_date: drop_date <= day
            )
            replay_df = replay_df.union(
                drops_df.filter(F.col("file_id").isNull() & is_active)
            )
        table.replace(
            merge_staged_rows(warehouse.opening_state(table).read(), replay_df, spec),
            follows_raw_zone=True,
        )

    run_concurrently(
        warehouse.spark,
        partial(restore_table, warehouse.employees),
        partial(restore_table, warehouse.timesheets),
    )
    rebuild_cost(warehouse, policy)
    return warehouse.cost.read()


def withdraw_day(
    warehouse: Warehouse, day: date, policy: HoursPolicy = DEFAULT_HOURS_POLICY
) -> DataFrame:
    """Roll back the drops of one drop date as if they had never arrived, and return the repaired rows.

    The result has the `union_tables` schema plus an `action`: 'reverted' with the restored values, or 'removed'
    with nulls. The day's rows stay in the raw zone, but later runs skip them. A table is rewritten only if one
    of its rows changes, so the operation is idempotent and a retry completes an interrupted attempt.
    """
    _check_raw_zone_lineage(warehouse)
    tables = (warehouse.employees, warehouse.timesheets)
    for table in tables:
        apply_staged(warehouse, table)
    warehouse.mark_withdrawn(day)
    repair_dfs = run_concurrently(
        warehouse.spark,
        *(partial(_repair_withdrawn_keys, warehouse, table, day) for table in tables),
    )
    refresh_cost(warehouse, policy, partial=False)
    combined_df = union_tables(
        *((table.spec, repairs_df) for table, repairs_df in zip(tables, repair_dfs))
    )
    return combined_df.select(
        "target", "id", "action", *combined_df.drop("target", "id", "action").columns
    )


def run_restore_from_landed_files(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 7)
) -> DataFrame:
    """Ingest all deliveries day by day, restore the tables to `day` from the raw zone, and return the cost table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(data_dir, keep_copy=True)
    with as_deliveries(*read_deliveries(spark, data_dir)) as deliveries:
        for received_date, locations in deliveries.items():
            ingest_delivery(warehouse, *locations, received_date)
    return restore_from_raw_zone(warehouse, day)


def run_withdraw_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 9)
) -> DataFrame:
    """Apply all pending drops, withdraw those for `day`, and return the repaired rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(data_dir, keep_copy=True)
    run_daily_increment_from_drops(warehouse, *read_drops(spark, data_dir))
    return withdraw_day(Warehouse(spark, warehouse.folder.location), day)


def _repair_withdrawn_keys(
    warehouse: Warehouse, table: KeyedTable, day: date
) -> DataFrame:
    """Recompute the rows for keys in a withdrawn day's drops, and rewrite the table if any of them differ."""
    spec = table.spec.unsequenced
    key_columns = list(table.spec.key)
    current_version = table.latest()
    withdrawn_days = warehouse.withdrawn_days()
    affected_keys_df = (
        read_staged_rows(warehouse, table, lambda drop_date: drop_date == day)
        .select(*key_columns)
        .distinct()
    )
    stored_df, initial_df, remaining_df = (
        df.join(affected_keys_df, key_columns, "left_semi")
        for df in (
            table.read(current_version),
            warehouse.opening_state(table).read(),
            read_staged_rows(
                warehouse, table, lambda drop_date: drop_date not in withdrawn_days
            ),
        )
    )
    recomputed_df = merge_staged_rows(initial_df, remaining_df, spec)
    reverted_df = (
        compare(stored_df, recomputed_df, spec)
        .filter(F.col(STATUS) == UPDATED)
        .select(*spec.columns)
    )
    removed_df = stored_df.join(recomputed_df, key_columns, "left_anti").select(
        *key_columns, F.lit("removed").alias("action")
    )
    repairs_df = materialize(
        reverted_df.withColumn("action", F.lit("reverted")).unionByName(
            removed_df, allowMissingColumns=True
        )
    )
    if not repairs_df.isEmpty():
        unaffected_df = table.read_stored(current_version).join(
            repairs_df, key_columns, "left_anti"
        )
        result_df = unaffected_df.unionByName(
            repairs_df.filter(F.col("action") == "reverted"), allowMissingColumns=True
        )
        table.replace(
            result_df,
            staging_version=warehouse.staging(table).latest().number,
            follows_raw_zone=True,
        )
        log.info("%s: rewritten without the drops of %s", spec.name, day)
    return repairs_df


def _check_raw_zone_lineage(warehouse: Warehouse) -> None:
    for table in (warehouse.employees, warehouse.timesheets):
        notes = table.latest().notes
        if "replaced_in" in notes and not notes.get("follows_raw_zone"):
            raise ValueError(
                f"{table.spec.name} was last replaced by rows that the raw zone does not hold"
            )
