"""Streaming upserts that keep the clean tables and the cost table up to date as drops arrive.

The row streams require a sequenced warehouse. Each clean row then stores the position of the drop row that wrote
it, so the result is independent of batch boundaries, batch order and retries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborcost.operators.hours import DEFAULT_HOURS_POLICY, HoursPolicy
from laborcost.plans.cost_table import refresh_cost
from laborcost.plans.csv_ingest import load_files
from laborcost.plans.ingest import ingest_employees_and_timesheets, ingest_drops
from laborcost.plans.staging import apply_staged
from laborcost.schemas import EMPLOYEES, TIMESHEETS, drop_schema
from laborcost.sources.csv_files import list_files
from laborcost.sources.inputs import read_csv_drops, read_drops, read_input
from laborcost.sources.keyed import KeyedTable
from laborcost.sources.warehouse import Warehouse
from laborcost.streaming.batches import (
    create_file_stream_reader,
    read_parquet_stream,
    start_foreach_batch,
)
from laborcost.streaming.replay import replay_csv, replay_rows


def read_drop_stream(table: KeyedTable, inbox: str) -> DataFrame:
    """Stream the Parquet drops for a clean table from `inbox`."""
    if not table.spec.sequence:
        raise ValueError(
            "streams of drop rows need a warehouse opened with sequenced=True"
        )
    return read_parquet_stream(table.spark, inbox, drop_schema(table.spec))


def start_timesheet_upserts(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Upsert timesheet drops as they arrive, publishing the table after each batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_drops(warehouse, warehouse.timesheets, batch_df)

    return start_foreach_batch(
        read_drop_stream(warehouse.timesheets, inbox),
        process_batch,
        warehouse.timesheets,
        "drops",
        every,
    )


def start_csv_upserts(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Watch a folder for timesheet CSV files, then land and upsert each file once, parsing it with its own header.

    Rejected files and lines are quarantined without stopping the stream.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_files(warehouse, warehouse.timesheets, batch_df)
        apply_staged(warehouse, warehouse.timesheets)

    files_df = list_files(create_file_stream_reader(warehouse.spark), inbox)
    return start_foreach_batch(
        files_df, process_batch, warehouse.timesheets, "csv", every
    )


def start_cost_updates(
    warehouse: Warehouse,
    employee_inbox: str,
    timesheet_inbox: str,
    policy: HoursPolicy = DEFAULT_HOURS_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert employee and timesheet drops as they arrive, refreshing the cost table after each batch that changes a row.

    The two feeds are unioned into one stream, so the cost table has a single writer. A timesheet that arrives
    before its employee is stored, and is included in the cost once the employee record arrives.
    """
    employees_df = read_drop_stream(warehouse.employees, employee_inbox).withColumn(
        "is_sheet", F.lit(False)
    )
    timesheets_df = read_drop_stream(warehouse.timesheets, timesheet_inbox).withColumn(
        "is_sheet", F.lit(True)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        employee_drops_df = batch_df.filter("NOT is_sheet").select(
            *drop_schema(EMPLOYEES).fieldNames()
        )
        timesheet_drops_df = batch_df.filter("is_sheet").select(
            *drop_schema(TIMESHEETS).fieldNames()
        )
        ingest_employees_and_timesheets(
            warehouse, employee_drops_df, timesheet_drops_df
        )
        refresh_cost(warehouse, policy)

    combined_df = employees_df.unionByName(timesheets_df, allowMissingColumns=True)
    return start_foreach_batch(
        combined_df, process_batch, warehouse.cost, "drops", every
    )


def run_stream_upsert_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending timesheet drops into the stored table and return it."""
    warehouse = Warehouse.scratch(spark, data_dir, sequenced=True)
    drops_df = read_input(spark, data_dir, "timesheet_drops")
    replay_rows([drops_df], "drop_date", partial(start_timesheet_upserts, warehouse))
    return warehouse.timesheets.read()


def run_stream_csv_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending timesheet CSV drops, as files, into the stored table and return it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay_csv(
        *read_csv_drops(spark, data_dir),
        TIMESHEETS.name,
        partial(start_csv_upserts, warehouse),
    )
    return warehouse.timesheets.read()


def run_stream_branch_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending employee and timesheet drops into the stored tables and return the cost table."""
    warehouse = Warehouse.scratch(spark, data_dir, sequenced=True)
    replay_rows(
        read_drops(spark, data_dir), "drop_date", partial(start_cost_updates, warehouse)
    )
    # If there were no drops, no batch ran and the cost table has not been built yet.
    refresh_cost(warehouse)
    return warehouse.cost.read()
