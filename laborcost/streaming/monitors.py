"""Live metrics on the raw timesheet stream: hours per branch and day, and the rate of missing times."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from laborcost.functions.rates import hours
from laborcost.functions.shifts import is_employed_on
from laborcost.operators.changes import to_signed_deltas
from laborcost.operators.dedup import deduplicate_latest
from laborcost.operators.hours import with_minutes
from laborcost.operators.skew import join_lookup
from laborcost.schemas import (
    ARCHIVE_ORDER,
    DATE,
    LONG,
    STRING,
    TIMESHEETS,
    TableSpec,
    archive_schema,
    build_schema,
)
from laborcost.sources.inputs import read_input
from laborcost.sources.warehouse import Warehouse
from laborcost.streaming.batches import (
    add_to_totals,
    read_parquet_stream,
    start_foreach_batch,
)
from laborcost.streaming.replay import replay_rows

# The contribution of each timesheet's latest version to the totals. branch_id is null if the timesheet is excluded.
BOOKED_TIMESHEETS = TableSpec(
    name="booked_sheets",
    schema=build_schema(
        timesheet_id=LONG, branch_id=LONG, work_date=DATE, minutes=IntegerType()
    ),
    key=TIMESHEETS.key,
    position=build_schema(arrival_no=LONG),
)

DAILY_HOURS = TableSpec(
    name="daily_hours",
    schema=build_schema(
        branch_id=LONG,
        work_date=DATE,
        sheet_count=LONG,
        minutes=LONG,
        hours=DoubleType(),
    ),
    key=("branch_id", "work_date"),
)

# Key columns cannot be null, so the key uses the string column `branch`, which has a placeholder for a null branch_id.
MISSING_TIMES = TableSpec(
    name="missing_times",
    schema=build_schema(
        week_start=DATE,
        branch=STRING,
        branch_id=LONG,
        received=LONG,
        missing_rows=LONG,
        missing_share=DoubleType(),
        alert=BooleanType(),
    ),
    key=("week_start", "branch"),
)

# About 5% of rows normally have a missing time. An alert requires a rate above 10% and a minimum sample size.
ALERT_RATE_DENOMINATOR = 10
ALERT_MIN_ROWS = 20


def start_daily_hours(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate raw timesheet rows into hours per branch and day, retracting the old values of corrected timesheets.

    Each batch first upserts the per-timesheet contributions. Unprocessed change sets are then applied to the totals
    as signed deltas, so a failure between the two steps causes no data loss or double counting.
    """
    booked_table = warehouse.keyed("mart", BOOKED_TIMESHEETS)
    totals_table = warehouse.keyed("mart", DAILY_HOURS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        enriched_df = _join_employees(with_minutes(batch_df), warehouse)
        enriched_df = enriched_df.withColumn(
            "branch_id", F.when(is_employed_on(F.col("work_date")), F.col("branch_id"))
        )
        booked_table.upsert(
            deduplicate_latest(
                enriched_df.select(*BOOKED_TIMESHEETS.stored_schema.names),
                BOOKED_TIMESHEETS.key,
                ARCHIVE_ORDER,
            )
        )

        current_version = booked_table.latest()
        changes_df = booked_table.changes_since(
            totals_table.latest().notes.get("booked", 0), current_version
        )
        deltas_df = (
            to_signed_deltas(changes_df, BOOKED_TIMESHEETS)
            .filter(F.col("branch_id").isNotNull())
            .groupBy(*DAILY_HOURS.key)
            .agg(
                F.sum("sign").alias("sheet_count"),
                F.sum(F.col("sign") * F.col("minutes")).alias("minutes"),
            )
        )
        add_to_totals(
            totals_table,
            deltas_df,
            {"hours": hours("minutes")},
            booked=current_version.number,
        )

    return start_foreach_batch(
        _read_raw_timesheet_stream(warehouse, inbox),
        process_batch,
        totals_table,
        "archive",
        every,
    )


def daily_hours(warehouse: Warehouse) -> DataFrame:
    """Return the current totals from `start_daily_hours`, excluding days with no remaining timesheets."""
    return (
        warehouse.keyed("mart", DAILY_HOURS)
        .read()
        .filter(F.col("sheet_count") > 0)
        .drop("minutes")
    )


def start_missing_time_alerts(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Count raw rows with a missing time per branch and ingest week, and flag rates above twice the baseline.

    Every row counts as received, including duplicates. The table records its last batch ID, so a batch
    retried after a failure is not counted twice.
    """
    totals_table = warehouse.keyed("mart", MISSING_TIMES)
    received = F.col("received")
    missing = F.col("missing_rows")
    derived_cols = {
        "branch_id": F.col("branch").try_cast(LONG),
        "missing_share": missing / received,
        "alert": (received >= ALERT_MIN_ROWS)
        & (missing * ALERT_RATE_DENOMINATOR > received),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= totals_table.latest().notes.get("batch", -1):
            return
        branch_key = F.coalesce(F.col("branch_id").cast(STRING), F.lit("none"))
        deltas_df = (
            _join_employees(with_minutes(batch_df), warehouse)
            .groupBy(
                F.trunc("ingest_date", "week").alias("week_start"),
                branch_key.alias("branch"),
            )
            .agg(
                F.count("*").alias("received"),
                F.count_if(F.col("span").isNull()).alias("missing_rows"),
            )
        )
        add_to_totals(totals_table, deltas_df, derived_cols, batch=batch_id)

    return start_foreach_batch(
        _read_raw_timesheet_stream(warehouse, inbox),
        process_batch,
        totals_table,
        "archive",
        every,
    )


def missing_time_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the current monitoring table from `start_missing_time_alerts`."""
    return warehouse.keyed("mart", MISSING_TIMES).read().drop("branch")


def run_stream_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the timesheet archive, joined to the stored employees, and return hours per branch and day."""
    warehouse = Warehouse.scratch(spark, data_dir)
    archive_df = read_input(spark, data_dir, "timesheets_staging")
    replay_rows([archive_df], "ingest_date", partial(start_daily_hours, warehouse))
    return daily_hours(warehouse)


def run_stream_missing_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the timesheet archive, joined to the stored employees, and return the monitoring table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    archive_df = read_input(spark, data_dir, "timesheets_staging")
    replay_rows(
        [archive_df], "ingest_date", partial(start_missing_time_alerts, warehouse)
    )
    return missing_time_alerts(warehouse)


def _read_raw_timesheet_stream(warehouse: Warehouse, inbox: str) -> DataFrame:
    return read_parquet_stream(warehouse.spark, inbox, archive_schema(TIMESHEETS))


def _join_employees(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return join_lookup(
        df,
        warehouse.employees.read(),
        "employee_id",
        spread_by="arrival_no",
        how="left",
    )
