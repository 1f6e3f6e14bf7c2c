"""Change data capture (CDC) for employees: hires, raises, resignations and so on, from drops of mostly unchanged rows."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from laborcost.operators.changes import (
    STATUS,
    UPDATED,
    compare_in_sequence,
    is_column_changed,
    is_changed,
    get_stale_rows,
)
from laborcost.plans.ingest import ingest_drops
from laborcost.plans.quarantine import set_aside
from laborcost.schemas import (
    DATE,
    DROP_POSITION,
    EMPLOYEES,
    LONG,
    STRING,
    TableSpec,
    build_schema,
)
from laborcost.sources.inputs import read_input
from laborcost.sources.tables import Table
from laborcost.sources.warehouse import Warehouse
from laborcost.streaming.batches import start_foreach_batch
from laborcost.streaming.replay import replay_rows
from laborcost.streaming.upserts import read_drop_stream

log = logging.getLogger(__name__)

FEED_SCHEMA = StructType(
    build_schema(arrival_no=LONG, drop_date=DATE).fields
    + EMPLOYEES.schema.fields
    + build_schema(change_type=STRING, changed_columns=STRING).fields
)


def employee_feed_table(warehouse: Warehouse) -> Table:
    """Return the change feed table that employee changes are appended to."""
    return warehouse.table("mart", "employee_changes", FEED_SCHEMA)


def out_of_order_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for rows excluded from the feed because a newer row for the employee arrived first."""
    return warehouse.quarantine(warehouse.employees, "feed")


def detect_changes(
    current_df: DataFrame, drops_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the drop rows that are new or differ from the previous version of their key, listing the changed columns.

    A change and its reversal are both reported, even within the same day.
    """
    changed_columns = F.concat_ws(
        ",", *[F.when(is_column_changed(spec, name), name) for name in spec.values]
    )
    change_metadata = {
        "change_type": F.col(STATUS),
        "changed_columns": F.when(F.col(STATUS) == UPDATED, changed_columns),
    }
    changes_df = compare_in_sequence(current_df, drops_df, spec).filter(is_changed())
    return changes_df.withColumns(change_metadata).select(*FEED_SCHEMA.fieldNames())


def start_employee_feed(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Append the changes in each batch of employee drops to the feed, then upsert the batch into the employees table.

    The feed records its last batch ID, so a batch retried after a failure is not appended twice.
    Files should arrive in order. A row older than the employee's stored version is counted and written to
    `out_of_order_table`, unless the feed has already processed that same row.
    """
    feed_table = employee_feed_table(warehouse)
    employees_table = warehouse.employees
    seen_positions = warehouse.table("raw", "employee_feed_positions", DROP_POSITION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > feed_table.latest().notes.get("batch", -1):
            current_df = employees_table.read_stored()
            late_df = get_stale_rows(current_df, batch_df, employees_table.spec).join(
                seen_positions.read(), DROP_POSITION.names, "left_anti"
            )
            if late_count := set_aside(
                out_of_order_table(warehouse),
                late_df.withColumn("reason", F.lit("out_of_order")),
            ):
                log.warning(
                    "%d employee rows came out of order and are quarantined instead of fed",
                    late_count,
                )
            seen_positions.append(batch_df.select(*DROP_POSITION.names))
            feed_table.append(
                detect_changes(current_df, batch_df, employees_table.spec),
                batch=batch_id,
            )
        ingest_drops(warehouse, employees_table, batch_df)

    return start_foreach_batch(
        read_drop_stream(employees_table, inbox),
        process_batch,
        feed_table,
        "drops",
        every,
    )


def run_stream_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending employee drops against the stored employees and return the change feed."""
    warehouse = Warehouse.scratch(spark, data_dir, sequenced=True)
    drops_df = read_input(spark, data_dir, "employee_drops")
    replay_rows([drops_df], "drop_date", partial(start_employee_feed, warehouse))
    return employee_feed_table(warehouse).read()
