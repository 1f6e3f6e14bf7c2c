"""Shared streaming helpers for processing micro-batches and maintaining running totals.

A timesheet correction can arrive arbitrarily late, so a watermark could never evict state from a state store. The
streams store state in keyed tables instead, where it is compact, queryable, and committed along with their progress.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from laborcost.operators.changes import BEFORE
from laborcost.sources.keyed import KeyedTable
from laborcost.sources.tables import Table


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox` or any of its subfolders."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(inbox, recursiveFileLookup=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], Any],
    output_table: Table,
    feed: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    After a failure, Spark retries the last batch. The checkpoint is stored inside the output table's folder, so the
    two are always retained, moved or deleted together.

    Args:
        every: A processing-time trigger interval, such as '5 minutes'. If None, the query processes the available
            data and stops, to be restarted by a scheduler.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", output_table.folder.path(f"_streams/{feed}")
    ).start()


def add_to_totals(
    totals_table: KeyedTable,
    deltas_df: DataFrame,
    derived_cols: Mapping[str, Column],
    **notes: Any,
) -> None:
    """Add deltas, one row per key, to the running totals and recompute `derived_cols` for the affected rows."""
    measure_cols = [
        name for name in deltas_df.columns if name not in totals_table.spec.key
    ]
    sum_exprs = {
        name: F.col(name) + F.coalesce(F.col(BEFORE)[name], F.lit(0))
        for name in measure_cols
    }
    totals_table.upsert(
        deltas_df,
        lambda df: df.withColumns(sum_exprs).withColumns(derived_cols),
        **notes,
    )
