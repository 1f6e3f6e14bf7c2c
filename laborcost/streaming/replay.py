"""Replay a stored backlog through a stream in date order, simulating its original arrival.

The backlog is written once and then moved into the stream's inbox in a few deliveries of whole days. The stream
processes each delivery, stops, and resumes from its checkpoint for the next, as it does under a scheduler.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborcost.sources.csv_export import export_drops
from laborcost.sources.folders import temporary_folder

DEFAULT_DELIVERY_COUNT = 3


def replay_rows(
    backlog_dfs: Sequence[DataFrame],
    date_col: str,
    start_query: Callable[..., StreamingQuery],
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay DataFrames as Parquet files, split into deliveries by `date_col`. `start_query` gets one inbox per DataFrame."""
    dates_df = reduce(
        DataFrame.union, [df.select(date_col) for df in backlog_dfs]
    ).distinct()
    start_dates = [
        date_range[0]
        for date_range in _split_date_ranges(
            [row[date_col] for row in dates_df.collect()], delivery_count
        )
    ]
    delivery_expr = sum(
        ((F.col(date_col) >= start_date).cast("int") for start_date in start_dates[1:]),
        F.lit(0),
    )
    with temporary_folder(dates_df.sparkSession) as folder:
        for feed_index, df in enumerate(backlog_dfs):
            df.withColumn("delivery", delivery_expr).write.partitionBy(
                "delivery"
            ).parquet(folder.path(f"backlog/{feed_index}"))
        inboxes = [
            folder.make(f"inbox/{feed_index}") for feed_index in range(len(backlog_dfs))
        ]
        for delivery_index in range(len(start_dates)):
            for path in folder.glob(f"backlog/*/delivery={delivery_index}"):
                folder.move(path, path.replace("backlog", "inbox"))
            start_query(*inboxes).awaitTermination()


def replay_csv(
    files_df: DataFrame,
    lines_df: DataFrame,
    target_table: str,
    start_query: Callable[..., StreamingQuery],
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay the CSV drops for one table as files. `start_query` is called with the inbox path."""
    with temporary_folder(files_df.sparkSession) as folder:
        export_drops(
            files_df.filter(F.col("target_table") == target_table), lines_df, folder
        )
        inbox = folder.make("inbox")
        for partition_paths in _split_date_ranges(
            folder.glob("target_table=*/drop_date=*"), delivery_count
        ):
            for path in partition_paths:
                folder.move(path, "inbox/" + path.rpartition("/")[2])
            start_query(inbox).awaitTermination()


def _split_date_ranges(dates: list, max_ranges: int) -> list[tuple]:
    """Sort the dates and split them into at most `max_ranges` consecutive ranges."""
    return (
        list(batched(sorted(dates), math.ceil(len(dates) / max_ranges)))
        if dates
        else []
    )
