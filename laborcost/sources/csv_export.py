"""Export CSV drops stored as tables, such as those in the raw archive, back to files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.operators.skew import join_lookup
from laborcost.schemas import TARGET_TABLES, TableSpec
from laborcost.sources.folders import Folder, temporary_folder, written

LINES_PER_PART = 1_000_000


def export_drops(
    files: DataFrame, lines: DataFrame, folder: Folder, under: Sequence[str] = ()
) -> None:
    """Write drops held as tables out as CSV files, under `target_table=…/drop_date=…/file_id=…/part=…/`.

    A large file is written by many tasks, as parts that each repeat the header. Parts are equal ranges of
    `arrival_no`, so exporting again gives the same bytes. A line break inside a line would change how it is read
    back, as would a byte-order mark in a header; both are written as U+FFFD.

    Args:
        under: More columns of `files` to make folders of, below that of the target.
    """
    partition_cols = ["target_table", *under, "drop_date", "file_id", "part"]
    arrival_no = F.col("arrival_no").cast("double")
    ranges_df = lines.groupBy("file_id").agg(
        F.min(arrival_no).alias("first"),
        (
            (F.max(arrival_no) - F.min(arrival_no) + 1)
            / F.ceil(F.count("*") / LINES_PER_PART)
        ).alias("step"),
        (F.ceil(F.count("*") / LINES_PER_PART) - 1).alias("last_part"),
    )
    with written(
        files.join(ranges_df, "file_id", "left").fillna(0, "last_part")
    ) as file_ranges_df:
        headers_df = file_ranges_df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), "last_part"))
        )
        part = F.least(
            F.floor((arrival_no - F.col("first")) / F.col("step")), "last_part"
        )
        body_df = join_lookup(
            lines, file_ranges_df, "file_id", spread_by="arrival_no"
        ).withColumn("part", part)
        # Headers have a null arrival_no, so they sort first within each part.
        output_df = body_df.select(*partition_cols, "arrival_no", "line").union(
            headers_df.select(*partition_cols, F.lit(None), "header_line")
        )
        text = F.regexp_replace(
            F.coalesce("line", F.lit("")), "[\r\n\N{BOM}]", "\N{REPLACEMENT CHARACTER}"
        )
        sorted_df = output_df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "arrival_no"
        )
        sorted_df.select(*partition_cols, text.alias("text")).write.mode(
            "append"
        ).partitionBy(*partition_cols).text(folder.location)


@contextmanager
def as_csv_files(
    files: DataFrame, lines: DataFrame, specs: Sequence[TableSpec]
) -> Iterator[list[str]]:
    """Export the drops for `specs` to temporary CSV files and yield one location per table, valid until exit."""
    targets = [spec.name for spec in specs]
    with temporary_folder(files.sparkSession) as folder:
        export_drops(files.filter(F.col("target_table").isin(targets)), lines, folder)
        yield [folder.make(f"target_table={target}") for target in targets]


@contextmanager
def as_deliveries(
    files: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    other_days: Iterable[date] = (),
) -> Iterator[dict[date, list[str]]]:
    """Like `as_csv_files`, but export a file per delivery and yield table locations by received date, in date order.

    Args:
        other_days: Additional dates to include even if they have no deliveries.
    """
    targets = [spec.name for spec in TARGET_TABLES]
    received_dates = {
        row.received_date
        for row in deliveries.select("received_date").distinct().collect()
    }
    delivered_df = files.filter(F.col("target_table").isin(targets)).join(
        deliveries, "file_id"
    )
    with temporary_folder(files.sparkSession) as folder:
        export_drops(
            delivered_df, lines, folder, under=["received_date", "delivery_no"]
        )
        yield {
            day: [
                folder.make(f"target_table={target}/received_date={day}")
                for target in targets
            ]
            for day in sorted(received_dates.union(other_days))
        }
