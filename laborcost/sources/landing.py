"""Land unmodified copies of a table's incoming CSV files in the raw zone and track them in a ledger."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborcost.sources.csv_files import (
    LISTING_COLUMNS,
    estimate_read_tasks,
    scan_file_metadata,
)
from laborcost.sources.tables import Table, TableVersion
from laborcost.sources.task_files import resolve_filesystem, published_file

_LEDGER_SCHEMA = """
    path string, size long, modified long, drop_date date, file_id long, part long, digest string, header_line string,
    lines long, blocks array<struct<start: long, end: long, first_line_no: long>>, received date, landed_in long,
    lines_before long, landed_as string
"""


class LandedFiles(Table):
    """Ledger with one `scan_file_metadata` row per file seen. Copies are stored next to it, partitioned by drop date.

    Files are deduplicated by drop date, id, part and content. A file that was only touched, copied or resent is
    recorded to avoid rescanning it, but is not landed twice. The same content under a different date or id counts
    as a new file, as does any change from the content last seen at a path.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, StructType.fromDDL(_LEDGER_SCHEMA))

    def land(self, listing_df: DataFrame, received_date: date) -> None:
        """Copy the new files in a `list_files` listing byte for byte and record them with their received date."""
        current, ledger_df = self.latest(), self.read()
        unseen_df = listing_df.join(ledger_df, LISTING_COLUMNS, "left_anti")
        if not (num_tasks := estimate_read_tasks(unseen_df)):
            return
        landing_cols = {
            "received": F.lit(received_date),
            "landed_in": F.lit(current.number + 1).cast("long"),
        }
        scanned_df = scan_file_metadata(unseen_df, num_tasks).withColumns(landing_cols)
        landing_df = _assign_landing_names(
            ledger_df.unionByName(scanned_df, allowMissingColumns=True),
            current.number + 1,
        )
        root = self.folder.location

        def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in (
                    batch.select(["path", "size", "landed_as"]).drop_null().to_pylist()
                ):
                    _copy_file(
                        file["path"], file["size"], f"{root}/{file['landed_as']}"
                    )
                yield batch

        copied_df = landing_df.repartition(num_tasks, "path").mapInArrow(
            copy_files, landing_df.schema
        )
        self.append(
            copied_df.hint("rebalance"), tasks=current.notes.get("tasks", 0) + num_tasks
        )

    def files(self, version: TableVersion, after: int = 0) -> tuple[DataFrame, int]:
        """Return the files landed after version `after`, with each copy's `location`, and the number of read tasks."""
        landed_df = self.read(version).filter(
            (F.col("landed_in") > after) & F.col("landed_as").isNotNull()
        )
        num_tasks = version.notes.get("tasks", 0) - self.version(after).notes.get(
            "tasks", 0
        )
        return (
            landed_df.withColumn(
                "location", F.concat_ws("/", F.lit(self.folder.location), "landed_as")
            ),
            num_tasks,
        )


def _assign_landing_names(files_df: DataFrame, version_number: int) -> DataFrame:
    """Return one version's files, with a target path for each new file and the preceding line count for its id."""
    file_id_window = Window.partitionBy("drop_date", "file_id").orderBy(
        "landed_in", "part", "path"
    )
    content_window = file_id_window.partitionBy(
        "drop_date", "file_id", "part", "digest"
    )
    path_window = file_id_window.partitionBy("drop_date", "file_id", "path")
    is_new = (F.row_number().over(content_window) == 1) | (
        F.lag("digest").over(path_window) != F.col("digest")
    )
    target_path = F.format_string(
        "drop_date=%s/received=%s/%d-%d-%s-%s",
        F.col("drop_date").cast("string"),
        F.col("received").cast("string"),
        "file_id",
        "part",
        F.substring("digest", 1, 16),
        F.substring_index("path", "/", -1),
    )
    landed_lines = F.when(F.col("landed_as").isNotNull(), F.col("lines")).otherwise(0)
    return (
        files_df.repartition("drop_date", "file_id")
        .withColumn("landed_as", F.when(is_new, target_path))
        .withColumn(
            "lines_before", F.sum(landed_lines).over(file_id_window) - landed_lines
        )
        .filter(F.col("landed_in") == version_number)
    )


def _copy_file(source: str, expected_size: int, target: str) -> None:
    fs, path = resolve_filesystem(source)
    with fs.open_input_file(path) as source_file, published_file(
        *target.rsplit("/", 1)
    ) as target_file:
        shutil.copyfileobj(source_file, target_file, 1 << 22)
        if target_file.tell() != expected_size:
            raise OSError(
                f"{source} changed while it was being landed; run again once it is complete"
            )
