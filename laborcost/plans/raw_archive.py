"""Archive every CSV drop verbatim, partitioned by target table and day, so lost data can be recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.operators.skew import join_lookup
from laborcost.schemas import DROP_FILES, DROP_LINES
from laborcost.sources.inputs import read_csv_drops
from laborcost.sources.tables import Table
from laborcost.sources.warehouse import Warehouse


def land_drops(archive: Table, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Archive the listed files, valid or not. Landing a target and day again overwrites only that partition.

    Each file is stored as a header row with a null `arrival_no`, plus one row per line.
    """
    current_version = archive.latest()
    matched_lines_df = join_lookup(
        lines_df, files_df.drop("header_line"), "file_id", spread_by="arrival_no"
    )
    archive_df = files_df.unionByName(matched_lines_df, allowMissingColumns=True)
    written_partitions = archive.write_partitions(
        archive_df, {"target": F.col("target_table"), "day": F.col("drop_date")}
    )
    archive.publish(
        current_version,
        archive_df.schema,
        {**current_version.parts, **written_partitions},
    )


def read_archived_drops(archive: Table) -> tuple[DataFrame, DataFrame]:
    """Return the archived files and lines as they were landed. `export_drops` converts them back to CSV files."""
    archive_df = archive.read()
    is_line = F.col("arrival_no").isNotNull()
    return archive_df.filter(~is_line).select(
        *DROP_FILES.fieldNames()
    ), archive_df.filter(is_line).select(*DROP_LINES.fieldNames())


def build_archive_inventory(archive: Table) -> DataFrame:
    """Count the lines and characters in each archived file, excluding the header."""
    char_count = F.coalesce(F.sum(F.length("line")), F.lit(0))
    by_file = archive.read().groupBy("file_id", "target_table", "drop_date")
    return by_file.agg(
        F.count("arrival_no").alias("line_count"), char_count.alias("char_count")
    )


def run_land_raw_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pending CSV drops and return the inventory of the written archive."""
    archive = Warehouse.scratch(spark).table("raw", "drops")
    land_drops(archive, *read_csv_drops(spark, data_dir))
    return build_archive_inventory(archive)
