"""Reconstruct historical row versions from the raw archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborcost.functions.months import truncate_to_month
from laborcost.operators.dedup import deduplicate_latest
from laborcost.operators.skew import repartition_and_apply
from laborcost.schemas import ARCHIVE_ORDER


def get_month_end_versions(archive: DataFrame, key: str) -> DataFrame:
    """Return the archive rows that were the current version of their key at the end of any month.

    `valid_from` is the month of the row's `ingest_date`. `valid_through` is the month before a row with a higher
    `arrival_no` was ingested, or null for the current version. Rows are first deduplicated by key and month to
    bound the window size.
    """
    dated = (
        archive.filter(F.col(key).isNotNull())
        .withColumn("valid_from", truncate_to_month("ingest_date"))
        .drop("ingest_date")
    )
    later_rows_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("arrival_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_monthly_versions(df: DataFrame) -> DataFrame:
        monthly = deduplicate_latest(df, [key, "valid_from"], ARCHIVE_ORDER)
        return monthly.withColumn(
            "valid_through",
            F.add_months(F.min("valid_from").over(later_rows_window), -1),
        )

    versions = repartition_and_apply(dated, key, then=build_monthly_versions)
    return versions.filter(is_valid_in(F.col("valid_from"))).drop("arrival_no")


def is_valid_in(month: Column) -> Column:
    """Return whether `month` is between `valid_from` and `valid_through`, inclusive. A null bound is open-ended."""
    valid_from = F.col("valid_from")
    valid_through = F.col("valid_through")
    return (valid_from.isNull() | (valid_from <= month)) & (
        valid_through.isNull() | (month <= valid_through)
    )
