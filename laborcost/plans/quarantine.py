"""Quarantine invalid records so that none are dropped silently."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from laborcost.functions.columns import columns
from laborcost.operators.csv_lines import (
    REASONS,
    validate_headers,
    validate_lines,
    with_layout,
)
from laborcost.sources.inputs import read_csv_drops
from laborcost.sources.tables import Table
from laborcost.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def set_aside(quarantine: Table, rejected_df: DataFrame) -> int:
    """Append rejected rows that are not already in the quarantine table and return the number added.

    Rows include their position in the feed, so an exact match can only come from a rerun or a redelivery.
    """
    if quarantine.exists():
        existing_df = quarantine.read()
        # Schemas may differ between deliveries; the table keeps the union of their columns.
        rejected_df = (
            existing_df.limit(0)
            .unionByName(rejected_df, allowMissingColumns=True)
            .alias("sent")
        )
        join_conditions = [
            F.expr(f"sent.{name} <=> known.{name}")
            for name in columns(existing_df.columns)
        ]
        rejected_df = rejected_df.join(
            existing_df.alias("known"), join_conditions, "left_anti"
        )
    # Rebalance to avoid writing one tiny file per task of a large scan.
    return quarantine.append(rejected_df.hint("rebalance"))


def quarantine_csv_lines(
    quarantine: Table, files_df: DataFrame, lines_df: DataFrame
) -> dict[str, int]:
    """Overwrite the quarantine table with all invalid CSV lines, including their rejection reason and raw text.

    Lines from files missing from `files_df` are included. Returns the count per reason.
    """
    validated_df = validate_lines(
        with_layout(lines_df, validate_headers(files_df), how="left")
    )
    rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
        "arrival_no", "file_id", "reason", "line"
    )
    observation = Observation()
    reason_counts = [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS
    ]
    quarantine.replace(
        rejected_df.hint("rebalance").observe(observation, *reason_counts)
    )
    log.info("quarantined CSV lines: %s", observation.get)
    return observation.get


def run_quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table for the pending CSV drops."""
    quarantine = Warehouse.scratch(spark).table("quarantine", "csv_lines")
    quarantine_csv_lines(quarantine, *read_csv_drops(spark, data_dir))
    return quarantine.read()
