"""Typical shift length per branch, as a data-driven alternative to the fixed eight-hour default."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.operators.hours import measured_sheets
from laborcost.sources.inputs import read_stored


def typical_shift_length(
    employees: DataFrame, timesheets: DataFrame, deviations: int = 3
) -> DataFrame:
    """Compute each branch's mean measured shift length, sigma-clipping outliers until convergence.

    Each iteration drops timesheets more than `deviations` standard deviations from the current mean.
    Timesheets are scanned once to build a histogram of at most 1440 bins per branch, and all iterations run on it.
    """
    histograms = (
        measured_sheets(employees, timesheets)
        .groupBy("branch_id", "minutes")
        .agg(F.count("*").alias("sheets"))
        .groupBy("branch_id")
        .agg(
            F.sum("sheets").alias("measured_sheets"),
            F.collect_list(F.struct("minutes", "sheets")).alias("bins"),
        )
    )
    trimmed = histograms.withColumn(
        "kept", _trim_histogram(F.col("bins.minutes"), F.col("bins.sheets"), deviations)
    )
    return trimmed.select("branch_id", "measured_sheets", "kept.*")


def run_typical_shift_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical shift length per branch from the stored tables."""
    return typical_shift_length(*read_stored(spark, data_dir))


def _trim_histogram(bin_minutes: Column, bin_counts: Column, deviations: int) -> Column:
    """Sigma-clip and summarise a histogram. The functions are nested so executors don't need this package."""

    def sigma_clip(
        minutes: np.ndarray, counts: np.ndarray
    ) -> tuple[int, float, int, int]:
        while True:
            n, total, sum_squares = (int(counts @ minutes**power) for power in range(3))
            # Scale both sides by n to use integer arithmetic, so a value exactly at the threshold is kept.
            is_inlier = np.abs(n * minutes - total) <= math.isqrt(
                deviations**2 * (n * sum_squares - total**2)
            )
            if is_inlier.all():
                return n, total / n, minutes.min(), minutes.max()
            minutes, counts = minutes[is_inlier], counts[is_inlier]

    @F.pandas_udf(
        "kept_sheets long, typical_minutes double, shortest_kept int, longest_kept int"
    )
    def sigma_clip_udf(minutes: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                sigma_clip(bins.astype(np.int64), weights)
                for bins, weights in zip(minutes, counts)
            ]
        )

    return sigma_clip_udf(bin_minutes, bin_counts)
