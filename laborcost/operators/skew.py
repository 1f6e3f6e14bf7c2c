"""Skew-aware joins and windows that keep partitions balanced when the data has hot keys.

A shared badge, the head office or one bulk file can account for a third of a table. Plain aggregates handle this
through Spark's map-side partial aggregation; joins and windows need the operators in this module.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREVIOUS = "_previous"

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never results.
_PROFILE_SAMPLE_FRACTION = 0.01

# A key sampled at most this many times has only a few hundred rows, which a single task can handle.
_SAMPLE_NOISE_COUNT = 3

# A hot key gets more salt buckets than the partitions it would fill, since some buckets hash to the same partition.
_SALT_BUCKETS_PER_PARTITION = 4

# Maximum number of ranges that `with_previous_row` splits a key into. Each range requires a quantile.
_MAX_RANGES = 2048

# Target rows per task in `repartition_and_apply`. Each takes a few hundred bytes in downstream hash tables and sorts.
_ROWS_PER_TASK = 500_000

# A wider shuffle is too costly for Spark to track, so beyond this limit each task processes more rows instead.
_MAX_TASKS = 100_000


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for the rows is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(df: DataFrame, key: str, min_partitions: int = 1) -> dict[Any, int]:
    """Find the values of `key`, including null, that would fill more than half of an average shuffle partition.

    Maps each hot key to its salt bucket count, a power of two proportional to its row count. The total is less than
    eight times the partition count, which is the greater of the session's shuffle partitions and `min_partitions`.
    """
    num_partitions = max(get_shuffle_partitions(df), min_partitions)
    max_hot_keys = 2 * num_partitions
    sample_rollup = df.select(key).sample(_PROFILE_SAMPLE_FRACTION, seed=0).rollup(key)
    top_counts = (
        sample_rollup.agg(F.grouping(key).alias("is_total"), F.count("*").alias("size"))
        .orderBy(F.desc("is_total"), F.desc("size"))
        .take(max_hot_keys + 1)
    )
    return {
        row[key]: 2
        ** math.ceil(
            math.log2(
                _SALT_BUCKETS_PER_PARTITION
                * num_partitions
                * row["size"]
                / top_counts[0]["size"]
            )
        )
        for row in top_counts[1:]
        if row["size"] > max(top_counts[0]["size"] / max_hot_keys, _SAMPLE_NOISE_COUNT)
    }


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    *,
    spread_by: str,
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `facts` to a `lookup` that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, with hot keys salted in
    `facts` and their lookup rows replicated across the salt buckets.

    Args:
        spread_by: A high-cardinality column of `facts` that is hashed to derive the salt. The salt is
            deterministic, so a retried task sends every row to the same partition.
        profile: An optional DataFrame with the same key distribution as `facts` that is cheaper to sample.
    """
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_key, how)
    hot_keys = find_hot_keys(facts if profile is None else profile, join_key)
    if not hot_keys:
        return facts.join(lookup, join_key, how)
    num_buckets = _salt_bucket_count(join_key, hot_keys)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_lookup, [join_key, "_salt"], how).drop("_salt")


def repartition_with_salt(
    df: DataFrame, key: str, *, spread_by: str, profile: DataFrame | None = None
) -> DataFrame:
    """Repartition by key, salting hot keys. See `join_lookup` for the arguments.

    Intended for aggregates with large state, such as medians. A scan task sees each key about once, so its partial
    aggregates would be many times larger than the input rows.
    """
    hot_keys = find_hot_keys(df if profile is None else profile, key)
    return df.repartition(
        key, F.pmod(F.xxhash64(spread_by), _salt_bucket_count(key, hot_keys))
    )


def repartition_and_apply(
    df: DataFrame,
    *key_cols: str,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Repartition by key and apply `then`, whose groupings share that shuffle. Task count scales with row count.

    Hot keys bypass the repartition and go through `then` separately. Its first, finer-grained aggregation reduces
    them map-side, at the cost of a second scan.

    Args:
        then: The transformation to apply. It must process each key independently.
        profile: See `join_lookup`. It must have at least as many rows as `df`.
    """
    key_hash = F.xxhash64(*key_cols)
    hashed_keys = (df if profile is None else profile).select(key_hash.alias("key"))
    num_tasks = min(math.ceil(hashed_keys.count() / _ROWS_PER_TASK), _MAX_TASKS)
    hot_keys = find_hot_keys(hashed_keys, "key", min_partitions=num_tasks)
    if not hot_keys:
        return then(_repartition_by_key(df, key_cols, num_tasks))
    is_hot = key_hash.isin(list(hot_keys))
    return then(
        _repartition_by_key(df.filter(~is_hot), key_cols, num_tasks)
    ).unionByName(then(df.filter(is_hot)))


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add `_previous`, a struct of `value_cols` from the previous row with the same key (null for the first row).

    The last `order_by` column must be numeric and unique within a key, such as an arrival number. To avoid sending a
    hot key to one task, its rows are split into ranges at quantiles of that column and sorted per range. Only each
    range's first and last rows are then colocated to compute the lag across ranges. See `join_lookup` for `profile`.
    """
    value_struct = F.struct(*value_cols)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    profile = df if profile is None else profile
    hot_keys = find_hot_keys(profile, key)
    if not hot_keys:
        return df.withColumn(PREVIOUS, F.lag(value_struct).over(key_window))

    is_hot = _null_safe_isin(key, hot_keys)
    num_ranges = min(2 * max(hot_keys.values()), _MAX_RANGES)
    discretizer = QuantileDiscretizer(
        numBuckets=num_ranges,
        relativeError=0.5 / num_ranges,
        inputCol=order_by[-1],
        outputCol="_run",
    )
    range_window = Window.partitionBy(key, "_run").orderBy(*order_by)
    is_interior = (
        F.lag(order_by[-1]).over(range_window).isNotNull()
        & F.lead(order_by[-1]).over(range_window).isNotNull()
    )
    boundary_window = Window.partitionBy(
        key, F.when(F.col("_is_inner"), F.col("_run"))
    ).orderBy(*order_by)
    lagged_hot_rows = (
        discretizer.fit(profile.filter(is_hot))
        .transform(df.filter(is_hot))
        .withColumn("_run", F.struct(*order_by[:-1], "_run"))
        .withColumns(
            {PREVIOUS: F.lag(value_struct).over(range_window), "_is_inner": is_interior}
        )
        .withColumn(
            PREVIOUS, F.coalesce(PREVIOUS, F.lag(value_struct).over(boundary_window))
        )
        .drop("_run", "_is_inner")
    )
    return (
        df.filter(~is_hot)
        .withColumn(PREVIOUS, F.lag(value_struct).over(key_window))
        .unionByName(lagged_hot_rows)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition by key into at least `num_tasks` partitions.

    Without an explicit count, Spark never exceeds the session's shuffle partitions and coalesces them by compressed
    size, which is a small fraction of the memory that grouping needs.
    """
    if num_tasks <= 1:
        return df.repartition(*key_cols)
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return df.repartition(max(num_tasks, parallelism), *key_cols)


def _salt_bucket_count(key: str, hot_keys: dict[Any, int]) -> Column:
    """Return the salt bucket count for a row's key, using one set lookup per power of two rather than per hot key."""
    keys_by_bucket_count = defaultdict(list)
    for value, num_buckets in hot_keys.items():
        keys_by_bucket_count[num_buckets].append(value)
    cases = [
        F.when(_null_safe_isin(key, values), num_buckets)
        for num_buckets, values in keys_by_bucket_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)).cast("long")


def _null_safe_isin(key: str, values: Collection) -> Column:
    matches_non_null = F.col(key).isin([value for value in values if value is not None])
    return F.when(F.col(key).isNull(), None in values).otherwise(matches_non_null)
