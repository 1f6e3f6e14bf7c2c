"""Read and write Parquet folders bucketed and sorted by a key, to avoid shuffling them in joins on that key.

Spark supports bucketing only through its catalog, so each read or write temporarily registers an external table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laborcost.functions.columns import columns
from laborcost.operators.skew import get_shuffle_partitions
from laborcost.sources.folders import ManagedFolder

BYTES_PER_BUCKET = 512 * 2**20

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000


def choose_bucket_count(df: DataFrame) -> int:
    """Choose a bucket count based on the estimated input size and the available cores.

    The count is a divisor or multiple of the shuffle partition count, so after a shuffle by key few tasks write to
    the same bucket, which limits the number of output files.
    """
    partitions = get_shuffle_partitions(df)
    parallelism = min(df.sparkSession.sparkContext.defaultParallelism, partitions)
    min_buckets = min(
        max(math.ceil(_estimate_input_bytes(df) / BYTES_PER_BUCKET), parallelism),
        _MAX_BUCKETS,
    )
    candidates = range(min_buckets, _MAX_BUCKETS + 1)
    return next(
        (
            count
            for count in candidates
            if not (count % partitions and partitions % count)
        ),
        min_buckets,
    )


def write_bucketed(
    df: DataFrame, folder: ManagedFolder, key: Sequence[str], buckets: int
) -> None:
    """Write `df` as Parquet, bucketed and sorted by `key`. The input should already be partitioned by `key`."""
    with _temporary_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(buckets, *key).sortBy(*key).saveAsTable(
            table_name, format="parquet", path=folder.location
        )


def read_bucketed(
    spark: SparkSession,
    location: str,
    schema: StructType,
    key: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a bucketed Parquet folder so that Spark treats it as already partitioned by `key`."""
    quoted_key = ", ".join(columns(key))
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {buckets} BUCKETS LOCATION :location",
            args={"location": location},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    table_name = f"laborcost_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size from query plan statistics, skipping sources of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    ]
    return sum(size for size in sizes if size < default_size)
