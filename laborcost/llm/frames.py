"""DataFrame utilities shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.sources.folders import materialize, temporary_folder
from laborcost.sources.task_files import ship_library

Store = Callable[[DataFrame], DataFrame]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and cap Arrow batches at 8 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which uses a lot of memory for text at Spark's default batch size.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def sanitise_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def materialise(df: DataFrame, location: str | None = None) -> DataFrame:
    """Materialise a DataFrame in shared scratch storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, location)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialise` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield lambda df: materialise(df, folder.path(uuid.uuid4().hex))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, *inputs: Column
) -> DataFrame:
    """Sample up to `max_docs` labelled documents by id hash, returning `doc_id`, a boolean `label` and `inputs`.

    Labels other than 0 and 1 are ignored, as are documents that have conflicting labels or are missing from
    `docs`.
    """
    label_value = F.col(label_col).cast("int")
    sampled_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_value).alias("least"), F.max(label_value).alias("most"))
        .filter(F.col("least") == F.col("most"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
        .select("doc_id", (F.col("most") == 1).alias("label"))
    )
    temp_col = temp_column_name()
    labelled_docs = docs.join(
        F.broadcast(sampled_labels.withColumnRenamed("label", temp_col)), "doc_id"
    )
    examples = labelled_docs.select(
        "doc_id", F.struct(F.col(temp_col).alias("label"), *inputs).alias("example")
    )
    return (
        examples.groupBy("doc_id")
        .agg(F.max("example").alias("example"))
        .select("doc_id", "example.*")
    )


def tiles(block: Column, num_blocks: Column) -> Column:
    """Pair `block` with each of blocks 0 to `num_blocks` - 1, generating one (`low`, `high`) row per pair.

    A group that is too large for one task is split into blocks, and each block pair is compared in a separate task.
    """

    def make_pair(other: Column) -> Column:
        return F.struct(
            F.least(block, other).alias("low"), F.greatest(block, other).alias("high")
        )

    return F.inline(F.transform(F.sequence(F.lit(0), num_blocks - 1), make_pair))
