"""Find duplicates among the hashed keys extracted from a large text corpus.

Most keys are unique. To discard them cheaply, keys are shuffled as arrays, with one row per text slice and key
bucket, and each bucket is counted in a single task. A hot key (one that is frequent within a slice) would skew its
bucket, so its entries are salted across all buckets and counted later by a regular aggregation. One entry stays
unsalted to flag the key as hot in its original bucket. All counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborcost.llm.arrays import (
    column,
    to_list_array,
    runs,
    splitmix64,
    iter_text_slices,
)
from laborcost.llm.frames import Store, configure_python_workers
from laborcost.llm.words import SLICE_BYTES

Entries = dict[str, np.ndarray]

ENTRIES_PER_BUCKET = 750_000

# A key with at least this many entries in one text slice is salted.
HOT_KEY_SLICE_THRESHOLD = 8

# Number of salt values for joining hot keys to their counts. Adaptive query execution may split the join further.
_PIECES = 64


def find_duplicate_keys(
    docs: DataFrame,
    extract: Callable[[pa.RecordBatch], Entries],
    payload_schema: Mapping[str, str],
    store: Store,
    *,
    bytes_per_entry: float,
    entries_per_bucket: int = ENTRIES_PER_BUCKET,
) -> DataFrame:
    """Return the entries whose key occurs more than once, with `key`, `doc_id`, the payload and the key's `frequency`.

    Args:
        docs: DataFrame with a non-null `text` column.
        extract: Extracts the entries of a batch as arrays: signed 64-bit `key`, `doc_id` and the payload.
        payload_schema: Names and Spark types of the payload arrays.
        bytes_per_entry: Estimated bytes of text per entry. Only used to size the buckets.
    """
    configure_python_workers(docs.sparkSession)
    total_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(total_bytes / bytes_per_entry / entries_per_bucket), parallelism
    )
    fields = {"key": "long", "doc_id": "long", **payload_schema}

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                entries = extract(batch[text_slice])
                yield _group_by_bucket(
                    {name: entries[name] for name in fields}, num_buckets
                )

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (
            pa.record_batch(
                {name: batch[name].flatten() for name in [*fields, "spread"]}
            )
            for batch in batches
        )
        yield from _count_bucket(flat, 3 * entries_per_bucket)

    bucketed_schema = ", ".join(
        [
            "bucket long",
            *(f"{name} array<{dtype}>" for name, dtype in fields.items()),
            "spread array<boolean>",
        ]
    )
    counted_schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in fields.items()), "frequency long"]
    )
    entries = store(
        docs.mapInArrow(bucket_entries, bucketed_schema)
        .groupBy("bucket")
        .applyInArrow(count_keys, counted_schema)
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(_PIECES))
    deferred = (
        entries.filter(F.col("frequency").isNull())
        .drop("frequency")
        .withColumn("piece", salt)
    )
    frequency = F.sum("count").over(Window.partitionBy("key")).alias("frequency")
    frequencies = (
        deferred.groupBy("key", "piece")
        .count()
        .select("key", "piece", frequency)
        .filter("frequency > 1")
    )
    deferred_duplicates = deferred.join(frequencies, ["key", "piece"]).drop("piece")
    return entries.filter(F.col("frequency").isNotNull()).unionByName(
        deferred_duplicates
    )


def _group_by_bucket(entries: Entries, num_buckets: int) -> pa.RecordBatch:
    keys = entries["key"]
    order = np.argsort(keys)
    starts, lengths = runs(keys[order])
    is_hot = np.zeros(len(keys), bool)
    is_hot[order[np.repeat(lengths >= HOT_KEY_SLICE_THRESHOLD, lengths)]] = True
    is_salted = is_hot.copy()
    is_salted[order[starts[lengths >= HOT_KEY_SLICE_THRESHOLD]]] = False
    hashes = splitmix64(keys)
    hashes[is_salted] ^= splitmix64(entries["doc_id"][is_salted])
    bucket = (hashes % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    starts, lengths = runs(bucket[order])
    arrays = {
        name: to_list_array(lengths, values[order])
        for name, values in {**entries, "spread": is_hot}.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int64), **arrays})


def _count_bucket(
    batches: Iterator[pa.RecordBatch], max_entries: int
) -> Iterator[pa.RecordBatch]:
    """Add key frequencies to a bucket's entries and drop unique keys. A null frequency means counting is deferred."""
    buffered, num_entries = [], 0
    for batch in batches:
        buffered.append(batch)
        num_entries += len(batch)
        if num_entries > max_entries:
            for deferred in chain(buffered, batches):
                yield deferred.drop_columns("spread").append_column(
                    "frequency", pa.nulls(len(deferred), pa.int64())
                )
            return
    entries = pa.Table.from_batches(buffered).combine_chunks()
    order = np.argsort(column(entries, "key"))
    starts, lengths = runs(column(entries, "key")[order])
    is_hot = np.repeat(
        np.logical_or.reduceat(column(entries, "spread")[order], starts), lengths
    )
    frequency = np.repeat(lengths, lengths)
    keep_mask = is_hot | (frequency > 1)
    filtered = entries.drop_columns("spread").take(order[keep_mask])
    yield from filtered.append_column(
        "frequency", pa.array(frequency[keep_mask], mask=is_hot[keep_mask])
    ).to_batches()
