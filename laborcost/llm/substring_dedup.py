"""Deduplicate long substrings across a corpus using generalized suffix arrays, keeping the first occurrence.

A *window* is a substring of `min_length` bytes within one text. It is a *duplicate* if the same bytes occur earlier:
in a document with a smaller id, or at a lower offset in the same document. A single suffix array over the corpus
would find these duplicates. This module builds it in independent shards:

1. The *anchor* (minimizer) of a window is its short substring with the minimum hash, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *passage*. A passage with a unique anchor has no duplicates.
2. The remaining passages are partitioned by anchor. Tasks group them into collections, build each suffix array
   column by column (see `collection_bwt`) and detect duplicates from the longest common prefix (LCP) array.
3. Passages of a *hot* anchor, one too frequent for a single collection, are exploded into individual windows and
   deduplicated by aggregation.

Hashes are only used to group candidates. Windows are always compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.llm.arrays import (
    GOLDEN_GAMMA,
    get_string_buffers,
    column,
    to_list_array,
    lengths_to_offsets,
    runs,
    iter_text_slices,
    rebatch_by_key,
)
from laborcost.llm.collection_bwt import build_suffix_array
from laborcost.llm.frames import materialise, sanitise_text, temp_column_name, workspace
from laborcost.llm.frequencies import Entries, find_duplicate_keys
from laborcost.sources.folders import temporary_folder
from laborcost.sources.task_files import private_folder

_DOCUMENT_KEY = ["doc_id", "checksum"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_PASSAGE_FIELDS = {
    "checksum": "long",
    "start": "int",
    "windows": "int",
    "periodic": "boolean",
}
_PASSAGE_SCHEMA = "doc_id long, checksum long, start int, windows int, key long, periodic boolean, content binary"
_RUN_SCHEMA = "doc_id long, checksum long, start int, windows int"
_SPAN_SCHEMA = "doc_id long, checksum long, spans array<struct<start: int, end: int>>"

# Compute anchors in small slices so that the arrays fit in the CPU cache.
_ANCHOR_SLICE_BYTES = 1 << 16

# Soft limit on collection size: the strings of one anchor are never split across collections.
_STRINGS_PER_COLLECTION = 2048


def remove_duplicate_substrings(
    docs: DataFrame, *, min_length: int = 100, crowd_size: int = 8192
) -> DataFrame:
    """Remove all bytes covered by a duplicate window. Duplicates are detected on the UTF-8 bytes of the input.

    Returns every row with these columns added or replaced:
        text: The remaining text. Partially removed characters are dropped entirely. Null becomes an empty string.
        kept_bytes: The exact remaining bytes.
        n_bytes, n_removed: The number of input bytes and of removed bytes.
        removed_spans: The maximal removed spans, as byte offsets `start` and `end` (exclusive).

    Texts shorter than a window and rows with a null id are excluded from deduplication and left intact. Rows with the
    same id and text count as one document and get the same result. Different texts sharing an id are ordered by CRC-32.
    """
    match_col_name = temp_column_name()
    spans_df = find_duplicate_spans(docs, min_length=min_length, crowd_size=crowd_size)
    match_col = F.col(match_col_name)
    join_condition = (F.col("doc_id") == match_col["doc_id"]) & (
        F.crc32(sanitise_text()) == match_col["checksum"]
    )
    joined_df = docs.join(
        spans_df.select(F.struct("*").alias(match_col_name)).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    removed_spans = F.coalesce(match_col["spans"], F.array())
    return joined_df.withColumns(
        {
            "text": F.arrow_udf(_decode_retained_text, "string")(
                sanitise_text(), removed_spans
            ),
            "kept_bytes": F.arrow_udf(_concat_retained_bytes, "binary")(
                sanitise_text(), removed_spans
            ),
            "n_bytes": F.octet_length(sanitise_text()).cast("long"),
            "n_removed": F.aggregate(
                removed_spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "removed_spans": removed_spans,
        }
    ).drop(match_col_name)


def find_duplicate_spans(
    docs: DataFrame, *, min_length: int = 100, crowd_size: int = 8192
) -> DataFrame:
    """Return `doc_id`, `checksum` (the text's CRC-32) and the `spans` to remove for each document with duplicates.

    Anchors with more than `crowd_size` passages are handled as hot keys. This bounds memory without affecting results.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    spark = docs.sparkSession
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    texts = texts.withColumn("checksum", F.crc32("text"))
    with workspace(spark) as store, temporary_folder(spark) as temp_dir:
        with workspace(spark) as store_intermediate:
            extract_passages = partial(_extract_passages, min_length=min_length)
            duplicate_keys_df = find_duplicate_keys(
                texts,
                extract_passages,
                _PASSAGE_FIELDS,
                store_intermediate,
                bytes_per_entry=max(min_length / 3, 1),
            )
            candidates_df = store(
                duplicate_keys_df.repartition("doc_id")
                .groupBy(
                    *_DOCUMENT_KEY, (F.col("frequency") > crowd_size).alias("crowded")
                )
                .agg(
                    F.collect_list(
                        F.struct("start", "windows", "key", "periodic")
                    ).alias("passages")
                )
            )
        is_hot = F.col("crowded")
        passages_df = _fetch_passage_content(
            texts, candidates_df.filter(~is_hot), min_length
        )
        duplicates_df = _find_duplicates_by_suffix_array(
            passages_df, min_length, crowd_size, temp_dir.location
        )
        signed_runs_df = duplicates_df.withColumn("sign", F.lit(1))
        if not candidates_df.filter(is_hot).isEmpty():
            signed_runs_df = signed_runs_df.unionByName(
                _mark_hot_anchor_windows(
                    texts, candidates_df.filter(is_hot), min_length
                )
            )
        sorted_runs_df = signed_runs_df.repartition("doc_id").sortWithinPartitions(
            "doc_id"
        )
        return materialise(
            sorted_runs_df.mapInArrow(
                partial(_merge_spans, min_length=min_length), _SPAN_SCHEMA
            )
        )


def _extract_passages(docs: pa.RecordBatch, min_length: int) -> Entries:
    """Extract the passages from a batch of documents, keyed by anchor.

    A `periodic` passage contains its anchor more than once and so may have internal duplicates. It is emitted twice.
    """
    chunks = []
    for text_slice in iter_text_slices(docs["text"], _ANCHOR_SLICE_BYTES):
        rows, *rest = _find_anchor_runs(
            *get_string_buffers(docs["text"][text_slice]), min_length
        )
        chunks.append((rows + text_slice.start, *rest))
    rows, starts, window_counts, anchors = map(np.concatenate, zip(*chunks))
    first_runs, run_counts = runs(rows, anchors, starts // max(min_length // 2, 1))
    window_counts = np.diff(
        lengths_to_offsets(window_counts)[np.append(first_runs, len(rows))]
    )
    passage_indices = np.repeat(np.arange(len(first_runs)), np.minimum(run_counts, 2))
    first_runs = first_runs[passage_indices]
    return {
        "key": anchors[first_runs].view(np.int64),
        **{name: column(docs, name)[rows[first_runs]] for name in _DOCUMENT_KEY},
        "start": starts[first_runs].astype(np.int32),
        "windows": window_counts[passage_indices].astype(np.int32),
        "periodic": run_counts[passage_indices] > 1,
    }


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start offset, window count and anchor hash of each run of windows sharing an anchor position."""
    hashes = (data + np.uint64(1)) * GOLDEN_GAMMA
    width = 1
    while 2 * width <= min_length // 3:
        hashes = (
            (hashes ^ hashes >> np.uint64(29))[:-width] * GOLDEN_GAMMA + hashes[width:]
        ) * GOLDEN_GAMMA
        width *= 2
    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, min_length - width + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    start_limits = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    boundaries = np.union1d(
        runs(minimizers)[0], np.concatenate([offsets, start_limits])
    )
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    return (
        rows,
        starts - offsets[rows],
        np.diff(boundaries)[in_bounds],
        hashes[minimizers[starts] & position_mask],
    )


def _fetch_passage_content(
    texts: DataFrame, candidates_df: DataFrame, min_length: int
) -> DataFrame:
    """Return one row per candidate passage, with its bytes in `content`."""

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"], 1 << 20)
        ):
            data, offsets = get_string_buffers(docs["text"])
            rows = np.repeat(
                np.arange(len(docs)), docs["passages"].value_lengths().to_numpy()
            )
            passages = pa.RecordBatch.from_struct_array(docs["passages"].flatten())
            starts = offsets[rows] + column(passages, "start")
            ends = starts + column(passages, "windows") + min_length - 1
            buffer = data.tobytes()
            content = pa.array(
                [
                    buffer[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
                pa.binary(),
            )
            doc_keys = [docs[name].take(rows) for name in _DOCUMENT_KEY]
            yield pa.record_batch(
                [*doc_keys, *passages.columns, content],
                [*_DOCUMENT_KEY, *passages.column_names, "content"],
            )

    return texts.join(candidates_df.hint("shuffle_hash"), _DOCUMENT_KEY).mapInArrow(
        slice_passages, _PASSAGE_SCHEMA
    )


def _find_duplicates_by_suffix_array(
    passages_df: DataFrame, min_length: int, crowd_size: int, location: str
) -> DataFrame:
    """Find the runs of duplicate windows in the given passages, which must not have hot anchors."""

    def find_partition_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with private_folder(location) as filesystem:
            for passages in rebatch_by_key(batches, "key", 8 * crowd_size):
                yield from _find_passage_duplicates(
                    passages, min_length, filesystem
                ).to_batches()

    # Cost is quadratic in the byte length, so fix the partition count to stop small inputs from being coalesced.
    num_partitions = int(
        passages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        passages_df.repartition(num_partitions, "key")
        .sortWithinPartitions("key")
        .mapInArrow(find_partition_duplicates, _RUN_SCHEMA)
    )


def _find_passage_duplicates(
    passages: pa.Table, min_length: int, filesystem: FileSystem
) -> pa.Table:
    """Find the runs of duplicate windows in complete anchor groups. Identical passages are indexed only once."""
    passages = passages.sort_by([(name, "ascending") for name in _POSITION_KEY])
    passages = passages.take(
        runs(*(column(passages, name) for name in _POSITION_KEY))[0]
    )
    contents = passages["content"].combine_chunks()
    positions = passages.select([*_POSITION_KEY, "windows"])
    distinct_indices = np.unique(
        contents.dictionary_encode().indices.to_numpy(), return_index=True
    )[1]
    duplicates = [
        positions.take(np.delete(np.arange(len(positions)), distinct_indices))
    ]
    for collection in _split_into_collections(passages, distinct_indices):
        string_indices, run_offsets, window_counts = _find_duplicate_windows(
            contents.take(collection), min_length, filesystem
        )
        doc_ids, checksums, starts, _ = positions.take(
            collection[string_indices]
        ).columns
        duplicates.append(
            pa.table(
                [doc_ids, checksums, starts.to_numpy() + run_offsets, window_counts],
                schema=positions.schema,
            )
        )
    return pa.concat_tables(duplicates)


def _split_into_collections(
    passages: pa.Table, distinct_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Split distinct passages into collections, each in corpus order, keeping the passages of an anchor together.

    Indexing a collection takes one iteration per byte of its longest string, so anchors with similar passage lengths
    are grouped together. Non-periodic passages that are the only variant of their anchor are skipped.
    """
    _, anchor_ids, variant_counts = np.unique(
        column(passages, "key")[distinct_indices],
        return_inverse=True,
        return_counts=True,
    )
    is_candidate = (variant_counts[anchor_ids] > 1) | column(passages, "periodic")[
        distinct_indices
    ]
    candidate_indices = distinct_indices[is_candidate]
    anchor_ids = anchor_ids[is_candidate]
    max_windows = np.zeros(len(variant_counts), np.int32)
    np.maximum.at(
        max_windows, anchor_ids, column(passages, "windows")[candidate_indices]
    )
    length_order = np.argsort(max_windows, kind="stable")
    collection_ids = np.empty(len(variant_counts), np.int64)
    collection_ids[length_order] = (
        np.cumsum(np.bincount(anchor_ids, minlength=len(variant_counts))[length_order])
        // _STRINGS_PER_COLLECTION
    )
    for collection_id in np.unique(collection_ids[anchor_ids]):
        yield candidate_indices[collection_ids[anchor_ids] == collection_id]


def _find_duplicate_windows(
    strings: pa.Array, min_length: int, filesystem: FileSystem
) -> tuple[np.ndarray, ...]:
    """Return the string index, start offset and window count of each run of duplicate windows in a collection.

    Suffixes that start with the same window are adjacent in the suffix array; all but the earliest are duplicates.
    """
    data, offsets = get_string_buffers(strings)
    positions, lcp = build_suffix_array(data, offsets, filesystem)
    matches_previous = lcp >= min_length
    match_indices = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    run_starts, run_lengths = runs(np.cumsum(~matches_previous[match_indices]))
    positions = positions[match_indices]
    duplicate_positions = np.sort(
        positions[
            positions
            > np.repeat(np.minimum.reduceat(positions, run_starts), run_lengths)
        ]
    )
    string_indices = np.searchsorted(offsets, duplicate_positions, side="right") - 1
    run_starts, window_counts = runs(
        string_indices, duplicate_positions - np.arange(len(duplicate_positions))
    )
    return (
        string_indices[run_starts],
        duplicate_positions[run_starts] - offsets[string_indices[run_starts]],
        window_counts,
    )


def _mark_hot_anchor_windows(
    texts: DataFrame, candidates_df: DataFrame, min_length: int
) -> DataFrame:
    """Emit all windows of hot anchors with `sign` 1, plus a -1 row that cancels the first occurrence of each."""
    position = F.struct(*_POSITION_KEY)
    distinct_df = (
        _fetch_passage_content(texts, candidates_df, min_length)
        .groupBy("content", "windows")
        .agg(F.min(position).alias("first"))
    )
    windows_df = distinct_df.select(
        "first.*",
        "content",
        F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("shift"),
    )
    first_occurrences_df = (
        windows_df.withColumn("start", F.col("start") + F.col("shift"))
        .groupBy(F.substring("content", F.col("shift") + 1, min_length))
        .agg(F.min(position).alias("first"))
        .select("first.*", F.lit(1).alias("windows"), F.lit(-1).alias("sign"))
    )
    all_runs_df = candidates_df.select(*_DOCUMENT_KEY, F.inline("passages")).select(
        *_POSITION_KEY, "windows", F.lit(1).alias("sign")
    )
    return all_runs_df.unionByName(first_occurrences_df)


def _merge_spans(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Merge signed window runs, sorted by document, into byte spans covering the windows with a positive net sign."""
    for signed_runs in rebatch_by_key(batches, "doc_id", 200_000):
        signed_runs = signed_runs.sort_by(
            [(name, "ascending") for name in [*_POSITION_KEY, "sign"]]
        )
        signed_runs = signed_runs.take(
            runs(*(column(signed_runs, name) for name in [*_POSITION_KEY, "sign"]))[0]
        )
        group_starts, group_sizes = runs(
            *(column(signed_runs, name) for name in _DOCUMENT_KEY)
        )
        starts = np.repeat(group_starts << 32, group_sizes) + column(
            signed_runs, "start"
        )
        boundaries, boundary_indices = np.unique(
            np.concatenate([starts, starts + column(signed_runs, "windows")]),
            return_inverse=True,
        )
        coverage = np.cumsum(
            np.bincount(
                boundary_indices,
                np.concatenate(
                    [column(signed_runs, "sign"), -column(signed_runs, "sign")]
                ),
            )
        )
        duplicate_indices = np.flatnonzero(coverage > 0)
        if not len(duplicate_indices):
            continue
        starts = boundaries[duplicate_indices]
        ends = boundaries[duplicate_indices + 1] + min_length - 1
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        group_starts, group_sizes = runs(starts >> 32)
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        doc_keys = signed_runs.select(_DOCUMENT_KEY).take(starts[group_starts] >> 32)
        yield from doc_keys.append_column(
            "spans", to_list_array(group_sizes, spans)
        ).to_batches()


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    offsets = lengths_to_offsets(spans.value_lengths().to_numpy()).tolist()
    for text, lo, hi in zip(texts.cast(pa.large_binary()), offsets, offsets[1:]):
        content = text.as_py()
        yield [
            content[start:end]
            for start, end in zip([0, *ends[lo:hi]], [*starts[lo:hi], None])
        ]


def _concat_retained_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_segments(texts, spans)), pa.binary())


def _decode_retained_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = (
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_retained_segments(texts, spans)
    )
    return pa.array(decoded, pa.string())
