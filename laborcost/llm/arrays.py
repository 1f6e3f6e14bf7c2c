"""Executor-side NumPy and Arrow helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 finaliser. Distinct inputs never collide."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return table[name].to_numpy(zero_copy_only=False)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices covering about `target_bytes` bytes of the array each, without splitting any text."""
    _, offsets = get_string_buffers(texts)
    for start, length in zip(*runs(offsets[:-1] // target_bytes)):
        yield slice(int(start), int(start + length))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key_col` into tables of about `target_rows` rows, keeping each key in one table."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows, last_key = 0, None
    for batch in filter(len, batches):
        keys = column(batch, key_col)
        run_starts = runs(keys)[0][int(keys[0] == last_key) :]
        offset, last_key = 0, keys[-1]
        while (
            run_index := np.searchsorted(
                run_starts, offset + target_rows - buffered_rows
            )
        ) < len(run_starts):
            yield pa.Table.from_batches(
                [*buffer, batch[offset : run_starts[run_index]]]
            ).combine_chunks()
            buffer = []
            buffered_rows = 0
            offset = int(run_starts[run_index])
        buffer.append(batch[offset:])
        buffered_rows += len(batch) - offset
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()
