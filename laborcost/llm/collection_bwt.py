"""Build the suffix array of a string collection column by column, using sequential file I/O.

Implements the BCR algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) extension of Cox,
Garofalo, Rosone and Sciortino (2016). Round j inserts the suffix of length j of every string. The suffixes inserted
so far are stored in a file in sorted order. Each entry holds the symbol preceding the suffix, which makes the file a
partial Burrows-Wheeler transform (BWT), and the LCP length with the previous entry. Each round copies the file block
by block, merging in its new entries, and computes the next round's insert positions in the same pass. Only a few
numbers per string stay in memory between rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# Start-of-string sentinel. This byte never occurs in UTF-8.
START = 0xFF

BLOCK_ENTRIES = 1 << 17


@dataclass(frozen=True)
class _SuffixColumn:
    """The suffixes inserted in one round, in sorted order.

    Attributes:
        strings: Index of the string each suffix belongs to.
        rows: Row index of each suffix in the round's output file.
        above: LCP length with the previous row.
        below: LCP length with the next row.
    """

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_suffix_array(
    data: np.ndarray,
    offsets: np.ndarray,
    fs: FileSystem,
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as positions in `data`, and each suffix's LCP length with its predecessor.

    `data` holds the concatenated bytes of the strings. A suffix stops at the end of its string, and equal suffixes
    are ordered by string index. `fs` must be rooted at an empty scratch directory.
    """
    symbols, lcp = transform(data, offsets, fs, block_entries)
    num_strings = len(offsets) - 1
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        num_strings, num_strings + len(symbols), dtype=np.int32
    )
    suffix_array = np.empty(len(symbols), np.int32)
    rows = np.arange(num_strings)
    positions = offsets[1:]
    while len(rows):
        suffix_array[rows] = positions
        is_active = symbols[rows] != START
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return suffix_array[num_strings:], lcp[num_strings:]


def transform(
    data: np.ndarray,
    offsets: np.ndarray,
    fs: FileSystem,
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the BWT and LCP array of a string collection. Both start with one empty suffix per string."""
    lengths = np.diff(offsets)
    count = len(lengths)
    max_length = int(lengths.max(initial=0))
    dtype = np.min_scalar_type(max(max_length, 1) << 8 | START)
    column = _SuffixColumn(
        np.arange(count),
        np.arange(count),
        np.zeros(count, dtype),
        np.zeros(count, dtype),
    )
    fs.open_output_stream("round-0").close()
    num_entries = 0
    for length in range(max_length + 1):
        is_active = lengths[column.strings] > length
        symbols = np.full(len(is_active), START, np.uint8)
        symbols[is_active] = data[offsets[column.strings[is_active] + 1] - length - 1]
        num_entries += len(symbols)
        scanner = _RoundScanner(len(symbols), dtype)
        with fs.open_input_stream(f"round-{length}") as source, fs.open_output_stream(
            f"round-{length + 1}"
        ) as sink:
            for start in range(0, num_entries, block_entries):
                block, inserted = _merge_block(
                    source,
                    column,
                    symbols,
                    start,
                    min(start + block_entries, num_entries),
                )
                sink.write(block)
                scanner.read(block, column.rows[inserted] - start, inserted)
        fs.delete_file(f"round-{length}")
        column = scanner.next_column(column.strings, symbols, count)
    with fs.open_input_stream(f"round-{max_length + 1}") as final_file:
        entries = np.frombuffer(final_file.read(num_entries * dtype.itemsize), dtype)
    fs.delete_file(f"round-{max_length + 1}")
    return entries.astype(np.uint8), entries >> 8


def _merge_block(
    source: pa.NativeFile,
    column: _SuffixColumn,
    symbols: np.ndarray,
    start: int,
    end: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows [`start`, `end`) of a round's output and the column indices of the suffixes inserted there."""
    dtype = column.above.dtype
    inserted = np.arange(*np.searchsorted(column.rows, [start, end]))
    is_existing = np.ones(end - start, bool)
    is_existing[column.rows[inserted] - start] = False
    block = np.zeros(end - start, dtype)
    block[is_existing] = np.frombuffer(
        source.read((len(block) - len(inserted)) * dtype.itemsize), dtype
    )
    predecessors = slice(*np.searchsorted(column.rows, [start - 1, end - 1]))
    successor_rows = column.rows[predecessors] + 1 - start
    block[successor_rows] = (
        block[successor_rows] & 0xFF | column.below[predecessors] << 8
    )
    block[column.rows[inserted] - start] = (
        symbols[inserted] | column.above[inserted] << 8
    )
    return block, inserted


class _RoundScanner:
    """Scans a round's file once to find the row of each inserted suffix after extending it by one symbol.

    The row follows from the symbol's rank, i.e. its number of earlier occurrences. The extended suffix sorts between
    the extensions of the nearest rows with the same symbol, and its LCP with each is one more than the minimum LCP
    in between. Only the last row of each symbol is needed from earlier blocks, so those rows (at most 256) are
    prepended to the next block.
    """

    def __init__(self, num_suffixes: int, dtype: np.dtype) -> None:
        self.seen = np.zeros(256, np.int64)
        self.rank = np.zeros(num_suffixes, np.int64)
        self.above = np.zeros(num_suffixes, dtype)
        self.below = np.zeros(num_suffixes, dtype)
        self.carried = np.zeros(0, dtype)
        self.carried_suffixes = np.zeros(0, np.int32)

    def read(self, block: np.ndarray, rows: np.ndarray, inserted: np.ndarray) -> None:
        """Process the next block, in which `rows` hold the suffixes at column indices `inserted`."""
        num_carried = len(self.carried)
        block = np.concatenate([self.carried, block, np.zeros(1, block.dtype)])
        symbols = block[:-1].astype(np.uint8)
        lcp = block >> 8
        is_tracked = np.zeros(len(symbols), bool)
        suffix_by_row = np.empty(len(symbols), np.int32)
        is_tracked[:num_carried], is_tracked[rows + num_carried] = (
            self.carried_suffixes >= 0,
            True,
        )
        suffix_by_row[:num_carried], suffix_by_row[rows + num_carried] = (
            self.carried_suffixes,
            inserted,
        )
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=order),
            len(order),
        )
        self.seen[symbols[:num_carried]] -= 1

        sorted_idx = np.flatnonzero(is_tracked.take(order))
        tracked_rows = order[sorted_idx]
        suffix = suffix_by_row[tracked_rows]
        symbol = symbols[tracked_rows].astype(np.intp)
        in_block = tracked_rows >= num_carried
        self.rank[suffix[in_block]] = (self.seen[symbol] + sorted_idx - bounds[symbol])[
            in_block
        ]
        has_prev = sorted_idx > bounds[symbol]
        has_next = sorted_idx + 1 < bounds[symbol + 1]
        self.above[suffix[has_prev]] = 1 + _range_min_lcp(
            lcp, order[sorted_idx[has_prev] - 1], tracked_rows[has_prev]
        )
        self.below[suffix[has_next]] = 1 + _range_min_lcp(
            lcp, tracked_rows[has_next], order[sorted_idx[has_next] + 1]
        )

        counts = np.diff(bounds)
        self.seen += counts
        last_rows = np.sort(order[bounds[1:][counts > 0] - 1])
        self.carried = (
            symbols[last_rows]
            | _range_min_lcp(lcp, np.append(-1, last_rows[:-1]), last_rows) << 8
        )
        self.carried_suffixes = np.where(
            is_tracked[last_rows], suffix_by_row[last_rows], -1
        )

    def next_column(
        self, string_ids: np.ndarray, symbols: np.ndarray, num_empty_suffixes: int
    ) -> _SuffixColumn:
        """Return the suffixes to insert in the next round. Call only after the whole file has been scanned."""
        order = np.argsort(symbols, kind="stable")[: np.count_nonzero(symbols != START)]
        symbol_offsets = num_empty_suffixes + np.cumsum(self.seen) - self.seen
        return _SuffixColumn(
            string_ids[order],
            symbol_offsets[symbols[order]] + self.rank[order],
            self.above[order],
            self.below[order],
        )


def _range_min_lcp(lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of rows, which is the minimum of `lcp` over (start, end]."""
    min_lcp = lcp[ends]
    non_adjacent = np.flatnonzero(ends - starts > 1)
    min_lcp[non_adjacent] = np.minimum.reduceat(
        lcp, np.stack([starts[non_adjacent], ends[non_adjacent]], axis=1).ravel() + 1
    )[::2]
    return min_lcp
