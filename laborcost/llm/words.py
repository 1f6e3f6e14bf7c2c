"""Vectorised word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from laborcost.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks split this many bytes of text into words at a time.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word.
        rows: The row index of the text containing each word.
        counts: The word count of each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        rows = np.repeat(np.arange(len(texts)), word_lists.value_lengths().to_numpy())[
            is_non_empty
        ]
        encoded = (
            words if is_non_empty.all() else words.filter(is_non_empty)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word. Hashes are stable across batches."""
        lowercase_vocab = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_vocab),
            np.uint64,
            len(lowercase_vocab),
        )[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words that fits within a single text."""
        return concat_ranges(
            lengths_to_offsets(self.counts)[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, which has one value per vocabulary entry, over the words of each text."""
        return np.diff(
            lengths_to_offsets(vocab_values[self.ids])[lengths_to_offsets(self.counts)]
        )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for every sliding window of `width` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= GOLDEN_GAMMA
        window_hashes ^= window_hashes >> np.uint64(29)
    return window_hashes
