"""Structural text statistics and the ratio features used to train quality models."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from laborcost.llm.arrays import get_string_buffers, runs, splitmix64, iter_text_slices
from laborcost.llm.words import SLICE_BYTES, Words, hash_windows

REPEAT_WINDOW_WORDS = 8

# Character class for each count. The classes must be disjoint.
_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_stops": ".,;:!?",
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
}

COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)

# Feature name -> (numerator, denominator). The denominator is clamped to at least 1; None means the raw count.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "n_words": ("n_words", None),
}


def text_counts(text: Column) -> Column:
    """Return a struct of the `COUNTS` for a non-null text column. All counts are 0 for an empty string.

    word_chars: Total code points in words.
    n_top_word: Occurrences of the most frequent word.
    n_repeat_words: Words covered by an 8-gram that occurs more than once in the text, including its first occurrence.
    n_lines, n_dup_lines: Non-blank lines, split on line feeds, and how many of them duplicate an earlier line.
    n_symbols, n_stops, n_digits, n_capitals: Characters in `#*$%&|<>`, `.,;:!?`, 0-9 and A-Z, respectively.
    """

    def compute_counts(texts: pa.Array) -> pa.Array:
        chunks = (
            compute_text_counts(texts[text_slice], Words.of(texts[text_slice]))
            for text_slice in iter_text_slices(texts, SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays([chunk[name] for name in COUNTS], COUNTS)
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic so that it runs once per row even if both a filter and a projection use it.
    return F.arrow_udf(
        compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    ).asNondeterministic()(text)


def feature_columns() -> dict[str, Column]:
    """Return expressions that compute the `FEATURES` from the `COUNTS` columns."""
    return {
        name: F.col(numerator)
        / (F.greatest(F.col(denominator), F.lit(1)) if denominator else 1)
        for name, (numerator, denominator) in FEATURES.items()
    }


def feature_arrays(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Compute the same features as `feature_columns` from NumPy arrays."""
    return {
        name: counts[numerator]
        / (np.maximum(counts[denominator], 1) if denominator else 1)
        for name, (numerator, denominator) in FEATURES.items()
    }


def compute_text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` for a batch of texts, given their words."""
    num_texts = len(texts)
    row_word_keys, frequencies = np.unique(
        words.rows << 32 | words.ids, return_counts=True
    )
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, row_word_keys >> 32, frequencies)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_distinct_words": np.bincount(row_word_keys >> 32, minlength=num_texts),
        "n_top_word": top_word_counts,
        "n_repeat_words": _count_repeated_words(words),
        **_count_lines(texts),
        **_count_characters(texts),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    window_hashes = hash_windows(
        splitmix64(words.rows << 32 | words.ids), REPEAT_WINDOW_WORDS
    )[starts]
    order = np.argsort(window_hashes)
    _, frequencies = runs(window_hashes[order])
    starts = np.sort(starts[order[np.repeat(frequencies > 1, frequencies)]])
    newly_covered = np.minimum(
        np.diff(starts, prepend=-REPEAT_WINDOW_WORDS), REPEAT_WINDOW_WORDS
    )
    return np.bincount(words.rows[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    rows = np.repeat(np.arange(len(texts)), line_lists.value_lengths().to_numpy())[
        is_non_blank
    ]
    row_line_keys, frequencies = np.unique(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()[is_non_blank],
        return_counts=True,
    )
    return {
        "n_lines": np.bincount(rows, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            row_line_keys >> 32, frequencies - 1, len(texts)
        ).astype(np.int64),
    }


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_string_buffers(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_COUNTS.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class[data]
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(_CHARACTER_COUNTS, 1)
    }
