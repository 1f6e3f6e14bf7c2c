"""Represent documents as sets of word shingles, weighted by corpus-wide TF-IDF."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.llm.arrays import column, lengths_to_offsets, runs, splitmix64
from laborcost.llm.frames import Store, sanitise_text
from laborcost.llm.frequencies import Entries, find_duplicate_keys
from laborcost.llm.words import Words, hash_windows

# Sentinel key that sorts first. Every document has one entry under it holding its total shingle count, so the key's
# document frequency equals the number of documents.
_ALL_SHINGLES_KEY = np.iinfo(np.int64).min


@dataclass(frozen=True)
class WeightedSets:
    """Weighted shingle sets for a batch of documents, concatenated into flat arrays.

    Shingles that occur in only one document can never match. They are collapsed into the set's first element, which
    is unique to the document and omitted if there are no such shingles. This preserves weighted Jaccard similarity.

    Attributes:
        total: The total weight of each set.
        shared: The portion of that weight from shingles that also occur in other documents.
    """

    doc_ids: np.ndarray
    total: np.ndarray
    shared: np.ndarray
    sizes: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def find_shared_shingles(docs: DataFrame, width: int, store: Store) -> DataFrame:
    """Return shingles found in two or more documents: `key`, `doc_id`, per-document `count`, document `frequency`."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    return find_duplicate_keys(
        texts,
        partial(_extract_shingles, width=width),
        {"count": "int"},
        store,
        bytes_per_entry=6,
    )


def build_weighted_sets(
    shingles: pa.Table, idf_power: float, min_shared_fraction: float
) -> WeightedSets:
    """Build weighted sets for documents with at least `min_shared_fraction` of their weight in shared shingles.

    `shingles` must contain all `find_shared_shingles` rows for each document in the batch.
    A shingle's weight is count * (1 + ln((1 + num_docs) / (1 + doc_freq))) ** idf_power.
    """
    order = np.lexsort([column(shingles, "key"), column(shingles, "doc_id")])
    run_starts, _ = runs(
        column(shingles, "doc_id")[order], column(shingles, "key")[order]
    )
    counts = np.maximum.reduceat(column(shingles, "count")[order], run_starts).astype(
        np.int64
    )
    doc_ids, elements, doc_freq = (
        column(shingles, name)[order[run_starts]]
        for name in ("doc_id", "key", "frequency")
    )

    doc_starts, sizes = runs(doc_ids)
    num_docs = doc_freq[0]
    counts[doc_starts] = np.maximum(
        2 * counts[doc_starts] - np.add.reduceat(counts, doc_starts), 0
    )
    doc_freq[doc_starts], elements[doc_starts] = 1, splitmix64(
        doc_ids[doc_starts]
    ).view(np.int64)
    weights = counts * (1 + np.log((1 + num_docs) / (1 + doc_freq))) ** idf_power

    total = np.add.reduceat(weights, doc_starts)
    shared = total - weights[doc_starts]
    doc_mask = shared >= min_shared_fraction * total
    element_mask = np.repeat(doc_mask, sizes) & (weights > 0)
    sizes = sizes - (weights[doc_starts] == 0)
    return WeightedSets(
        doc_ids[doc_starts][doc_mask],
        total[doc_mask],
        shared[doc_mask],
        sizes[doc_mask],
        elements[element_mask],
        weights[element_mask],
    )


def _extract_shingles(docs: pa.RecordBatch, width: int) -> Entries:
    """Extract each document's distinct shingles and their counts. A text under `width` words is a single shingle."""
    words = Words.of(docs["text"])
    hashes = words.hashes()
    starts = words.window_starts(width)
    doc_offsets = lengths_to_offsets(words.counts)
    rows = [words.rows[starts]]
    keys = [hash_windows(hashes, width)[starts]]
    for length in np.unique(words.counts[words.counts < width]):
        rows.append(np.flatnonzero(words.counts == length))
        keys.append(hash_windows(hashes, length)[doc_offsets[rows[-1]]])
    rows = np.concatenate(rows)
    keys = np.concatenate(keys)

    row_shingle_keys = keys ^ splitmix64(np.arange(len(docs)))[rows]
    order = np.argsort(row_shingle_keys)
    starts, run_lengths = runs(row_shingle_keys[order])
    counts = np.zeros(len(keys), np.int32)
    counts[order[starts]] = run_lengths
    doc_ids = column(docs, "doc_id")
    return {
        "key": np.concatenate(
            [keys[counts > 0].view(np.int64), np.full(len(docs), _ALL_SHINGLES_KEY)]
        ),
        "doc_id": np.concatenate([doc_ids[rows[counts > 0]], doc_ids]),
        "count": np.concatenate(
            [counts[counts > 0], np.bincount(rows).astype(np.int32)]
        ),
    }
