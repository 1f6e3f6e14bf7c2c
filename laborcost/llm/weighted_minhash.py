"""MinHash for weighted sets: improved consistent weighted sampling (Ioffe 2010)."""

from __future__ import annotations

import numpy as np

from laborcost.llm.arrays import lengths_to_offsets, runs, splitmix64

# Sample sets in slices of roughly this many elements so that the arrays fit in the CPU cache.
_SLICE_ELEMENTS = 1 << 14


def compute_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_sizes: np.ndarray,
    num_samples: int,
    seed: int = 0,
) -> np.ndarray:
    """Compute a MinHash signature of `num_samples` hashes for each set, one row per set.

    The probability that two sets match in a column equals their weighted Jaccard similarity.
    The sets are concatenated in `elements` (64-bit) and `weights` (positive), and must be non-empty.
    """
    offsets = lengths_to_offsets(set_sizes)
    salts = splitmix64(
        splitmix64(np.array([seed])) + np.arange(num_samples, dtype=np.uint64)
    )
    signatures = np.empty((len(set_sizes), num_samples), np.uint64)
    for first_set, num_sets in zip(*runs(offsets[:-1] // _SLICE_ELEMENTS)):
        set_slice = slice(first_set, first_set + num_sets)
        element_slice = slice(offsets[first_set], offsets[first_set + num_sets])
        hashes = splitmix64(elements[element_slice])
        log_weights = np.log(weights[element_slice]).astype(np.float32)
        for sample_index, salt in enumerate(salts):
            signatures[set_slice, sample_index] = _draw_sample(
                hashes ^ salt,
                log_weights,
                offsets[set_slice] - offsets[first_set],
                set_sizes[set_slice],
            )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH bucket key per set and band. Two sets share a key when all samples in that band match."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for samples in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = splitmix64(keys ^ samples)
    return keys.view(np.int64)


def _draw_sample(
    salted_hashes: np.ndarray,
    log_weights: np.ndarray,
    set_starts: np.ndarray,
    set_sizes: np.ndarray,
) -> np.ndarray:
    """Draw one sample per set, returned as a hash of the selected element and its quantisation level."""
    first_hash = splitmix64(salted_hashes)
    second_hash = splitmix64(first_hash)
    step = -np.log(_hash_to_uniform(first_hash, 0) * _hash_to_uniform(first_hash, 1))
    scale = -np.log(_hash_to_uniform(second_hash, 0) * _hash_to_uniform(second_hash, 1))
    phase = _hash_to_uniform(first_hash, 2)
    level = np.floor(log_weights / step + phase)
    cost = np.log(scale) - step * (level - phase + 1)
    min_cost_indices = np.flatnonzero(
        cost == np.repeat(np.minimum.reduceat(cost, set_starts), set_sizes)
    )
    selected_indices = min_cost_indices[np.searchsorted(min_cost_indices, set_starts)]
    return second_hash[selected_indices] + level[selected_indices].astype(
        np.int64
    ).view(np.uint64)


def _hash_to_uniform(hashes: np.ndarray, field_index: int) -> np.ndarray:
    """Map one of the three 21-bit fields of each hash to a uniform value in the open interval (0, 1)."""
    bits = (hashes >> np.uint64(21 * field_index)).astype(np.int32) & (1 << 21) - 1
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-21)
