"""Test binary code error bounds, and compare connected components with a brute-force cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborcost.llm import binary_codes
from laborcost.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    find_embedding_components,
)
from laborcost.llm.queries import run_embedding_dedup
from tests.llm.corpus import read_shared_rows, smallest_linked
from tests.support import assert_rows, make_dataframe, shared_data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = smallest_linked(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def test_estimates_are_unbiased_across_rotations_and_within_error_bounds():
    rng = np.random.default_rng(14)
    pair = binary_codes.l2_normalise(
        rng.normal(size=32) + 0.25 * rng.normal(size=(2, 32))
    )
    cosine, errors = pair[0] @ pair[1], []
    for seed in range(600):
        codes, corrections = binary_codes.encode(pair[:1], seed)
        errors.append(
            binary_codes.estimate_inner_products(codes, corrections, pair[1:], seed)[
                0, 0
            ]
            - cosine
        )
        assert (
            abs(errors[-1])
            <= binary_codes.compute_error_bounds(corrections, 32, cosine, 4.5)[0]
        )
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(600)


def test_error_bounds_prune_nearly_all_unrelated_pairs():
    unit_vectors = binary_codes.l2_normalise(
        np.random.default_rng(15).normal(size=(600, 64))
    )
    codes, corrections = binary_codes.encode(unit_vectors[:300], 0)
    bounds = binary_codes.compute_error_bounds(corrections, 64, 0.93, 6)
    upper_bounds = (
        binary_codes.estimate_inner_products(codes, corrections, unit_vectors[300:], 0)
        + bounds[:, None]
    )
    assert (upper_bounds >= 0.93).mean() < 0.001


@pytest.mark.parametrize(
    "block_size", [10, 100, 5000], ids=["cells", "tiles", "one block"]
)
def test_matches_brute_force_with_clusters_duplicates_and_label_skew(spark, block_size):
    rng = np.random.default_rng(16)
    vectors = rng.normal(size=(30, 24))[rng.integers(0, 30, 700)] + 0.3 * rng.normal(
        size=(700, 24)
    )
    vectors = np.vstack([vectors, np.tile(vectors[0], (300, 1)), vectors[1:4] * 7])
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(rng.permutation(1003) - 50, vectors)
    ]
    actual = find_embedding_components(
        make_dataframe(spark, VECTORS_SCHEMA, rows),
        EmbeddingDedupSettings(block_size=block_size),
    )
    assert_rows(actual, brute_force_dedup(rows))


def test_handles_invalid_vectors_mixed_dimensions_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None)]
    isolated_rows += [(22, [1.0, 1.0], 2), (23, [1.0, 1.0, 0.0], 1), (24, [-2.0], 1)]
    connected_rows = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1.1e-300], 1),
        (40, [2.0], 1),
        (41, [3.0], 1),
    ]
    vectors = make_dataframe(
        spark, VECTORS_SCHEMA, [*isolated_rows, *connected_rows, (None, [1.0, 1.0], 1)]
    ).withColumns({"node": F.lit(1), "kept": F.lit(2)})
    expected = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_rows(
        find_embedding_components(vectors),
        [*expected, *((vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        find_embedding_components(make_dataframe(spark, VECTORS_SCHEMA, [])), []
    )


def test_matches_brute_force_on_shared_embeddings(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_shared_rows("embeddings", "sf0.1")
    ]
    assert_rows(
        run_embedding_dedup(spark, shared_data_dir("sf0.1")), brute_force_dedup(rows)
    )
