"""Test weighted MinHash collision rates, and compare near-duplicate clusters with an all-pairs reference."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborcost.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from laborcost.llm.queries import run_near_dedup
from laborcost.llm.weighted_minhash import compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_shared_rows,
    smallest_linked,
    split_words,
)
from tests.support import assert_rows, shared_data_dir


def brute_force_dedup(rows, idf_power=0.5):
    counts = {}
    for doc_id, text in rows:
        words = [word.lower() for word in split_words(text)]
        counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: (1 + math.log((1 + len(rows)) / (1 + count))) ** idf_power
        for shingle, count in doc_freq.items()
    }
    total_weights = {
        doc_id: sum(count * idf[shingle] for shingle, count in shingles.items())
        for doc_id, shingles in counts.items()
    }

    def weighted_jaccard(left, right):
        intersection = sum(
            min(counts[left][s], counts[right][s]) * idf[s]
            for s in counts[left].keys() & counts[right].keys()
        )
        return intersection / (
            total_weights[left] + total_weights[right] - intersection
        )

    clusters = smallest_linked(
        counts,
        [
            pair
            for pair in combinations(counts, 2)
            if weighted_jaccard(*pair) >= 0.8 - 1e-12
        ],
    )
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


@pytest.mark.parametrize("noise", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(noise):
    rng = np.random.default_rng(4)
    weights = rng.lognormal(0, 1, 60)
    noisy_weights = weights * rng.lognormal(0, noise, 60)
    signatures = compute_signatures(
        np.tile(np.arange(60), 2),
        np.concatenate([weights, noisy_weights]),
        np.array([60, 60]),
        3000,
    )
    expected = (
        np.minimum(weights, noisy_weights).sum()
        / np.maximum(weights, noisy_weights).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize(
    "settings",
    [
        NearDedupSettings(),
        NearDedupSettings(idf_power=1, bands=8, band_samples=1, tile_elements=3000),
    ],
    ids=["default", "tiled"],
)
def test_matches_brute_force_with_duplicates_edit_chains_and_edge_case_texts(
    spark, settings
):
    rng = Random(5)
    template = generate_text(rng, 200)
    chain = [generate_text(rng, 200)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], rng.randint(2, 5)))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        *[template] * 40,
        template.upper().replace("SS", "ß"),
        *chain,
    ]
    texts += [replace_random_words(rng, template, rng.randint(1, 7)) for _ in range(50)]
    texts += [
        template + " " + template,
        "again " * 50,
        "again " * 55,
        "again " * 500,
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    long_text = generate_text(rng, 20_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 30),
        long_text[:9000] + generate_text(rng, 3000),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), settings),
        brute_force_dedup(rows, settings.idf_power),
    )


def test_keeps_one_row_per_cluster_and_preserves_null_ids_and_input_columns(spark):
    text = generate_text(Random(6), 100)
    docs = documents(
        spark,
        [
            (3, text),
            (3, text),
            (4, text + " more"),
            (5, "other"),
            (5, "other"),
            (None, "no id"),
        ],
    )
    docs = docs.withColumns({"kept": F.lit("own"), "class_id": F.lit(9)})
    assert_rows(
        drop_near_duplicates(docs),
        [(3, text, "own", 9), (5, "other", "own", 9), (None, "no id", "own", 9)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert_rows(
        cluster_near_duplicates(documents(spark, rows)), brute_force_dedup(rows)
    )


def test_matches_brute_force_on_shared_documents(spark):
    expected = brute_force_dedup(
        [(row["doc_id"], row["text"]) for row in read_shared_rows("documents")]
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows(run_near_dedup(spark, shared_data_dir("sf0.001")), expected)
