"""Test connected components, key frequencies and batching against plain Python reference implementations."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborcost.llm.arrays import column, rebatch_by_key
from laborcost.llm.components import connected_components
from laborcost.llm.frames import sample_labelled_docs, workspace
from laborcost.llm.frequencies import find_duplicate_keys
from laborcost.llm.words import Words
from tests.llm.corpus import documents, smallest_linked, split_words
from tests.support import assert_rows, make_dataframe


@settings(deadline=None)
@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x85 aé😀", max_size=12), min_size=1, max_size=5
    )
)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    assert words.vocabulary.take(words.ids).to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 7), st.integers(1, 9))
def test_rebatch_by_key_preserves_rows_without_splitting_keys(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_batch_size
    )
    groups = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(groups, []) == sorted(keys)
    assert all(
        prev_group[-1] != next_group[0]
        for prev_group, next_group in zip(groups, groups[1:])
    )
    assert all(group.index(group[-1]) < target_batch_size for group in groups)


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, links_per_task):
    chain = Random(1).sample(range(-50, 50), 24)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 300)],
        (7000, 7000),
        (5000, 5001),
        (5001, 5000),
    ]
    expected = smallest_linked({node for edge in edges for node in edge}, edges)
    with workspace(spark) as store:
        components_df = connected_components(
            make_dataframe(spark, "a long, b long", edges),
            store,
            links_per_task=links_per_task,
        )
        assert_rows(
            components_df,
            [(node, root) for node, root in expected.items() if node != root],
        )


@pytest.mark.parametrize(
    "entries_per_bucket", [10, 100_000], ids=["overflowing", "roomy"]
)
def test_key_frequencies_are_exact_for_rare_and_hot_keys(spark, entries_per_bucket):
    rng = Random(2)
    rows = [
        (doc_id, str(rng.choice([7, rng.randrange(1500)]))) for doc_id in range(1200)
    ]
    counts = Counter(text for _, text in rows)

    def extract_keys(docs):
        return {
            "key": column(docs, "text").astype(np.int64),
            "doc_id": column(docs, "doc_id"),
        }

    with workspace(spark) as store:
        duplicates_df = find_duplicate_keys(
            documents(spark, rows),
            extract_keys,
            {},
            store,
            bytes_per_entry=1000,
            entries_per_bucket=entries_per_bucket,
        )
        assert_rows(
            duplicates_df,
            [
                (int(text), doc_id, counts[text])
                for doc_id, text in rows
                if counts[text] > 1
            ],
        )


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(doc_id, "text") for doc_id in [1, 1, 2, 3, 4, 5, 6]]
    ).withColumn("label", F.lit("own"))
    labels_df = make_dataframe(
        spark,
        "doc_id long, good int",
        [(1, 1), (1, 1), (2, 0), (3, None), (4, 0), (4, 1), (5, 2), (9, 1)],
    )
    sample_df = sample_labelled_docs(
        docs_df, labels_df, "good", 2, F.col("label").alias("input")
    )
    assert_rows(sample_df, [(1, True, "own"), (2, False, "own")])
    assert sample_labelled_docs(docs_df, labels_df, "good", 1).count() == 1
