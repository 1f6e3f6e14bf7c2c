"""Test the column-wise suffix array against a naive sort, and substring dedup against a sliding-window reference."""

from __future__ import annotations

import hashlib
from itertools import groupby
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborcost.llm.arrays import get_string_buffers
from laborcost.llm.collection_bwt import build_suffix_array
from laborcost.llm.queries import run_substring_dedup
from laborcost.llm.substring_dedup import remove_duplicate_substrings
from laborcost.sources.task_files import private_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_shared_rows,
)
from tests.support import assert_rows, shared_data_dir


def brute_force_dedup(rows, min_length):
    """Return each document's ID, byte length, removed byte count, removed span count and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = [True] * min_length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_duplicate_substrings(
        documents(spark, rows), min_length=min_length, **options
    )
    assert_rows(
        actual.select(
            "doc_id", "n_bytes", "n_removed", F.size("removed_spans"), "kept_bytes"
        ),
        brute_force_dedup(rows, min_length),
    )


def assert_sorted_suffixes(strings, temp_dir, block_entries):
    data, offsets = get_string_buffers(pa.array(strings, pa.string()))
    expected = sorted(
        (data[pos:end].tobytes(), pos)
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end)
    )
    with private_folder(temp_dir.as_uri()) as files:
        positions, lcp = build_suffix_array(data, offsets, files, block_entries)
    suffixes = [suffix for suffix, _ in expected]
    assert positions.tolist() == [pos for _, pos in expected]
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert not list(temp_dir.iterdir())


@settings(deadline=None, max_examples=60)
@given(
    strings=st.lists(st.text("ab\x00é", max_size=9), max_size=7),
    block_entries=st.sampled_from([1, 3, 8, 1000]),
)
def test_suffix_array_matches_naive_sort_for_any_block_size(
    tmp_path_factory, strings, block_entries
):
    assert_sorted_suffixes(strings, tmp_path_factory.mktemp("rounds"), block_entries)


def test_common_prefix_lengths_can_exceed_uint8_range(tmp_path):
    assert_sorted_suffixes(["ab" * 200, "b" + "ab" * 150], tmp_path, 128)


@pytest.mark.parametrize("crowd_size", [6, 8192], ids=["crowded", "roomy"])
def test_handles_duplicates_shared_passages_and_periodic_and_edge_case_texts(
    spark, crowd_size
):
    rng = Random(3)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 9,
        *(replace_random_words(rng, original, 4) for _ in range(9)),
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for _ in range(12)
    ]
    texts += [
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "d" * 5000,
        "xyz" * 34,
        "é😀" * 300,
        generate_text(rng, 9) * 9,
        generate_text(rng, 30_000),
    ]
    ascii_text = "".join(rng.choices("abcdefgh", k=400))
    texts += [
        ascii_text,
        "1" + ascii_text[:99] + "1",
        "2" + ascii_text[100:200] + "2",
        ascii_text[250:320],
        ascii_text[320:],
    ]
    assert_matches_brute_force(
        spark,
        list(zip(rng.sample(range(-99, 99), len(texts)), texts)),
        100,
        crowd_size=crowd_size,
    )


@pytest.mark.parametrize("length", [1, 12])
def test_handles_dense_matches_over_binary_alphabet(spark, length):
    rng = Random(length)
    rows = [
        (doc_id << 40, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, rows, length, crowd_size=150)


def test_handles_duplicate_rows_conflicting_columns_and_split_multibyte_characters(
    spark,
):
    rows = [
        (1, "xé0123456789é"),
        (1, "xé0123456789é"),
        (2, "yĩ0123456789è"),
        (2, "another text"),
        (None, "xé0123456789é"),
    ]
    docs = documents(spark, rows).withColumns(
        {"n_removed": F.lit("stale"), "checksum": F.lit(5), "a.b": F.lit(6)}
    )
    actual = remove_duplicate_substrings(docs, min_length=8).select(
        "doc_id", "text", "n_removed", "checksum", "`a.b`"
    )
    assert_rows(
        actual,
        [
            (doc_id, *(("y", 12) if "y" in text else (text, 0)), 5, 6)
            for doc_id, text in rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_duplicate_substrings(documents(spark, [])), [])


def test_matches_brute_force_on_shared_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_shared_rows("documents")]
    expected = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in brute_force_dedup(rows, 100)
    ]
    assert_rows(run_substring_dedup(spark, shared_data_dir("sf0.001")), expected)
