"""Test source mix targets against an iterative redistribution reference, and check the resulting copy counts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from laborcost.llm.mixing import compute_document_sizes, mix_sources, plan_mix
from laborcost.llm.queries import run_source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, read_shared_rows, split_words
from tests.support import (
    assert_rows,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    shared_data_dir,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
DOCS_SCHEMA = "doc_id long, source string, text string"


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {
        "B": 10,
        "a": 9000,
        "b": 0,
        "é": 700,
        "～": 650,
        "😀": 5000,
        "": 1200,
        None: 40,
    }
    plan = plan_mix(
        make_dataframe(
            spark,
            SIZES_SCHEMA,
            [(doc_id, *item) for doc_id, item in enumerate(sizes.items())],
        ),
        (5, 2, 1),
    )
    assert_rows(
        plan.select("source", "target"), compute_reference_targets(sizes).items()
    )


def test_copy_counts_match_integer_and_fractional_parts_of_sampling_rate(spark):
    rng = Random(13)
    sizes = make_dataframe(
        spark,
        SIZES_SCHEMA,
        [
            (doc_id, "abbbcc"[doc_id % 6], rng.randint(1, 50))
            for doc_id in range(12_000)
        ],
    )
    plan = plan_mix(sizes, {"a": 2, "b": 1}, budget=0.6, seeds=1)
    mix = collect_sorted_rows(mix_sources(sizes, plan))
    assert mix == collect_sorted_rows(mix_sources(sizes.repartition(5), plan))
    for source, rate, doc_count in [
        (*row, {"a": 2000, "b": 6000, "c": 4000}[row[0]])
        for row in collect_sorted_rows(plan["source", "rate"])
    ]:
        copy_counts = Counter(
            copy for _, row_source, _, copy in mix if row_source == source
        )
        assert [copy_counts[copy] for copy in range(int(rate))] == [doc_count] * int(
            rate
        ) and not copy_counts[int(rate) + 1]
        assert copy_counts[int(rate)] / doc_count == pytest.approx(rate % 1, abs=0.03)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        *((doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, None, "word " * 50_000),
        (3, None, "one"),
    ]
    docs = make_dataframe(spark, DOCS_SCHEMA, rows).withColumns(
        {"rate": F.lit("own"), "size": F.lit(-1), "copy": F.lit("stale")}
    )
    sizes = compute_document_sizes(docs)
    assert_rows(
        sizes, [(doc_id, None, len(split_words(text))) for doc_id, _, text in rows]
    )
    mix = mix_sources(docs, plan_mix(sizes, {None: 1}, budget=2))
    assert "Python" not in get_physical_plan(mix)
    assert_rows(mix, [(*row, "own", -1, copy) for row in rows for copy in (0, 1)])


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = make_dataframe(spark, DOCS_SCHEMA, rows)
    assert_rows(
        mix_sources(docs, plan_mix(compute_document_sizes(docs), (5, 2, 1))), []
    )


def test_sampled_source_sizes_approximate_targets_on_shared_documents(spark):
    sizes, sampled_sizes = Counter(), Counter()
    for row in read_shared_rows("documents", "sf0.01"):
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = compute_reference_targets(sizes)
    actual = run_source_mix(spark, shared_data_dir("sf0.01")).collect()
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert len(actual) == len(read_shared_rows("documents", "sf0.01"))
    assert sampled_sizes == pytest.approx(targets, rel=0.1)
