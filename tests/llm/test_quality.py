"""Test text statistics against a pure Python reference, and evaluate both quality models on held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborcost.llm.decision_list import Condition, DecisionList, Rule, fit_decision_list
from laborcost.llm.factorization_machine import FactorizationMachine, SparseRows
from laborcost.llm.quality_classifier import score_quality, train_quality_classifier
from laborcost.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    learn_quality_rules,
)
from laborcost.llm.queries import run_quality_classifier, run_quality_rules
from laborcost.llm.text_statistics import compute_text_counts
from laborcost.llm.words import Words
from laborcost.sources.inputs import read_input
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_shared_rows,
    split_words,
)
from tests.support import (
    assert_rows,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    shared_data_dir,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABELS_SCHEMA = "doc_id long, quality int"


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_base_row(doc_id, text):
    counts = base_counts(text)
    return doc_id, *counts, counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é# ", "\n", " \r\n"]), max_size=40
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_text_counts_match_python_reference(texts):
    counts = compute_text_counts(pa.array(texts), Words.of(pa.array(texts)))
    assert list(zip(*(counts[name].tolist() for name in BASE_COUNT_COLUMNS))) == list(
        map(base_counts, texts)
    )


def test_decision_list_recovers_conjunction_and_independent_rule_despite_label_noise():
    rng = np.random.default_rng(7)
    features = dict(zip("abcd", rng.random((4, 4000))))
    should_reject = (features["a"] > 0.7) & (features["b"] <= 0.4) | (
        features["c"] > 0.9
    )
    model = fit_decision_list(features, ~should_reject ^ (rng.random(4000) < 0.03))
    rejected = np.any(
        [
            np.all([condition.holds(features) for condition in rule.conditions], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert model.default and len(model.rules) <= 4
    assert (rejected == should_reject).mean() > 0.99


@pytest.mark.parametrize("share", [0.0, 0.9, 1.0])
def test_learns_no_rules_when_labels_are_independent_of_features(share):
    rng = np.random.default_rng(8)
    assert fit_decision_list(
        {"a": rng.random(5000)}, rng.random(5000) < share
    ) == DecisionList((), share > 0.5)


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Condition("x", True, 5),), True, 9, 1.0),
            Rule((Condition("x", True, 2),), False, 9, 1.0),
        )
    )
    features = {"x": F.col("id")}
    actual = spark.range(2, 9, 3).select(
        "id", rules.verdict(features), rules.reason(features)
    )
    assert_rows(actual, [(2, True, None), (5, False, "x > 2"), (8, True, "x > 5")])


def test_base_rules_handle_edge_case_duplicate_and_boundary_rows_without_labels(spark):
    rng = Random(9)
    repeated_phrase = generate_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 19),
        generate_text(rng, 20),
        generate_text(rng, 40_000),
    ]
    texts += [
        f"{repeated_phrase} {generate_text(rng, gap_length)} {repeated_phrase}"
        for gap_length in (69, 70)
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[7])]
    docs = documents(spark, rows).withColumns(
        {"kept": F.lit("own"), "n_words": F.lit(-1), "row": F.lit(0)}
    )
    rules = learn_quality_rules(docs, make_dataframe(spark, LABELS_SCHEMA, []))

    expected = [expected_base_row(*row) for row in rows]
    actual = apply_quality_rules(docs, rules).select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept"
    )
    assert_rows(actual, [(*row, not row[-1]) for row in expected])
    filtered = drop_low_quality(docs, rules)
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert_rows(
        filtered,
        [(*row, "own", -1, 0) for row, counts in zip(rows, expected) if not counts[-1]],
    )


def test_base_counts_match_reference_on_shared_documents(spark):
    actual = run_quality_rules(spark, shared_data_dir("sf0.001")).select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed"
    )
    assert_rows(
        actual,
        [
            expected_base_row(row["doc_id"], row["text"])
            for row in read_shared_rows("documents")
        ],
    )


def test_learned_rules_outperform_base_rules_on_held_out_labels(spark):
    docs, labels = (
        read_input(spark, shared_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("hash(doc_id) > 0"))
    predictions = apply_quality_rules(docs, rules).join(
        labels.filter("hash(doc_id) <= 0"), "doc_id"
    )
    learned_accuracy, base_accuracy = predictions.selectExpr(
        "avg(int(int(kept) = quality))", "avg(int(int(base_failed) != quality))"
    ).first()
    assert learned_accuracy > max(base_accuracy, 0.93)


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(10)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(4, 9)) / 2)
    features = np.array([8, 1, 4, 6])
    values = rng.normal(size=4)
    logit = 0.3 + model.weights[features] @ values
    for (i, x), (j, y) in combinations(zip(features, values), 2):
        logit += model.factors[:, i] @ model.factors[:, j] * x * y
    (probability,) = model.probabilities(SparseRows(np.array([4]), features, values))
    assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_factorization_machine_learns_pairwise_feature_interactions():
    bits = np.random.default_rng(11).integers(0, 2, (600, 2))
    rows = SparseRows(np.full(600, 2), (bits + [0, 2]).ravel(), np.ones(1200))
    labels = bits[:, 0] == bits[:, 1]
    assert (
        (FactorizationMachine.fit(rows, labels, 4).probabilities(rows) > 0.5) == labels
    ).all()


def test_classifier_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_shared_rows("labels", "sf0.1")
    }
    scored = collect_sorted_rows(
        run_quality_classifier(spark, shared_data_dir("sf0.1"))
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_scores_depend_only_on_text_and_metadata(spark):
    rng = Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 30) for _ in range(13)),
    ]
    rows = [
        (doc_id, texts[doc_id % 20], "trusted" if doc_id < 20 else None, "stale")
        for doc_id in range(60)
    ]
    docs = make_dataframe(
        spark, "doc_id long, text string, origin string, score string", [*rows, rows[0]]
    )
    labels = make_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    )
    scores, repartitioned_scores = (
        collect_sorted_rows(
            score_quality(
                df,
                train_quality_classifier(
                    df, labels, metadata=["origin"], word_slots=256
                ),
            )["doc_id", "score"]
        )
        for df in (docs, docs.repartition(5))
    )
    assert_rows(
        pa.table(list(map(list, zip(*scores))), ["doc_id", "score"]),
        repartitioned_scores,
    )
    by_id = dict(scores)
    assert len(scores) == 61 and all(
        by_id[n] > 0.5 > by_id[n + 20] == pytest.approx(by_id[n + 40])
        for n in range(20)
    )


def test_models_handle_empty_input(spark):
    empty_docs = documents(spark, [])
    empty_labels = make_dataframe(spark, LABELS_SCHEMA, [])
    assert_rows(
        apply_quality_rules(empty_docs, learn_quality_rules(empty_docs, empty_labels)),
        [],
    )
    classifier = train_quality_classifier(empty_docs, empty_labels)
    assert_rows(score_quality(empty_docs, classifier), [])
    assert_rows(
        score_quality(documents(spark, [(1, None)]), classifier), [(1, None, 0.5)]
    )
