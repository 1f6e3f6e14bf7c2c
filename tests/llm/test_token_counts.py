"""Test token counts from the shared prefix trie against an exhaustive search over each word's segmentations."""

from __future__ import annotations

from functools import cache
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from laborcost.llm.queries import COUNTING_VOCABULARY, run_token_counts
from laborcost.llm.token_counts import (
    TRIE_DEPTH,
    PrefixTrie,
    UnigramModel,
    count_tokens,
)
from laborcost.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_shared_rows, split_words
from tests.support import assert_rows, shared_data_dir

PIECES = ["▁", "a", "b", "ab", "ba", "▁a", "aba", "bab", "▁abab", "bé", "cc"]
MODEL = UnigramModel({piece: -1 - 5 * Random(piece).random() for piece in PIECES})


def make_brute_force_counter(model):
    unknown_score = min(model.scores.values()) - 10

    @cache
    def score_best_segmentation(text):
        candidates = [
            (model.scores[text[:end]], 1, end)
            for end in range(1, len(text) + 1)
            if text[:end] in model.scores
        ]
        if text and text[0] not in model.scores:
            candidates.append(
                (unknown_score, len(text[0].encode()) if model.byte_fallback else 1, 1)
            )
        totals = [
            (
                score + score_best_segmentation(text[end:])[0],
                n_tokens + score_best_segmentation(text[end:])[1],
            )
            for score, n_tokens, end in candidates
        ]
        return max(totals, default=(0.0, 0))

    return lambda text: sum(
        score_best_segmentation("▁" + word)[1] for word in split_words(text)
    )


@settings(deadline=None)
@given(st.lists(st.text("aabbcé", min_size=1, max_size=9), max_size=12), st.booleans())
def test_trie_matches_best_segmentation_and_stores_one_node_per_prefix(
    words, byte_fallback
):
    model = UnigramModel(MODEL.scores, byte_fallback)
    trie = PrefixTrie(model)
    sorted_words = sorted("▁" + word for word in words)
    assert [trie.insert("▁" + word) for word in words] == list(
        map(make_brute_force_counter(model), words)
    )
    assert len(trie) == 1 + sum(
        len(word) - len(commonprefix([previous, word]))
        for previous, word in zip(["", *sorted_words], sorted_words)
    )


def test_words_exceeding_max_depth_are_counted_exactly_without_growing_trie():
    long_word = "".join(Random(22).choices("aabbcé", k=TRIE_DEPTH + 60))
    trie = PrefixTrie(MODEL)
    words = [
        long_word,
        *(long_word[:length] for length in range(TRIE_DEPTH - 6, TRIE_DEPTH + 6)),
        long_word,
    ]
    assert [trie.insert("▁" + word) for word in words] == list(
        map(make_brute_force_counter(MODEL), words)
    )
    assert len(trie) == 1 + TRIE_DEPTH


def test_handles_edge_case_and_duplicate_rows_when_trie_hits_node_limit(spark):
    rng = Random(18)
    reference_counter = make_brute_force_counter(MODEL)
    texts = [*EDGE_CASE_TEXTS, "".join(rng.choices("aabbcé ", k=50_000))]
    rows = [*enumerate(texts), (3, "one"), (None, "abab")]
    docs = documents(spark, [*rows, (9, "😀" * 100_000)]).withColumn(
        "n_tokens", F.lit("stale")
    )
    expected = [
        (doc_id, reference_counter(text), len(split_words(text)))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(docs, MODEL, trie_nodes=50).drop("text"),
        [*expected, (9, 400_001, 1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(count_tokens(documents(spark, []), MODEL), [])


def test_counts_approximate_sentencepiece_on_shared_documents(spark):
    path = get_tokenizer_path(COUNTING_VOCABULARY)
    rows = read_shared_rows("documents")
    reference_counter = make_brute_force_counter(UnigramModel.from_sentencepiece(path))
    tokenizer = SentencePieceProcessor(model_file=path)
    expected = [(row["doc_id"], reference_counter(row["text"])) for row in rows]
    assert_rows(
        run_token_counts(spark, shared_data_dir("sf0.001")).select(
            "doc_id", "n_tokens"
        ),
        expected,
    )
    sentencepiece_total = sum(
        len(tokenizer.encode(" ".join(split_words(row["text"])))) for row in rows
    )
    assert sum(n_tokens for _, n_tokens in expected) == pytest.approx(
        sentencepiece_total, rel=0.05
    )
