"""Test differencing-based bin packing with examples and properties, and packed sequences against tokenizer output."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborcost.llm import tokenizing
from laborcost.llm.differencing import partition_into_bins, pack_bins
from laborcost.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from laborcost.llm.queries import PACKING_TOKENIZER, run_packing
from laborcost.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_shared_rows
from tests.support import assert_rows, collect_sorted_rows, shared_data_dir


def encode_texts(texts, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("count", "totals"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_differencing_matches_textbook_partitions(count, totals):
    assert [
        bin_.total for bin_ in partition_into_bins([8, 7, 6, 5, 4], range(5), count)
    ] == totals


def test_bin_count_increases_when_capacity_is_exceeded():
    assert [
        len(pack_bins([8, 7, 6, 5, 4], capacity)) for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bins([9], 8)


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_assigns_each_item_to_one_bin_without_exceeding_capacity(lengths):
    bins = pack_bins(lengths, 100)
    assert sorted(item for bin_ in bins for item in bin_.items) == list(
        range(len(lengths))
    )
    assert all(
        bin_.total == sum(lengths[item] for item in bin_.items) <= 100 for bin_ in bins
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_encoding_matches_full_text_encoding(name, by_word):
    rng = Random(19)
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    parts = [
        " ",
        " ",
        "\n",
        "\x0b",
        " ",
        "\x1c",
        "e",
        "́",
        "Σ",
        "İ",
        "'s",
        "'",
        "12",
        "😀",
        "<|endoftext|>",
        "!",
        "the",
    ]
    assert encoder.by_word == by_word
    for _ in range(2):
        texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(400)]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == encode_texts(texts, name)


def test_long_words_are_fully_encoded_without_exceeding_cache_limit(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 20_000)
    rng = Random(23)
    encoder = Encoder(Path(get_tokenizer_path(PACKING_TOKENIZER)).read_text())
    base_text = generate_text(rng, 50)
    for text in (
        base_text,
        generate_text(rng, 2000).replace(" ", "-") + " " + base_text,
        base_text + " more",
    ):
        assert [encoder.encode(pa.array([text]))[0].tolist()] == encode_texts([text])
        assert 0 < encoder.remembered_bytes <= 20_000


def test_sequences_preserve_all_tokens_of_edge_case_long_and_duplicate_documents(spark):
    rng = Random(20)
    texts = [
        *EDGE_CASE_TEXTS,
        "the " * 63,
        "the " * 64,
        generate_text(rng, 5000),
        *(generate_text(rng, rng.randrange(30)) for _ in range(50)),
    ]
    rows = [*enumerate(texts), *[(3, "one")] * 300]
    expected = [[*ids, 1] for ids in encode_texts(texts)]
    docs = documents(spark, rows).withColumn("length", F.lit("own"))
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), end_id=1, sequence_length=64
    )
    packed = pack_pieces(
        pieces.withColumn("offset", F.lit("stale")), sequence_length=64, group_size=50
    )

    coverage = Counter()
    for sequence in assemble_sequences(packed, pad_id=7, sequence_length=64).collect():
        ids, unpadded_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist(), []
        for piece in sequence.pieces:
            assert piece.offset == len(unpadded_ids)
            unpadded_ids += expected[piece.doc_id][
                piece.start : piece.start + piece.length
            ]
            coverage.update(
                (piece.doc_id, piece.start + i) for i in range(piece.length)
            )
        assert sequence.n_tokens == len(unpadded_ids) <= 64
        assert ids == unpadded_ids + [7] * (
            0 if len(unpadded_ids).bit_count() == 1 else 64 - len(unpadded_ids)
        )
    assert coverage == Counter(
        (doc_id, position)
        for doc_id, _ in rows
        for position in range(len(expected[doc_id]))
    )


def test_empty_input_returns_no_sequences(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER), end_id=1
    )
    assert_rows(assemble_sequences(pack_pieces(pieces)), [])


def test_shared_documents_are_fully_packed_with_low_padding_overhead(spark):
    rows = read_shared_rows("documents", "sf0.01")
    expected = {
        row["doc_id"]: np.array([*ids, 1], TOKEN_ID_DTYPE)
        for row, ids in zip(rows, encode_texts(row["text"] for row in rows))
    }
    packed_counts = Counter()
    sequences = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_sorted_rows(run_packing(spark, shared_data_dir("sf0.01"))):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(expected[doc_id][start : start + length])
        packed_counts[doc_id] += length
        sequences[sequence_id] += range(offset, offset + length)
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert all(
        sorted(positions) == list(range(min(len(positions), 2048)))
        for positions in sequences.values()
    )
    assert packed_counts.total() > 0.98 * 2048 * len(sequences)
