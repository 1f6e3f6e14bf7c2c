"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from laborcost.llm.arrays import iter_text_slices
from laborcost.llm.words import Words

# Per-process size limit for the cache of words and their token ids. A typical word takes about 37 bytes.
REMEMBERED_BYTES = 54 << 20

# Synthetic text with every kind of ASCII whitespace, used to detect whether a tokenizer encodes words independently.
_PROBE_TEXT = " Two  words,\tit's 12\n\n(é) x\r\n\x0b-\x0cend. "

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer wrapper that encodes texts as token ids without adding special tokens.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached, which is much faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self.by_word = full_text_ids == per_word_ids

    @property
    def remembered_bytes(self) -> int:
        """Size in bytes of the cached words and their token ids."""
        return self._words.nbytes + self._ids.nbytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            token_ids = self._encode_each(texts)
            return (
                token_ids.flatten().to_numpy(),
                token_ids.value_lengths().to_numpy().astype(np.int64),
            )
        words = Words.of(texts)
        token_ids = self._encode_words(words.vocabulary.cast(pa.large_string()))
        return token_ids.take(words.ids).flatten().to_numpy(), words.total(
            token_ids.value_lengths().to_numpy()
        )

    def _encode_words(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        token_ids = pa.concat_arrays([self._ids, self._encode_each(uncached_words)])
        if (
            self._words.nbytes + uncached_words.nbytes + token_ids.nbytes
            <= REMEMBERED_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for text_slice in iter_text_slices(texts, 1 << 15):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_numpy(zero_copy_only=False).tolist(),
                add_special_tokens=False,
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> Encoder:
    """Return the encoder shared by all tasks in this process, single-threaded by default as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
