"""Count the tokens in documents under a unigram model, without materialising the tokens.

A *pre-token* is a word prefixed with the word-start marker. Its tokens are its most probable (Viterbi) segmentation
into pieces. The best score up to a position depends only on the preceding characters, so pre-tokens are inserted into
a trie that caches this forward score at every node. Shared prefixes are scored only once, and the terminal node of a
pre-token stores its token count.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from laborcost.llm.arrays import iter_text_slices
from laborcost.llm.frames import (
    configure_python_workers,
    sanitise_text,
    with_struct_fields,
)
from laborcost.llm.words import Words

WORD_START = "▁"

# An out-of-vocabulary character scores this much below the least likely piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

# Longer prefixes (e.g. encoded data or scripts without spaces) are rarely shared, so they are scored but not cached.
TRIE_DEPTH = 256


@dataclass(frozen=True)
class UnigramModel:
    """Pieces and their log-probabilities. An unknown character is one token, or one per byte with `byte_fallback`."""

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load a SentencePiece model file, excluding its special pieces.

        BPE models store merge ranks instead of probabilities. Their probabilities are estimated with Zipf's law, so
        the token counts only approximate those of true BPE encoding.
        """
        processor = SentencePieceProcessor(model_file=path)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(processor.is_byte, piece_ids)))


class PrefixTrie:
    """Cache of pre-token prefixes. Each node stores the score and token count of its prefix's best segmentation."""

    def __init__(self, model: UnigramModel) -> None:
        self._model = model
        self._unknown_score = min(model.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Index every piece suffix so that the backward search from a node can stop as soon as no piece can match.
        self._endings = {
            piece[start:]: -math.inf
            for piece in model.scores
            for start in range(len(piece))
        }
        self._endings.update(model.scores)
        self.clear()

    def __len__(self) -> int:
        return len(self._scores)

    def clear(self) -> None:
        """Remove all cached pre-tokens."""
        self._children: dict[int, int] = {}
        self._scores, self._tokens = array("d", [0.0]), array("q", [0])

    def insert(self, pretoken: str) -> int:
        """Insert a pre-token, scoring only its uncached prefixes, and return its token count."""
        children, node, path = self._children, 0, [0]
        for character in pretoken[:TRIE_DEPTH]:
            edge = ord(character) << 32 | node
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return (
            self._tokens[node]
            if len(pretoken) <= TRIE_DEPTH
            else self._count_beyond(pretoken, array("q", path))
        )

    def _count_beyond(self, pretoken: str, path: array) -> int:
        """Score the rest of the pre-token after `path` using temporary nodes, and return its token count."""
        original_size = len(self)
        while len(path) <= len(pretoken):
            path.append(self._add_node(pretoken, path))
        token_count = self._tokens[-1]
        del self._scores[original_size:], self._tokens[original_size:]
        return token_count

    def _add_node(self, pretoken: str, path: Sequence[int]) -> int:
        """Add a node extending `path` by one character and return its index. Ties prefer the longer final piece."""
        end = len(path)
        best_score = -math.inf
        token_count = 0
        if pretoken[end - 1] not in self._model.scores:
            best_score = self._scores[path[-1]] + self._unknown_score
            token_count = self._tokens[path[-1]] + (
                len(pretoken[end - 1].encode()) if self._model.byte_fallback else 1
            )
        for start in range(end - 1, -1, -1):
            score = self._endings.get(pretoken[start:end])
            if score is None:
                break
            score += self._scores[path[start]]
            if score >= best_score:
                best_score = score
                token_count = self._tokens[path[start]] + 1
        self._scores.append(best_score)
        self._tokens.append(token_count)
        return len(self._scores) - 1


def count_tokens(
    docs: DataFrame, model: UnigramModel, *, trie_nodes: int = 1_000_000
) -> DataFrame:
    """Add `n_pretokens` and `n_tokens` columns without a shuffle. Both are 0 for null, empty or blank text.

    Each task has its own trie and clears it once it exceeds `trie_nodes`. This bounds memory without affecting counts.
    """
    configure_python_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_partition_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(broadcast_model.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _count_batch_tokens(Words.of(texts[text_slice]), trie, trie_nodes)
                    for text_slice in iter_text_slices(texts, 8 << 20)
                ]
            )

    return with_struct_fields(
        docs,
        F.arrow_udf(count_partition_tokens, "n_pretokens long, n_tokens long")(
            sanitise_text()
        ),
    )


def _count_batch_tokens(
    words: Words, trie: PrefixTrie, trie_nodes: int
) -> pa.StructArray:
    tokens_per_word = []
    for word in words.vocabulary.to_numpy(zero_copy_only=False):
        if len(trie) > trie_nodes:
            trie.clear()
        tokens_per_word.append(trie.insert(WORD_START + word))
    tokens_per_text = words.total(np.array(tokens_per_word, np.int64))
    return pa.StructArray.from_arrays(
        [words.counts, tokens_per_text], ["n_pretokens", "n_tokens"]
    )
