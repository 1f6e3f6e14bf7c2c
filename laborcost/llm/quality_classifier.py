"""Score documents with a factorisation machine over hashed words, structure statistics and metadata.

Each document has three kinds of features: the structure statistics in `FEATURES`, log-transformed and standardised;
hashed lowercase words, weighted by the square root of their relative frequency; and one hashed feature per metadata
column. Numeric metadata is binned by powers of two, and null is treated as a separate category.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from laborcost.llm.arrays import (
    column,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from laborcost.llm.factorization_machine import FactorizationMachine, SparseRows
from laborcost.llm.frames import (
    sample_labelled_docs,
    configure_python_workers,
    sanitise_text,
)
from laborcost.llm.text_statistics import FEATURES, compute_text_counts, feature_arrays
from laborcost.llm.words import SLICE_BYTES, Words

_NUM_STRUCTURE_FEATURES = len(FEATURES)
_SLOTS_PER_METADATA_COLUMN = 1024

# Structure statistics are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorisation machine with its feature layout and the structure features' means and std deviations."""

    machine: FactorizationMachine
    word_slots: int
    metadata: tuple[str, ...]
    means: np.ndarray
    spreads: np.ndarray


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    word_slots: int = 1 << 16,
    rank: int = 8,
) -> QualityClassifier:
    """Fit a classifier on at most `max_examples` labelled documents; see `sample_labelled_docs`.

    Feature extraction runs on the executors. The same documents and labels produce the same model regardless of
    partitioning. If there are no usable labels, the model scores every document 0.5.
    """
    configure_python_workers(docs.sparkSession)

    def featurise_batch(texts: pa.Array, metadata_slots: pa.Array) -> pa.Array:
        chunks = (
            _extract_features(texts[span], metadata_slots[span], word_slots)
            for span in iter_text_slices(texts, SLICE_BYTES)
        )
        fields = (
            [
                to_list_array(rows.sizes, rows.features),
                to_list_array(rows.sizes, rows.values),
            ]
            for rows in chunks
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, ["features", "values"])
                for arrays in fields
            ]
        )

    metadata_slots = _hash_metadata(docs, metadata)
    feature_struct = F.arrow_udf(
        featurise_batch, "features array<int>, values array<float>"
    )(sanitise_text(), metadata_slots)
    sample = sample_labelled_docs(
        docs, labels, label, max_examples, feature_struct.alias("row")
    )
    examples = sample.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    rows = SparseRows(
        features.value_lengths().to_numpy(),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )

    structure_values = (
        rows.values[rows.features < _NUM_STRUCTURE_FEATURES].reshape(
            -1, _NUM_STRUCTURE_FEATURES
        )
        if len(examples)
        else np.zeros((1, _NUM_STRUCTURE_FEATURES))
    )
    means = structure_values.mean(axis=0)
    stds = np.maximum(structure_values.std(axis=0), 0.01)
    num_features = (
        _NUM_STRUCTURE_FEATURES
        + word_slots
        + _SLOTS_PER_METADATA_COLUMN * len(metadata)
    )
    model = FactorizationMachine.fit(
        _standardise_features(rows, means, stds),
        column(examples, "label"),
        num_features,
        rank=rank,
    )
    return QualityClassifier(model, word_slots, tuple(metadata), means, stds)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add a `score` column with the predicted probability that the row's label is 1. Requires no shuffle.

    The score depends only on the row's text and metadata. Null and empty texts are scored as having no words.
    """
    configure_python_workers(docs.sparkSession)
    # The model's size depends only on its slot count and rank: 2.4 MB by default.
    classifier_broadcast = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(texts: pa.Array, metadata_slots: pa.Array) -> pa.Array:
        model = classifier_broadcast.value
        chunks = (
            _extract_features(texts[span], metadata_slots[span], model.word_slots)
            for span in iter_text_slices(texts, SLICE_BYTES)
        )
        scores = [
            model.machine.probabilities(
                _standardise_features(rows, model.means, model.spreads)
            )
            for rows in chunks
        ]
        return pa.array(np.concatenate(scores))

    return docs.withColumn(
        "score",
        F.arrow_udf(score_batch, "double")(
            sanitise_text(), _hash_metadata(docs, classifier.metadata)
        ),
    )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    slots = []
    for index, name in enumerate(metadata):
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        slots.append(
            index * _SLOTS_PER_METADATA_COLUMN
            + F.pmod(F.xxhash64(value), F.lit(_SLOTS_PER_METADATA_COLUMN))
        )
    return F.array(*slots).cast("array<int>")


def _extract_features(
    texts: pa.Array, metadata_slots: pa.Array, word_slots: int
) -> SparseRows:
    """Build one sparse row per document: unstandardised structure features first, then metadata and word features."""
    words, num_docs = Words.of(texts), len(texts)
    structure_values = np.log1p(
        np.column_stack(
            list(feature_arrays(compute_text_counts(texts, words)).values())
        )
    )
    metadata = metadata_slots.flatten().to_numpy().reshape(num_docs, -1)
    fixed_features = np.hstack(
        [
            np.tile(np.arange(_NUM_STRUCTURE_FEATURES), (num_docs, 1)),
            _NUM_STRUCTURE_FEATURES + word_slots + metadata,
        ]
    )
    fixed_values = np.hstack([structure_values, np.ones(metadata.shape)])

    slots = (words.hashes() % np.uint64(word_slots)).astype(np.int64)
    row_slot_keys, term_counts = np.unique(words.rows << 32 | slots, return_counts=True)
    slots_per_doc = np.bincount(row_slot_keys >> 32, minlength=num_docs)
    insert_positions = np.repeat(
        lengths_to_offsets(slots_per_doc)[:-1], fixed_features.shape[1]
    )
    return SparseRows(
        slots_per_doc + fixed_features.shape[1],
        np.insert(
            _NUM_STRUCTURE_FEATURES + row_slot_keys.astype(np.int32),
            insert_positions,
            fixed_features.ravel(),
        ),
        np.insert(
            np.sqrt(term_counts / words.counts[row_slot_keys >> 32]).astype(np.float32),
            insert_positions,
            fixed_values.ravel(),
        ),
    )


def _standardise_features(
    rows: SparseRows, means: np.ndarray, stds: np.ndarray
) -> SparseRows:
    is_structure = rows.features < _NUM_STRUCTURE_FEATURES
    values = rows.values.copy()
    z_scores = (
        values[is_structure].reshape(-1, _NUM_STRUCTURE_FEATURES) - means
    ) / stds
    values[is_structure] = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE).ravel()
    return SparseRows(rows.sizes, rows.features, values)
