"""Filter documents using two fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.llm.arrays import column
from laborcost.llm.decision_list import DecisionList, fit_decision_list
from laborcost.llm.frames import (
    sample_labelled_docs,
    configure_python_workers,
    sanitise_text,
    with_struct_fields,
)
from laborcost.llm.text_statistics import (
    COUNTS,
    feature_arrays,
    feature_columns,
    text_counts,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
) -> DecisionList:
    """Fit a decision list that classifies documents as good (label 1) or bad (label 0) from their text statistics.

    Training uses at most `max_examples` labelled documents; see `sample_labelled_docs`.
    If there are no usable labels, the list is empty and accepts every document.
    """
    configure_python_workers(docs.sparkSession)
    sample = sample_labelled_docs(
        docs, labels, label, max_examples, text_counts(sanitise_text()).alias("counts")
    )
    examples = sample.select("doc_id", "label", "counts.*").toArrow().sort_by("doc_id")
    features = feature_arrays({name: column(examples, name) for name in COUNTS})
    return fit_decision_list(features, column(examples, "label"))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `text_counts` fields and the columns below. Rows are evaluated independently, without a shuffle.

    base_failed: True if the text has under 20 words (including null or empty text) or over 30% of them are in repeats.
    kept: False if `base_failed`, otherwise the decision list's prediction.
    rule: A description of the matching learned rule, or null if none matches.
    """
    configure_python_workers(docs.sparkSession)
    word_count = F.col("n_words")
    features = feature_columns()
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return with_struct_fields(docs, text_counts(sanitise_text())).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(features),
            "rule": rules.reason(features),
        }
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, preserving the input schema."""
    return (
        apply_quality_rules(docs.select("text", F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )
