"""Test the pipeline stage by stage on a synthetic corpus with known defects, and end to end."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laborcost.llm.frames import materialise
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.support import assert_rows, make_dataframe, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ("row", "others", "kept", "n_removed", "copy", "a.b")


def write_corpus_folder(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], text and len(text) or None)
        for doc_id, text in texts
    ]
    make_dataframe(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(folder / "documents.parquet")
    )
    make_dataframe(spark, "doc_id long, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(21)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(30)} | {
        30: generate_text(rng, 20_000)
    }
    low_quality = {
        doc_id: generate_text(rng, 150).replace(" ", "### ") for doc_id in range(40, 50)
    }
    duplicates = {50: clean[0], 51: replace_random_words(rng, clean[1], 1)}
    unique_prefix = generate_text(rng, 100) + "!"
    texts = (
        clean
        | low_quality
        | duplicates
        | {60: unique_prefix + clean[2][:400]}
        | dict(enumerate(EDGE_CASE_TEXTS, 70))
    )
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*range(20), *range(40, 47)]]
    data_dir = write_corpus_folder(
        spark, tmp_path, [*texts.items(), (5, clean[5])], labels
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], data_dir)))
    for result in results[1:-1]:
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in collect_sorted_rows(result)} == {
            ("own",) * len(CONFLICTING_COLUMNS)
        }
    filtered, near_deduped, substring_deduped, mixed = (
        collect_sorted_rows(result.select("doc_id", "text", "n_chars"))
        for result in results[1:-1]
    )

    assert [row[0] for row in filtered] == sorted([*clean, 5, *duplicates, 60])
    assert [row[0] for row in near_deduped] == [*clean, 60]
    assert substring_deduped == [
        (doc_id, text, len(text))
        for doc_id, text in (clean | {60: unique_prefix}).items()
    ]
    assert set(mixed) < set(substring_deduped) and len(set(mixed)) < len(mixed)
    assert_rows(
        results[-1].filter("start = 0").groupBy("doc_id").count(),
        Counter(row[0] for row in mixed).items(),
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES][1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    ]
    actual = dict(corpus_pipeline.STAGES)[name](
        spark, make_dataframe(spark, DOCUMENTS_SCHEMA, rows), ""
    )
    assert_rows(
        actual.select("doc_id"),
        zip([0, 3, 4, 5] if name == "near_dedup" else [0, 1, 2, 3, 3, 4, 5]),
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, [], [])), []
    )
