"""Five-stage pipeline from raw documents to packed training sequences, built on `laborcost.llm`.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve
the input columns. Every stage treats null text as an empty string, passes other null columns through, and returns
an empty DataFrame for empty input. See the individual operators for how ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.llm.frames import materialise, workspace
from laborcost.llm.mixing import compute_document_sizes, mix_sources, plan_mix
from laborcost.llm.near_dedup import drop_near_duplicates
from laborcost.llm.packing import pack_pieces
from laborcost.llm.quality_rules import drop_low_quality, learn_quality_rules
from laborcost.llm.queries import SOURCE_WEIGHTS, tokenize_with_checksums
from laborcost.llm.substring_dedup import remove_duplicate_substrings
from laborcost.sources.inputs import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the `labels` table."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_input(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later repeats of substrings of 100+ bytes, update `n_chars`, and drop documents emptied as a result."""
    deduped = remove_duplicate_substrings(
        docs.select(
            "doc_id", "text", F.struct(docs.colRegex("`(?!text$).*`")).alias("others")
        )
    )
    retained = deduped.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    ).select("others.*", "text")
    return retained.withColumn("n_chars", F.length("text")).to(docs.schema.toNullable())


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Upsampled rows keep their `doc_id`."""
    plan = plan_mix(compute_document_sizes(docs), SOURCE_WEIGHTS)
    return mix_sources(
        docs.select("doc_id", "source", F.struct("*").alias("row")), plan
    ).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a 2048-token sequence."""
    return pack_pieces(tokenize_with_checksums(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet for the next stage to read."""
    docs = read_input(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(STAGES[-1][1](spark, docs, sf_dir))
