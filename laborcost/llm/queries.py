"""Entry points that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.llm.embedding_dedup import find_embedding_components
from laborcost.llm.frames import sanitise_text
from laborcost.llm.mixing import compute_document_sizes, mix_sources, plan_mix
from laborcost.llm.near_dedup import cluster_near_duplicates
from laborcost.llm.packing import pack_pieces, tokenize_into_pieces
from laborcost.llm.quality_classifier import score_quality, train_quality_classifier
from laborcost.llm.quality_rules import apply_quality_rules, learn_quality_rules
from laborcost.llm.substring_dedup import remove_duplicate_substrings
from laborcost.llm.token_counts import UnigramModel, count_tokens
from laborcost.llm.tokenizing import get_tokenizer_path
from laborcost.sources.inputs import read_input

SOURCE_WEIGHTS = (5, 2, 1)
MIN_GOOD_SCORE = 0.3
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return each document's removal counts and remaining text's SHA-256."""
    return remove_duplicate_substrings(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as that cluster's representative."""
    return cluster_near_duplicates(read_input(spark, data_dir, "documents"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text counts, the results of the fixed and learned rules, and the matching rule."""
    docs = read_input(spark, data_dir, "documents")
    evaluated_docs = apply_quality_rules(
        docs, learn_quality_rules(docs, read_input(spark, data_dir, "labels"))
    )
    return evaluated_docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the number of copies and words sampled."""
    sizes = compute_document_sizes(read_input(spark, data_dir, "documents"))
    plan = plan_mix(sizes, SOURCE_WEIGHTS)
    copies_and_originals = mix_sources(sizes, plan).unionByName(
        sizes, allowMissingColumns=True
    )
    copy_counts = copies_and_originals.groupBy("doc_id", "source", "size").agg(
        F.count("copy").alias("copies")
    )
    counts_with_plan = copy_counts.join(
        plan.withColumnRenamed("source", "planned"),
        F.col("source").eqNullSafe(F.col("planned")),
    )
    return counts_with_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "source",
    )


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels for 20% of the ids are held out to measure accuracy.

    The only metadata feature is text length, which is recomputed so that identical texts always get the same score.
    """
    docs = read_input(spark, data_dir, "documents").withColumn(
        "n_chars", F.length(sanitise_text())
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = read_input(spark, data_dir, "labels").filter(~is_held_out)
    scored_docs = score_quality(
        docs, train_quality_classifier(docs, train_labels, metadata=["n_chars"])
    )
    prediction = (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def run_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (same label, cosine similarity of at least 0.93) and its connected component."""
    return find_embedding_components(read_input(spark, data_dir, "embeddings"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source, language, pre-token count and token count."""
    model = UnigramModel.from_sentencepiece(get_tokenizer_path(COUNTING_VOCABULARY))
    token_counts = count_tokens(read_input(spark, data_dir, "documents"), model)
    return token_counts.select("doc_id", "source", "lang", "n_pretokens", "n_tokens")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and the CRC-32 of its token ids."""
    return pack_pieces(
        tokenize_with_checksums(read_input(spark, data_dir, "documents")).drop("ids")
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Run `tokenize_into_pieces` with the production tokenizer and add the CRC-32 of each piece's `ids`."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), end_id=EOS_TOKEN_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
