"""Detect near-duplicate documents with weighted MinHash LSH over TF-IDF shingles.

Two documents are connected by an *edge* when they share a band of their MinHash signatures and their weighted Jaccard
similarity (the sum of element-wise minimum weights over the sum of maximum weights) meets the threshold. A *cluster*
is a connected component of this graph. Clusters are found without materialising all pairs in an LSH bucket:

1. Documents with identical weighted sets are deduplicated, with the smallest id as their representative.
2. Each bucket member is verified only against the bucket's pivot, its most typical member. This merges most clusters.
3. In buckets that still contain several clusters, members outside the largest cluster are compared with all others,
   in bounded-size tiles that return spanning edges. No connectivity is lost, regardless of bucket size.

Per-bucket aggregates are materialised before they are joined back. Otherwise adaptive query execution (AQE) cannot
split a skewed bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborcost.llm.arrays import (
    column,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from laborcost.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
)
from laborcost.llm.frames import Store, materialise, tiles, temp_column_name, workspace
from laborcost.llm.shingle_weights import find_shared_shingles, build_weighted_sets
from laborcost.llm.weighted_minhash import compute_band_keys, compute_signatures

_SET_SCHEMA = (
    "doc_id long, digest binary, total double, shared double, size long, "
    "buckets array<long>, elements array<long>, weights array<double>"
)

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_SIMILARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        threshold: The minimum weighted Jaccard similarity for an edge between two documents.
        shingle_words: The number of words per shingle. Words are lowercased before comparison.
        idf_power: The exponent that dampens the inverse document frequency; 1 is plain TF-IDF. Without damping, text
            shared by thousands of copies would get so little weight that a lightly edited copy would go undetected.
        bands, band_samples: The number of LSH bands and of MinHash samples per band. With the defaults, the false
            negative rate is 1 in 4,600 for a pair exactly at the threshold, and 1 in 26 million at 0.9.
        tile_elements: The approximate number of shingles on each side of a tile. Bounds memory use without
            affecting results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 16
    band_samples: int = 4
    seed: int = 0
    tile_elements: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (
            min(self.shingle_words, self.bands, self.band_samples, self.tile_elements)
            < 1
        ):
            raise ValueError(
                "shingle_words, bands, band_samples and tile_elements must be at least 1"
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id` (the smallest id in its cluster) and `kept` (true for that id).

    A text shorter than a shingle matches only texts with the same words, so all null, empty and blank texts form one
    cluster. Rows that share an id are treated as one document, using each shingle's maximum count across those rows.
    Rows with a null id are excluded.
    """
    spark = docs.sparkSession
    with workspace(spark) as store:
        with workspace(spark) as temp_store:
            sets = store(
                _build_minhash_sets(
                    find_shared_shingles(docs, settings.shingle_words, temp_store),
                    settings,
                )
            )
        summary = F.struct("doc_id", "total", "shared", "size", "buckets")
        distinct_sets = store(
            sets.groupBy("digest")
            .agg(F.min(summary).alias("first"))
            .select("digest", "first.*")
        )
        members = distinct_sets.select(
            "doc_id", "total", "shared", "size", F.explode("buckets").alias("bucket")
        )
        vectors = sets.select("doc_id", "total", "shared", "elements", "weights")

        clusters = connected_components(
            _find_pivot_edges(members, vectors, settings, store), store
        )
        remaining_edges = store(
            _find_remaining_edges(members, clusters, vectors, settings, store)
        )
        if not remaining_edges.isEmpty():
            clusters = connected_components(clusters.union(remaining_edges), store)

        clustered_sets = distinct_sets.join(
            clusters, F.col("doc_id") == F.col("node"), "left"
        )
        digest_roots = clustered_sets.select(
            "digest", F.coalesce("root", "doc_id").alias("root")
        )
        doc_roots = (
            sets.select("doc_id", "digest")
            .join(digest_roots, "digest")
            .select("doc_id", "root")
        )
        all_doc_ids = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long")
        )
        assignments = (
            doc_roots.union(all_doc_ids.withColumn("root", F.col("doc_id")))
            .groupBy("doc_id")
            .agg(F.min("root").alias("class_id"))
        )
        return materialise(
            assignments.withColumn("kept", F.col("doc_id") == F.col("class_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties by smallest text. All columns are preserved.

    Rows with a null id are never compared and are always kept.
    """
    kept_ids = cluster_near_duplicates(docs, settings).filter("kept").select("doc_id")
    rank_col = temp_column_name()
    return (
        docs.join(kept_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(F.col(rank_col) == 1)
        .select(docs["*"])
        .union(docs.filter(F.col("doc_id").isNull()))
    )


def _build_minhash_sets(shingles: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Build the weighted set and LSH bucket keys for each document that could have a near duplicate.

    The rest are pruned: a pair's similarity cannot exceed the fraction of either document's weight in shared shingles.
    """

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "doc_id", 200_000):
            sets = build_weighted_sets(
                batch, settings.idf_power, settings.threshold - _SIMILARITY_TOLERANCE
            )
            signatures = compute_signatures(
                sets.elements,
                sets.weights,
                sets.sizes,
                settings.bands * settings.band_samples,
                settings.seed,
            )
            entries = np.stack([sets.elements, sets.weights.view(np.int64)], axis=1)
            offsets = lengths_to_offsets(sets.sizes)
            digests = [
                xxhash.xxh3_128_digest(entries[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "doc_id": sets.doc_ids,
                    "digest": pa.array(digests, pa.binary()),
                    "total": sets.total,
                    "shared": sets.shared,
                    "size": sets.sizes,
                    "buckets": to_list_array(
                        np.full(len(signatures), settings.bands),
                        compute_band_keys(signatures, settings.bands).ravel(),
                    ),
                    "elements": to_list_array(sets.sizes, sets.elements),
                    "weights": to_list_array(sets.sizes, sets.weights),
                }
            )

    return (
        shingles.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(minhash_batches, _SET_SCHEMA)
    )


def _meets_jaccard_threshold(intersection, left_total, right_total, threshold: float):
    """Check whether weighted Jaccard similarity meets the threshold, given the intersection and total weights."""
    return intersection >= (threshold - _SIMILARITY_TOLERANCE) * (
        left_total + right_total - intersection
    )


def _find_pivot_edges(
    members: DataFrame, vectors: DataFrame, settings: NearDedupSettings, store: Store
) -> DataFrame:
    """Find edges from each bucket's members to its pivot, the member with the highest fraction of shared weight."""
    pivot = F.min(F.struct(-F.col("shared") / F.col("total"), "doc_id"))["doc_id"]
    pivots = (
        members.groupBy("bucket")
        .agg(pivot.alias("pivot"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    candidates = (
        members.join(store(pivots), "bucket")
        .filter("doc_id != pivot")
        .select("doc_id", "pivot")
        .distinct()
    )
    pivot_vectors = vectors.toDF(
        "pivot", *(f"pivot_{name}" for name in vectors.columns[1:])
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = (
                batch[name]
                for name in ("elements", "weights", "pivot_elements", "pivot_weights")
            )
            intersection = np.array(
                [
                    _weighted_intersection(*(field.values.to_numpy() for field in row))
                    for row in zip(*arrays)
                ]
            )
            is_match = _meets_jaccard_threshold(
                intersection,
                column(batch, "total"),
                column(batch, "pivot_total"),
                settings.threshold,
            )
            yield pa.record_batch(
                {
                    "node": column(batch, "doc_id")[is_match],
                    "root": column(batch, "pivot")[is_match],
                }
            )

    return (
        candidates.join(vectors, "doc_id")
        .join(pivot_vectors, "pivot")
        .mapInArrow(verify_candidates, EDGE_SCHEMA)
    )


def _weighted_intersection(
    left_elements: np.ndarray,
    left_weights: np.ndarray,
    right_elements: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    _, left_idx, right_idx = np.intersect1d(
        left_elements, right_elements, assume_unique=True, return_indices=True
    )
    return np.minimum(left_weights[left_idx], right_weights[right_idx]).sum()


def _find_remaining_edges(
    members: DataFrame,
    clusters: DataFrame,
    vectors: DataFrame,
    settings: NearDedupSettings,
    store: Store,
) -> DataFrame:
    """Find enough edges between the given clusters to connect all those that have matching members."""
    assignments = members.join(clusters, F.col("doc_id") == F.col("node"), "left")
    assignments = assignments.select(
        "bucket", "doc_id", "size", F.coalesce("root", "doc_id").alias("class_id")
    )
    multi_cluster_buckets = (
        assignments.groupBy("bucket", "class_id")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "class_id"))["class_id"].alias("main_class"),
            F.ceil(F.max("size") / settings.tile_elements).alias("main_blocks"),
            F.ceil((F.sum("size") - F.max("size")) / settings.tile_elements).alias(
                "other_blocks"
            ),
        )
        .filter("other_blocks > 0")
    )
    in_main_cluster = F.col("class_id") == F.col("main_class")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    salt = F.xxhash64("doc_id")
    block = F.when(in_main_cluster, other_blocks + F.pmod(salt, main_blocks)).otherwise(
        F.pmod(salt, other_blocks)
    )
    num_partner_blocks = F.when(in_main_cluster, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    member_blocks = assignments.join(store(multi_cluster_buckets), "bucket").select(
        "bucket",
        "doc_id",
        "class_id",
        block.alias("block"),
        num_partner_blocks.alias("partners"),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, settings.threshold)

    tiled_members = member_blocks.join(vectors, "doc_id").select(
        "*", tiles(F.col("block"), F.col("partners"))
    )
    return tiled_members.groupBy("bucket", "low", "high").applyInArrow(
        compare_tile, EDGE_SCHEMA
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's two blocks, skipping pairs that are already connected or have too little shared weight."""
    total, shared, initial_clusters = (
        column(tile, name) for name in ("total", "shared", "class_id")
    )
    elements = tile["elements"].combine_chunks()
    weights = tile["weights"].combine_chunks().flatten().to_numpy()
    sizes = elements.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    element_codes = elements.flatten().dictionary_encode().indices.to_numpy()
    clusters = initial_clusters.copy()
    dense_weights = np.zeros(len(element_codes))
    in_high_block = column(tile, "block") == column(tile, "high")
    for row in np.flatnonzero(column(tile, "block") == column(tile, "low")):
        in_high_block[row] = False
        can_match = _meets_jaccard_threshold(
            np.minimum(shared, shared[row]), total, total[row], threshold
        )
        candidates = np.flatnonzero(
            in_high_block & can_match & (clusters != clusters[row])
        )
        if len(candidates):
            row_slice = slice(offsets[row], offsets[row + 1])
            candidate_idx = concat_ranges(offsets[candidates], sizes[candidates])
            dense_weights[element_codes[row_slice]] = weights[row_slice]
            intersection = np.add.reduceat(
                np.minimum(
                    dense_weights[element_codes[candidate_idx]], weights[candidate_idx]
                ),
                lengths_to_offsets(sizes[candidates])[:-1],
            )
            dense_weights[element_codes[row_slice]] = 0
            matches = candidates[
                _meets_jaccard_threshold(
                    intersection, total[candidates], total[row], threshold
                )
            ]
            clusters[np.isin(clusters, clusters[matches])] = clusters[row]
    return build_spanning_edges(initial_clusters, clusters)
