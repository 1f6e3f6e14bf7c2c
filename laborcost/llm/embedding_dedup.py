"""Find near-duplicate vectors by cosine similarity. Binary codes prune most pairs; the rest are computed exactly.

Vectors are compared within a *group* that shares a label and dimension. Exact duplicates are merged first. Each group
is split into blocks, and a task compares one pair of blocks. It returns edge counts and spanning edges, never the
full list of pairs.

Comparing all blocks takes quadratic time. Where it is cheaper, a group is first bucketed into *cells* by
random-hyperplane locality-sensitive hashing (LSH), with enough independent *tables* that a matching pair is missed
with probability at most `miss_chance`. A pair is counted only in the first table where it collides.

Group and cell sizes are materialised before being joined back, so that Spark can broadcast the join or split skewed
partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.llm import binary_codes
from laborcost.llm.arrays import get_string_buffers, column, to_list_array
from laborcost.llm.components import connected_components, find_component_roots
from laborcost.llm.frames import (
    Store,
    configure_python_workers,
    materialise,
    tiles,
    with_struct_fields,
    workspace,
)

_GROUP_KEY = ["label", "dimension"]
_CELL_KEY = [*_GROUP_KEY, "table", "cell"]

# Estimates use single precision; this tolerance keeps rounding errors from pruning a pair.
_COSINE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum cosine similarity for a match. Pairs below it are never linked.
        deviations: Width of the confidence bound. At 6, the codes prune fewer than 2 in 100 million true matches.
        miss_chance: Maximum probability that a pair exactly at the threshold shares no LSH cell.
        block_size: Approximate number of vectors on each side of a comparison.
    """

    threshold: float = 0.93
    deviations: float = 6.0
    miss_chance: float = 1e-6
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold and miss_chance must lie between 0 and 1")


def find_embedding_components(
    vectors: DataFrame, settings: EmbeddingDedupSettings = EmbeddingDedupSettings()
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`, `label`) rows, linking same-label pairs that meet the cosine threshold.

    Returns one row per `vec_id` with `n_links` (the number of other vectors linked directly), `component_id` (the
    smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are never linked to each other. Valid rows that share an id are
    deduplicated by keeping the maximum (label, embedding). Rows with a null id are dropped.
    """
    configure_python_workers(vectors.sparkSession)
    vectors = vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "label", "embedding"
    )
    valid_vectors = vectors.filter(
        F.col("label").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    )
    with workspace(vectors.sparkSession) as store:
        deduped_by_id = valid_vectors.groupBy("vec_id").agg(
            F.max(F.struct("label", "embedding")).alias("row")
        )
        valid_vectors = store(deduped_by_id.select("vec_id", "row.*"))
        distinct = valid_vectors.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        encoded = store(
            _encode_vectors(
                distinct.withColumn("dimension", F.size("embedding")), settings, store
            )
        )
        edges = store(_compare_blocks(encoded, settings, store))
        roots = connected_components(edges.select("node", "root"), store)

        node_stats = edges.select("node", "links").unionByName(
            roots, allowMissingColumns=True
        )
        node_stats = node_stats.groupBy("node").agg(
            F.sum("links").alias("links"), F.min("root").alias("root")
        )
        clustered = valid_vectors.join(
            encoded.join(node_stats, "node", "left"), ["label", "embedding"]
        ).select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
        result = clustered.union(vectors.select("vec_id", F.lit(0), "vec_id")).groupBy(
            "vec_id"
        )
        result = result.agg(
            F.max("n_links").alias("n_links"),
            F.min("component_id").alias("component_id"),
        )
        return materialise(
            result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _plan_lsh_layouts(
    distinct: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Choose, per group, the number of `planes` that gives block-sized cells and the number of `tables` required.

    If LSH is no cheaper than comparing all blocks, the group uses a single table with a single cell.
    """
    collision_prob = 1 - math.acos(settings.threshold) / math.pi
    planes = F.least(
        F.greatest(F.floor(F.log2(F.count("*") / settings.block_size)), F.lit(1)),
        F.lit(30),
    )
    tables = F.ceil(
        math.log(settings.miss_chance) / F.log1p(-F.pow(F.lit(collision_prob), planes))
    )
    use_lsh = tables < F.pow(F.lit(2), planes)
    return distinct.groupBy(*_GROUP_KEY).agg(
        F.when(use_lsh, planes).otherwise(0).alias("planes"),
        F.when(use_lsh, tables).otherwise(1).alias("tables"),
    )


def _encode_vectors(
    distinct: DataFrame, settings: EmbeddingDedupSettings, store: Store
) -> DataFrame:
    """Add each vector's binary `code`, `correction` factor and LSH `cells` (one per table)."""

    def encode(vectors: pa.Array, planes: pa.Array, tables: pa.Array) -> pa.Array:
        shapes = np.column_stack(
            [vectors.value_lengths().to_numpy(), planes.to_numpy(), tables.to_numpy()]
        )
        shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        encoded_groups = [
            _encode_group(
                vectors.filter(shape_ids == shape_id), *shape[1:], settings.seed
            )
            for shape_id, shape in enumerate(shapes.tolist())
        ]
        return pa.concat_arrays(encoded_groups).take(
            np.argsort(np.argsort(shape_ids, kind="stable"))
        )

    encoded = F.arrow_udf(encode, "code binary, correction double, cells array<int>")(
        "embedding", "planes", "tables"
    )
    layouts = store(_plan_lsh_layouts(distinct, settings))
    return with_struct_fields(distinct.join(layouts, _GROUP_KEY), encoded).drop(
        "planes", "tables"
    )


def _encode_group(
    vectors: pa.Array, planes: int, tables: int, seed: int
) -> pa.StructArray:
    unit_vectors = _to_unit_vectors(vectors)
    codes, corrections = binary_codes.encode(unit_vectors, seed)
    rng = np.random.default_rng([seed, unit_vectors.shape[1], planes, tables])
    normals = rng.normal(size=(tables, unit_vectors.shape[1], planes))
    cells = np.column_stack(
        [(unit_vectors @ table > 0) @ (1 << np.arange(planes)) for table in normals]
    ).astype(np.int32)
    fields = [
        pa.array(map(bytes, codes), pa.binary()),
        corrections,
        to_list_array(np.full(len(unit_vectors), tables), cells.ravel()),
    ]
    return pa.StructArray.from_arrays(fields, ["code", "correction", "cells"])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return binary_codes.l2_normalise(
        vectors.flatten().to_numpy().reshape(len(vectors), -1)
    )


def _compare_blocks(
    encoded: DataFrame, settings: EmbeddingDedupSettings, store: Store
) -> DataFrame:
    """Return one row per block pair and matched `node`, with its match count (`links`) and local component `root`."""
    exploded = encoded.select("*", F.posexplode("cells").alias("table", "cell"))
    exploded = exploded.withColumn("cells", F.slice("cells", 1, F.col("table")))
    cell_sizes = store(exploded.groupBy(*_CELL_KEY).count().filter("count > 1"))
    num_blocks = F.ceil(F.col("count") / settings.block_size)
    blocked = exploded.join(cell_sizes, _CELL_KEY).withColumn(
        "block", F.pmod(F.xxhash64("node"), num_blocks)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, settings)

    tiled = blocked.select("*", tiles(F.col("block"), num_blocks)).drop("count")
    return tiled.groupBy(*_CELL_KEY, "low", "high").applyInArrow(
        compare_tile, "node long, links long, root long"
    )


def _find_tile_edges(tile: pa.Table, settings: EmbeddingDedupSettings) -> pa.Table:
    unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
    corrections = column(tile, "correction")
    codes = get_string_buffers(tile["code"].combine_chunks())[0].reshape(len(tile), -1)
    low, high = (
        np.flatnonzero(column(tile, "block") == column(tile, side))
        for side in ("low", "high")
    )

    bounds = binary_codes.compute_error_bounds(
        corrections[low], unit_vectors.shape[1], settings.threshold, settings.deviations
    )
    estimates = binary_codes.estimate_inner_products(
        codes[low], corrections[low], unit_vectors[high], settings.seed
    )
    is_candidate = (
        estimates
        >= (settings.threshold - bounds - _COSINE_TOLERANCE).astype(np.float32)[:, None]
    )
    if tile["low"][0] == tile["high"][0]:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    low, high, is_candidate = (
        low[row_mask],
        high[col_mask],
        is_candidate[row_mask][:, col_mask],
    )

    is_match = is_candidate & (
        unit_vectors[low] @ unit_vectors[high].T >= settings.threshold
    )
    for prev_cells in (
        tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    ):
        is_match &= prev_cells[low, None] != prev_cells[high]
    left, right = (
        side[indices] for side, indices in zip((low, high), np.nonzero(is_match))
    )

    nodes = column(tile, "node")
    copies = column(tile, "copies")
    degrees = (
        np.bincount(left, copies[right], len(tile))
        + np.bincount(right, copies[left], len(tile))
    ).astype(np.int64)
    roots = nodes[find_component_roots(len(tile), left, right)]
    return pa.table(
        {
            "node": nodes[degrees > 0],
            "links": degrees[degrees > 0],
            "root": roots[degrees > 0],
        }
    )
