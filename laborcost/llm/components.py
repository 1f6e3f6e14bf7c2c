"""Compute the connected components of a graph from its edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.llm.arrays import column
from laborcost.llm.frames import Store, configure_python_workers

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, store: Store, *, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row of their own.

    `edges` has two id columns, is undirected and may contain duplicates. Each iteration contracts the edges within
    each partition, then applies the large-star and small-star steps of Kiveris et al. (2014). These steps aggregate
    and join materialised tables, so adaptive query execution can split the skew caused by high-degree nodes.
    """
    configure_python_workers(edges.sparkSession)
    edges = edges.toDF("node", "root")

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := _take_batches(batches, 2 * links_per_task):
            table = pa.Table.from_batches(chunk)
            yield from build_spanning_edges(
                column(table, "node"), column(table, "root")
            ).to_batches()

    while True:
        edges = store(edges)
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        edges = store(
            edges.repartition(num_partitions)
            .mapInArrow(contract_edges, EDGE_SCHEMA)
            .distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(store(_large_star(edges, store)), store)


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph on nodes 0 to `num_nodes` - 1."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a minimal edge list with the same connectivity, linking each `node` to its component's `root`."""
    ids, inverse = np.unique(
        np.concatenate([left, right]).astype(np.int64), return_inverse=True
    )
    roots = ids[
        find_component_roots(len(ids), inverse[: len(left)], inverse[len(left) :])
    ]
    return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})


def _take_batches(
    batches: Iterator[pa.RecordBatch], num_rows: int
) -> list[pa.RecordBatch]:
    chunk = []
    while num_rows > 0 and (batch := next(batches, None)) is not None:
        chunk.append(batch)
        num_rows -= len(batch)
    return chunk


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not itself a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return node_stats.filter((F.col("has_root") == 1) & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = store(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least"))
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("least")))
    rewired_edges = (
        edges.join(min_neighbours, "node")
        .filter(F.col("root") != F.col("least"))
        .select("root", "least")
    )
    return min_neighbours.union(rewired_edges).toDF("node", "root")
