"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe, shared_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "é😀  x\x00\x1c y",
    "\n\nsame\nsame\n \n \nsame \n",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, word_count: int) -> str:
    """Generate a text of `word_count` random words."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(word_count)
    )


def replace_random_words(rng: Random, text: str, edit_count: int) -> str:
    """Return the text with `edit_count` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return make_dataframe(spark, "doc_id long, text string", rows).repartition(3)


def read_shared_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read a shared table as a list of dicts."""
    return pq.read_table(f"{shared_data_dir(scale)}/{table}.parquet").to_pylist()


def smallest_linked(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
