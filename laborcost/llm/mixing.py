"""Upsample and downsample documents so each source gets its target share of words. Uses only built-in functions.

A source's *sampling rate* is its target size divided by its actual size. Each of its documents is emitted floor(rate)
times, plus once more if the hash of its id, scaled to [0, 1), is below the fractional part of the rate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborcost.llm.frames import materialise, temp_column_name
from laborcost.llm.words import WORD_PATTERN

Weights = Mapping[str | None, float] | Sequence[float]


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count) for each row, materialised so the text is scanned once."""
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    return materialise(
        docs.select("doc_id", F.col("source").cast("string"), word_count.alias("size"))
    )


def plan_mix(
    sizes: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seeds: int = 64,
) -> DataFrame:
    """Build a sampling plan: one row per `source` with its `source_size`, `weight`, `target`, `rate` and `seed`.

    Null is treated as a separate source.

    Args:
        sizes: `doc_id`, `source` and `size` in any unit, such as words from `compute_document_sizes` or tokens.
        weights: A mapping from source to weight, where missing sources get 0, or a list assigned round-robin to
            the sources sorted by code point, nulls last.
        budget: The output size as a multiple of the total input size, allocated to sources by weight.
        max_rate: Caps each target at this multiple of the source's size. The excess is redistributed to the other
            sources by weight, and is dropped only if all are capped. A source of size 0 has target and rate 0.
        seeds: The number of hash seeds to try. Each source uses the seed that brings it closest to its target,
            which matters for sources with few documents or highly skewed document sizes.
    """
    if (
        any(
            weight < 0
            for weight in (
                weights.values() if isinstance(weights, Mapping) else weights
            )
        )
        or not weights
    ):
        raise ValueError("weights must be given, and none may be negative")
    if budget < 0 or max_rate <= 0 or seeds < 1:
        raise ValueError(
            "budget must not be negative, and max_rate and seeds must be positive"
        )
    sources = sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )
    rates = materialise(
        _with_sampling_rates(
            sources.withColumn("weight", _source_weight(weights)), budget, max_rate
        )
    )

    def evaluate_seed(seed: int) -> Column:
        sampled_size = F.sum(
            F.col("size") * _sample_copy_count(F.col("plan.rate"), F.lit(seed))
        )
        return F.struct(
            F.abs(sampled_size - F.col("plan.target")), F.lit(seed).alias("seed")
        )

    best_seed = F.array_min(F.array(*map(evaluate_seed, range(seeds))))["seed"]
    sizes_with_plan = _join_plan(
        sizes.select("doc_id", "source", "size"), rates, "plan"
    )
    return materialise(
        sizes_with_plan.groupBy("plan")
        .agg(best_seed.alias("seed"))
        .select("plan.*", "seed")
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample rows according to a plan from `plan_mix`, adding a zero-based `copy` index.

    Sampling depends only on `doc_id` and the plan, so it is deterministic across reruns and task retries. Rows with
    the same id (including null) and source get the same number of copies. Rows whose source is not in the plan are
    dropped. The documents are not shuffled as long as the plan is small enough for Spark to broadcast.
    """
    plan_col = temp_column_name()
    num_copies = _sample_copy_count(F.col(plan_col)["rate"], F.col(plan_col)["seed"])
    copy_indices = F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))
    return (
        _join_plan(docs, plan, plan_col)
        .withColumn("copy", F.explode(copy_indices))
        .drop(plan_col)
    )


def _join_plan(df: DataFrame, plan: DataFrame, plan_col: str) -> DataFrame:
    join_condition = (
        F.col("source").cast("string").eqNullSafe(F.col(plan_col)["source"])
    )
    return df.join(plan.select(F.struct("*").alias(plan_col)), join_condition)


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    uniform_hash = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) / float(
        1 << 53
    )
    return F.floor(rate) + (uniform_hash < rate - F.floor(rate)).cast("long")


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _with_sampling_rates(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Add `target` and `rate` by allocating the budget with closed-form water-filling.

    Sources reach their caps in order of cap / weight. For each source, assume that exactly the preceding sources are
    capped and divide the remaining budget by the remaining weight. The maximum of these ratios is the water level.

    The windows are unpartitioned, but run over only one row per source.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * float(max_rate)).otherwise(0.0)
    window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining_budget = F.sum(size).over(full_window) * float(budget) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    targets = levels.withColumn(
        "target", F.least(cap, weight * F.max("level").over(full_window))
    ).drop("level")
    return targets.withColumn(
        "rate", F.coalesce(F.try_divide("target", size), F.lit(0.0))
    )
