"""Deduplicate rows to the latest record per key.

These operators use aggregates rather than windows, so map-side partial aggregation reduces a heavily duplicated key
to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.functions.columns import column, columns
from laborcost.schemas import ABSENT


def deduplicate_latest(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest whole row per key according to `order_by`, including its null values.

    Nulls sort lowest and NaN highest. Rows with a null key column are excluded. If `count_as` is given, a
    column with that name holds the number of input rows for the key.
    """
    non_key_cols = [name for name in df.columns if name not in key_cols]
    agg_exprs = [
        F.max_by(F.struct(*columns(non_key_cols)), F.struct(*columns(order_by))).alias(
            "_last"
        )
    ]
    count_cols = [count_as] if count_as else []
    agg_exprs += [F.count("*").alias(name) for name in count_cols]
    for name in key_cols:
        df = df.filter(column(name).isNotNull())
    return (
        df.groupBy(*columns(key_cols))
        .agg(*agg_exprs)
        .select(*columns(key_cols), "_last.*", *count_cols)
    )


def deduplicate_latest_per_column(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key, taking each column from the latest row that provides it, even if the value is null.

    `_absent` lists the columns that a row omits; in the result it lists those omitted by every row for the key.
    """
    value_cols = [
        name for name in df.columns if name not in (*key_cols, *order_by, ABSENT)
    ]
    sort_key = F.struct(*columns(order_by))
    is_absent = {name: F.array_contains(ABSENT, name) for name in value_cols}
    always_absent = F.array(
        *[F.when(F.bool_and(is_absent[name]), name) for name in value_cols]
    )
    return df.groupBy(*columns(key_cols)).agg(
        *[
            F.max_by(column(name), F.when(~is_absent[name], sort_key)).alias(name)
            for name in value_cols
        ],
        F.array_compact(always_absent).alias(ABSENT),
    )
