"""General helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains a dot."""
    return F.col(*columns([name]))


def columns(names: Iterable[str]) -> list[str]:
    """Quote names with backticks so that methods such as `select` treat each as a single top-level column."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over the rows matching the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))


def add_pushdown_barrier(df: DataFrame, *col_names: str) -> DataFrame:
    """Block predicate pushdown on the given expensive columns and move them to the end of the schema.

    Spark pushes a filter below a projection by inlining the projected expressions, which would parse the same
    text several times. Emitting these columns from a generator prevents filters on them from being pushed down.
    """
    other_cols = columns(name for name in df.columns if name not in col_names)
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns(col_names)))))


def lookup(mapping: Mapping[Any, Any], key: Column, default: Any) -> Column:
    """Look up `key` in a small dictionary, falling back to `default`."""
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))
