"""Change detection between a drop and its stored table: classify rows as rejected, new, updated or unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from laborcost.functions.clock import normalise_time, is_malformed, zero_pad_time
from laborcost.functions.columns import any_of, column, columns
from laborcost.operators.dedup import deduplicate_latest
from laborcost.operators.skew import (
    PREVIOUS,
    can_broadcast,
    join_lookup,
    with_previous_row,
)
from laborcost.schemas import (
    ABSENT,
    DROP_ORDER,
    SchemaMismatchError,
    TableSpec,
    check_reserved_columns,
)

# Metadata columns added by a comparison. `_before` is the before image (the full stored row), null for a new key.
STATUS, BEFORE = "_status", "_before"
NEW = "new"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETAINED = "retained"

_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
}


def has_null_key(spec: TableSpec) -> Column:
    """Return whether any key column is null."""
    return any_of(column(name).isNull() for name in spec.key)


def is_rejected(drops: DataFrame, spec: TableSpec) -> Column:
    """Return whether a drop row has a null key column or a malformed time. The result is never null."""
    return has_null_key(spec) | any_of(
        is_malformed(column(name))
        for name in spec.clock_columns
        if name in drops.columns
    )


def get_rejected_rows(drops: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the invalid drop rows with their rejection `reason`: 'null_key' or 'malformed'."""
    check_reserved_columns(["reason"], drops.columns)
    reason = F.when(has_null_key(spec), "null_key").otherwise("malformed")
    return drops.filter(is_rejected(drops, spec)).withColumn("reason", reason)


def get_latest_valid_rows(
    drops: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str] = DROP_ORDER,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid drop row per key (plus any `per` columns), with times formatted as HH:MM:SS.

    Rejected rows are filtered out before deduplication, so an invalid resend cannot replace an earlier valid row.
    """
    latest = deduplicate_latest(
        drops.filter(~is_rejected(drops, spec)), [*spec.key, *per], order_by
    )
    padded_times = {
        name: zero_pad_time(column(name))
        for name in spec.clock_columns
        if name in drops.columns
    }
    extra_cols = (
        []
        if tuple(order_by) == spec.sequence
        else [name for name in order_by if name not in (*spec.columns, *per)]
    )
    return latest.withColumns(padded_times).drop(*extra_cols)


def validate_drop_schema(spec: TableSpec, drop: DataFrame) -> None:
    """Raise `SchemaMismatchError` for unknown columns, missing key columns or types that cannot be safely upcast."""
    source_types = {
        field.name: field.dataType.simpleString()
        for field in drop.schema
        if field.name != ABSENT
    }
    target_types = {
        field.name: field.dataType.simpleString() for field in spec.stored_schema
    }
    if unknown := [name for name in source_types if name not in target_types]:
        raise SchemaMismatchError(
            f"the drop has columns that {spec.name} lacks: {unknown}"
        )
    if missing := [name for name in spec.key if name not in source_types]:
        raise SchemaMismatchError(f"the drop lacks the key of {spec.name}: {missing}")
    for name, source_type in source_types.items():
        if source_type not in (
            target_types[name],
            "void",
            *_NARROWER_TYPES.get(target_types[name], ()),
        ):
            raise SchemaMismatchError(
                f"{name} is {target_types[name]} in {spec.name}, but {source_type} in the drop"
            )


def normalise_for_comparison(spec: TableSpec, name: str, value: Column) -> Column:
    """Normalise a value of the named column for comparison: canonicalise times and trim strings."""
    if name in spec.clock_columns:
        return normalise_time(value)
    return (
        F.trim(value) if isinstance(spec.schema[name].dataType, StringType) else value
    )


def is_column_changed(spec: TableSpec, name: str) -> Column:
    """Return whether the named column differs from its value in `_before`. Null-safe, and NaN equals NaN."""
    new, old = column(name), F.col(BEFORE)[name]
    if not isinstance(spec.schema[name].dataType, StringType):
        return ~new.eqNullSafe(old)
    # Most rows are exact resends, so the first check short-circuits before any parsing.
    return ~new.eqNullSafe(old) & ~normalise_for_comparison(spec, name, new).eqNullSafe(
        normalise_for_comparison(spec, name, old)
    )


def change_status(spec: TableSpec) -> Column:
    """Classify a row as 'new', 'updated' or 'unchanged' against its previous version in `_before`."""
    is_updated = any_of(is_column_changed(spec, name) for name in spec.values)
    return (
        F.when(F.col(BEFORE).isNull(), NEW)
        .when(is_updated, UPDATED)
        .otherwise(UNCHANGED)
    )


def is_changed() -> Column:
    """Return whether a compared row is new or updated."""
    return F.col(STATUS).isin(NEW, UPDATED)


def compare(
    stored: DataFrame, drop: DataFrame, spec: TableSpec, narrow: bool = False
) -> DataFrame:
    """Return the rows of a deduplicated drop as they will be stored, with `_before` and `_status`.

    Columns missing from the drop or listed in a row's `_absent` keep their stored values. For a sequenced
    table, rows at or before the stored sequence position are excluded.

    Args:
        narrow: Always semi-join the table to the drop's keys first, regardless of their number. Spark pushes the
            semi-join down to where the table is bucketed or already partitioned by key, avoiding another shuffle.
    """
    validate_drop_schema(spec, drop)
    joined = drop.join(
        _get_before_images(stored, drop, spec, narrow), list(spec.key), "left"
    )
    if spec.sequence and set(spec.sequence) <= set(drop.columns):
        joined = joined.filter(_is_more_recent(spec))
    return joined.select(*_fill_missing_columns(drop, spec), BEFORE).withColumn(
        STATUS, change_status(spec)
    )


def merge(stored: DataFrame, drop: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert a drop with one row per key and return the full table with a `_status` for each row.

    New and updated rows take the drop's values. Unchanged rows and 'retained' rows (keys not in the drop) keep
    their stored values. Uses a single full outer join, intended for drops about as large as the table.
    """
    validate_drop_schema(spec, drop)
    joined = drop.withColumn("_sent", F.lit(True)).join(
        _to_before_image(stored, spec), list(spec.key), "full"
    )
    status = F.when(F.col("_sent"), change_status(spec)).otherwise(RETAINED)
    compared = joined.select(
        *_fill_missing_columns(drop, spec), BEFORE, "_sent"
    ).withColumn(STATUS, status)
    changed, before = is_changed(), F.col(BEFORE)
    merged_cols = [
        F.when(changed, column(name)).otherwise(before[name]).alias(name)
        for name in spec.stored_schema.names
    ]
    return compared.select(*merged_cols, STATUS)


def get_pending_changes(
    stored: DataFrame, drops: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the net inserts and updates across all drops, in the output format of `compare`."""
    return compare(stored, get_latest_valid_rows(drops, spec), spec).filter(
        is_changed()
    )


def compare_by_day(stored: DataFrame, drops: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest valid row per key and day, with `_before` and `_status` relative to the prior day's state.

    All days are compared in one pass over the stored table. The window holds at most one row per key and day.
    """
    daily_latest = get_latest_valid_rows(drops, spec, per=["drop_date"])
    joined = daily_latest.join(
        _get_before_images(stored, daily_latest, spec), list(spec.key), "left"
    )
    key_window = Window.partitionBy(*spec.key).orderBy("drop_date")
    previous_row = F.lag(_row_struct(spec)).over(key_window)
    return joined.withColumn(BEFORE, F.coalesce(previous_row, BEFORE)).withColumn(
        STATUS, change_status(spec)
    )


def compare_in_sequence(
    stored: DataFrame, drops: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compare each drop row of a sequenced table with the previous row for its key, adding `_before` and `_status`.

    Rejected rows and stale rows (see `get_stale_rows`) are excluded.
    """
    (key,) = spec.key
    recent = _join_valid_with_stored(stored, drops, spec).filter(_is_more_recent(spec))
    lagged = with_previous_row(
        recent,
        key,
        spec.sequence,
        spec.stored_schema.names,
        profile=drops.filter(~has_null_key(spec)),
    )
    return lagged.withColumn(BEFORE, F.coalesce(PREVIOUS, BEFORE)).withColumn(
        STATUS, change_status(spec)
    )


def get_stale_rows(stored: DataFrame, drops: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid drop rows of a sequenced table that are no newer than the stored row for their key."""
    return (
        _join_valid_with_stored(stored, drops, spec)
        .filter(~_is_more_recent(spec))
        .select(*columns(drops.columns))
    )


def union_tables(*tables: tuple[TableSpec, DataFrame]) -> DataFrame:
    """Union tables by column name, ordered as `target`, `id`, each table's value columns, then any others.

    Missing columns are filled with null, and times are normalised as they are for comparison.
    """

    def prepare_for_union(spec: TableSpec, df: DataFrame) -> DataFrame:
        (key,) = spec.key
        normalised_times = {
            name: normalise_time(column(name)) for name in spec.clock_columns
        }
        return df.withColumns(
            {**normalised_times, "target": F.lit(spec.name)}
        ).withColumnRenamed(key, "id")

    unioned = reduce(
        lambda acc, df: acc.unionByName(df, True),
        [prepare_for_union(*table) for table in tables],
    )
    leading_cols = [
        "target",
        "id",
        *(name for spec, _ in tables for name in spec.values),
    ]
    return unioned.select(*leading_cols, *unioned.drop(*leading_cols).columns)


def to_signed_deltas(
    changes: DataFrame, spec: TableSpec, *passthrough_cols: str
) -> DataFrame:
    """Explode each compared row into its after image (`sign` 1) and, if present, its before image (`sign` -1)."""
    versions = F.posexplode(F.array(F.col(BEFORE), _row_struct(spec))).alias(
        "_is_new", "_row"
    )
    return (
        changes.select(*passthrough_cols, versions)
        .filter(F.col("_row").isNotNull())
        .select(*passthrough_cols, "_row.*", (F.col("_is_new") * 2 - 1).alias("sign"))
    )


def _row_struct(spec: TableSpec) -> Column:
    return F.struct(*columns(spec.stored_schema.names))


def _to_before_image(stored: DataFrame, spec: TableSpec) -> DataFrame:
    return stored.select(*columns(spec.key), _row_struct(spec).alias(BEFORE))


def _get_before_images(
    stored: DataFrame, drop: DataFrame, spec: TableSpec, narrow: bool = False
) -> DataFrame:
    """Return the stored rows as `_before` structs, ready to be left-joined to a drop.

    Spark cannot broadcast the outer side of a join. If the drop's keys are small enough to broadcast, the table is
    semi-joined to them first, so it is scanned but not shuffled.
    """
    keys = drop.select(*columns(spec.key))
    if narrow or can_broadcast(keys):
        stored = stored.join(keys, list(spec.key), "left_semi")
    return _to_before_image(stored, spec)


def _join_valid_with_stored(
    stored: DataFrame, drops: DataFrame, spec: TableSpec
) -> DataFrame:
    (key,) = spec.key
    valid_rows = drops.filter(~is_rejected(drops, spec))
    before_images = _get_before_images(stored, valid_rows.select(key).distinct(), spec)
    return join_lookup(
        valid_rows, before_images, key, spread_by=spec.sequence[-1], how="left"
    )


def _is_more_recent(spec: TableSpec) -> Column:
    """Return whether a row is later in the sequence than `_before`.

    Nulls sort first inside a struct, so a missing or unsequenced stored row compares as older.
    """
    return F.struct(*spec.sequence) > F.struct(
        *[F.col(BEFORE)[name].alias(name) for name in spec.sequence]
    )


def _fill_missing_columns(drop: DataFrame, spec: TableSpec) -> list[Column]:
    """Return expressions that cast a drop row to the table's schema, filling absent columns from `_before`."""
    source_cols = drop.columns
    schema = spec.stored_schema

    def resolve_column(name: str) -> Column:
        if name not in source_cols:
            return F.col(BEFORE)[name]
        source_value = column(name).cast(schema[name].dataType)
        if ABSENT not in source_cols:
            return source_value
        return F.when(F.array_contains(ABSENT, name), F.col(BEFORE)[name]).otherwise(
            source_value
        )

    return [resolve_column(name).alias(name) for name in schema.names]
