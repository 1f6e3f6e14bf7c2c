"""Merge-on-read tables with one row per key that support upserts without a full rewrite.

A daily drop updates a tiny fraction of the timesheets, spread over years, so rewriting the affected files would
rewrite nearly the whole table. Instead, an upsert writes only the changed rows as a *change set* next to the base.
On read, added rows are unioned with the base and the few replaced rows override their earlier versions. Change
sets store each row's before image, which tells downstream steps what to recompute, and are compacted as they
accumulate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborcost.functions.columns import any_of, column, columns
from laborcost.operators import changes
from laborcost.operators.changes import (
    BEFORE,
    NEW,
    RETAINED,
    STATUS,
    UNCHANGED,
    UPDATED,
    is_changed,
)
from laborcost.operators.dedup import deduplicate_latest
from laborcost.operators.skew import can_broadcast
from laborcost.schemas import LONG, STRING, TableSpec, build_schema
from laborcost.sources.buckets import choose_bucket_count, read_bucketed, write_bucketed
from laborcost.sources.folders import Folder
from laborcost.sources.tables import BASE, MAX_PARTS, Table, TableVersion

# Change sets are compacted into the base at this fraction of its size; below it they are only merged with each other.
COMPACTION_RATIO = 0.1

# Row kinds in a change set. A resent row differs only in its sequence columns, so regular reads can skip it.
_ROW_KINDS = _ADDED, _REPLACED, _RESENT = (
    "row_kind=added",
    "row_kind=replaced",
    "row_kind=resent",
)

# Change set column holding the number of the table version that wrote the row.
WRITTEN_IN = "_written_in"


@dataclass(frozen=True)
class ChangeCounts:
    """Key counts by change status for a drop. `retained` is only populated by a merge."""

    new: int = 0
    updated: int = 0
    unchanged: int = 0
    retained: int = 0

    @property
    def changed(self) -> bool:
        """Whether any row was inserted or updated."""
        return self.new + self.updated > 0


class KeyedTable(Table):
    """A table with one row per key. Reads return an empty DataFrame until the first write.

    Every base it writes is bucketed by key, with the bucket count chosen from its size at write time. Reads and
    upserts never shuffle a bucketed base, even when there are too many changed keys to broadcast. An external base
    registered with `adopt` keeps its original layout until `compact` is called.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        super().__init__(spark, location, spec.stored_schema)
        self.spec = spec

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read one row per key as of the given version (default: latest)."""
        return self._read_with(version or self.latest(), _REPLACED).drop(
            *self.spec.sequence
        )

    def read_stored(self, version: TableVersion | None = None) -> DataFrame:
        """Like `read`, but include the sequence columns if the table has any."""
        return self._read_with(version or self.latest(), _REPLACED, _RESENT)

    def read_uncorrected(
        self, version: TableVersion, by_bucket: bool = False
    ) -> DataFrame:
        """Read the base and added rows, ignoring updates. Avoids a join and is accurate enough to detect hot keys."""
        base_df = self._read_base(version, by_bucket)
        added_folders = _get_part_folders(version, _ADDED)
        return (
            base_df.union(self.read_folders(added_folders, self.spec.stored_schema))
            if added_folders
            else base_df
        )

    def adopt(self, location: str, **notes: Any) -> None:
        """Like `replace`, but register existing Parquet data as the base. The data is never copied or modified."""
        self._publish_base(
            replace(self.latest(), notes={}),
            Folder(self.spark, location).location,
            **notes,
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `df`. Existing notes are cleared because they describe the previous data."""
        current = self.latest()
        sequence_cols = [name for name in self.spec.sequence if name in df.columns]
        base_folder, num_buckets = self._write_base(
            df.select(*columns([*self.spec.columns, *sequence_cols]))
        )
        self._publish_base(
            replace(current, notes={}), base_folder, buckets=num_buckets, **notes
        )

    def compare(
        self, drop_df: DataFrame, version: TableVersion | None = None
    ) -> DataFrame:
        """Compare a drop with one row per key against the table without applying it; see `changes.compare`."""
        version = version or self.latest()
        changes.validate_drop_schema(self.spec, drop_df)
        by_bucket = bool(version.notes.get("buckets")) and not can_broadcast(
            drop_df.select(*columns(self.spec.key))
        )
        stored_df = self._read_with(version, _REPLACED, _RESENT, by_bucket=by_bucket)
        return changes.compare(
            stored_df,
            drop_df,
            self.spec,
            narrow=by_bucket or bool(_get_part_folders(version, _REPLACED, _RESENT)),
        )

    def upsert(
        self,
        drop_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        **notes: Any,
    ) -> ChangeCounts:
        """Insert new keys and update existing ones from a drop with one row per key. Rows are never deleted.

        No version is published if there is nothing to write and no notes are given.

        Args:
            combine: Transforms the compared rows into the rows to store, for new values that depend on `_before`.
        """
        return self.prepare_upsert(drop_df, combine, **notes)()

    def prepare_upsert(
        self,
        drop_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        **notes: Any,
    ) -> Callable[[], ChangeCounts]:
        """Stage an `upsert` change set without exposing it to readers, and return a callable that publishes it."""
        current = self.latest()
        observation = Observation()
        compared_df = self.compare(drop_df, current)
        if combine:
            compared_df = combine(compared_df).withColumn(
                STATUS, changes.change_status(self.spec)
            )
        next_number = current.number + 1
        row_kind = (
            F.when(F.col(STATUS) == NEW, "added")
            .when(
                is_changed() | _any_column_differs(self.spec.clock_columns), "replaced"
            )
            .when(_any_column_differs(self.spec.sequence), "resent")
        )
        changes_df = compared_df.observe(observation, *_status_counts()).filter(
            row_kind.isNotNull()
        )
        staged_parts = self.write_partitions(
            changes_df.withColumn(WRITTEN_IN, F.lit(next_number).cast(LONG)),
            {"row_kind": row_kind},
        )
        return partial(
            self._publish_changes,
            current,
            staged_parts,
            ChangeCounts(**observation.get),
            notes,
        )

    def merge(self, drop_df: DataFrame) -> tuple[DataFrame, ChangeCounts]:
        """Merge a drop by rewriting the table. Intended for drops about as large as the table; see `changes.merge`.

        Returns the written rows with their `_status`, and the change counts.
        """
        current = self.latest()
        observation = Observation()
        merged_df = changes.merge(self.read_stored(current), drop_df, self.spec)
        base_folder, num_buckets = self._write_base(merged_df, observation)
        self._publish_base(
            current, base_folder, buckets=num_buckets, follows_raw_zone=False
        )
        return self.read_folders([base_folder], merged_df.schema).drop(
            *self.spec.sequence
        ), ChangeCounts(**observation.get)

    def changes_since(self, number: int, version: TableVersion) -> DataFrame | None:
        """Return the rows inserted or updated by upserts after version `number`, up to `version`, with `_before`.

        Returns None if the table was overwritten in between, since any row may have changed.
        """
        if not version.notes.get("replaced_in", 0) <= number <= version.number:
            return None
        later_versions = [
            self.version(n) for n in range(number + 1, version.number + 1)
        ]
        folders = [
            v.parts.get(f"{kind}/{v.number}")
            for v in later_versions
            for kind in (_ADDED, _REPLACED)
        ]
        return self._read_changes([folder for folder in folders if folder]).filter(
            is_changed()
        )

    def compact(self, fold_share: float = COMPACTION_RATIO) -> None:
        """Compact the table into fewer folders with the same rows. A `fold_share` of 0 always rewrites the base."""
        current = self.latest()
        schema = self.spec.stored_schema
        base_folder = current.parts.get(BASE)
        changed_bytes = sum(
            map(self.folder.size, _get_part_folders(current, *_ROW_KINDS))
        )
        if base_folder is None or changed_bytes >= fold_share * self.folder.size(
            base_folder
        ):
            compacted_folder, num_buckets = self._write_base(self.read_stored(current))
            self.publish(current, schema, {BASE: compacted_folder}, buckets=num_buckets)
        else:
            kinds = [kind for kind in _ROW_KINDS if _get_part_folders(current, kind)]
            parts = {
                f"{kind}/compacted": self.write(
                    self._last_changes(_get_part_folders(current, kind))
                )
                for kind in kinds
            }
            self.publish(current, schema, {BASE: base_folder, **parts})

    def _publish_changes(
        self,
        current: TableVersion,
        staged_parts: Mapping[str, str],
        counts: ChangeCounts,
        notes: Mapping[str, Any],
    ) -> ChangeCounts:
        next_number = current.number + 1
        if counts.changed:
            notes = {**notes, "changed_in": next_number}
        if staged_parts or notes:
            change_set = {
                f"{partition}/{next_number}": folder
                for partition, folder in staged_parts.items()
            }
            self.publish(
                current,
                self.spec.stored_schema,
                {**current.parts, **change_set},
                **notes,
            )
        if len(self.latest().parts) > MAX_PARTS:
            has_external_base = BASE in current.parts and not current.notes.get(
                "buckets"
            )
            self.compact(math.inf if has_external_base else COMPACTION_RATIO)
        return counts

    def _publish_base(
        self, current: TableVersion, base_folder: str, **notes: Any
    ) -> None:
        next_number = current.number + 1
        self.publish(
            current,
            self.spec.stored_schema,
            {BASE: base_folder},
            changed_in=next_number,
            replaced_in=next_number,
            **notes,
        )

    def _write_base(
        self, df: DataFrame, observation: Observation | None = None
    ) -> tuple[str, int]:
        """Write a bucketed base. Spark skips the shuffle if `df` has just been shuffled by the same key."""
        num_buckets = choose_bucket_count(df)
        df = df.repartition(*columns(self.spec.key))
        with self.new_data_folder() as folder:
            write_bucketed(
                df.observe(observation, *_status_counts()) if observation else df,
                folder,
                self.spec.key,
                num_buckets,
            )
        return folder.name, num_buckets

    def _read_with(
        self, version: TableVersion, *kinds: str, by_bucket: bool = False
    ) -> DataFrame:
        if not (update_folders := _get_part_folders(version, *kinds)):
            return self.read_uncorrected(version, by_bucket)
        key_cols = list(self.spec.key)
        all_cols = columns(self.spec.stored_schema.names)
        updated_keys_df = self._read_changes(update_folders).select(*columns(key_cols))
        df = self.read_uncorrected(
            version, by_bucket or not can_broadcast(updated_keys_df)
        )
        unchanged_df = df.join(updated_keys_df, key_cols, "left_anti")
        return unchanged_df.select(*all_cols).union(
            self._last_changes(update_folders).select(*all_cols)
        )

    def _read_base(self, version: TableVersion, by_bucket: bool) -> DataFrame:
        base_folder = version.parts.get(BASE)
        num_buckets = version.notes.get("buckets")
        schema = self.spec.stored_schema
        if num_buckets and by_bucket:
            return read_bucketed(
                self.spark,
                self.folder.path(base_folder),
                schema,
                self.spec.key,
                num_buckets,
            )
        return self.read_folders([base_folder] if base_folder else [], schema)

    def _read_changes(self, folders: list[str]) -> DataFrame:
        schema = self.spec.stored_schema
        metadata_schema = build_schema(
            **{BEFORE: schema, STATUS: STRING, WRITTEN_IN: LONG}
        )
        return self.read_folders(
            folders, StructType(schema.fields + metadata_schema.fields)
        )

    def _last_changes(self, folders: list[str]) -> DataFrame:
        changes_df = self._read_changes(folders)
        return (
            changes_df
            if len(folders) == 1
            else deduplicate_latest(changes_df, self.spec.key, [WRITTEN_IN])
        )


def get_last_change_version(version: TableVersion) -> int:
    """Return the number of the latest version, up to `version`, that inserted or updated a row of a keyed table."""
    return version.notes.get("changed_in", 0)


def _status_counts() -> list[Column]:
    return [
        F.count_if(F.col(STATUS) == status).alias(status)
        for status in (NEW, UPDATED, UNCHANGED, RETAINED)
    ]


def _any_column_differs(column_names: tuple[str, ...]) -> Column:
    """Compare columns exactly with `_before`. A reformatted time does not count as a change but is still stored."""
    return any_of(
        ~column(name).eqNullSafe(F.col(BEFORE)[name]) for name in column_names
    )


def _get_part_folders(version: TableVersion, *kinds: str) -> list[str]:
    return [folder for name, folder in version.parts.items() if name.startswith(kinds)]
