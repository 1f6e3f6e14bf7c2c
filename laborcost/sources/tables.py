"""Versioned Parquet tables with atomic commits.

Rows are written to a new folder under `data/` and become part of the table once a numbered manifest under
`_versions/` references that folder. Readers use the highest version, so they never see a partial write, and a
failed write leaves the previous version intact. Published folders are never modified or deleted. A table
supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborcost.schemas import check_reserved_columns
from laborcost.sources.folders import Folder, ManagedFolder

BASE = "base"

# Folders created by small writes are compacted once their count exceeds this threshold.
MAX_PARTS = 32


@dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table. Version 0 represents a table that has not been written yet.

    Attributes:
        table_id: Constant across versions. Distinguishes a table from an earlier one that was lost or shared its name.
        parts: The Parquet data folders, keyed by part name.
        notes: Metadata published together with the rows, such as which inputs they include.
    """

    number: int = 0
    table_id: str | None = None
    schema: StructType | None = None
    parts: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table stored in a folder. Keyword arguments to write methods are saved as the new version's notes.

    If a `schema` is declared, reads return an empty DataFrame until the first write.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self._unwritten = self._latest = TableVersion(schema=schema)

    def latest(self) -> TableVersion:
        """Return the latest version. Version numbers are contiguous, so it is found by exponential search."""
        number, step = self._latest.number, 1
        while step:
            if self.folder.exists(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._latest.number:
            self._latest = self.version(number)
        return self._latest

    def version(self, number: int) -> TableVersion:
        """Load the version with the given number."""
        if not number:
            return self._unwritten
        manifest = json.loads(self.folder.read_text(_version_file(number)))
        return TableVersion(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.latest().number > 0

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table as of the given version (default: latest). Later writes do not affect the result."""
        version = version or self.latest()
        if version.schema is None:
            raise FileNotFoundError(
                f"no table has been published in {self.folder.location}"
            )
        return self.read_folders(version.parts.values(), version.schema)

    def read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the rows in the given data folders."""
        paths = [self.folder.path(folder) for folder in folders]
        if not paths:
            return (
                self.spark.range(0)
                .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `df`."""
        self.publish(self.latest(), df.schema, {BASE: self.write(df)}, **notes)

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append rows and return the row count. An existing table is unchanged if there are no rows and no notes."""
        current = self.latest()
        observation = Observation()
        with self.new_data_folder() as folder:
            df.observe(observation, F.count("*").alias("rows")).write.parquet(
                folder.location
            )
        row_count = observation.get["rows"]
        parts = dict(current.parts)
        if row_count:
            parts[f"added-{current.number + 1}"] = folder.name
        else:
            folder.discard()
        if (
            len(small_parts := [name for name in parts if name.startswith("added-")])
            > MAX_PARTS
        ):
            compacted_df = self.read_folders(
                [parts.pop(name) for name in small_parts], df.schema
            )
            parts[f"merged-{current.number + 1}"] = self.write(compacted_df)
        if row_count or notes or not current.number:
            self.publish(current, df.schema, parts, **notes)
        return row_count

    def write(self, df: DataFrame) -> str:
        """Write `df` to a new data folder and return the folder name for `publish`."""
        with self.new_data_folder() as folder:
            df.write.parquet(folder.location)
        return folder.name

    def write_partitions(
        self, df: DataFrame, partition_cols: Mapping[str, Column]
    ) -> dict[str, str]:
        """Write `df` partitioned by the given expressions and return the folders by partition name for `publish`.

        A date partition column `day` gives names like `day=2025-01-01`. The files retain all columns of `df`.
        """
        check_reserved_columns(partition_cols, df.columns)
        with self.new_data_folder() as folder:
            df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
                folder.location
            )
        partitions = folder.glob(
            "/".join(f"{col_name}=*" for col_name in partition_cols)
        )
        if not partitions:
            folder.discard()
        return {partition: f"{folder.name}/{partition}" for partition in partitions}

    @contextmanager
    def new_data_folder(self) -> Iterator[ManagedFolder]:
        """Yield a new data folder, deleting it if the `with` block raises."""
        folder = self.folder.new_folder("data/")
        try:
            yield folder
        except BaseException:
            folder.discard()
            raise

    def publish(
        self,
        current: TableVersion,
        schema: StructType,
        parts: Mapping[str, str],
        **notes: Any,
    ) -> None:
        """Publish the version after `current`, merging `notes` into its notes. Fails on a concurrent write conflict."""
        manifest = {
            "number": current.number + 1,
            "table_id": current.table_id or uuid.uuid4().hex,
            "schema": schema.jsonValue(),
            "parts": parts,
            "notes": {**current.notes, **notes},
        }
        self.folder.create_text(_version_file(manifest["number"]), json.dumps(manifest))

    def annotate(self, **notes: Any) -> None:
        """Publish a metadata-only version with updated notes."""
        current = self.latest()
        self.publish(current, current.schema, current.parts, **notes)

    def unused_folders(self, keep: int) -> list[str]:
        """List data folders unreferenced by the last `keep` versions. They can be deleted when no job is running."""
        latest_number = self.latest().number
        versions = [
            self.version(number)
            for number in range(max(latest_number - keep, 0) + 1, latest_number + 1)
        ]
        referenced = {
            "/".join(part.split("/")[:2])
            for v in [*versions, self.latest()]
            for part in v.parts.values()
        }
        return [
            self.folder.path(name)
            for name in self.folder.glob("data/*")
            if name not in referenced
        ]


def _version_file(number: int) -> str:
    return f"_versions/{number:012d}.json"
