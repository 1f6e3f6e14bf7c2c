"""Folder utilities for any file system Spark supports, and scratch space shared by all executors."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


class Folder:
    """A folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path for `name`. An already qualified path is returned unchanged."""
        return self._child(name).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._child(name)).getLength()
            if self.exists(name)
            else 0
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(self.location + "/")
            for status in statuses
        )

    def make(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its location."""
        self._fs.mkdirs(self._child(name))
        return self.path(name)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder."""
        return ManagedFolder(self, prefix)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file; see `create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises `FileExistsError` if it already exists.

        If two writers race to create the same file, one fails on a mounted file system or HDFS. Object stores have
        no equivalent atomic operation, so writes to them must be serialized.
        """
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if self.exists(name) or not self._claim(temp_path, self._child(name)):
                raise FileExistsError(self.path(name))
        finally:
            self._fs.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> bool:
        """Publish a temp file unless the target exists. Uses a hard link locally, where a rename would overwrite."""
        if self._fs.getUri().getScheme() != "file":
            return self._fs.rename(temp_path, target_path)
        os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        return True

    def _child(self, name: str):
        return self._hadoop_path(self.location, name)


class ManagedFolder(Folder):
    """A uniquely named folder owned by this run. The library only moves or deletes data in managed folders."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, parent.path(self.name))

    def move(self, source: str, target: str) -> None:
        """Move a file or subfolder within this folder using a single rename."""
        if not self._fs.rename(self._child(source), self._child(target)):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def discard(self) -> None:
        """Delete this folder recursively."""
        self._fs.delete(self._hadoop_path(self.location), True)
        self._fs.cancelDeleteOnExit(self._hadoop_path(self.location))

    def discard_at_exit(self) -> None:
        """Register this folder for deletion when the application exits."""
        self._fs.mkdirs(self._hadoop_path(self.location))
        self._fs.deleteOnExit(self._hadoop_path(self.location))


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """A fresh folder under the shared location that `spark.checkpoint.dir` names. It ends with the application.

    Only a local session, whose tasks all see this machine's disk, may leave the setting out.
    """
    root = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        root = _local_scratch_root()
    folder = Folder(spark, root).new_folder("laborcost-")
    folder.discard_at_exit()
    return folder


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="laborcost-")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[ManagedFolder]:
    """Yield a scratch folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.discard()


@contextmanager
def written(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in shared scratch space for the duration of the context."""
    with temporary_folder(rows.sparkSession) as folder:
        yield materialize(rows, folder.path("rows"))


def materialize(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Defaults to shared scratch space, kept until application exit."""
    location = location or create_scratch_folder(rows.sparkSession).path("rows")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
