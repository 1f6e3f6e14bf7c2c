"""Helpers for Python tasks: ship this library to executors and access files through Arrow file systems."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession

from laborcost.sources.folders import create_scratch_folder

_LIBRARY_ARCHIVE = "laborcost-tasks.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so that tasks can import it."""
    with _SHIP_LOCK:
        if any(
            path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("laborcost"), "laborcost"
            ):
                archive.writestr(name, source.read_bytes())
        folder = create_scratch_folder(spark)
        folder.create(_LIBRARY_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.path(_LIBRARY_ARCHIVE))


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, path = location.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


@contextmanager
def private_folder(parent: str) -> Iterator[FileSystem]:
    """Yield a temporary folder unique to this task attempt, deleting it when the context exits."""
    fs, path = resolve_filesystem(f"{parent}/{uuid.uuid4().hex}")
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)


@contextmanager
def published_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a temp file that is renamed to `name` on success and deleted on failure. Retries overwrite the target."""
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{path}/{name}")


def _iter_source_files(
    package: Traversable, name: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry
