"""Shared I/O for ARC and WARC files, which are streamed with one task per file and may be gzipped."""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laborcost.llm.frames import configure_python_workers
from laborcost.llm.gzip_members import GZIP_MAGIC, open_members
from laborcost.sources.folders import Folder
from laborcost.sources.task_files import resolve_filesystem, published_file

Record = dict[str, Any]

# Maximum length of a valid header line.
MAX_LINE_BYTES = 1 << 20

_BATCH_BYTES = 8 << 20

# On web pages, this takes 30% less time than the usual level 6, with 1% larger output.
_GZIP_LEVEL = 4


def read_records(
    spark: SparkSession,
    input_path: str,
    parse: Callable[[BinaryIO], Iterator[Record]],
    fields_ddl: str,
) -> DataFrame:
    """Read archive records into rows of `path`, uncompressed `offset`, the `fields_ddl` columns and `error`.

    `input_path` is a file or a directory, which is read recursively. Each run of corrupt gzip members produces one
    `error` row, and reading resumes after it if `open_members` can recover.
    """
    configure_python_workers(spark)
    schema = StructType.fromDDL(f"path string, offset long, {fields_ddl}, error string")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            buffer: list[Record] = []
            for record in _read_file_records(path, parse):
                if buffer and record["offset"] - buffer[0]["offset"] > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer = []
                buffer.append(record | {"path": path})
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files = spark.read.format("binaryFile").load(input_path, recursiveFileLookup=True)
    return files.select("path").mapInArrow(read_partition, schema)


def write_records(
    df: DataFrame,
    path: str,
    suffix: str,
    build_header: Callable[[str], bytes],
    encode: Callable[[Record], bytes],
) -> int:
    """Write one file per non-empty partition, with one gzip member per record, and return the row count.

    `build_header` creates a file's first record from the file name. File names are unique, so only output from an
    earlier attempt of the same task can be overwritten.
    """
    configure_python_workers(df.sparkSession)
    output_dir = Folder(df.sparkSession, path).make(".")
    run_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"{run_id}-{TaskContext.get().partitionId():06d}{suffix}"
        row_count = 0
        with published_file(output_dir, file_name) as file:
            file.write(_compress_record(build_header(file_name)))
            for batch in chain([first_batch], batches):
                row_count += len(batch)
                for start in range(0, len(batch), 256):
                    file.write(
                        b"".join(
                            _compress_record(encode(row))
                            for row in batch[start : start + 256].to_pylist()
                        )
                    )
        yield pa.record_batch({"records": [row_count]})

    return (
        df.mapInArrow(write_partition, "records long").groupBy().sum().first()[0] or 0
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=_GZIP_LEVEL, mtime=0)


def _read_file_records(
    path: str, parse: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        stream, offset, corrupt_offsets = io.BufferedReader(file, 1 << 20), 0, set()
        if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
            stream = open_members(stream, corrupt_offsets.add)
        try:
            for record in parse(stream):
                offset = record["offset"] + 1
                yield record
        except (EOFError, zlib.error):
            corrupt_offsets.add(offset)
    for corrupt_offset in sorted(corrupt_offsets):
        yield {"offset": corrupt_offset, "error": "damaged compression"}
