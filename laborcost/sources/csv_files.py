"""Read CSV drop files with line numbers.

A location is a single file or a folder, which is searched recursively. Each file has its own header and one record
per line. The drop date is the last YYYY-MM-DD in the path, falling back to the modification date (UTC). The first
number after that date is the `file_id`, which orders files within a day, so `2025-01-08/raises_17.csv` and
`drop_date=2025-01-08/file_id=17/sheets.txt` both work. Files with the same date and id form one logical file,
ordered by their `part=<number>` folder, if any, and then by name.

Spark's built-in readers expose neither line numbers nor file digests. Files are therefore split into fixed-size
blocks that tasks read in two passes: one to count and hash the lines, and one to emit them with line numbers.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from laborcost.sources.task_files import resolve_filesystem, ship_library

# File system metadata used for change detection. A file is not reopened unless one of these values changes.
LISTING_COLUMNS = ["path", "size", "modified"]

BLOCK_BYTES = 32 << 20

# Files with these extensions are compressed and not splittable.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)$"

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_HEAD_BYTES = 1 << 15

_READ_BYTES = 1 << 20
_BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"


def list_files(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Return `LISTING_COLUMNS` for non-empty files under a location, as a batch or stream, without opening them."""
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILES)
        .load(location, recursiveFileLookup=True)
    )
    return files.select("path", "length", F.unix_millis("modificationTime")).toDF(
        *LISTING_COLUMNS
    )


def scan_file_metadata(listing_df: DataFrame, tasks: int) -> DataFrame:
    """Scan the listed files using the given number of tasks and add metadata columns.

    Adds `drop_date`, `file_id`, `part`, the content `digest`, `header_line`, `lines` (the line count excluding the
    header) and `blocks`, each with its `start`, `end` and `first_line_no`.
    """
    ship_library(listing_df.sparkSession)
    blocks_df = _split_into_blocks(listing_df).repartition(tasks, "path", "start")
    metadata_ddl = "drop_date date, file_id long, part long, digest string, lines long, header_line string"
    scanned_df = blocks_df.mapInArrow(
        _scan_blocks, f"{blocks_df.schema.toDDL()}, {metadata_ddl}"
    )
    first_line_no = (
        F.sum("lines").over(Window.partitionBy("path").orderBy("start"))
        - F.col("lines")
        + 1
    )
    digests = F.sort_array(F.collect_list(F.struct("start", "digest")))["digest"]
    return (
        scanned_df.withColumn("first_line_no", first_line_no)
        .groupBy(*LISTING_COLUMNS, "drop_date", "file_id", "part")
        .agg(
            F.sha2(F.array_join(digests, ""), 256).alias("digest"),
            F.max("header_line").alias("header_line"),
            F.greatest(F.sum("lines") - 1, F.lit(0)).alias("lines"),
            F.collect_list(F.struct("start", "end", "first_line_no")).alias("blocks"),
        )
    )


def estimate_read_tasks(listing_df: DataFrame) -> int:
    """Estimate the number of tasks needed to read the listed files: one per block, with small files sharing a task."""
    task_fraction = F.least((F.col("size") + _HEAD_BYTES) / _READ_BYTES, F.lit(1.0))
    return (
        _split_into_blocks(listing_df).agg(F.ceil(F.sum(task_fraction))).first()[0] or 0
    )


def read_lines(files: DataFrame, tasks: int, *passthrough_cols: str) -> DataFrame:
    """Return each `line` of the scanned files with its `line_no` (1 for the header) and the given file columns.

    Each file is read from the path in its `location` column.
    """
    ship_library(files.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(
                batch.select(["location", "start", "end", "first_line_no"]).to_pylist()
            ):
                line_no = block.pop("first_line_no")
                for lines in map(_decode_lines, _read_block(**block)):
                    output_batch = batch.select(passthrough_cols).take(
                        np.full(len(lines), row_idx)
                    )
                    output_batch = output_batch.append_column(
                        "line_no", pa.array(line_no + np.arange(len(lines)))
                    )
                    yield output_batch.append_column(
                        "line", pa.array(lines, pa.string())
                    )
                    line_no += len(lines)

    blocks_df = files.select(
        "location", F.inline("blocks"), *passthrough_cols
    ).repartition(max(tasks, 1), "location", "start")
    return blocks_df.mapInArrow(
        read_partition,
        files.select(*passthrough_cols)
        .schema.add("line_no", "long")
        .add("line", "string"),
    )


def infer_drop_date_and_file_id(path: str, modified: int) -> tuple[date, int]:
    """Infer a file's drop date and file id from its path and its modification time in epoch seconds."""
    for date_match in reversed(list(re.finditer(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", path))):
        with suppress(ValueError):
            id_match = re.search(
                r"(?:(?<==)-)?[0-9]+", re.sub("%..", " ", path[date_match.end() :])
            )
            file_id = int(id_match.group()) if id_match else 0
            return date.fromisoformat(date_match.group()), max(
                -(1 << 63), min(file_id, (1 << 63) - 1)
            )
    return datetime.fromtimestamp(modified, UTC).date(), 0


def _split_into_blocks(listing_df: DataFrame) -> DataFrame:
    """Return one row per block with `start` and `end` offsets. A compressed file is one block with a null `end`."""
    is_splittable = ~F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    last_byte = F.when(is_splittable, F.col("size") - 1).otherwise(0)
    blocks_df = listing_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(BLOCK_BYTES)))
    )
    return blocks_df.withColumn(
        "end", F.when(is_splittable, F.least(F.col("start") + BLOCK_BYTES, "size"))
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[row_idx : row_idx + 1]
        for batch in batches
        for row_idx in range(len(batch))
    ):
        path, modified, start, end = (
            block[name][0].as_py() for name in ("path", "modified", "start", "end")
        )
        digest = hashlib.sha256()
        line_count = 0
        header = None
        for content in _read_block(path, start, end):
            lines = _decode_lines(content)
            if start == line_count == 0:
                header = lines[0].removeprefix("\N{BOM}")
            digest.update(content)
            line_count += len(lines)
        drop_date, file_id = infer_drop_date_and_file_id(path, modified // 1000)
        part_match = re.search(r"/part=([0-9]{1,18})/[^/]*$", path)
        metadata = {
            "drop_date": [drop_date],
            "file_id": [file_id],
            "part": [int(part_match.group(1)) if part_match else 0],
            "digest": [digest.hexdigest()],
            "lines": [line_count],
            "header_line": pa.array([header], pa.string()),
        }
        yield pa.record_batch(
            {**dict(zip(block.column_names, block.columns)), **metadata}
        )


def _read_block(location: str, start: int, end: int | None) -> Iterator[bytes]:
    """Yield the lines that start within a block, in chunks of complete lines including line endings."""
    fs, path = resolve_filesystem(location)
    with (
        fs.open_input_stream(path) if end is None else fs.open_input_file(path)
    ) as file:
        stream, position = io.BufferedReader(file, _READ_BYTES), start
        if start:
            stream.seek(start - 1)
            position += len(stream.readline()) - 1
        while content := stream.read(
            _READ_BYTES if end is None else max(min(_READ_BYTES, end - position), 0)
        ):
            if not content.endswith(b"\n"):
                content += stream.readline()
            position += len(content)
            yield content


def _decode_lines(content: bytes) -> list[str]:
    text = content.decode(errors="replace").replace("\r\n", "\n").replace("\r", "\n")
    return text.removesuffix("\n").split("\n")
