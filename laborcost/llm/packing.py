"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into groups of bounded
size, and each group is bin-packed independently by multiway differencing; see `differencing`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborcost.llm.arrays import (
    column,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from laborcost.llm.differencing import pack_bins
from laborcost.llm.frames import (
    configure_python_workers,
    materialise,
    sanitise_text,
    temp_column_name,
)
from laborcost.llm.tokenizing import task_encoder

SEQUENCE_LENGTH = 2048

# Token ids are serialised as little-endian uint32 values in binary columns, for both transfer and storage.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each row, append `end_id`, and split the result into pieces of at most `sequence_length` tokens.

    Returns `doc_id`, `start` (the piece's token offset in its document), `length`, `doc_tokens` and `ids`. A null or
    empty text yields only `end_id`. Duplicate rows are treated as separate documents, which preserves the upsampling
    from source mixing.
    """
    spark = docs.sparkSession
    configure_python_workers(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_text_slices(batch["text"], 4 << 20)
        ):
            token_ids, token_counts = task_encoder(tokenizer_broadcast.value).encode(
                chunk["text"]
            )
            ids_with_eos = np.insert(
                token_ids.astype(TOKEN_ID_DTYPE), np.cumsum(token_counts), end_id
            )
            yield _split_into_pieces(
                chunk["doc_id"], ids_with_eos, token_counts + 1, sequence_length
            )
        # The worker may be reused by other jobs, so it should retain only the encoder's word cache.
        pa.default_memory_pool().release_unused()

    return docs.select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, *, sequence_length: int = SEQUENCE_LENGTH, group_size: int = 2048
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, preserving its other columns.

    Requires `doc_id`, `start` and `length` columns. Pieces within a sequence are contiguous from offset 0. Sequence
    ids are unique but not consecutive. `group_size` is the approximate number of pieces packed together; a group
    skewed by many duplicate rows is packed in chunks.
    """
    configure_python_workers(pieces.sparkSession)
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    num_groups = max(math.ceil(pieces.count() / group_size), 1)
    group_col = temp_column_name()

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for chunk in _parts(batches, 2 * group_size):
            chunk, sequence_indices, offsets = _assign_to_sequences(
                chunk.drop_columns(group_col), sequence_length
            )
            sequence_ids = (num_sequences + sequence_indices) * num_groups + key[
                0
            ].as_py()
            yield from chunk.append_column("sequence_id", [sequence_ids]).append_column(
                "offset", [offsets]
            ).to_batches()
            num_sequences += int(sequence_indices[-1]) + 1

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.withColumn(
            group_col, F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_groups))
        )
        .groupBy(group_col)
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(
    packed: DataFrame, *, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids`, `n_tokens` before padding, and ordered `pieces`.

    A sequence is padded to `sequence_length` unless its unpadded length is a power of two.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    sequence_length: int,
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // sequence_length)
    rows = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * sequence_length
    lengths = np.minimum(token_counts[rows] - starts, sequence_length)
    byte_offsets = (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    token_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(rows),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[rows],
            "ids": token_bytes,
        }
    )


def _parts(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        remaining = pa.Table.from_batches([*buffered, batch])
        while len(remaining) > max_rows:
            yield remaining[:max_rows]
            remaining = remaining[max_rows:]
        buffered = remaining.to_batches()
    yield pa.Table.from_batches(buffered)


def _assign_to_sequences(
    pieces: pa.Table, sequence_length: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Bin-pack the pieces and return them in packed order, along with their sequence indices and offsets."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "length")]
    )
    bins = pack_bins(column(pieces, "length").tolist(), sequence_length)
    pieces = pieces.take([item for packed_bin in bins for item in packed_bin.items])
    sequence_indices = np.repeat(
        np.arange(len(bins)), [len(packed_bin.items) for packed_bin in bins]
    )
    sequence_starts = lengths_to_offsets([packed_bin.total for packed_bin in bins])
    return (
        pieces,
        sequence_indices,
        lengths_to_offsets(column(pieces, "length"))[:-1]
        - sequence_starts[sequence_indices],
    )
