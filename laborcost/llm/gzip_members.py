"""Read a gzip file, skipping corrupt members. Web archives use one member per record, so the rest are recoverable."""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

# Start of a member header: the two gzip magic bytes and the id of its only compression method, DEFLATE.
GZIP_MAGIC = b"\x1f\x8b\x08"

# Buffer up to this many decompressed bytes of a member until its checksum has been verified.
MAX_BUFFER_BYTES = 8 << 20

_READ_BYTES = 1 << 13


def open_members(
    file: BinaryIO, on_gap: Callable[[int], None], held_bytes: int = MAX_BUFFER_BYTES
) -> BinaryIO:
    """Decompress a seekable gzip file as a stream, calling `on_gap` with the output offset of each skipped member.

    Corrupt members are skipped unless part of their content has already been emitted, which happens when a member
    is too large to buffer or the file is truncated. Reading then stops there with `zlib.error` or `EOFError`.
    """
    return io.BufferedReader(
        _ChunkStream(_iter_valid_chunks(file, on_gap, held_bytes)), 1 << 20
    )


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of non-empty byte chunks."""

    def __init__(self, parts: Iterator[bytearray]) -> None:
        self._parts, self._rest = parts, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _iter_valid_chunks(
    file: BinaryIO, on_gap: Callable[[int], None], held_bytes: int
) -> Iterator[bytearray]:
    output_offset = 0
    while first_byte := file.read(1):
        # Files may be padded with zeros.
        if first_byte == b"\0":
            continue
        member_start = file.seek(-1, io.SEEK_CUR)
        output_start = output_offset
        try:
            for chunk in filter(len, _inflate_member(file, held_bytes)):
                output_offset += len(chunk)
                yield chunk
        except (EOFError, zlib.error):
            if output_offset > output_start:
                raise
            on_gap(output_offset)
            _seek_next_member(file, member_start + 1)


def _inflate_member(file: BinaryIO, held_bytes: int) -> Iterator[bytearray]:
    """Decompress the member at the current file position, leaving the position just past its end."""
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    buffer = bytearray()
    while not decompressor.eof and (data := file.read(_READ_BYTES)):
        if len(buffer) > held_bytes:
            yield buffer
            buffer = bytearray()
        buffer += decompressor.decompress(data)
    yield buffer
    if not decompressor.eof:
        raise EOFError("the file ends inside a gzip member")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _seek_next_member(file: BinaryIO, start: int) -> None:
    """Seek to the first candidate member header at or after `start`, or to the end of the file if there is none."""
    file.seek(start)
    window = b""
    while data := file.read(_READ_BYTES):
        window = window[1 - len(GZIP_MAGIC) :] + data
        if (magic_offset := window.find(GZIP_MAGIC)) >= 0:
            file.seek(magic_offset - len(window), io.SEEK_CUR)
            return
