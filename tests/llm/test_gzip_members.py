"""Test gzip round trips and corruption recovery. All files and corruption patterns are synthetic."""

from __future__ import annotations

import gzip
import io
import zlib
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from laborcost.llm.gzip_members import GZIP_MAGIC, open_members


def read(compressed: bytes, **options) -> tuple[bytes, set[int]]:
    gap_offsets = set()
    return (
        open_members(io.BytesIO(compressed), gap_offsets.add, **options).read(),
        gap_offsets,
    )


@given(
    st.lists(st.integers(0, 30_000), max_size=5),
    st.integers(0, 3),
    st.sampled_from([0, 10_000, 1 << 20]),
)
def test_valid_members_round_trip_for_any_buffer_size(sizes, padding, buffer_size):
    contents = [Random(size).randbytes(size) for size in sizes]
    compressed = b"".join(
        gzip.compress(content) + bytes(padding) for content in contents
    )
    assert read(compressed, held_bytes=buffer_size) == (b"".join(contents), set())


def test_corrupt_member_emits_no_bad_data_and_preserves_adjacent_members():
    content = b"a page " * 40 + Random(1).randbytes(99)
    last_content = Random(2).randbytes(70_000)
    before, member, after = map(gzip.compress, (b"first", content, last_content))
    for offset in range(len(member)):
        corrupted = (
            member[:offset] + bytes([member[offset] ^ 0xFF]) + member[offset + 1 :]
        )
        assert read(before + corrupted + after) in [
            (b"first" + content + last_content, set()),
            (b"first" + last_content, {5}),
        ]


@pytest.mark.parametrize(
    "junk", [GZIP_MAGIC * 9, *(b"x" * size for size in range(8190, 8195))], ids=len
)
def test_resumes_at_next_member_after_junk_bytes(junk):
    assert read(gzip.compress(b"one") + junk + gzip.compress(b"two")) == (
        b"onetwo",
        {3},
    )


def test_single_member_file_is_readable_up_to_corruption():
    content = Random(3).randbytes(100_000)
    compressed = gzip.compress(content)
    for corrupted, expected_error in (compressed[:60_000], EOFError), (
        compressed[:-8] + bytes(8),
        zlib.error,
    ):
        stream = open_members(io.BytesIO(corrupted), pytest.fail, held_bytes=70_000)
        assert stream.read(50_000) == content[:50_000]
        with pytest.raises(expected_error):
            stream.read()
