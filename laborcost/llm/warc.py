"""Read and write WARC 1.1 archives, and deduplicate payloads using revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.llm.archive_files import (
    MAX_LINE_BYTES,
    Record,
    read_block,
    read_records,
    write_records,
)
from laborcost.llm.frames import materialise, temp_column_name

HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Column name -> WARC header field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "filename": "WARC-Filename",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

# Record columns: the header fields as strings, then the two parts of the content block as binary.
RECORD_FIELDS = (*HEADERS, "http_headers", "payload")

_HTTP_HEADERS_PATTERN = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC format (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_column(content: Column) -> Column:
    """Apply `digest` to a binary column, treating null as empty bytes."""

    def compute_digests(values: pa.Array) -> pa.Array:
        return pa.array((digest(value.as_py() or b"") for value in values), pa.string())

    return F.arrow_udf(compute_digests, "string")(content)


def record_id(name: Column) -> Column:
    """Build a deterministic record id: the UUIDv5 of `name` in the URL namespace."""
    sha = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(sha, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.overlay(sha, variant, 17),
        "(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-$4-$5>",
    )


def split_response(block: bytes) -> Record:
    """Split a block into `http_headers` (with the closing blank line) and `payload`. Non-HTTP blocks are all payload."""
    header_match = _HTTP_HEADERS_PATTERN.match(block)
    header_end = header_match.end() if header_match else 0
    return {"http_headers": block[:header_end], "payload": block[header_end:]}


def mark_revisits(
    records_df: DataFrame,
    *,
    preference: Column | None = None,
    min_payload_bytes: int = 0,
) -> DataFrame:
    """Deduplicate responses by payload digest, keeping one original and converting the rest to payload-free revisits.

    The original has the highest `preference` (by default, the earliest date), with ties broken by highest record id.
    Rows sharing the original's id, truncated payloads and payloads under `min_payload_bytes` are left unchanged.
    The input is scanned twice. Payloads are shuffled only if there are too many duplicate digests to broadcast.
    """
    preference = (
        -F.unix_micros(F.try_to_timestamp("date")) if preference is None else preference
    )
    payload_size = F.coalesce(F.octet_length("payload"), F.lit(0))
    is_eligible = (
        (F.col("record_type") == "response")
        & F.col("truncated").isNull()
        & (payload_size >= min_payload_bytes)
    )
    original_col_name = temp_column_name()
    preferred_record = F.max(
        F.struct(
            preference.alias("preference"),
            "record_id",
            "target_uri",
            "date",
            "payload_digest",
        )
    )
    digest_groups_df = (
        records_df.filter(is_eligible)
        .groupBy("payload_digest")
        .agg(preferred_record.alias(original_col_name), F.count("*").alias("copies"))
    )
    originals_df = materialise(
        digest_groups_df.filter("copies > 1").select(original_col_name)
    )
    original_col = F.col(original_col_name)

    is_not_original = F.col("record_id") != original_col["record_id"]
    join_condition = (
        (F.col("payload_digest") == original_col["payload_digest"])
        & is_eligible
        & is_not_original
    )
    revisit_values = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(REVISIT_PROFILE),
        "refers_to": original_col["record_id"],
        "refers_to_uri": original_col["target_uri"],
        "refers_to_date": original_col["date"],
        "payload": F.lit(b""),
    }
    updated_columns = {
        field: F.when(original_col.isNotNull(), value).otherwise(F.col(field))
        for field, value in revisit_values.items()
    }
    return (
        records_df.join(originals_df, join_condition, "left")
        .withColumns(updated_columns)
        .drop(original_col_name)
    )


def write_warc(records_df: DataFrame, location: str) -> int:
    """Write rows with the `RECORD_FIELDS` to a directory as `.warc.gz` files, one per partition, and return the count.

    Each file starts with a `warcinfo` record. Null headers are omitted, null binary fields are written as empty, and
    line breaks in headers are percent-encoded. Content lengths and block digests are added. Empty input writes no files.
    """
    return write_records(
        records_df.select(*RECORD_FIELDS),
        location,
        ".warc.gz",
        _render_warcinfo,
        render_record,
    )


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with `path`, `offset`, `RECORD_FIELDS` and `error`.

    `error` is set if a record's block is truncated or fails SHA-1 validation. Each malformed section also produces
    one error row, and parsing resumes at the next record.
    """
    schema = ", ".join(
        f"{name} {'string' if name in HEADERS else 'binary'}" for name in RECORD_FIELDS
    )
    return read_records(spark, location, parse_warc, schema)


def render_record(record: Record) -> bytes:
    """Serialise a record to WARC bytes."""
    block = (record.get("http_headers") or b"") + (record.get("payload") or b"")
    header_lines = [
        f"{header}: {record[name].translate(_LINE_BREAK_ESCAPES)}"
        for name, header in HEADERS.items()
        if record.get(name) is not None
    ]
    lines = [
        "WARC/1.1",
        *header_lines,
        f"WARC-Block-Digest: {digest(block)}",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_warc(stream: BinaryIO) -> Iterator[Record]:
    """Parse an uncompressed WARC stream and yield its records."""
    in_malformed_section, position = False, 0
    while line := stream.readline(MAX_LINE_BYTES):
        offset, position, fields = position, position + len(line), {}
        if line.startswith(b"WARC/"):
            fields, header_size = _read_header(stream)
            position += header_size
        if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            if line.strip() and not in_malformed_section:
                in_malformed_section = True
                yield {"offset": offset, "error": "malformed record"}
            continue
        block = read_block(stream, int(fields["content-length"]))
        in_malformed_section = False
        position = position + len(block)
        is_http = fields.get("content-type", "").startswith("application/http")
        yield {
            "offset": offset,
            **{name: fields.get(header.lower()) for name, header in HEADERS.items()},
            **(
                split_response(block)
                if is_http
                else {"http_headers": b"", "payload": block}
            ),
            "error": _get_block_error(fields, block),
        }


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Read header fields up to the next blank line. Return them keyed by lowercase name, with the byte count read."""
    fields, name, bytes_read = {}, "", 0
    while (line := stream.readline(MAX_LINE_BYTES)).strip():
        bytes_read += len(line)
        text = line.decode(errors="replace").strip(" \t\r\n")
        if line.startswith((b" ", b"\t")) and name:
            fields[name] += " " + text
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields, bytes_read + len(line)


def _get_block_error(fields: dict[str, str], block: bytes) -> str | None:
    if len(block) < int(fields["content-length"]):
        return "block cut short"
    expected_digest = fields.get("warc-block-digest", "")
    return (
        "block digest differs"
        if re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        and expected_digest != digest(block)
        else None
    )


def _render_warcinfo(filename: str) -> bytes:
    return render_record(
        {
            "record_type": "warcinfo",
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, filename)}>",
            "date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
            "filename": filename,
            "content_type": "application/warc-fields",
            "payload": b"software: laborcost\r\nformat: WARC File Format 1.1\r\n",
        }
    )
