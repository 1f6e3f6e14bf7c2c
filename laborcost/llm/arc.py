"""Read legacy ARC web archives, versions 1 and 2, and convert their records to WARC records.

An ARC record consists of a space-delimited header line, content whose length is the last header field, and a line
feed. Each file starts with a `filedesc://` record whose first number, the version, determines the header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.llm import warc
from laborcost.llm.archive_files import MAX_LINE_BYTES, Record, read_block, read_records

# Header patterns by version. URLs and content types in real archives can contain spaces. The atomic group commits
# to the first date: backtracking over later ones would take quadratic time on a long line of numbers.
_COMMON_FIELDS_PATTERN = r"(?>(?P<url>\S.*?) (?P<ip_address>\S+) (?P<archive_date>\d{8,17}) )(?P<content_type>.*?) "
_V2_FIELDS_PATTERN = (
    r"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ "
)
_LENGTH_PATTERN = r"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN, re.ASCII),
    2: re.compile(
        _COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN, re.ASCII
    ),
}
_NULL_MARKERS = ("", "-", "no-type")

# 1-based (start, length) of the year, month, day, hour, minute and second in an archive date.
_DATE_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))

_RECORD_SCHEMA = (
    "version int, url string, ip_address string, archive_date string, content_type string, result_code string, "
    "checksum string, location string, declared_length long, http_headers binary, payload binary"
)


def read_arc(spark: SparkSession, input_path: str) -> DataFrame:
    """Read plain or gzipped ARC files into one row per record, including its header fields.

    Content is split into `http_headers` (empty unless it is an HTTP response) and `payload`. Fields that are
    omitted or not defined by the version are null. A record truncated by EOF has less content than its
    `declared_length`. Each run of malformed header lines produces one `error` row, and parsing resumes at the next
    valid header. A file with an unknown version also produces one `error` row.
    """
    return read_records(spark, input_path, parse_arc, _RECORD_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed ARC stream, which may contain several concatenated files."""
    version, is_resyncing, position = 1, False, 0
    while line := stream.readline(MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        is_filedesc = line.startswith(b"filedesc:")
        header = _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(
            line.decode(errors="replace")
        )
        if not header:
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "error": "malformed header line"}
            continue
        fields = {
            name: None if value in _NULL_MARKERS else value
            for name, value in header.groupdict().items()
        }
        length = int(fields.pop("length"))
        content = read_block(stream, length)
        is_resyncing = False
        position = position + len(content)
        if not is_filedesc:
            yield {
                "offset": offset,
                "version": version,
                "declared_length": length,
                **fields,
                **warc.split_response(content),
            }
        elif content[:2] in (b"1 ", b"2 "):
            version = int(content[:1])
        else:
            yield {"offset": offset, "error": "unknown version"}
            return


def to_warc_records(records: DataFrame) -> DataFrame:
    """Convert `read_arc` rows to WARC records with the `warc.RECORD_FIELDS` columns, dropping error rows.

    HTTP responses become `response` records and other content becomes `resource` records. The record ID is derived
    deterministically from the file name, offset, URL and date. Dates are padded or truncated to second precision,
    invalid dates default to 1970-01-01, and missing URLs default to `about:blank`.
    """
    is_http = F.octet_length("http_headers") > 0
    record_key = F.concat_ws(
        " ", F.substring_index("path", "/", -1), "offset", "url", "archive_date"
    )
    is_truncated = F.octet_length("http_headers") + F.octet_length("payload") < F.col(
        "declared_length"
    )
    field_exprs = {
        "record_type": F.when(is_http, "response").otherwise("resource"),
        "record_id": warc.record_id(record_key),
        "date": _to_warc_date(F.col("archive_date")),
        "target_uri": F.coalesce(
            F.replace(F.col("url"), F.lit(" "), F.lit("%20")), F.lit("about:blank")
        ),
        "ip_address": F.nullif(F.col("ip_address"), F.lit("0.0.0.0")),
        "content_type": F.when(is_http, warc.HTTP_RESPONSE).otherwise(
            F.coalesce("content_type", F.lit("application/octet-stream"))
        ),
        "payload_digest": warc.digest_column(F.col("payload")),
        "truncated": F.when(is_truncated, "unspecified"),
        "http_headers": F.col("http_headers"),
        "payload": F.col("payload"),
    }
    output_cols = (
        field_exprs.get(name, F.lit(None).cast("string")).alias(name)
        for name in warc.RECORD_FIELDS
    )
    return records.filter(F.col("error").isNull()).select(*output_cols)


def _to_warc_date(archive_date: Column) -> Column:
    timestamp = F.try_make_timestamp_ntz(
        *(
            F.substring(F.rpad(archive_date, 14, "0"), start, length).cast("int")
            for start, length in _DATE_PARTS
        )
    )
    timestamp_str = F.coalesce(timestamp.cast("string"), F.lit("1970-01-01 00:00:00"))
    return F.concat(F.translate(timestamp_str, " ", "T"), F.lit("Z"))
