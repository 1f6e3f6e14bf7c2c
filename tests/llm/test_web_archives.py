"""Tests for ARC parsing and round-trip conversion to WARC. All archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import io
import time
import uuid
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborcost.llm.arc import parse_arc, read_arc, to_warc_records
from laborcost.llm.warc import (
    RECORD_FIELDS,
    digest,
    mark_revisits,
    parse_warc,
    read_warc,
    render_record,
    write_warc,
)
from laborcost.sources.task_files import published_file
from tests.support import assert_rows, collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"


def make_arc_record(header: str, content: bytes) -> bytes:
    return f"{header} {len(content)}\n".encode() + content + b"\n"


def make_page_record(name: str, payload: bytes, date: str = "19961104142103") -> bytes:
    return make_arc_record(
        f"http://{name}.example/ 192.0.2.1 {date} text/html", HTTP_HEADER + payload
    )


ARC_V1_HEADER = make_arc_record(
    "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
    b"1 0 test\nURL IP-address\n",
)
ARC_V2_HEADER = make_arc_record(
    "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
    b"2 0 test\nURL\n",
)


def convert_to_warc(spark, directory, *records):
    directory.mkdir(exist_ok=True)
    (directory / "old.arc").write_bytes(b"".join(records))
    return to_warc_records(read_arc(spark, str(directory)))


def test_parses_header_lines_by_arc_version():
    embedded_record = make_page_record("inner", b"no record")
    content = ARC_V1_HEADER + make_arc_record(
        "http://a.example/a b 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + embedded_record,
    )
    content += ARC_V2_HEADER + make_arc_record(
        "http://b.example/ - 19961104 no-type 302 fac0 http://c.example/ 209 two.arc",
        b"\xff\n",
    )
    first, second = parse_arc(io.BytesIO(content))
    assert (first["version"], first["url"], first["content_type"]) == (
        1,
        "http://a.example/a b",
        "text/html; charset=x",
    )
    assert (first["offset"], first["http_headers"], first["payload"]) == (
        len(ARC_V1_HEADER),
        HTTP_HEADER,
        embedded_record,
    )
    assert (second["version"], second["result_code"], second["checksum"]) == (
        2,
        "302",
        "fac0",
    )
    assert second["location"] == "http://c.example/"
    assert (second["ip_address"], second["content_type"], second["payload"]) == (
        None,
        None,
        b"\xff\n",
    )


def test_reports_corrupt_records_and_keeps_valid_ones(spark, tmp_path):
    compressed = b"".join(
        map(
            gzip.compress,
            [
                ARC_V1_HEADER,
                make_page_record("a", b"1"),
                make_page_record("b", bytes(range(256)) * 9),
            ],
        )
    )
    files = {
        "cut.arc.gz": compressed[:-40],
        "junk.arc": ARC_V1_HEADER
        + b"junk\nmore junk -1\n"
        + make_page_record("c", b"2"),
        "future.arc": ARC_V1_HEADER.replace(b"1 0 test", b"3 0 test")
        + make_page_record("d", b"3"),
        "empty.arc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    errors = [
        (None, error)
        for error in ("damaged compression", "malformed header line", "unknown version")
    ]
    assert_rows(
        read_arc(spark, str(tmp_path)).select("payload", "error"),
        [(b"1", None), (b"2", None), *errors],
    )


def test_reads_archives_recursively(spark, tmp_path):
    for name, directory in {
        "a": tmp_path,
        "b": tmp_path / "1996" / "crawl 1",
        "c": tmp_path / "year=1997",
    }.items():
        directory.mkdir(parents=True, exist_ok=True)
        (directory / "old.arc").write_bytes(
            ARC_V1_HEADER + make_page_record(name, name.encode())
        )
    assert_rows(
        read_arc(spark, str(tmp_path)).select("payload"), zip([b"a", b"b", b"c"])
    )


@pytest.mark.parametrize(
    "opening", [ARC_V1_HEADER, ARC_V2_HEADER], ids=["first", "second"]
)
def test_rejects_long_line_of_date_like_numbers_quickly(opening):
    start_time = time.process_time()
    assert [
        row["error"]
        for row in parse_arc(io.BytesIO(opening + b"19961104 " * 6000 + b"end\n"))
    ] == ["malformed header line"]
    assert time.process_time() - start_time < 0.5


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    payloads = [
        Random(index).randbytes(40_000 if index % 3 else 30) for index in range(9)
    ]
    records = [
        make_arc_record(
            "http://a.example/ - 19961104 image/gif 200 - - 0 two.arc", payload
        )
        for payload in payloads
    ]
    members = [bytearray(gzip.compress(content)) for content in records]
    for index, offset in {0: 40, 2: -6, 4: 0, 5: 30_000}.items():
        members[index][offset] ^= 0xFF
    (tmp_path / "two.arc.gz").write_bytes(
        b"".join([gzip.compress(ARC_V2_HEADER), *members, bytes(512)])
    )
    valid_rows = [(2, payloads[index], None) for index in (1, 3, 6, 7, 8)]
    actual_df = read_arc(spark, str(tmp_path)).select("version", "payload", "error")
    assert_rows(actual_df, [*valid_rows, *[(None, None, "damaged compression")] * 3])


def test_conversion_generates_ids_dates_types_and_digests(spark, tmp_path):
    records = [
        make_page_record("a", b"abc"),
        make_arc_record("dns:a b 0.0.0.0 199611041421 text/dns", b""),
        make_arc_record("- - 19961332000000 -", b"cut short")[:-4],
    ]
    actual_df = convert_to_warc(
        spark, tmp_path / "my 100% archives", ARC_V1_HEADER, *records
    )
    uuid_name = f"old.arc {len(ARC_V1_HEADER)} http://a.example/ 19961104142103"
    assert (
        actual_df.filter("record_type = 'response'").first().record_id
        == f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name)}>"
    )
    assert_rows(
        actual_df.select(
            "record_type",
            "date",
            "target_uri",
            "ip_address",
            "payload_digest",
            "truncated",
        ),
        [
            (
                "response",
                "1996-11-04T14:21:03Z",
                "http://a.example/",
                "192.0.2.1",
                "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
                None,
            ),
            (
                "resource",
                "1996-11-04T14:21:00Z",
                "dns:a%20b",
                None,
                "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
                None,
            ),
            (
                "resource",
                "1970-01-01T00:00:00Z",
                "about:blank",
                None,
                digest(b"cut sh"),
                "unspecified",
            ),
        ],
    )


def test_converted_records_with_revisits_round_trip(spark, tmp_path, without_broadcast):
    duplicates = [
        make_page_record(f"copy{year}", b"same", f"{year}0101000000")
        for year in (1999, 1997, 1998)
    ]
    edge_cases = [
        make_page_record("empty1", b""),
        make_page_record("empty2", b""),
        make_page_record("large", bytes(range(256)) * 40_000),
        make_page_record("nested", b"\r\n\r\nWARC/1.1\r\n"),
    ]
    records_df = convert_to_warc(
        spark, tmp_path / "arc", ARC_V1_HEADER, *duplicates, *edge_cases
    ).withColumn("copies", F.lit("own"))
    marked_df = mark_revisits(records_df, min_payload_bytes=1)
    assert write_warc(marked_df.repartition(3), str(tmp_path / "new warc")) == 7

    actual_df = read_warc(spark, str(tmp_path / "new warc")).filter(
        "record_type != 'warcinfo'"
    )
    assert_rows(
        actual_df.select(*RECORD_FIELDS, "error"),
        collect_sorted_rows(
            marked_df.select(*RECORD_FIELDS, F.lit(None).cast("string"))
        ),
    )
    revisits_df = actual_df.filter("record_type = 'revisit'").select(
        "target_uri", "refers_to_uri", "payload", "payload_digest"
    )
    assert_rows(
        revisits_df,
        [
            (
                f"http://copy{year}.example/",
                "http://copy1997.example/",
                b"",
                digest(b"same"),
            )
            for year in (1998, 1999)
        ],
    )


def test_duplicate_record_is_not_marked_as_revisit_of_itself(spark, tmp_path):
    records_df = convert_to_warc(
        spark, tmp_path, ARC_V1_HEADER, make_page_record("a", b"same")
    )
    assert_rows(
        mark_revisits(records_df.union(records_df)).select("record_type"),
        [("response",)] * 2,
    )


def test_empty_archive_converts_to_zero_records(spark, tmp_path):
    assert (
        write_warc(
            mark_revisits(convert_to_warc(spark, tmp_path / "arc", ARC_V1_HEADER)),
            str(tmp_path / "warc"),
        )
        == 0
    )
    assert_rows(read_warc(spark, str(tmp_path / "warc")), [])


@settings(deadline=None)
@given(st.lists(st.binary(max_size=30), max_size=4))
def test_payloads_round_trip_and_header_injection_is_escaped(payloads):
    content = b"".join(
        render_record({"target_uri": "a\r\nContent-Length: 0", "payload": payload})
        for payload in payloads
    )
    actual = [
        (row["target_uri"], row["payload"], row["error"])
        for row in parse_warc(io.BytesIO(content))
    ]
    assert actual == [
        ("a%0D%0AContent-Length: 0", payload, None) for payload in payloads
    ]


def test_reports_tampered_malformed_and_truncated_warc_records():
    record = render_record({"payload": b"original"})
    content = (
        record.replace(b"original", b"tampered")
        + b"junk\r\nWARC/1.1\r\nno length\r\n\r\n"
        + record
        + record[:-8]
    )
    errors = [row["error"] for row in parse_warc(io.BytesIO(content))]
    assert errors == [
        "block digest differs",
        "malformed record",
        None,
        "block cut short",
    ]


def test_file_publishing_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(OSError), published_file(tmp_path.as_uri(), "part") as file:
        file.write(b"half")
        raise OSError("lost")
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with published_file(tmp_path.as_uri(), "part") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
