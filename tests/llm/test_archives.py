"""Tests for ARC to WARC conversion. All crawl data, including corrupt records, is synthetic."""

import gzip
import hashlib
import zlib

import pytest

from millrace.llm import arc, gzip_files, warc
from millrace.llm.archives import convert_to_warc, read_warc, resolve_revisits
from tests.support import assert_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# Every byte value, plus lines that look like ARC and WARC record headers.
EDGE_CASE_BYTES = (
    bytes(range(256))
    + b"\nhttp://x/ 1.1.1.1 19990101000000 a/b 3\n\r\n\r\nWARC/1.1\r\n"
)


def record(
    version: int, url: str, content: bytes, date: str = "19961104142103"
) -> bytes:
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 10.0.0.1 {date} text/html {v2_fields}{len(content)}\n".encode()
        + content
        + b"\n"
    )


def file_header(version: int) -> bytes:
    return record(
        version, "filedesc://old.arc", f"{version} 0 Someone\nURL and so on\n".encode()
    )


def test_converts_both_arc_versions_and_writes_duplicate_payloads_as_revisits(
    spark, tmp_path
):
    (tmp_path / "arc").mkdir()
    small_payload = b"s" * 99
    large_payload = b"long " * 400_000
    v1_records = [
        record(1, "http://later/", HTTP_HEADER + EDGE_CASE_BYTES, "19980101000000"),
        record(1, "http://small/1", HTTP_HEADER + small_payload),
        record(1, "http://empty/", HTTP_HEADER),
        record(1, "ftp://file/a b", large_payload),
    ]
    v2_records = [
        record(2, "http://earliest/", b"HTTP/1.1 200 OK\n\n" + EDGE_CASE_BYTES),
        record(2, "http://earliest/", HTTP_HEADER + EDGE_CASE_BYTES),
        record(2, "http://small/2", HTTP_HEADER + small_payload),
    ]
    (tmp_path / "arc/1.arc").write_bytes(b"".join([file_header(1), *v1_records]))
    (tmp_path / "arc/2.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [file_header(2), *v2_records]))
    )

    manifest = convert_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")

    records = read_warc(spark, f"{tmp_path}/warc")
    assert manifest.filter("problem IS NOT NULL").isEmpty()
    assert records.select("record_id").distinct().count() == 9
    pages = resolve_revisits(records.filter("record_type != 'warcinfo'"))
    expected = [
        ("http://later/", "revisit", "http://earliest/", EDGE_CASE_BYTES),
        ("http://small/1", "response", "http://small/1", small_payload),
        ("http://empty/", "response", "http://empty/", b""),
        ("ftp://file/a%20b", "resource", "ftp://file/a%20b", large_payload),
        ("http://earliest/", "response", "http://earliest/", EDGE_CASE_BYTES),
        ("http://earliest/", "revisit", "http://earliest/", EDGE_CASE_BYTES),
        ("http://small/2", "response", "http://small/2", small_payload),
    ]
    assert_rows(
        pages.select(
            "url", "record_type", "original.url", "original.payload", "payload_digest"
        ),
        [(*row, hashlib.sha256(row[3]).hexdigest()) for row in expected],
    )
    assert pages.filter("original.intact").count() == len(expected)
    assert {path.name.partition(".")[2] for path in tmp_path.glob("warc/part-*")} == {
        "warc.gz"
    }


def test_converted_record_has_expected_fields():
    line = b"http://a/ 10.0.0.1 19961104142103 text/html; x=y 302 sum http://b/ 9 old.arc 34\n"
    _, source = arc.read_records(file_header(2) + line + HTTP_HEADER + b"hi\n")
    ((_, converted),) = warc.read_records(warc.from_arc(source, "old.arc").serialize())
    assert converted.block == HTTP_HEADER + b"hi"
    assert converted.fields == {
        "WARC-Type": "response",
        "WARC-Record-ID": warc.from_arc(source, "old.arc").fields["WARC-Record-ID"],
        "WARC-Date": "1996-11-04T14:21:03Z",
        "WARC-Target-URI": "http://a/",
        "WARC-IP-Address": "10.0.0.1",
        "WARC-Payload-Digest": warc.digest(b"hi"),
        "WARC-Block-Digest": warc.digest(HTTP_HEADER + b"hi"),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": "34",
        "ARC-Result-Code": "302",
        "ARC-Checksum": "sum",
        "ARC-Location": "http://b/",
    }


def test_reader_reports_corrupt_records_and_continues():
    intact = record(1, "http://good/", HTTP_HEADER + b"fine", date="19961399000000")
    truncated = (
        b"http://cut/ 10.0.0.1 19961104142103 text/html 999999999999999\npartial"
    )
    records = list(
        arc.read_records(file_header(1) + b"junk\nmore junk\n" + intact + truncated)
    )
    assert [rec.problem for rec in records] == [
        None,
        "bad header line",
        None,
        "truncated",
    ]
    assert warc.from_arc(records[2], "a").fields["ARC-Date"] == "19961399000000"
    assert warc.from_arc(records[3], "a").fields["WARC-Truncated"] == "unspecified"

    corrupt_gzip = gzip.compress(file_header(1)) + gzip.compress(intact)[:-20]
    assert [rec.problem for rec in arc.read_records(corrupt_gzip)] == [
        None,
        "bad compression",
    ]
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_records(warc.from_arc(records[2], "a").serialize()[:-9]))


def test_each_record_is_a_separate_gzip_member(frame, tmp_path):
    records = [EDGE_CASE_BYTES, bytes(2**24 + 5), b"last"]
    members = frame("member binary", *map(gzip_files.member, records)).coalesce(1)
    gzip_files.write_members(members, f"{tmp_path}/out", ".gz")

    (path,) = tmp_path.glob("out/part-*.gz")
    remaining, decompressed = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        decompressed.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [payload for payload in decompressed if payload] == records


def test_empty_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc").isEmpty()
    assert read_warc(spark, f"{tmp_path}/warc").isEmpty()
