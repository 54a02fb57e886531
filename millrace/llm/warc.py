"""WARC 1.1 records (ISO 28500): conversion from ARC, serialization and parsing."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from millrace.llm.arc import FILE_HEADER_SCHEME, ArcRecord, open_archive, read_up_to

VERSION_LINE = b"WARC/1.1\r\n"
# Values defined by the WARC specification.
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
# ARC fields with no WARC equivalent, mapped to the extension fields that preserve them.
_EXTENSION_FIELDS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_UNKNOWN_VALUES = ("-", "0.0.0.0")


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record, consisting of header ``fields`` and a content ``block``."""

    fields: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers (empty if absent) and payload."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        match = _END_OF_HTTP_HEADERS.search(self.block)
        payload_start = match.end() if match else len(self.block)
        return self.block[:payload_start], self.block[payload_start:]

    def payload_sha256(self) -> str | None:
        """Return the declared payload digest as hex, or ``None`` if it is missing or not SHA-256."""
        algorithm, _, value = self.fields.get("WARC-Payload-Digest", "").partition(":")
        if algorithm != "sha256":
            return None
        return (
            value.lower()
            if len(value) == 64
            else base64.b32decode(value.ljust(56, "=")).hex()
        )

    def as_revisit(self, record_id: str, url: str, date: str) -> "WarcRecord":
        """Return a ``revisit`` record that omits the duplicate payload and refers to the given record."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(self.fields | revisit_fields, self.split_block()[0])

    def serialize(self) -> bytes:
        """Serialize the record, adding the block digest and content length headers."""
        computed_fields = {
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in (self.fields | computed_fields).items()
        )
        return b"".join(
            [VERSION_LINE, header.encode(), b"\r\n", self.block, b"\r\n\r\n"]
        )


def digest(content: bytes) -> str:
    """Return the SHA-256 of ``content`` in the conventional WARC format, ``sha256:<base32>``."""
    return "sha256:" + base64.b32encode(
        hashlib.sha256(content).digest()
    ).decode().rstrip("=")


def from_arc(record: ArcRecord, archive: str) -> WarcRecord:
    """Convert a readable ARC ``record`` from the file ``archive`` to WARC, preserving its content.

    File headers map to ``warcinfo``, HTTP and DNS responses to ``response``, and everything else
    to ``resource``. The record id is derived from the file and offset, so it is stable across runs.
    An invalid date is replaced with the Unix epoch, and the original is kept in ``ARC-Date``.
    """
    url = record.fields["url"]
    content_type = record.fields["content_type"]
    if url.startswith(FILE_HEADER_SCHEME):
        record_type = "warcinfo"
    elif record.content.startswith(b"HTTP/"):
        record_type = "response"
        content_type = HTTP_RESPONSE_CONTENT_TYPE
    else:
        record_type = "response" if url.startswith("dns:") else "resource"
    record_key = f"{archive} {record.offset} {url} {record.fields['date']}"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        **_date_fields(record.fields["date"]),
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
    }
    if record.problem:
        fields["WARC-Truncated"] = "unspecified"
    if record_type != "warcinfo":
        fields["WARC-Target-URI"] = url.replace(" ", "%20")
        fields["WARC-Payload-Digest"] = digest(
            WarcRecord(fields, record.content).split_block()[1]
        )
        for arc_field, warc_field in (
            {"ip": "WARC-IP-Address"} | _EXTENSION_FIELDS
        ).items():
            if record.fields.get(arc_field, "-") not in _UNKNOWN_VALUES:
                fields[warc_field] = record.fields[arc_field]
    return WarcRecord(fields, record.content)


def _date_fields(arc_date: str) -> dict[str, str]:
    try:
        timestamp = datetime.fromisoformat(
            f"{arc_date[:8]}T{arc_date[8:14].ljust(6, '0')}"
        )
    except ValueError:
        return {"WARC-Date": "1970-01-01T00:00:00Z", "ARC-Date": arc_date}
    fraction = f".{arc_date[14:]}" if arc_date[14:] else ""
    return {"WARC-Date": f"{timestamp.isoformat()}{fraction}Z"}


def read_records(content: bytes) -> Iterator[tuple[int, WarcRecord]]:
    """Yield ``(offset, record)`` pairs from a plain or gzipped WARC file. Raise if it is corrupt."""
    stream, offset = open_archive(content), 0
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name] = value.strip()
            length = int(fields.get("Content-Length", -1))
            block = read_up_to(stream, max(length, 0))
            if len(block) != length:
                raise ValueError(f"The record at offset {offset} is cut short")
            yield offset, WarcRecord(fields, block)
        elif line.strip():
            raise ValueError(f"No record begins at offset {offset}")
        offset = stream.tell()
