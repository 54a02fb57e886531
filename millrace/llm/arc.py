"""Reader for versions 1 and 2 of the ARC format, the predecessor of WARC.

A record consists of a header line, a body of the declared length, and a line feed. The first
record is the file header. It declares the version, which determines every header line's fields.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

FILE_HEADER_SCHEME = "filedesc:"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 16 * 1024**2

# Old crawlers left spaces in URLs and content types, so allow spaces in those two fields.
_COMMON_FIELDS_PATTERN = r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>.*) "
_V2_FIELDS_PATTERN = r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<file>\S+) "
_LENGTH_PATTERN = r"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile((_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN).encode()),
    b"2": re.compile(
        (_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN).encode()
    ),
}


@dataclass(frozen=True)
class ArcRecord:
    """A record at ``offset`` in the decompressed file. ``fields`` is empty if it is unreadable."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    content: bytes = b""
    problem: str | None = None


def open_archive(content: bytes) -> BinaryIO:
    """Open ``content`` as a binary stream, decompressing on read if it is gzipped."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def read_records(content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of one or more concatenated ARC files, plain or gzipped.

    Corrupt input never raises. Unparseable bytes are reported once and skipped up to the next
    header line, and a truncated record keeps its partial content.
    """
    stream = open_archive(content)
    header_pattern = _HEADER_PATTERNS[b"1"]
    is_resyncing = False
    offset = 0
    try:
        while line := stream.readline():
            is_file_header = line.startswith(FILE_HEADER_SCHEME.encode())
            # The version 1 pattern also captures the length from a version 2 header line.
            header = (
                _HEADER_PATTERNS[b"1"] if is_file_header else header_pattern
            ).fullmatch(line)
            if header:
                body = read_up_to(stream, int(header["length"]))
                if is_file_header:
                    header_pattern = _HEADER_PATTERNS.get(body[:1], header_pattern)
                    header = header_pattern.fullmatch(line) or header
                fields = {
                    name: _percent_encode(value)
                    for name, value in header.groupdict().items()
                }
                is_complete = len(body) == int(header["length"])
                yield ArcRecord(
                    offset, fields, body, None if is_complete else "truncated"
                )
                is_resyncing = False
            elif line.strip() and not is_resyncing:
                yield ArcRecord(offset, problem="bad header line")
                is_resyncing = True
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield ArcRecord(offset, problem="bad compression")


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks so that a corrupt length cannot over-allocate."""
    chunks = []
    while chunk := stream.read(min(length, _READ_CHUNK_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _percent_encode(raw: bytes) -> str:
    """Decode a field, percent-encoding every byte that is not printable ASCII."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], raw).decode()
