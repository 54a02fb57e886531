"""Convert legacy ARC crawls to WARC, deduplicating payloads.

The archives are read twice. The first pass extracts record metadata and picks one original per
payload digest. The second converts each file, in order, writing the duplicates as revisit
records. Payloads are never shuffled as rows or grouped by digest.

Spark reads each file as a single row, so it must be under 2 GB on disk; 100 MB is typical.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm import arc, gzip_files, warc
from millrace.llm.arrays import CHUNK_BYTES
from millrace.llm.warc import WarcRecord
from millrace.workspace import intermediates, materialize

_RECORD_METADATA_SCHEMA = (
    "archive string, offset bigint, record_id string, record_type string, url string, date string,"
    " http_headers string, payload_bytes bigint, payload_digest string"
)
_ROW_OVERHEAD_BYTES = 500


def convert_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the ARC files under ``source`` into ``.warc.gz`` files in the new folder ``target``.

    Complete responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the first stays a response and the rest become revisits of it. They are ordered by ascending
    ``precedence`` (an expression over the result columns), then by date, file and offset.

    Returns the metadata of each ARC record. Its ``problem`` is null, ``truncated`` for a record
    that was converted and marked as such, or the reason why some bytes could not be converted.
    """
    files = _files(spark, source)
    metadata = _flat_map(
        files, _read_arc_rows, f"{_RECORD_METADATA_SCHEMA}, problem string"
    )
    metadata = materialize(metadata, "arc_records")
    sort_key = struct(
        lit(0) if precedence is None else precedence, "date", "archive", "offset"
    )
    eligible = metadata.where(
        (col("record_type") == "response")
        & (col("payload_bytes") >= min_revisit_bytes)
        & isnull("problem")
    )
    with intermediates(spark, "revisits") as materialize_temp:
        original = min_by(struct("record_id", "url", "date"), sort_key).alias(
            "original"
        )
        originals = eligible.groupBy("payload_digest").agg(
            original, count("*").alias("copies")
        )
        revisits = materialize_temp(
            eligible.join(
                materialize_temp(originals.where("copies > 1")), "payload_digest"
            )
            .where(col("record_id") != col("original.record_id"))
            .groupBy("archive")
            .agg(collect_list(struct("offset", "original")).alias("revisits"))
        )
        members = _flat_map(
            files.join(revisits, "archive", "left"), _convert_archive, "member binary"
        )
        gzip_files.write_members(members, target, ".warc.gz")
    return metadata


def read_warc(
    spark: SparkSession, path: str, include_payloads: bool = True
) -> DataFrame:
    """Read the records of the WARC files under ``path``, optionally with their ``payload``.

    A revisit has no payload of its own; ``refers_to`` identifies the record that stores it.
    ``intact`` is whether a payload matches its declared SHA-256, or null if either is missing.
    """
    schema = (
        f"{_RECORD_METADATA_SCHEMA}, refers_to string, intact boolean"
        + ", payload binary" * include_payloads
    )
    return _flat_map(_files(spark, path), _read_warc_rows, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``original``, the row that stores the payload, to materialized :func:`read_warc` rows.

    It is the row itself unless the row is a revisit, and null if the referenced record is missing.
    """
    originals = records.where(isnull("refers_to")).withColumn("original", struct("*"))
    lookup = originals.select(col("record_id").alias("refers_to"), "original")
    revisits = records.where(isnotnull("refers_to")).join(lookup, "refers_to", "left")
    return originals.unionByName(revisits)


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select(col("path").alias("archive"), "content")


def _flat_map(
    files: DataFrame, func: Callable[..., Iterator[dict]], ddl: str
) -> DataFrame:
    """Call ``func`` with each file's columns and emit its rows in batches of a few megabytes."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for index in range(len(batch)):
                for row in func(**batch.slice(index, 1).to_pylist()[0]):
                    rows.append(row)
                    buffered_bytes += _ROW_OVERHEAD_BYTES + sum(
                        len(v) for v in row.values() if isinstance(v, bytes)
                    )
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(process_partition, ddl)


def _extract_record_metadata(record: WarcRecord) -> dict:
    headers, payload = record.split_block()
    return {
        "record_id": record.fields.get("WARC-Record-ID"),
        "record_type": record.fields.get("WARC-Type"),
        "url": record.fields.get("WARC-Target-URI"),
        "date": record.fields.get("WARC-Date"),
        "refers_to": record.fields.get("WARC-Refers-To"),
        "http_headers": headers.decode("latin-1"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": record.payload_sha256(),
    }


def _read_arc_rows(archive: str, content: bytes) -> Iterator[dict]:
    for record in arc.read_records(content):
        metadata = (
            _extract_record_metadata(warc.from_arc(record, archive))
            if record.fields
            else {}
        )
        yield {
            "archive": archive,
            "offset": record.offset,
            "problem": record.problem,
            **metadata,
        }


def _read_warc_rows(archive: str, content: bytes) -> Iterator[dict]:
    for offset, record in warc.read_records(content):
        row = {"archive": archive, "offset": offset, **_extract_record_metadata(record)}
        if row["payload_digest"] and row["record_type"] != "revisit":
            row["intact"] = (
                hashlib.sha256(row["payload"]).hexdigest() == row["payload_digest"]
            )
        yield row


def _convert_archive(
    archive: str, content: bytes, revisits: list[dict] | None
) -> Iterator[dict]:
    originals_by_offset = {
        revisit["offset"]: revisit["original"] for revisit in revisits or []
    }
    for record in arc.read_records(content):
        if record.fields:
            warc_record = warc.from_arc(record, archive)
            if record.offset in originals_by_offset:
                warc_record = warc_record.as_revisit(
                    **originals_by_offset[record.offset]
                )
            yield {"member": gzip_files.member(warc_record.serialize())}
