"""Recursively list the files in a directory as a DataFrame.

Spark's ``binaryFile`` source collects the entire listing on the driver and skips empty and hidden
files. This module traverses the tree on the executors, one level per job, and includes every file.
"""

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, substr, timestamp_micros

from millrace.functions.times import to_utc
from millrace.operators.edits import concatenate
from millrace.operators.user_code import map_partitions
from millrace.plans.sizing import get_shuffle_partitions
from millrace.sources import filesystem
from millrace.sources.connectors import ObjectStore
from millrace.sources.literals import create_literal_dataframe
from millrace.workspace import materialize

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_micros bigint"
)
_READ_CHUNK_BYTES = 8 * 1024**2


def list_file_metadata(
    spark: SparkSession, path: str, replication: int = 1, checksums: bool = False
) -> DataFrame:
    """Return one row per file under ``path`` on a shared disk, HDFS, S3 or GCS.

    ``file_path`` is relative to ``path`` with a leading ``/``, so listings of two copies can be
    compared. The other columns are ``size_bytes``, the given ``replication``, ``modified_at`` and
    ``checksum``. Unless ``checksums`` is true, ``checksum`` is null and no file content is read.
    """
    file_system, root = open_filesystem(
        filesystem.qualify_path(spark, path), ObjectStore.of_session(spark)
    )

    def list_children(directories: Iterator[tuple]) -> Iterator[tuple]:
        for (directory,) in directories:
            for entry in file_system.get_file_info(fs.FileSelector(directory or "/")):
                is_directory = entry.type == fs.FileType.Directory
                yield entry.path, is_directory, entry.size, (
                    entry.mtime_ns or 0
                ) // 1000

    @arrow_udf("string")
    def sha256(paths: pa.Array) -> pa.Array:
        return pa.array(
            (_sha256(file_system, file) for file in paths.to_pylist()), pa.string()
        )

    level_dfs = []
    directories_df = create_literal_dataframe(spark, [(root,)], "path string")
    while not directories_df.isEmpty():
        repartitioned_df = directories_df.repartition(
            get_shuffle_partitions(spark), "path"
        )
        level_dfs.append(
            materialize(
                map_partitions(repartitioned_df, list_children, _ENTRY_SCHEMA), "list"
            )
        )
        directories_df = level_dfs[-1].filter("is_folder").select("path")

    files_df = concatenate(level_dfs).filter(
        col("size_bytes").isNotNull() & ~col("is_folder")
    )
    if checksums:
        files_df = files_df.repartition(get_shuffle_partitions(spark), "path")
    return files_df.select(
        substr("path", lit(len(root) + 1)).alias("file_path"),
        "size_bytes",
        lit(replication).alias("replication"),
        to_utc(timestamp_micros("modified_micros")).alias("modified_at"),
        (sha256("path") if checksums else lit(None).cast("string")).alias("checksum"),
    )


def open_filesystem(uri: str, store: ObjectStore | None) -> tuple[fs.FileSystem, str]:
    """Return a serializable file system for ``uri`` and the path within that file system."""
    scheme, _, path = uri.partition("://")
    if scheme == "s3a" and store:
        file_system = fs.S3FileSystem(
            endpoint_override=store.endpoint,
            access_key=store.access_key,
            secret_key=store.secret_key,
            force_virtual_addressing=not store.path_style,
        )
    else:
        file_system, path = fs.FileSystem.from_uri(
            quote(uri, safe="/:@").replace("s3a://", "s3://", 1)
        )
    return file_system, path.rstrip("/")


def _sha256(file_system: fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with file_system.open_input_stream(path, compression=None) as input_stream:
        while chunk := input_stream.read(_READ_CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()
