"""Jobs on file system listings: directory usage, snapshot diffs and backup verification.

A listing has ``file_path``, ``size_bytes``, ``replication``, ``modified_at`` and ``checksum``.
Use ``millrace.sources.listing.list_file_metadata`` to build one from a directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from millrace.operators.edits import concatenate
from millrace.operators.ordering import with_row_number
from millrace.plans.slices import asc
from millrace.sources.tables import read_table
from millrace.workspace import materialize

SMALL_FILE_BYTES = 128 * 1024**2
FILE_ATTRIBUTES = ["size_bytes", "replication", "modified_at", "checksum"]


def _parent_directory(path: Column) -> Column:
    """Return the path before the last slash, or an empty string for a file in the root."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def directory_usage(listing: DataFrame) -> DataFrame:
    """Compute recursive totals of files, bytes, replicated bytes and small files per directory.

    Files are pre-aggregated by parent directory, so only those totals are exploded to ancestor
    directories, and the root receives one row per task.
    """
    size = col("size_bytes")
    measures = {
        "file_count": count("*"),
        "total_bytes": F.sum(size),
        "stored_bytes": F.sum(size * col("replication")),
        "small_files": count_if(size < SMALL_FILE_BYTES),
    }
    parent_totals = listing.groupBy(
        _parent_directory(col("file_path")).alias("parent")
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    segments = split("parent", "/")
    prefixes = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )
    ancestors = array_union(lit(["/"]), array_remove(prefixes, ""))
    exploded = parent_totals.withColumn("directory", explode(ancestors))
    return exploded.groupBy("directory").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _join_on_path(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join listings by path into ``old`` and ``new`` structs, null where absent."""
    before = old.select("file_path", struct(*FILE_ATTRIBUTES).alias("old"))
    after = new.select("file_path", struct(*FILE_ATTRIBUTES).alias("new"))
    return before.join(after, "file_path", "full")


def diff_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``file_path`` that was ``created``, ``deleted``, ``modified`` or ``renamed``.

    A rename is a deleted and a created path with the same directory and checksum. If several
    paths match (e.g. empty files), they are sorted by name and paired one-to-one.
    """
    before, after = col("old"), col("new")
    change = (
        when(before.isNull(), "created")
        .when(after.isNull(), "deleted")
        .otherwise("modified")
    )
    changed = _join_on_path(old, new).filter(~before.eqNullSafe(after))
    checksum = when(change != "modified", coalesce(before, after)["checksum"])
    changed = materialize(
        changed.select("file_path", change.alias("change"), checksum.alias("checksum")),
        "changes",
    )

    match_keys = ["directory", "checksum"]
    candidates = changed.dropna().withColumn(
        "directory", _parent_directory(col("file_path"))
    )
    numbered = with_row_number(
        candidates, [*match_keys, "change"], [asc("file_path")], "pair_no"
    )
    pairs = numbered.groupBy(*match_keys, "pair_no").agg(
        *(
            F.max(when(col("change") == change_type, col("file_path"))).alias(
                change_type
            )
            for change_type in ("deleted", "created")
        )
    )
    deleted = col("deleted")
    created = col("created")
    status = (
        when(deleted.isNull(), "created")
        .when(created.isNull(), "deleted")
        .otherwise("renamed")
    )
    classified = pairs.select(
        coalesce(deleted, created).alias("file_path"),
        status.alias("change"),
        when(deleted.isNotNull(), created).alias("new_path"),
    )
    return concatenate(
        [classified, changed.filter(col("checksum").isNull()).drop("checksum")]
    )


def verify_copy(source: DataFrame, backup: DataFrame) -> DataFrame:
    """Compare a backup with its source and return each failing path's most severe ``problem``."""
    source_file = col("old")
    backup_file = col("new")
    problem = (
        when(backup_file["size_bytes"].isNull(), "missing")
        .when(source_file["size_bytes"].isNull(), "extra")
        .when(source_file["size_bytes"] != backup_file["size_bytes"], "size_mismatch")
        .when(
            source_file["checksum"].isNull() | backup_file["checksum"].isNull(),
            "unverified",
        )
        .when(source_file["checksum"] != backup_file["checksum"], "checksum_mismatch")
    )
    compared = _join_on_path(source, backup).select(
        "file_path",
        problem.alias("problem"),
        source_file["size_bytes"].alias("source_bytes"),
        backup_file["size_bytes"].alias("backup_bytes"),
    )
    return compared.filter(col("problem").isNotNull())


def _read_snapshots(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    listings = read_table(spark, data_dir, "file_snapshots")
    return [listings.filter(col("snapshot_name") == name) for name in names]


def file_inventory(
    spark: SparkSession, data_dir: str, snapshot: str = "s2"
) -> DataFrame:
    """Compute the storage usage of every directory in a snapshot."""
    return directory_usage(*_read_snapshots(spark, data_dir, snapshot))


def snapshot_diff(
    spark: SparkSession, data_dir: str, old: str = "s1", new: str = "s2"
) -> DataFrame:
    """Return the file changes between two snapshots."""
    return diff_listings(*_read_snapshots(spark, data_dir, old, new))


def backup_verify(
    spark: SparkSession, data_dir: str, source: str = "s2", backup: str = "backup"
) -> DataFrame:
    """Verify a backup against its source snapshot and return the paths that fail."""
    return verify_copy(*_read_snapshots(spark, data_dir, source, backup))
