"""Profile table history: CDC merges, point-in-time queries, change feeds and clones."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.operators.changes import (
    ChangeLog,
    apply_changes,
    net_changes,
    state_as_of,
)
from millrace.operators.edits import concatenate, delete_where, update_where
from millrace.sources.catalog import describe_tables, create_scratch_database
from millrace.sources.literals import create_literal_dataframe
from millrace.sources.tables import read_table, stream_table
from millrace.sources.versioned import VersionedTable, create_scratch_table
from millrace.streaming.runs import await_queries, create_scratch_run
from millrace.streaming.sinks import KeyedTable
from millrace.workspace import create_scratch_directory

# Every profile insert and update contains the full values of these columns.
CHANGED_COLUMNS = ["username", "email", "age"]

log = logging.getLogger(__name__)


def profile_log(writes: DataFrame) -> ChangeLog:
    """Build the profile change log by filtering the writes for all tables."""
    return ChangeLog(writes.filter(col("target") == "profiles"), ["user_id"])


def restore_profiles(
    snapshot: DataFrame, changes: ChangeLog, as_of: datetime, table: VersionedTable
) -> int:
    """Publish the profile state at ``as_of`` as the current version of ``table``."""
    return table.publish(
        state_as_of(snapshot, changes, CHANGED_COLUMNS, as_of).drop("changed_at")
    )


def replica_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a profile replica that orders changes by event time rather than arrival time."""
    return KeyedTable(
        spark, path, ["user_id"], ["written_at", "write_id"], tombstone="deleted"
    )


def replica_rows(changes: ChangeLog) -> DataFrame:
    """Convert batch or streaming ``changes`` to rows to merge into a :func:`replica_table`."""
    return changes.writes.select(
        "user_id", *CHANGED_COLUMNS, *changes.sequence, changes.deletes.alias("deleted")
    )


def _read_snapshot(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles").select(
        "user_id", *CHANGED_COLUMNS, *extra_columns
    )


def _read_change_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    return profile_log(read_table(spark, data_dir, "row_writes"))


def profile_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's latest change into the profiles, publish atomically, and return them."""
    table = create_scratch_table(spark, "profiles")
    profiles = _read_snapshot(spark, data_dir, "country")
    table.publish(
        apply_changes(profiles, _read_change_log(spark, data_dir), CHANGED_COLUMNS)
    )
    return table.read()


def profile_table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 16)
) -> DataFrame:
    """Return each profile's state at ``as_of``, with the timestamp of its last applied change."""
    profiles = _read_snapshot(spark, data_dir)
    return state_as_of(
        profiles, _read_change_log(spark, data_dir), CHANGED_COLUMNS, as_of
    )


def profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change for each profile, omitting profiles whose changes cancel out."""
    return net_changes(
        _read_snapshot(spark, data_dir), _read_change_log(spark, data_dir)
    )


def profile_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream into an empty replica, verify idempotency, and return the rows."""
    scratch_dir, run = create_scratch_run(spark, "profile_replica")
    table = replica_table(spark, f"{scratch_dir}/profiles")
    changes = profile_log(stream_table(spark, data_dir, "row_writes"))
    await_queries([table.maintain(replica_rows(changes), run, "append")])
    if unapplied_change := table.unapplied(
        replica_rows(_read_change_log(spark, data_dir))
    ).first():
        raise RuntimeError(
            f"Replaying the changes would alter the profile {unapplied_change.user_id}"
        )
    return table.read().drop("written_at")


def profile_clone_and_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an insert, an update and a delete to a clone of the profiles; return both tables."""
    database = create_scratch_database(spark, "sandbox")
    scratch_dir = create_scratch_directory(spark, "sandbox")
    source = VersionedTable(spark, f"{database}.profiles", f"{scratch_dir}/profiles")
    source.publish(_read_snapshot(spark, data_dir).select("user_id", "username", "age"))

    clone = source.clone(f"{database}.profiles_clone", f"{scratch_dir}/profiles_clone")
    clone.insert(
        create_literal_dataframe(spark, [("TEST",)], "user_id string"), ["user_id"]
    )
    clone.edit(update_where, col("age") > 60, {"username": lit("Updated")})
    clone.edit(delete_where, col("age") < 18)

    log.info("Tables in %s: %s", database, describe_tables(spark, database))
    return concatenate(
        table.read().select(lit(name).alias("table_name"), "*")
        for name, table in {"source": source, "clone": clone}.items()
    )
