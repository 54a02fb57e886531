"""Keyed tables built from partial upserts: users, values with a TTL, groups and counters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.changes import (
    ChangeLog,
    merge_partial_writes,
    get_live_values,
    sum_increments,
    with_shared_columns,
)
from millrace.sources.formats import store
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_directory


def _read_change_log(
    spark: SparkSession, data_dir: str, target: str, *keys: str
) -> ChangeLog:
    writes = read_table(spark, data_dir, "row_writes").filter(col("target") == target)
    return ChangeLog(writes.dropna(subset=list(keys)), keys)


def user_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user table, merging partial upserts with last-write-wins per column."""
    change_log = _read_change_log(spark, data_dir, "users", "user_id")
    users = merge_partial_writes(change_log, ["username", "email", "age"])
    return store(users, f"{create_scratch_directory(spark, 'users')}/users")


def user_age_expiry(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 3, 31)
) -> DataFrame:
    """Return unexpired ages as of ``moment``, with write time and remaining TTL in seconds."""
    return get_live_values(
        _read_change_log(spark, data_dir, "users", "user_id"),
        "age",
        "ttl_seconds",
        moment,
    )


def group_static_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group member with their age and the group's static ``group_name`` column."""
    change_log = _read_change_log(spark, data_dir, "groups", "group_id", "user_id")
    members = merge_partial_writes(change_log, ["age"])
    enriched = with_shared_columns(members, change_log, "group_id", ["group_name"])
    return enriched.select("group_id", "user_id", "group_name", "age")


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counter increments per user, deduplicating replayed writes."""
    return sum_increments(
        _read_change_log(spark, data_dir, "counters", "user_id"), "delta"
    )
