"""Change data capture (CDC): apply change logs to tables and derive changes from snapshots.

Logs are reduced with partial aggregation before the shuffle, so even a key with a third of all
writes shuffles one row per task. Results are unaffected by input order or replayed writes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, floor, lit, max_by, struct, when

from millrace.functions.expressions import holds
from millrace.functions.times import seconds_between, utc_literal
from millrace.operators.edits import merge
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import latest_per_key


@dataclass(frozen=True)
class ChangeLog:
    """A log of writes to one keyed table, with the names of its key and metadata columns.

    Writes are ordered by ``time``, then ``write_id``; rows that share a ``write_id`` are replays
    of one write. An ``op`` of ``delete`` removes the row, and any other is an upsert.
    ``set_columns`` lists the columns that a partial write updates.
    """

    writes: DataFrame
    keys: Sequence[str]
    time: str = "written_at"
    write_id: str = "write_id"
    op: str = "op"
    set_columns: str = "set_columns"

    @property
    def sequence(self) -> list[str]:
        """The columns that order the writes."""
        return [self.time, self.write_id]

    @property
    def deletes(self) -> Column:
        """A predicate that matches delete operations."""
        return col(self.op) == "delete"

    def names(self, column: str) -> Column:
        """Return a predicate that matches writes that set ``column``, including to null."""
        return ~self.deletes & holds(array_contains(self.set_columns, column))

    def last(self, value: Column, condition: Column | None = None) -> Column:
        """Aggregate to ``value`` from the latest write, optionally filtered by ``condition``."""
        sort_key = struct(*self.sequence)
        return max_by(
            value, sort_key if condition is None else when(condition, sort_key)
        )


def apply_changes(
    table: DataFrame, log: ChangeLog, columns: Sequence[str]
) -> DataFrame:
    """Merge each key's latest write, which must include all ``columns``, into ``table``."""
    latest_writes = _get_latest_writes(log, log.writes, columns)
    return merge(table, latest_writes, log.keys, columns, log.deletes)


def state_as_of(
    snapshot: DataFrame, log: ChangeLog, columns: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return ``snapshot`` with all writes up to and including ``as_of`` applied.

    ``changed_at`` is the time of the row's latest write, or null if no write was applied to it.
    """
    eligible_writes = log.writes.filter(col(log.time) <= utc_literal(as_of))
    latest_writes = _get_latest_writes(log, eligible_writes, columns).withColumn(
        "changed_at", col(log.time)
    )
    baseline = snapshot.withColumn("changed_at", lit(None).cast("timestamp_ntz"))
    merged = merge(
        baseline, latest_writes, log.keys, [*columns, "changed_at"], log.deletes
    )
    return merged.drop("action")


def change_feed(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key that differs between two snapshots, using null-safe comparison.

    ``action`` is ``insert``, ``update`` or ``delete``, and every non-key column appears as
    ``old_<name>`` and ``new_<name>``.
    """
    columns = old.drop(*keys).columns
    before = old.select(*keys, struct(*columns).alias("old"))
    after = new.select(*keys, struct(*columns).alias("new"))
    return _build_change_rows(before.join(after, list(keys), "full"), keys, columns)


def net_changes(old: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the :func:`change_feed` of ``log`` against ``old`` without building the new table."""
    columns = old.drop(*log.keys).columns
    before = old.select(*log.keys, struct(*columns).alias("old"))
    latest_state = log.last(when(~log.deletes, struct(*columns)))
    after = log.writes.groupBy(*log.keys).agg(latest_state.alias("new"))
    return _build_change_rows(
        after.join(before, list(log.keys), "left"), log.keys, columns
    )


def merge_partial_writes(log: ChangeLog, columns: Sequence[str]) -> DataFrame:
    """Build a table from partial writes alone, using last-write-wins for each column.

    A write updates only the columns it lists, and may set them to null. A delete sets every
    column to null, so earlier values do not reappear when the key is written again.
    """
    latest_values = [
        log.last(when(~log.deletes, col(name)), log.deletes | log.names(name)).alias(
            name
        )
        for name in columns
    ]
    merged = log.writes.groupBy(*log.keys).agg(
        log.last(log.deletes).alias("_deleted"), *latest_values
    )
    return merged.filter(~col("_deleted")).drop("_deleted")


def with_shared_columns(
    df: DataFrame, log: ChangeLog, group_key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns``, each with the latest value written to any row of the same ``group_key``."""
    latest_values = [
        log.last(col(name), log.names(name)).alias(name) for name in columns
    ]
    group_values = log.writes.groupBy(group_key).agg(*latest_values)
    return lookup_join(df, group_values, group_key, "left", history=log.writes)


def get_live_values(
    log: ChangeLog, column: str, ttl_col: str, as_of: datetime
) -> DataFrame:
    """Return each key's ``column`` at ``as_of``, excluding null, deleted and expired values.

    ``ttl_col`` holds each write's TTL in seconds; a null or non-positive TTL never expires.
    Expiry does not restore an older value. Adds ``write_time`` and ``ttl_remaining``, the
    remaining TTL in whole seconds.
    """
    cutoff = utc_literal(as_of)
    eligible_writes = log.writes.filter(
        (col(log.time) <= cutoff) & (log.deletes | log.names(column))
    )
    ttl = when(col(ttl_col) > 0, col(ttl_col))
    ttl_remaining = ttl - seconds_between(col(log.time), cutoff)
    return (
        _get_latest_writes(log, eligible_writes, [column, ttl_col])
        .filter(~log.deletes & col(column).isNotNull() & ~holds(ttl_remaining <= 0))
        .select(
            *log.keys,
            column,
            col(log.time).alias("write_time"),
            floor(ttl_remaining).cast("bigint").alias("ttl_remaining"),
        )
    )


def sum_increments(log: ChangeLog, delta_col: str) -> DataFrame:
    """Sum ``delta_col`` into a 64-bit ``total`` per key.

    Addition is not idempotent, so replayed writes are deduplicated first.
    """
    increments = log.writes.filter(col(delta_col).isNotNull()).select(
        log.write_id, *log.keys, delta_col
    )
    # Sum as decimal: partial sums may overflow 64 bits even when the final total fits.
    total = F.sum(col(delta_col).cast("decimal(19,0)")).cast("bigint")
    return increments.distinct().groupBy(*log.keys).agg(total.alias("total"))


def _get_latest_writes(
    log: ChangeLog, writes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    projected = writes.select(*log.keys, *log.sequence, log.op, *columns)
    return latest_per_key(projected, log.keys, log.sequence)


def _build_change_rows(
    joined: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys,
        action.alias("action"),
        *(old[name].alias(f"old_{name}") for name in columns),
        *(new[name].alias(f"new_{name}") for name in columns),
    )
