"""Deduplicate redelivered stream messages, with control over which one is kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import to_instant
from millrace.streaming.runs import BatchHandler, Run
from millrace.streaming.topics import ARRIVAL_ORDER


def deduplicate_messages(
    messages_df: DataFrame, keys: Sequence[str], retention: str | None = None
) -> DataFrame:
    """Keep one arbitrary message per key, which is sufficient when duplicates are identical."""
    if retention is None:
        return messages_df.dropDuplicates(list(keys))
    timestamped_df = messages_df.withColumn("_arrival", to_instant(col("arrived_at")))
    deduplicated_df = timestamped_df.withWatermark(
        "_arrival", retention
    ).dropDuplicatesWithinWatermark(list(keys))
    return deduplicated_df.drop("_arrival")


def deduplicate_by_arrival(
    messages_df: DataFrame,
    keys: Sequence[str],
    sink: BatchHandler,
    run: Run,
    retention: str | None = None,
) -> StreamingQuery:
    """Deduplicate on ``keys``, sending only the earliest message for each key to ``sink``.

    ``dropDuplicates`` keeps an arbitrary duplicate within a micro-batch. Here the state store
    holds only the keys and their occurrence counts. A key is new if all its occurrences are in
    the current batch, and an aggregation over the batch selects the earliest arrival. Neither
    step depends on previous output or wall-clock time.

    Keys persist across restarts and are retained indefinitely by default. With a ``retention``
    such as ``"7 days"``, they are retained for at least that long after their first arrival.
    """
    value_columns = [name for name in messages_df.columns if name not in keys]
    candidates_df = messages_df.select(*keys, struct(*value_columns).alias("_message"))
    key_counts_df = _count_key_occurrences(messages_df, keys, retention)

    def write_first_arrivals(batch_df: DataFrame, batch_id: int) -> None:
        message = col("_message")
        arrival_order = when(
            message.isNotNull(), struct(*(message[name] for name in ARRIVAL_ORDER))
        )
        earliest_df = batch_df.groupBy(*keys).agg(
            min_by(message, arrival_order).alias("_message"),
            (F.max("_seen") <= count(message)).alias("_is_new"),
        )
        sink(
            earliest_df.filter("_is_new")
            .select(*keys, "_message.*")
            .select(messages_df.columns),
            batch_id,
        )

    combined_df = candidates_df.unionByName(key_counts_df, allowMissingColumns=True)
    return run.to_handler(combined_df, write_first_arrivals, "update")


def _count_key_occurrences(
    messages_df: DataFrame, keys: Sequence[str], retention: str | None
) -> DataFrame:
    """Return running counts for each micro-batch's keys.

    If ``retention`` is set, return only new keys, each with a count of 1.
    """
    if retention:
        new_keys_df = deduplicate_messages(
            messages_df.select(*keys, "arrived_at"), keys, retention
        )
        return new_keys_df.select(*keys, lit(1).alias("_seen"))
    # Partial aggregation combines duplicates of a hot key before the shuffle.
    return messages_df.groupBy(*keys).agg(count("*").alias("_seen"))
