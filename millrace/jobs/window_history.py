"""Backfill published window counts that missed late events by recounting the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, to_date

from millrace.functions.times import to_utc
from millrace.jobs import event_windows
from millrace.jobs.event_windows import COUNT_SCHEMA, FIVE_MINUTES
from millrace.jobs.events import countable_events
from millrace.jobs.inputs import event_topic
from millrace.plans.sizing import repartition_if_needed
from millrace.sources import filesystem
from millrace.sources.formats import read_dataset, overwrite_partitions
from millrace.streaming.windows import Windows
from millrace.workspace import materialize, create_scratch_directory

COUNT_KEYS = ["window_start", "window_end", "event_type"]


def publish_counts(counts: DataFrame, table_path: str) -> None:
    """Write window counts to ``table_path``, overwriting only their ``dt`` date partitions."""
    filesystem.create_directory(counts.sparkSession, table_path)
    overwrite_partitions(
        _add_date_column(counts).hint("rebalance", "dt"), table_path, ["dt"]
    )


def recount_closed_windows(
    messages: DataFrame, windows: Windows = FIVE_MINUTES
) -> DataFrame:
    """Recount the windows that a streaming watermark would have closed, including late events.

    The latest event time is aggregated with the counts so that the messages are read only once.
    """
    events = countable_events(repartition_if_needed(messages))
    events = events.withColumn("happened_at", to_utc(col("event_time")))
    counts = windows.count(
        events, "event_time", ["event_type"], latest=F.max("happened_at")
    )
    counts = materialize(counts, "recount")
    watermark = counts.agg(
        F.max("latest") - lit(windows.watermark).cast("interval")
    ).scalar()
    return counts.filter(col("window_end") <= watermark).drop("latest")


def correct_counts(
    messages: DataFrame, table_path: str, windows: Windows = FIVE_MINUTES
) -> DataFrame:
    """Correct undercounts at ``table_path`` from ``messages`` and return the old and new counts.

    Only date partitions with a correction are overwritten, each in full, so an interrupted run is
    safe to retry. Counts never decrease, because counted events may have expired from the topic.
    """
    zero, count = lit(0), col("count")
    published = read_dataset(messages.sparkSession, table_path, COUNT_SCHEMA)
    old_counts = published.select(*COUNT_KEYS, count.alias("old_count"), count)
    new_counts = recount_closed_windows(messages, windows).select(
        *COUNT_KEYS, zero, count
    )
    max_counts = F.max("old_count").alias("old_count"), F.max(count).alias("count")
    merged = materialize(
        old_counts.union(new_counts).groupBy(*COUNT_KEYS).agg(*max_counts),
        "compared_counts",
    )

    corrections = merged.filter(count > col("old_count"))
    # Dates have low cardinality, so they are safe to broadcast.
    affected_dates = broadcast(_add_date_column(corrections).select("dt").distinct())
    publish_counts(
        _add_date_column(merged)
        .join(affected_dates, "dt", "semi")
        .select(*COUNT_KEYS, count),
        table_path,
    )
    return corrections.withColumnRenamed("count", "new_count")


def _add_date_column(counts: DataFrame) -> DataFrame:
    return counts.withColumn("dt", to_date("window_start"))


def window_history_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the counts of a daily streaming run, backfill them and return the corrections."""
    table_path = f"{create_scratch_directory(spark, 'window_history')}/counts"
    publish_counts(event_windows.stream_late_drop_restart(spark, data_dir), table_path)
    return correct_counts(event_topic(data_dir).read(spark), table_path)
