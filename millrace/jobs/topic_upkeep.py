"""Maintenance jobs for stored message logs: compaction, retention, lag, union and routing."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, try_subtract, when

from millrace.functions.json_values import json_integer
from millrace.functions.times import utc_literal
from millrace.jobs.inputs import shop_topic
from millrace.operators.edits import concatenate
from millrace.operators.joins import count_hot_keys, salted_join
from millrace.operators.layout import write_sorted_outputs
from millrace.operators.ordering import latest_per_key
from millrace.plans.slices import asc
from millrace.sources.formats import write_dataset
from millrace.sources.tables import read_table
from millrace.streaming.topics import ARRIVAL_ORDER, parse_json_messages
from millrace.workspace import materialize, create_scratch_directory

COMMIT_SCHEMA = "struct<`group` string, `partition` variant, `offset` variant>"


def compact_log(messages: DataFrame) -> DataFrame:
    """Return the latest message per key and partition, unless it is a tombstone (null payload)."""
    keyed_messages = messages.filter(col("msg_key").isNotNull())
    latest = latest_per_key(
        keyed_messages, ["topic", "partition_no", "msg_key"], ["msg_offset"]
    )
    return latest.filter(col("payload").isNotNull())


def apply_retention(
    messages: DataFrame, output_path: str, period: timedelta, as_of: datetime
) -> DataFrame:
    """Write the messages at most ``period`` old at ``as_of`` and return per-partition stats."""
    is_retained = col("arrived_at") >= utc_literal(as_of - period)
    write_dataset(messages.filter(is_retained), output_path)
    return messages.groupBy("topic", "partition_no").agg(
        count_if(~is_retained).alias("expired_messages"),
        count_if(is_retained).alias("retained_messages"),
        F.min(when(is_retained, col("msg_offset"))).alias("start_offset"),
    )


def consumer_lag(messages: DataFrame, commit_messages: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition from the latest commit, even if it rewinds."""
    keys = ["group_name", "partition_no"]
    commits = parse_json_messages(commit_messages, COMMIT_SCHEMA).select(
        col("body.group").alias("group_name"),
        json_integer(col("body.partition"), "int").alias("partition_no"),
        json_integer(col("body.offset")).alias("committed_offset"),
        struct(*ARRIVAL_ORDER).alias("arrival"),
    )
    end_offsets = messages.groupBy("partition_no").agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    lag = try_subtract("end_offset", "committed_offset").alias("lag")
    latest = latest_per_key(commits.dropna(), keys, ["arrival"]).join(
        end_offsets, "partition_no", "left"
    )
    return latest.select(*keys, "committed_offset", "end_offset", lag)


def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the shop topics to the latest value per key."""
    return compact_log(
        read_table(spark, data_dir, "shop_topics").select(
            "topic", "partition_no", "msg_key", "msg_offset", "payload"
        )
    )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = timedelta(days=1),
    as_of: datetime | None = None,
) -> DataFrame:
    """Report retention per shop topic partition at ``as_of`` (default: the latest arrival)."""
    messages = read_table(spark, data_dir, "shop_topics")
    as_of = as_of or messages.agg(F.max("arrived_at")).first()[0] or datetime.max
    return apply_retention(
        messages, f"{create_scratch_directory(spark, 'retention')}/kept", period, as_of
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of every consumer group on the event topic."""
    commits = shop_topic(data_dir, "commits").read(spark)
    return consumer_lag(read_table(spark, data_dir, "event_topic"), commits)


def topics_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the event topic and the shop topics, keeping duplicates."""
    events = read_table(spark, data_dir, "event_topic").withColumn(
        "topic", lit("events")
    )
    messages = concatenate([events, read_table(spark, data_dir, "shop_topics")])
    return messages.select("topic", "arrived_at", "msg_key", "payload")


def secondary_sort(
    spark: SparkSession, data_dir: str, num_outputs: int = 2
) -> DataFrame:
    """Partition event messages by key into ``num_outputs`` folders, sorted by key, then arrival."""
    path = f"{create_scratch_directory(spark, 'sorted_messages')}/outputs"
    sort_order = [asc(name) for name in ARRIVAL_ORDER]
    messages = read_table(spark, data_dir, "event_topic")
    sorted_messages = write_sorted_outputs(
        messages, path, "msg_key", sort_order, num_outputs
    )
    return sorted_messages.select(
        "output_no", "msg_key", "key_position", *ARRIVAL_ORDER
    )


def hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event topic's hot keys, which cause task skew, with their exact share of rows."""
    return count_hot_keys(read_table(spark, data_dir, "event_topic"), "msg_key")


def skewed_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join event messages to user profiles, salting hot keys to spread them across tasks.

    Registers the temp view ``hot_users``, which lists all the hot keys.
    """
    messages = read_table(spark, data_dir, "event_topic").select(
        "partition_no", "msg_offset", col("msg_key").alias("user_id")
    )
    profiles = read_table(spark, data_dir, "user_profiles").select(
        "user_id", "username", "country"
    )
    hot_keys = materialize(count_hot_keys(messages, "user_id"), "hot_users")
    hot_keys.createOrReplaceTempView("hot_users")
    joined = salted_join(messages, profiles, "user_id", hot=hot_keys)
    return joined.select(*messages.columns, "username", "country")
