"""Tests for micro-batch sinks, called directly with static DataFrames."""

from datetime import date, timedelta, timezone

import pytest
from millrace.streaming.joins import interval_join
from millrace.streaming.lateness import LateEventRouter
from millrace.streaming.topics import KafkaTopic, open_topic
from tests.support import BASE_TIME, assert_rows

CHANGE_SCHEMA = "key string, version int, gone boolean"


def utc_timestamp_at(minute: float):
    return BASE_TIME.replace(tzinfo=timezone.utc) + timedelta(minutes=minute)


def test_late_event_routing_is_idempotent_on_batch_replay(spark, frame, tmp_path):
    router = LateEventRouter(spark, str(tmp_path / "events"), "time")
    for batch_id, minutes in [
        (0, []),
        (1, [0, 30]),
        (2, []),
        (3, [19, 20, 90]),
        (3, [19, 20, 90]),
    ]:
        rows = [(minute, utc_timestamp_at(minute)) for minute in minutes]
        router.route(frame("minute int, time timestamp", *rows), batch_id)
    expected = [
        (minute, "late" if minute == 19 else "on_time")
        for minute in (0, 30, 19, 20, 90)
    ]
    assert_rows(router.read("minute int, route string"), expected)


def test_interval_join_emits_each_pair_once_across_time_buckets(frame):
    timestamps = [utc_timestamp_at(minute) for minute in range(-70, 130, 10)]
    orders_df = frame("key int, ordered timestamp", *((1, ts) for ts in timestamps))
    payments_df = frame("key int, paid timestamp", *((1, ts) for ts in timestamps))
    joined_df = interval_join(
        orders_df, payments_df, "key", ("ordered", "paid"), timedelta(hours=1)
    )
    hour = timedelta(hours=1)
    assert_rows(
        joined_df,
        [(1, a, b) for a in timestamps for b in timestamps if a <= b <= a + hour],
    )


def test_kafka_records_convert_to_and_from_messages(frame):
    topic = open_topic("kafka://broker.example:9092", "events")
    assert topic == KafkaTopic("broker.example:9092", "events")
    records_df = frame(
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
        " headers array<struct<key string, value binary>>",
        (
            b"k",
            "é".encode(),
            "events",
            2,
            7,
            utc_timestamp_at(0),
            [("h", b"old"), ("h", b"new")],
        ),
        (None, None, "events", 2, 8, utc_timestamp_at(0), None),
    )
    messages_df = topic.from_records(records_df)
    assert_rows(
        messages_df,
        [
            ("events", 2, 7, BASE_TIME, "k", "é", [("h", "new")]),
            ("events", 2, 8, BASE_TIME, None, None, None),
        ],
    )
    assert_rows(
        topic.to_records(messages_df),
        [(b"k", "é".encode(), [{"key": "h", "value": b"new"}]), (None, None, None)],
    )
