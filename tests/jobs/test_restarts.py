"""Tests for streaming recovery after a stop or post-write crash. Invalid payloads are synthetic."""

import json
from dataclasses import replace
from datetime import date, timedelta

import pytest

from millrace.jobs import ingestion, shop_orders
from millrace.sources.formats import read_dataset
from millrace.sources.text import stream_numbered_lines
from millrace.streaming.runs import await_queries
from millrace.streaming.topics import FolderTopic
from millrace.workspace import unique_name
from tests.support import (
    BASE_TIME,
    Inbox,
    assert_rows,
    event,
    delete_last_commit,
    read_sorted_lines,
    wait_until,
    write_files,
)

DAY = BASE_TIME.date()


def timestamp_at(minute: int):
    return BASE_TIME + timedelta(minutes=minute)


@pytest.fixture
def messages(spark, inbox, run):
    return FolderTopic(inbox.path, "events").stream(spark, run)


def test_order_payment_join_recovers_state_on_restart_and_evicts_it(
    spark, run, tmp_path
):
    orders = Inbox(tmp_path / "orders")
    payments = Inbox(tmp_path / "payments")
    joined_df = shop_orders.paid_orders(
        FolderTopic(orders.path, "orders").stream(spark, run),
        FolderTopic(payments.path, "payments").stream(spark, run),
    )
    orders.deliver('{"price": 5}', key="1", at=timestamp_at(30))
    await_queries([run.to_files(joined_df, str(tmp_path / "out"))])
    payments.deliver('{"amount": 4}', key="1", at=timestamp_at(90))
    for source in (orders, payments):
        source.deliver("{}", key=source.path, at=timestamp_at(600))
    query = run.to_files(joined_df, str(tmp_path / "out"))
    await_queries([query])

    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        [(0, 0, 0, 0, "1", timestamp_at(30), timestamp_at(90), 5.0, 4.0)],
    )
    # Evicted state rows: the order, plus the payment in each of the two time buckets it could match.
    assert query.lastProgress["stateOperators"][0]["numRowsRemoved"] == 3


def test_relay_deduplicates_redelivered_messages(spark, run, tmp_path):
    raw, processed = (
        FolderTopic(str(tmp_path / n), n).create(spark) for n in ("raw", "processed")
    )
    feed_dir = write_files(tmp_path / "feed", {"a": "1:{}\nno colon\n1:{}\n"})
    lines_df = stream_numbered_lines(spark, feed_dir)
    output_dir = f"{feed_dir}_out"
    rejects_dir = f"{feed_dir}_rejects"

    await_queries(
        shop_orders.start_order_relay(
            lines_df, raw, processed, output_dir, rejects_dir, run
        )
    )
    delete_last_commit(run.stage("copy").checkpoint)
    write_files(tmp_path / "feed", {"b": ":a:b"})
    await_queries(
        shop_orders.start_order_relay(
            lines_df, raw, processed, output_dir, rejects_dir, run
        )
    )

    assert processed.read(spark).count() == 5
    relayed_df = read_dataset(
        spark, output_dir, shop_orders.RELAYED_SCHEMA, "json"
    ).drop("file_path")
    assert_rows(relayed_df, [(1, "1", "{}"), (3, "1", "{}"), (1, "", "a:b")])
    assert [json.loads(line)["line_no"] for line in read_sorted_lines(rejects_dir)] == [
        2
    ]


def test_relay_stages_run_concurrently(spark, run, tmp_path):
    raw, processed = (
        FolderTopic(str(tmp_path / n), n).create(spark) for n in ("raw", "processed")
    )
    feed_dir = write_files(tmp_path / "feed", {".new": "1:{}"})
    processing_time_run = replace(run, every="1 second")
    lines_df = stream_numbered_lines(spark, feed_dir)
    output_dir = f"{feed_dir}_out"
    queries = shop_orders.start_order_relay(
        lines_df, raw, processed, output_dir, f"{feed_dir}_bad", processing_time_run
    )

    (tmp_path / "feed/.new").rename(tmp_path / "feed/new")
    try:
        wait_until(lambda: read_sorted_lines(output_dir))
        assert all(query.isActive for query in queries)
    finally:
        await_queries(queries, give_up=lambda: True)


@pytest.mark.parametrize("file_format", ["json", "text"])
def test_archive_writes_each_message_exactly_once(
    inbox, messages, run, tmp_path, file_format
):
    inbox.deliver("first")
    await_queries(
        [ingestion.start_archive(messages, str(tmp_path / "out"), run, file_format)]
    )
    delete_last_commit(run.checkpoint)
    inbox.deliver("second")
    await_queries(
        [ingestion.start_archive(messages, str(tmp_path / "out"), run, file_format)]
    )

    lines = read_sorted_lines(tmp_path / f"out/dt={DAY}")
    payloads = (
        [json.loads(line)["payload"] for line in lines]
        if file_format == "json"
        else lines
    )
    assert payloads == ["first", "second"]


def test_validation_routes_each_message_to_exactly_one_output(
    spark, inbox, messages, run, tmp_path
):
    output_dir = str(tmp_path / "out")
    inbox.deliver(event(0, value=2), "", event(1, id=None))
    await_queries([ingestion.start_validation(messages, output_dir, run)])
    delete_last_commit(run.checkpoint)
    await_queries([ingestion.start_validation(messages, output_dir, run)])

    assert_rows(
        ingestion.read_validated(spark, output_dir, "event").select("id", "value"),
        [("e0", 2.0)],
    )
    dead_letter_df = ingestion.read_validated(spark, output_dir, "dead_letter")
    assert_rows(
        dead_letter_df.select("msg_offset", "reason"),
        [(1, "empty"), (2, "missing_field")],
    )
