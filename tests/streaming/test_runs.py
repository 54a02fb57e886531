"""Integration tests for starting, resuming and stopping streaming queries."""

import os
import signal
import threading

import pytest
from pyspark.errors import StreamingQueryException
from millrace.streaming.push import start_push_query
from millrace.streaming.runs import Run, await_queries, run_until_stopped
from millrace.streaming.topics import FolderTopic
from tests.support import assert_rows


@pytest.fixture
def continuous(run):
    return Run(run.checkpoint, every="200 milliseconds")


def test_latest_starting_offset_skips_backlog_only_on_first_run(
    spark, inbox, run, tmp_path
):
    original_conf = spark.conf.getAll
    for payload in ("before", "while stopped"):
        inbox.deliver(payload)
        messages_df = FolderTopic(inbox.path, "events").stream(spark, run, "latest")
        await_queries([run.to_files(messages_df, str(tmp_path / "out"))])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("payload"),
        [("while stopped",)],
    )
    assert spark.conf.getAll == original_conf


def test_push_query_terminates_at_row_limit(spark, inbox, continuous, tmp_path):
    inbox.deliver("1", "2")
    messages_df = FolderTopic(inbox.path, "events").stream(spark, continuous)
    query = start_push_query(messages_df, str(tmp_path / "out"), continuous, limit=3)
    inbox.deliver("3", "4")
    try:
        assert query.awaitTermination(120)
    finally:
        query.stop()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_queries_gracefully(spark, inbox, continuous, tmp_path, number):
    messages_df = FolderTopic(inbox.path, "events").stream(spark, continuous)
    query = continuous.to_files(messages_df, str(tmp_path / "out"))
    original_handler = signal.getsignal(number)
    threading.Timer(1, os.kill, (os.getpid(), number)).start()
    run_until_stopped([query])
    assert not query.isActive and query.exception() is None
    assert signal.getsignal(number) is original_handler


def test_query_failure_stops_other_queries(spark, inbox, continuous):
    def fail_batch(batch_df, batch_id):
        raise OSError("made-up outage")

    inbox.deliver("x")
    messages_df = FolderTopic(inbox.path, "events").stream(spark, continuous)
    healthy_query = continuous.stage("healthy").to_handler(messages_df, lambda *_: None)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_until_stopped(
            [
                healthy_query,
                continuous.stage("failing").to_handler(messages_df, fail_batch),
            ]
        )
    assert not healthy_query.isActive
