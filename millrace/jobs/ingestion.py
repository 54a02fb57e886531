"""Event topic ingestion: archiving, dead-letter routing, deduplication and late-event handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_date, when
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.json_values import quote_numbers
from millrace.functions.times import to_utc
from millrace.jobs.events import parse_events, timed_events
from millrace.jobs.inputs import event_topic
from millrace.sources.formats import read_dataset
from millrace.streaming.dedupe import deduplicate_by_arrival
from millrace.streaming.lateness import LateEventRouter
from millrace.streaming.replay import DailyReplay
from millrace.streaming.runs import Run, await_queries, create_scratch_run
from millrace.streaming.sinks import AppendFolder
from millrace.streaming.topics import parse_json_messages

EVENT_COLUMNS = [
    "partition_no",
    "msg_offset",
    "id",
    "user_id",
    "event_type",
    "event_time",
    "value",
]
ARCHIVE_SCHEMA = (
    "dt date, partition_no int, msg_offset bigint, arrived_at timestamp_ntz, msg_key string,"
    " payload string"
)
OUTCOME_SCHEMAS = {
    "event": (
        "partition_no int, msg_offset bigint, id string, user_id string, event_type string,"
        " event_time timestamp, value double"
    ),
    "dead_letter": "partition_no int, msg_offset bigint, reason string, payload string",
}


def start_archive(
    messages: DataFrame, output_path: str, run: Run, file_format: str = "parquet"
) -> StreamingQuery:
    """Append each raw message exactly once to an archive partitioned by arrival date.

    ``parquet`` and ``json`` keep all columns. ``text`` keeps only the payloads, one per line.
    """
    columns = ["partition_no", "msg_offset", "arrived_at", "msg_key", "payload"]
    archive_df = messages.select(
        to_date("arrived_at").alias("dt"),
        *(["payload"] if file_format == "text" else columns),
    )
    return run.to_files(archive_df, output_path, file_format, ["dt"])


def start_validation(messages: DataFrame, output_path: str, run: Run) -> StreamingQuery:
    """Append typed events to partition ``outcome=event`` and rejects to ``outcome=dead_letter``.

    A single query writes both, so each message is parsed once and one commit covers both outputs.
    """
    parsed = parse_events(messages)
    is_valid = col("reason").isNull()
    routed = parsed.select(
        *EVENT_COLUMNS,
        "reason",
        when(~is_valid, col("payload")).alias("payload"),
        when(is_valid, "event").otherwise("dead_letter").alias("outcome"),
    )
    return run.to_files(routed, output_path, partition_by=["outcome"])


def read_validated(spark: SparkSession, output_path: str, outcome: str) -> DataFrame:
    """Read the committed ``event`` or ``dead_letter`` output of :func:`start_validation`."""
    df = read_dataset(spark, output_path, f"{OUTCOME_SCHEMAS[outcome]}, outcome string")
    return df.filter(col("outcome") == outcome).drop("outcome")


def filter_messages_with_id(messages: DataFrame) -> DataFrame:
    """Return messages that are JSON objects with an ``id``, without validating other fields."""
    parsed = parse_json_messages(messages, "struct<id string>")
    parsed_id = col("body.id")
    raw_id = from_json(quote_numbers(col("payload")), "id string")["id"]
    may_be_number = parsed_id.rlike(r'^"?-?([\d.E-]+|Infinity)"?$')
    with_id = parsed.filter(parsed_id.isNotNull())
    with_id = with_id.withColumn("id", when(may_be_number, raw_id).otherwise(parsed_id))
    return with_id.select("id", "partition_no", "msg_offset", "arrived_at", "payload")


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event topic from its earliest offsets and return the archive."""
    scratch_dir, run = create_scratch_run(spark, "archive")
    await_queries(
        [
            start_archive(
                event_topic(data_dir).stream(spark, run), f"{scratch_dir}/archive", run
            )
        ]
    )
    return read_dataset(spark, f"{scratch_dir}/archive", ARCHIVE_SCHEMA)


def stream_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event topic and return the dead-letter messages with their rejection reasons."""
    scratch_dir, run = create_scratch_run(spark, "validation")
    await_queries(
        [
            start_validation(
                event_topic(data_dir).stream(spark, run), f"{scratch_dir}/messages", run
            )
        ]
    )
    return read_validated(spark, f"{scratch_dir}/messages", "dead_letter")


def stream_dedupe(
    spark: SparkSession, data_dir: str, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate by event ID, keeping the first message. IDs expire only with a ``state_ttl``."""
    scratch_dir, run = create_scratch_run(spark, "dedupe")
    messages = filter_messages_with_id(event_topic(data_dir).stream(spark, run))
    sink = AppendFolder(spark, f"{scratch_dir}/events")
    await_queries(
        [deduplicate_by_arrival(messages, ["id"], sink.append, run, state_ttl)]
    )
    return sink.read(messages.schema)


def stream_late_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events one arrival day at a time and label each as late or on time in ``route``."""
    scratch_dir, run = create_scratch_run(spark, "late_events")
    replay = DailyReplay.of(
        event_topic(data_dir).read(spark).drop("topic", "msg_key", "headers")
    )
    events = timed_events(replay.stream).select(EVENT_COLUMNS)
    router = LateEventRouter(spark, f"{scratch_dir}/events", "event_time")
    replay.run(lambda: [run.to_handler(events, router.route)])
    routed = router.read(
        "partition_no int, msg_offset bigint, event_time timestamp, route string"
    )
    return routed.withColumn("event_time", to_utc(col("event_time")))
