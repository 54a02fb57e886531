"""Encoding, decoding and schema evolution for user events in schema-tagged binary messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import parse_instant
from millrace.jobs.event_windows import FIVE_MINUTES
from millrace.jobs.events import valid_events
from millrace.jobs.inputs import event_topic, framed_topic, schema_registry
from millrace.operators.framing import (
    audit_compatibility,
    decode_json_messages,
    decode_messages,
    default_of,
    encode_messages,
    evolve_records,
    fits_schema,
    frame_json,
)
from millrace.plans.sizing import repartition_if_needed
from millrace.sources.formats import read_dataset, store, write_dataset
from millrace.sources.registry import RecordSchema, Registry
from millrace.sources.tables import read_table
from millrace.streaming.runs import Run, await_queries, create_scratch_run
from millrace.streaming.topics import FolderTopic
from millrace.workspace import create_scratch_directory

SUBJECT = "activity-value"
MESSAGE_ID_COLUMNS = ["partition_no", "msg_offset"]

# Union of the fields in all versions of the event schema.
EVENT_FIELDS = {
    "id": "string",
    "user_id": "string",
    "event_type": "string",
    "event_time": "string",
    "value": "double",
    "email": "string",
    "channel": "string",
    "quantity": "int",
}


def encode_event_frames(messages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Filter to valid JSON events that conform to ``schema`` and re-encode their payloads."""
    events = valid_events(messages).withColumn("event_time", col("event_time_text"))
    missing_fields = [
        field for field in schema.fields if field.name not in events.columns
    ]
    events = events.withColumns(
        {field.name: default_of(field) for field in missing_fields}
    )
    records = events.select(*messages.columns, *(field.name for field in schema.fields))
    return encode_messages(records.filter(fits_schema(schema)), schema)


def event_fields(decoded: DataFrame) -> list[Column]:
    """Extract event columns from ``record``, using null for fields in no registered schema."""
    field_names = decoded.schema["record"].dataType.names
    return [
        (col("record")[name] if name in field_names else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in EVENT_FIELDS.items()
    ]


def decoded_events(messages: DataFrame, registry: Registry) -> DataFrame:
    """Return each message's status and event fields, keeping the payload only if decoding fails."""
    decoded = decode_messages(messages, registry)
    is_quarantined = col("status") != "ok"
    return decoded.select(
        *MESSAGE_ID_COLUMNS,
        "status",
        "schema_id",
        *event_fields(decoded),
        when(is_quarantined, col("payload")).alias("payload"),
        is_quarantined.alias("quarantined"),
    )


def checked_json_events(messages: DataFrame, registry: Registry) -> DataFrame:
    """Decode frames with a JSON body into the same columns as :func:`decoded_events`.

    The raw payload is always kept, because a valid frame may contain fields not in its schema.
    """
    decoded = decode_json_messages(messages, registry)
    fields = event_fields(decoded)
    is_quarantined = (col("status") != "ok").alias("quarantined")
    return decoded.select(
        *MESSAGE_ID_COLUMNS, "status", "schema_id", *fields, "payload", is_quarantined
    )


def start_decoding(
    messages: DataFrame,
    registry: Registry,
    output_path: str,
    run: Run,
    json_body: bool = False,
) -> StreamingQuery:
    """Decode a stream to ``output_path``, routing invalid messages to ``quarantined=true``."""
    decode = checked_json_events if json_body else decoded_events
    return run.to_files(
        decode(messages, registry), output_path, partition_by=["quarantined"]
    )


def framed_messages_encode(
    spark: SparkSession, data_dir: str, version_no: int = 1
) -> DataFrame:
    """Encode events to a file-backed topic, preserving offsets, and return the frames as hex."""
    schema = schema_registry(spark, data_dir).version(SUBJECT, version_no)
    frames = encode_event_frames(
        repartition_if_needed(event_topic(data_dir).read(spark)), schema
    )
    stored = store(frames, f"{create_scratch_directory(spark, 'frames')}/topic")
    return stored.select(*MESSAGE_ID_COLUMNS, F.hex("payload").alias("frame_hex"))


def framed_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored frame with its writer schema, quarantining invalid frames."""
    messages = repartition_if_needed(framed_topic(data_dir).read(spark))
    decoded = decoded_events(messages, schema_registry(spark, data_dir))
    path = f"{create_scratch_directory(spark, 'decoded')}/events"
    return store(decoded, path, partition_by=["quarantined"]).drop(
        "payload", "quarantined"
    )


def json_frames_exchange(
    spark: SparkSession, data_dir: str, version_no: int = 2
) -> DataFrame:
    """Round-trip the event topic through frames with a JSON body and return the decoded rows."""
    registry = schema_registry(spark, data_dir)
    scratch_dir = create_scratch_directory(spark, "json_frames")
    schema = registry.version(SUBJECT, version_no)
    topic = FolderTopic(f"{scratch_dir}/topic", "json_frames", "binary")
    messages = repartition_if_needed(event_topic(data_dir).read(spark)).drop("topic")
    write_dataset(frame_json(messages, schema.schema_id), topic.path)

    decoded = checked_json_events(topic.read(spark), registry)
    stored = store(decoded, f"{scratch_dir}/events", partition_by=["quarantined"])
    field_names = [field.name for field in schema.fields]
    return stored.select(
        *MESSAGE_ID_COLUMNS, F.hex("payload").alias("frame_hex"), "status", *field_names
    )


def framed_records_evolve(
    spark: SparkSession, data_dir: str, reader_version: int = 4
) -> DataFrame:
    """Decode stored frames of all versions and resolve them to the ``reader_version`` schema."""
    registry = schema_registry(spark, data_dir)
    messages = repartition_if_needed(framed_topic(data_dir).read(spark)).select(
        *MESSAGE_ID_COLUMNS, "payload"
    )
    reader_schema = registry.version(SUBJECT, reader_version)
    return evolve_records(decode_messages(messages, registry), registry, reader_schema)


def framed_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream frames of all versions and count events by type in each closed five-minute window."""
    scratch_dir, run = create_scratch_run(spark, "framed_counts")
    messages = framed_topic(data_dir).stream(spark, run)
    events = decode_messages(messages, schema_registry(spark, data_dir)).select(
        "record.event_type", parse_instant(col("record.event_time")).alias("event_time")
    )
    counts = FIVE_MINUTES.count(
        events.dropna(subset="event_time"), "event_time", ["event_type"]
    )
    await_queries([run.to_files(counts, f"{scratch_dir}/counts")])
    return read_dataset(spark, f"{scratch_dir}/counts", counts.schema)


def schema_compatibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incompatible fields and affected frame count for each possible schema change."""
    versions = read_table(spark, data_dir, "schema_versions")
    return audit_compatibility(framed_topic(data_dir).read(spark), versions)
