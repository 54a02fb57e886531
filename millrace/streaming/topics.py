"""Topics of keyed messages, backed by a Kafka cluster or a Parquet directory.

Both backends expose ``topic``, ``partition_no``, ``msg_offset``, ``arrived_at``, ``msg_key``,
``payload`` and ``headers``, so jobs can use them interchangeably. Publishing is at-least-once:
consumers must tolerate duplicate messages with new offsets.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    reverse,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.expressions import holds
from millrace.functions.json_values import parse_json
from millrace.functions.times import to_utc
from millrace.operators.joins import lookup_join
from millrace.plans.barrier import evaluate_once
from millrace.plans.sizing import should_repartition
from millrace.sources import filesystem
from millrace.sources.commits import CommitLog
from millrace.sources.formats import write_dataset
from millrace.sources.tables import stream_parquet
from millrace.streaming.runs import Run

ARRIVAL_ORDER = ("arrived_at", "partition_no", "msg_offset")
KAFKA_PREFIX = "kafka://"
STARTING_POINTS = ("earliest", "latest")

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def create(self, spark: SparkSession) -> "Topic":
        """Initialize and return the topic so consumers can subscribe before the first publish."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently stored messages as a batch DataFrame."""

    def stream(
        self, spark: SparkSession, run: Run, starting_offsets: str = "earliest"
    ) -> DataFrame:
        """Stream the messages. ``starting_offsets`` applies only when ``run`` first starts."""

    def publish(self, messages: DataFrame, batch_id: int = 0) -> None:
        """Append a batch with ``msg_key``, ``payload`` and optional ``headers`` columns."""


def open_topic(source: str, name: str, payload_type: str = "string") -> Topic:
    """Return the topic ``name`` at ``source``, which is ``kafka://host:port`` or a path."""
    if source.startswith(KAFKA_PREFIX):
        return KafkaTopic(source.removeprefix(KAFKA_PREFIX), name, payload_type)
    return FolderTopic(source, name, payload_type)


def publish_stream(
    messages: DataFrame, topic: Topic, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Publish every micro-batch of ``messages`` to ``topic``."""
    return run.to_handler(messages, topic.publish, output_mode)


def parse_json_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Parse payloads into a ``body`` struct, dropping messages that are not JSON objects."""
    parsed_df = evaluate_once(messages, "body", parse_json(col("payload"), schema))
    return parsed_df.filter(col("body").isNotNull())


def to_json_messages(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Serialize rows to messages with JSON object keys and payloads, keeping null fields."""

    def serialize(columns: list[str]) -> Column:
        return to_json(struct(*columns), {"ignoreNullFields": "false"})

    return df.select(
        serialize(key_columns).alias("msg_key"), serialize(df.columns).alias("payload")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet at ``path``. Files without a ``topic`` column are read in full."""

    path: str
    name: str
    payload_type: str = "string"

    @property
    def _schema(self) -> str:
        return (
            "topic string, partition_no int, msg_offset bigint, arrived_at timestamp_ntz,"
            f" msg_key string, payload {self.payload_type}, headers map<string,string>"
        )

    def create(self, spark: SparkSession) -> "FolderTopic":
        filesystem.create_directory(spark, self.path)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return self._own(spark.read.schema(self._schema).parquet(self.path))

    def stream(
        self, spark: SparkSession, run: Run, starting_offsets: str = "earliest"
    ) -> DataFrame:
        messages = self._own(
            stream_parquet(spark, self.path, self._schema, run.batch_limit)
        )
        if filesystem.is_file(spark, self.path) and should_repartition(
            self.read(spark)
        ):
            messages = messages.repartition(
                spark.sparkContext.defaultParallelism, "msg_offset"
            )
        if _validate_starting_point(starting_offsets) == "earliest":
            return messages

        # Record each partition's end offset only once, so a restart does not skip more messages.
        offset_log = CommitLog(spark, f"{run.checkpoint}/skipped_{self.name}")
        if not offset_log.has(0):
            end_offsets = (
                self.read(spark)
                .groupBy("partition_no")
                .agg(F.max("msg_offset").alias("_end"))
            )
            offset_log.write(end_offsets, 0)
        end_offsets = offset_log.read([0]).select("partition_no", "_end")
        joined_df = lookup_join(messages, end_offsets, "partition_no", "left")
        return joined_df.filter(~holds(col("msg_offset") <= col("_end"))).select(
            messages.columns
        )

    def publish(self, messages: DataFrame, batch_id: int = 0) -> None:
        """Append without a shuffle: one partition per task, with offsets based on ``batch_id``."""
        row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        output_df = messages.select(
            lit(self.name).alias("topic"),
            spark_partition_id().alias("partition_no"),
            (row_index + batch_id * _ROWS_PER_TASK).alias("msg_offset"),
            to_utc(current_timestamp()).alias("arrived_at"),
            "msg_key",
            col("payload").cast(self.payload_type),
            _headers(messages).alias("headers"),
        )
        write_dataset(output_df, self.path, mode="append")

    def _own(self, messages: DataFrame) -> DataFrame:
        topic_df = messages.filter(col("topic").isNull() | (col("topic") == self.name))
        return topic_df.withColumn("topic", lit(self.name))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic on the ``servers`` brokers. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    payload_type: str = "string"

    def create(self, spark: SparkSession) -> "KafkaTopic":
        """No-op: Kafka topics are auto-created on first use or created by an administrator."""
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.load(format="kafka", **self._subscription("earliest"))
        )

    def stream(
        self, spark: SparkSession, run: Run, starting_offsets: str = "earliest"
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self._subscription(starting_offsets)
        )
        if run.batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", run.batch_limit)
        return self.from_records(reader.load())

    def publish(self, messages: DataFrame, batch_id: int = 0) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        self.to_records(messages).write.save(format="kafka", mode="append", **options)

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka source records to messages, keeping the last value per header key."""
        entries = reverse("headers")
        deduplicated_headers = F.filter(
            entries,
            lambda entry, i: array_position(entries["key"], entry["key"]) == i + 1,
        )
        return records.select(
            "topic",
            col("partition").alias("partition_no"),
            col("offset").alias("msg_offset"),
            to_utc(col("timestamp")).alias("arrived_at"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast(self.payload_type).alias("payload"),
            map_from_entries(deduplicated_headers)
            .cast("map<string,string>")
            .alias("headers"),
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        return messages.select(
            col("msg_key").cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
            map_entries(_headers(messages).cast("map<string,binary>")).alias("headers"),
        )

    def _subscription(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": _validate_starting_point(starting_offsets),
            "includeHeaders": "true",
        }


def _headers(messages: DataFrame) -> Column:
    headers = col("headers") if "headers" in messages.columns else lit(None)
    return headers.cast("map<string,string>")


def _validate_starting_point(starting_offsets: str) -> str:
    if starting_offsets not in STARTING_POINTS:
        raise ValueError(
            f"A topic is read from one of {STARTING_POINTS}, not {starting_offsets!r}"
        )
    return starting_offsets
