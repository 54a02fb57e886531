"""Daily per-user summaries of schema-tagged messages, enriched with the user's country.

The job writes these datasets under its output directory:

``decoded``    the required event fields, with rejects and their payloads in ``quarantined=true``
``lookup``     the summaries, keyed by day and user and updated on every batch
``summaries``  the same rows as Parquet partitioned by ``dt``
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.times import parse_instant, utc_date
from millrace.jobs.clickstream import REFRESH_EVERY, SUMMARY_KEYS
from millrace.jobs.framed_events import MESSAGE_ID_COLUMNS, event_fields
from millrace.jobs.inputs import framed_topic, schema_registry
from millrace.operators.framing import decode_messages
from millrace.sources import filesystem
from millrace.sources.formats import read_dataset
from millrace.sources.registry import Registry
from millrace.sources.tables import read_table, stream_parquet
from millrace.streaming.runs import Run, await_queries, create_scratch_run
from millrace.streaming.sinks import DatedCopy, KeyedTable

SUMMARY_SCHEMA = (
    "user_id string, dt date, country string, n_events bigint, total_value double"
)


def route_events(messages: DataFrame, registry: Registry) -> DataFrame:
    """Decode ``user_id``, UTC date ``dt`` and ``value``, flagging invalid frames ``quarantined``.

    The quarantine ``reason`` is the decode failure status, ``missing_field`` or ``bad_time``.
    """
    decoded = decode_messages(messages, registry)
    events = decoded.select(
        *MESSAGE_ID_COLUMNS, "status", "payload", *event_fields(decoded)
    )
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("user_id").isNull(), "missing_field")
        .when(col("dt").isNull(), "bad_time")
    )
    return events.withColumn("dt", utc_date(parse_instant(col("event_time")))).select(
        *MESSAGE_ID_COLUMNS,
        "user_id",
        "dt",
        "value",
        reason.alias("reason"),
        when(reason.isNotNull(), col("payload")).alias("payload"),
        reason.isNotNull().alias("quarantined"),
    )


def lookup_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the summary table under ``output_path``, keyed by day and user."""
    return KeyedTable(spark, f"{output_path}/lookup", SUMMARY_KEYS)


def start_enriched_summaries(
    messages: DataFrame,
    registry: Registry,
    profiles: DataFrame,
    output_path: str,
    run: Run,
    refresh_every: int = REFRESH_EVERY,
) -> list[StreamingQuery]:
    """Decode each frame once and maintain daily summaries, including arbitrarily late events.

    Countries are joined to each batch's updated summaries instead of its events, so a hot user
    key contributes only one row per day to the join. The date-partitioned Parquet copy is
    refreshed every ``refresh_every`` batches and at the end of a backlog run.
    """
    spark = messages.sparkSession
    routed = route_events(messages, registry)
    decoded_path = f"{output_path}/decoded"
    schema = StructType.fromDDL(SUMMARY_SCHEMA)
    lookup = lookup_table(spark, output_path)
    partitioned_copy = DatedCopy(
        lookup, f"{output_path}/summaries", "dt", refresh_every
    )
    lookup.create(schema)
    filesystem.create_directory(spark, partitioned_copy.path)

    def upsert_summaries(batch_df: DataFrame, batch_id: int) -> None:
        enriched = batch_df.join(
            profiles.select("user_id", "country"), "user_id", "left"
        )
        lookup.merge(enriched.select(schema.names), batch_id)
        partitioned_copy.refresh_if_due(enriched, batch_id)

    decode_query = run.stage("decode").to_files(
        routed, decoded_path, partition_by=["quarantined"]
    )
    queries = run.hand_over(decode_query)
    events = stream_parquet(spark, decoded_path, routed.schema).filter(
        ~col("quarantined")
    )
    summaries = events.groupBy(*SUMMARY_KEYS).agg(
        count("*").alias("n_events"), F.sum("value").alias("total_value")
    )
    queries += run.hand_over(
        run.stage("summaries").to_handler(summaries, upsert_summaries, "update")
    )
    if run.every is None:
        partitioned_copy.refresh()
    return queries


def registry_clickstream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored frames by user and day and return the date-partitioned Parquet output."""
    scratch_dir, run = create_scratch_run(spark, "enriched_summaries")
    messages = framed_topic(data_dir).stream(spark, run)
    registry = schema_registry(spark, data_dir)
    profiles = read_table(spark, data_dir, "user_profiles")
    await_queries(
        start_enriched_summaries(messages, registry, profiles, scratch_dir, run)
    )
    return read_dataset(spark, f"{scratch_dir}/summaries", SUMMARY_SCHEMA)
