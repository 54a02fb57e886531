"""CLI commands for streaming jobs. A ``source`` is ``kafka://host:port`` or a directory."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs import (
    clickstream,
    event_windows,
    framed_clickstream,
    framed_events,
    ingestion,
    product_views,
    profile_history,
    shop_orders,
    web_logs,
)
from millrace.jobs.current_orders import CurrentOrders
from millrace.jobs.events import timed_events
from millrace.operators.framing import frame_json
from millrace.sources.registry import Registry
from millrace.sources.relational import Database, LookupTable
from millrace.sources.tables import TABLE_SCHEMAS, stream_parquet
from millrace.sources.text import stream_lines, stream_numbered_lines
from millrace.streaming.dedupe import deduplicate_by_arrival
from millrace.streaming.joins import DEFAULT_WATERMARK
from millrace.streaming.lateness import LateEventRouter
from millrace.streaming.push import start_push_query
from millrace.streaming.runs import Run
from millrace.streaming.sinks import AppendFolder, KeyedTable
from millrace.streaming.topics import Topic, open_topic, publish_stream
from millrace.streaming.windows import Windows

Queries = list[StreamingQuery]


def window_counts(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    topic: str = "events",
    window: str = "5 minutes",
    slide: str | None = None,
    watermark: str = "10 minutes",
    starting: str = "earliest",
) -> Queries:
    """Append event counts per type and closed window to Parquet. Rejects go to OUTPUT_rejects."""
    messages = open_topic(source, topic).stream(spark, run, starting)
    windows = Windows(window, slide, watermark)
    return event_windows.start_window_counts(
        messages, output, _rejects(output), run, windows
    )


def country_counts(
    spark: SparkSession,
    source: str,
    profiles: str,
    output: str,
    jdbc_url: str,
    table: str,
    run: Run,
    topic: str = "events",
    registry: str | None = None,
) -> Queries:
    """Write event counts per window, type and user country to Parquet and a JDBC table."""
    event_topic, schema_registry = _open_events(spark, source, topic, registry)
    profiles_df = spark.read.parquet(profiles)
    database = Database(jdbc_url)
    start_query = event_windows.start_country_counts
    return [
        start_query(
            event_topic,
            profiles_df,
            output,
            database,
            table,
            run,
            registry=schema_registry,
        )
    ]


def daily_summaries(
    spark: SparkSession,
    source: str,
    output: str,
    jdbc_url: str,
    table: str,
    run: Run,
    topic: str = "events",
    registry: str | None = None,
    refresh_every: int = clickstream.REFRESH_EVERY,
) -> Queries:
    """Maintain daily summaries per user in date-partitioned Parquet and a JDBC table."""
    event_topic, schema_registry = _open_events(spark, source, topic, registry)
    return clickstream.start_daily_summaries(
        event_topic.stream(spark, run),
        output,
        Database(jdbc_url),
        table,
        run,
        schema_registry,
        refresh_every,
    )


def enriched_summaries(
    spark: SparkSession,
    source: str,
    registry: str,
    profiles: str,
    output: str,
    run: Run,
    topic: str = "framed_events",
    refresh_every: int = clickstream.REFRESH_EVERY,
) -> Queries:
    """Summarise framed events by user and day, add country, and write Parquet and a keyed table."""
    event_topic, schema_registry = _open_events(spark, source, topic, registry)
    return framed_clickstream.start_enriched_summaries(
        event_topic.stream(spark, run),
        schema_registry,
        spark.read.parquet(profiles),
        output,
        run,
        refresh_every,
    )


def publish_totals(
    spark: SparkSession,
    source: str,
    target: str,
    jdbc_url: str,
    table: str,
    run: Run,
    topic: str = "events",
    target_topic: str = "event_totals",
) -> Queries:
    """Publish running daily totals to a topic, and write that topic to a JDBC table."""
    messages = open_topic(source, topic).stream(spark, run)
    totals_topic = open_topic(target, target_topic).create(spark)
    lookup_table = LookupTable(Database(jdbc_url), table, clickstream.TOTAL_KEYS)
    return clickstream.start_total_publishing(messages, totals_topic, lookup_table, run)


def user_states(
    spark: SparkSession, source: str, table: str, run: Run, topic: str = "events"
) -> Queries:
    """Upsert each user's latest event and running count into a path-based keyed table."""
    states = clickstream.user_states(open_topic(source, topic).stream(spark, run))
    return [KeyedTable(spark, table, ["user_id"]).maintain(states, run)]


def archive(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    topic: str = "events",
    file_format: str = "parquet",
) -> Queries:
    """Archive a topic's raw messages as parquet, json or text, partitioned by arrival date."""
    messages = open_topic(source, topic).stream(spark, run)
    return [ingestion.start_archive(messages, output, run, file_format)]


def validate_events(
    spark: SparkSession, source: str, output: str, run: Run, topic: str = "events"
) -> Queries:
    """Split a topic into typed events and dead-letter records with a rejection reason."""
    messages = open_topic(source, topic).stream(spark, run)
    return [ingestion.start_validation(messages, output, run)]


def dedupe_events(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    topic: str = "events",
    horizon: str | None = None,
) -> Queries:
    """Deduplicate by event id and append the first message. Ids expire after the horizon if set."""
    messages = ingestion.filter_messages_with_id(
        open_topic(source, topic).stream(spark, run)
    )
    sink = AppendFolder(spark, output).append
    return [deduplicate_by_arrival(messages, ["id"], sink, run, horizon)]


def route_late_events(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    topic: str = "events",
    delay_minutes: float = 10,
) -> Queries:
    """Route events to an on-time table or a late table, based on the watermark."""
    events = timed_events(open_topic(source, topic).stream(spark, run))
    router = LateEventRouter(
        spark, output, "event_time", timedelta(minutes=delay_minutes)
    )
    return [run.to_handler(events.select(ingestion.EVENT_COLUMNS), router.route)]


def encode_events(
    spark: SparkSession,
    source: str,
    registry: str,
    target: str,
    run: Run,
    topic: str = "events",
    target_topic: str = "framed_events",
    version: int = 1,
    json_body: bool = False,
) -> Queries:
    """Publish valid JSON events as schema-tagged Avro, or all messages with their JSON payloads."""
    schema = Registry.load(spark.read.parquet(registry)).version(
        framed_events.SUBJECT, version
    )
    messages = open_topic(source, topic).stream(spark, run)
    if json_body:
        frames = frame_json(messages, schema.schema_id)
    else:
        frames = framed_events.encode_event_frames(messages, schema)
    return [publish_stream(frames, open_topic(target, target_topic, "binary"), run)]


def decode_frames(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    run: Run,
    topic: str = "framed_events",
    json_body: bool = False,
) -> Queries:
    """Decode schema-tagged events with an Avro or JSON payload, quarantining malformed records."""
    messages = open_topic(source, topic, "binary").stream(spark, run)
    schema_registry = Registry.load(spark.read.parquet(registry))
    return [
        framed_events.start_decoding(messages, schema_registry, output, run, json_body)
    ]


def count_views(
    spark: SparkSession, source: str, table: str, run: Run, topic: str = "views"
) -> Queries:
    """Maintain view counts per user and product in a path-based keyed table."""
    messages = open_topic(source, topic).stream(spark, run)
    counts_table = product_views.view_table(spark, table)
    return product_views.start_view_counts(messages, counts_table, _rejects(table), run)


def push_orders(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    topic: str = "orders",
    where: str = "true",
    limit: int = 0,
) -> Queries:
    """Append the typed orders that match a filter, stopping at an optional row limit."""
    orders = shop_orders.typed_orders(open_topic(source, topic).stream(spark, run))
    filtered_orders = orders.filter(where).select(shop_orders.ORDER_COLUMNS)
    return [start_push_query(filtered_orders, output, run, limit or None)]


def orders_by_item(
    spark: SparkSession, source: str, table: str, run: Run, topic: str = "orders"
) -> Queries:
    """Upsert the order count and average price per item into a path-based keyed table."""
    totals = shop_orders.orders_by_item(open_topic(source, topic).stream(spark, run))
    return [KeyedTable(spark, table, ["item"]).maintain(totals, run)]


def current_orders(
    spark: SparkSession, source: str, table: str, run: Run, topic: str = "orders"
) -> Queries:
    """Maintain totals per item in a path-based table, retracting amended and cancelled orders."""
    return [
        CurrentOrders(spark, table).maintain(
            open_topic(source, topic).stream(spark, run), run
        )
    ]


def publish_item_changes(
    spark: SparkSession,
    source: str,
    target: str,
    run: Run,
    topic: str = "orders",
    target_topic: str = "orders_by_item",
) -> Queries:
    """Publish an item's updated order totals to a topic whenever they change."""
    messages = open_topic(source, topic).stream(spark, run)
    return [
        shop_orders.start_item_changelog(
            messages, open_topic(target, target_topic), run
        )
    ]


def match_payments(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    within_minutes: float = 60,
    watermark: str = DEFAULT_WATERMARK,
) -> Queries:
    """Join orders to payments that follow within a time limit, and append the result."""
    orders, payments = (
        open_topic(source, t).stream(spark, run) for t in ("orders", "payments")
    )
    joined_df = shop_orders.paid_orders(
        orders, payments, timedelta(minutes=within_minutes), watermark
    )
    return [run.to_files(joined_df, output)]


def relay_orders(
    spark: SparkSession,
    feed: str,
    raw: str,
    processed: str,
    output: str,
    run: Run,
    horizon: str | None = None,
) -> Queries:
    """Stream new key:payload files through the raw and processed topics into JSON files."""
    return shop_orders.start_order_relay(
        stream_numbered_lines(spark, feed),
        open_topic(raw, "raw_orders").create(spark),
        open_topic(processed, "processed_orders").create(spark),
        output,
        _rejects(output),
        run,
        horizon,
    )


def replicate_profiles(
    spark: SparkSession, writes: str, table: str, run: Run
) -> Queries:
    """Stream a Parquet changelog and merge it into the path-based keyed profile table."""
    changelog = stream_parquet(spark, writes, TABLE_SCHEMAS["row_writes"])
    changes = profile_history.profile_log(changelog)
    replica = profile_history.replica_table(spark, table)
    return [replica.maintain(profile_history.replica_rows(changes), run, "append")]


def watch_logs(spark: SparkSession, logs: str, table: str, run: Run) -> Queries:
    """Stream new logs, upserting request and error counts per client into a keyed table path."""
    activity = web_logs.client_activity(stream_lines(spark, logs))
    return [KeyedTable(spark, table, ["ip"]).maintain(activity, run)]


def _open_events(
    spark: SparkSession, source: str, topic: str, registry: str | None
) -> tuple[Topic, Registry | None]:
    """Open a JSON event topic, or an Avro topic and its schema registry if ``registry`` is set."""
    if registry is None:
        return open_topic(source, topic), None
    return open_topic(source, topic, "binary"), Registry.load(
        spark.read.parquet(registry)
    )


def _rejects(output: str) -> str:
    return f"{output.rstrip('/')}_rejects"


COMMANDS = (
    window_counts,
    country_counts,
    daily_summaries,
    enriched_summaries,
    publish_totals,
    user_states,
    archive,
    validate_events,
    dedupe_events,
    route_late_events,
    encode_events,
    decode_frames,
    count_views,
    push_orders,
    orders_by_item,
    current_orders,
    publish_item_changes,
    match_payments,
    relay_orders,
    replicate_profiles,
    watch_logs,
)
