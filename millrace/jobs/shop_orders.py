"""Streaming queries over a shop's order and payment topics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    from_json,
    lit,
    map_from_arrays,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.json_values import json_integer, json_number
from millrace.functions.text import split_once
from millrace.functions.times import to_instant, to_utc
from millrace.jobs.inputs import shop_topic
from millrace.sources.formats import read_dataset
from millrace.sources.tables import stream_table
from millrace.streaming.dedupe import deduplicate_messages
from millrace.streaming.joins import DEFAULT_WATERMARK, interval_join
from millrace.streaming.push import start_push_query
from millrace.streaming.replay import DailyReplay
from millrace.streaming.runs import Run, await_queries, create_scratch_run
from millrace.streaming.sinks import KeyedTable
from millrace.streaming.topics import (
    FolderTopic,
    Topic,
    to_json_messages,
    parse_json_messages,
    publish_stream,
)
from millrace.streaming.windows import Windows

ORDER_SCHEMA = "struct<order_id variant, item string, price variant>"
ORDER_COLUMNS = ["partition_no", "msg_offset", "order_id", "item", "price"]
PAYMENT_SCHEMA = "struct<amount variant>"
ITEM_CHANGE_SCHEMA = (
    "batch_no bigint, item string, order_count bigint, avg_price double"
)
RELAYED_SCHEMA = "file_path string, line_no bigint, msg_key string, payload string"
PAYMENT_DEADLINE = timedelta(hours=1)


def typed_orders(messages: DataFrame) -> DataFrame:
    """Add parsed ``order_id``, ``item`` and ``price`` columns. Type mismatches yield null."""
    fields = {
        "order_id": json_integer(col("body.order_id")),
        "item": col("body.item"),
        "price": json_number(col("body.price")),
    }
    return parse_json_messages(messages, ORDER_SCHEMA).withColumns(fields).drop("body")


def orders_by_item(messages: DataFrame) -> DataFrame:
    """Compute order count and average price per item. Input is append-only (no retractions)."""
    grouped = typed_orders(messages).filter(col("item").isNotNull()).groupBy("item")
    return grouped.agg(count("*").alias("order_count"), avg("price").alias("avg_price"))


def start_item_changelog(
    messages: DataFrame, changelog_topic: Topic, run: Run
) -> StreamingQuery:
    """Publish updated item aggregates, keyed by item, after each micro-batch."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.withColumn("batch_no", lit(batch_id))
        changelog_topic.publish(to_json_messages(updates, ["item"]), batch_id)

    return run.to_handler(orders_by_item(messages), publish_batch, "update")


def paid_orders(
    orders: DataFrame,
    payments: DataFrame,
    max_delay: timedelta = PAYMENT_DEADLINE,
    watermark: str = DEFAULT_WATERMARK,
) -> DataFrame:
    """Join each order to all payments with the same key that arrive at most ``max_delay`` later.

    ``watermark`` is the maximum lag allowed between a topic's partitions as they are consumed.
    """

    def prepare_join_input(
        messages: DataFrame, prefix: str, time_column: str, amount_expr: Column
    ) -> DataFrame:
        return messages.select(
            col("partition_no").alias(f"{prefix}_partition"),
            col("msg_offset").alias(f"{prefix}_offset"),
            col("msg_key").alias("order_key"),
            to_instant(col("arrived_at")).alias(time_column),
            amount_expr,
        )

    amount = json_number(col("body.amount")).alias("amount")
    joined = interval_join(
        prepare_join_input(typed_orders(orders), "order", "ordered_at", col("price")),
        prepare_join_input(
            parse_json_messages(payments, PAYMENT_SCHEMA), "payment", "paid_at", amount
        ),
        "order_key",
        ("ordered_at", "paid_at"),
        max_delay,
        watermark,
    )
    return joined.select(
        "order_partition",
        "order_offset",
        "payment_partition",
        "payment_offset",
        "order_key",
        to_utc(col("ordered_at")).alias("ordered_at"),
        to_utc(col("paid_at")).alias("paid_at"),
        "price",
        "amount",
    )


def start_order_relay(
    lines: DataFrame,
    raw_topic: Topic,
    processed_topic: Topic,
    output_path: str,
    rejects_path: str,
    run: Run,
    dedup_retention: str | None = None,
) -> list[StreamingQuery]:
    """Relay ``key:payload`` lines through two topics into JSON files at ``output_path``.

    Publishing is at-least-once, so each message carries its source file and line number in its
    headers, and the last stage deduplicates on them. Deduplication state is kept indefinitely
    unless ``dedup_retention`` is set. Lines without a colon are written to ``rejects_path``.
    """
    spark = lines.sparkSession
    lineage_columns = ["file_path", "line_no"]
    key, payload = split_once(col("line"), ":")
    headers = map_from_arrays(
        lit(lineage_columns), array("file_path", col("line_no").cast("string"))
    )
    accepted = lines.filter(key.isNotNull()).select(
        key.alias("msg_key"), payload.alias("payload"), headers.alias("headers")
    )
    rejected = lines.filter(key.isNull()).select(*lineage_columns, "line")
    ingest_queries = run.hand_over(
        publish_stream(accepted, raw_topic, run.stage("pick_up")),
        run.stage("rejects").to_files(rejected, rejects_path, "json"),
    )

    copy_stage = run.stage("copy")
    sink_stage = run.stage("sink")
    copy_queries = run.hand_over(
        publish_stream(raw_topic.stream(spark, copy_stage), processed_topic, copy_stage)
    )
    delivered = processed_topic.stream(spark, sink_stage).select(
        col("headers.file_path").alias("file_path"),
        col("headers.line_no").cast("bigint").alias("line_no"),
        "msg_key",
        "payload",
        "arrived_at",
    )
    deduplicated = deduplicate_messages(
        delivered, lineage_columns, dedup_retention
    ).drop("arrived_at")
    return [
        *ingest_queries,
        *copy_queries,
        sink_stage.to_files(deduplicated, output_path, "json"),
    ]


def stream_typed_orders(
    spark: SparkSession, data_dir: str, where: str = "true", limit: int | None = None
) -> DataFrame:
    """Register typed orders as a temp view and return a push query's rows matching ``where``."""
    scratch_dir, run = create_scratch_run(spark, "typed_orders")
    orders = typed_orders(shop_topic(data_dir, "orders").stream(spark, run)).select(
        ORDER_COLUMNS
    )
    orders.createOrReplaceTempView("typed_orders")
    filtered = spark.table("typed_orders").filter(where)
    await_queries([start_push_query(filtered, f"{scratch_dir}/orders", run, limit)])
    return read_dataset(spark, f"{scratch_dir}/orders", orders.schema)


def orders_by_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored orders into a per-item aggregate table and return its final state."""
    scratch_dir, run = create_scratch_run(spark, "orders_by_item")
    table = KeyedTable(spark, f"{scratch_dir}/items", ["item"], view="orders_by_item")
    await_queries(
        [
            table.maintain(
                orders_by_item(shop_topic(data_dir, "orders").stream(spark, run)), run
            )
        ]
    )
    return spark.table(table.view)


def orders_per_window_stream(
    spark: SparkSession, data_dir: str, window_duration: str = "1 hour"
) -> DataFrame:
    """Count orders per item in tumbling arrival-time windows, emitting each when it closes."""
    scratch_dir, run = create_scratch_run(spark, "order_windows")
    orders = typed_orders(shop_topic(data_dir, "orders").stream(spark, run)).dropna(
        subset="item"
    )
    timestamped = orders.withColumn("ordered_at", to_instant(col("arrived_at")))
    counts = Windows(window_duration).count(timestamped, "ordered_at", ["item"])
    await_queries([run.to_files(counts, f"{scratch_dir}/counts")])
    return read_dataset(spark, f"{scratch_dir}/counts", counts.schema)


def orders_by_item_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders in daily batches and return the changelog a subscriber receives.

    There is one row per batch and updated item; an item's latest row is its current state.
    """
    scratch_dir, run = create_scratch_run(spark, "item_changelog")
    changelog_topic = FolderTopic(f"{scratch_dir}/changes", "orders_by_item").create(
        spark
    )
    replay = DailyReplay.of(shop_topic(data_dir, "orders").read(spark))
    replay.run(lambda: [start_item_changelog(replay.stream, changelog_topic, run)])
    changes = changelog_topic.read(spark).withColumn(
        "change", from_json("payload", ITEM_CHANGE_SCHEMA)
    )
    return changes.select("change.*").dropDuplicates(["batch_no", "item"])


def stream_order_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-hour interval join of the order and payment streams and return the joined rows."""
    scratch_dir, run = create_scratch_run(spark, "paid_orders")
    joined = paid_orders(
        shop_topic(data_dir, "orders").stream(spark, run),
        shop_topic(data_dir, "payments").stream(spark, run),
    )
    await_queries([run.to_files(joined, f"{scratch_dir}/pairs")])
    return read_dataset(spark, f"{scratch_dir}/pairs", joined.schema)


def order_file_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay order files from the landing zone and return the records written to the JSON sink."""
    scratch_dir, run = create_scratch_run(spark, "order_relay")
    lines = stream_table(spark, data_dir, "landing_lines").filter(
        col("folder") == "order_feed"
    )
    raw_topic = FolderTopic(f"{scratch_dir}/raw", "raw_orders").create(spark)
    processed_topic = FolderTopic(
        f"{scratch_dir}/processed", "processed_orders"
    ).create(spark)
    await_queries(
        start_order_relay(
            lines,
            raw_topic,
            processed_topic,
            f"{scratch_dir}/orders",
            f"{scratch_dir}/rejects",
            run,
        )
    )
    return read_dataset(spark, f"{scratch_dir}/orders", RELAYED_SCHEMA, "json")
