"""Product view counts: per-user streaming aggregation, rankings and per-product rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.json_values import parse_json
from millrace.jobs.inputs import shop_topic
from millrace.operators.ordering import top_rows
from millrace.plans.barrier import evaluate_once
from millrace.plans.sizing import repartition_if_needed
from millrace.plans.slices import asc, desc
from millrace.sources.formats import store
from millrace.streaming.runs import Run, await_queries, create_scratch_run
from millrace.streaming.sinks import KeyedTable
from millrace.workspace import create_scratch_directory

VIEW_SCHEMA = "struct<user_id string, product string>"
VIEW_KEYS = ["user_id", "product"]


def parse_views(messages: DataFrame) -> DataFrame:
    """Parse payloads into a ``view`` struct, setting ``is_view`` if user and product are non-null."""
    parsed = evaluate_once(messages, "view", parse_json(col("payload"), VIEW_SCHEMA))
    has_required_fields = (
        col("view.user_id").isNotNull() & col("view.product").isNotNull()
    )
    return parsed.withColumn("is_view", has_required_fields)


def view_counts(messages: DataFrame) -> DataFrame:
    """Count ``views`` per user and product in a batch or streaming DataFrame."""
    views = parse_views(messages).filter("is_view").select("view.*")
    return views.groupBy(*VIEW_KEYS).agg(count("*").alias("views"))


def view_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of view counts, keyed by user and product."""
    return KeyedTable(spark, path, VIEW_KEYS)


def start_view_counts(
    messages: DataFrame, table: KeyedTable, rejects_path: str, run: Run
) -> list[StreamingQuery]:
    """Upsert view counts into ``table`` and append invalid messages to ``rejects_path``."""
    rejected = parse_views(messages).filter("NOT is_view").select(messages.columns)
    return [
        table.maintain(view_counts(messages), run.stage("counts")),
        run.stage("rejects").to_files(rejected, rejects_path),
    ]


def roll_up_views(counts: DataFrame, output_path: str) -> DataFrame:
    """Sum views per product across users, overwrite ``output_path``, and return the totals."""
    totals = counts.groupBy("product").agg(F.sum("views").alias("total"))
    return store(totals, output_path, mode="overwrite")


def _batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_counts(repartition_if_needed(shop_topic(data_dir, "views").read(spark)))


def product_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored view events as a stream and return the final counts."""
    scratch_dir, run = create_scratch_run(spark, "product_views")
    table = view_table(spark, f"{scratch_dir}/views")
    messages = shop_topic(data_dir, "views").stream(spark, run)
    await_queries(start_view_counts(messages, table, f"{scratch_dir}/rejects", run))
    return table.read()


def product_views_top_pairs(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` (user, product) pairs by view count."""
    counts = _batch_counts(spark, data_dir)
    top_pairs = top_rows(counts, [desc("views"), asc("user_id"), asc("product")], k)
    return top_pairs.withColumnRenamed("views", "total_views")


def product_views_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-user view counts, then roll them up to one total per product."""
    scratch_dir = create_scratch_directory(spark, "product_totals")
    counts = store(_batch_counts(spark, data_dir), f"{scratch_dir}/views")
    return roll_up_views(counts, f"{scratch_dir}/totals")
