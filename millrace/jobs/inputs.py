"""Input sources in the data directory that are shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans.sizing import repartition_if_needed
from millrace.sources.registry import Registry
from millrace.sources.tables import read_table, table_path
from millrace.streaming.topics import FolderTopic, Topic


def event_topic(data_dir: str) -> Topic:
    """Return the file-backed topic of JSON user events."""
    return FolderTopic(table_path(data_dir, "event_topic"), "events")


def framed_topic(data_dir: str) -> Topic:
    """Return the file-backed topic of user events encoded as schema-tagged binary messages."""
    return FolderTopic(table_path(data_dir, "framed_topic"), "framed_events", "binary")


def schema_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the registry of writer schemas for the stored frames."""
    return Registry.load(read_table(spark, data_dir, "schema_versions"))


def shop_topic(data_dir: str, name: str) -> Topic:
    """Return a file-backed shop topic by name: orders, payments, views or commits."""
    return FolderTopic(table_path(data_dir, "shop_topics"), name)


def read_landing_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read ``file_path``, ``line_no`` and ``line`` for the files in one landing folder."""
    lines = read_table(spark, data_dir, "landing_lines").filter(col("folder") == folder)
    return repartition_if_needed(lines.select("file_path", "line_no", "line"))


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``file_path``, ``line_no`` and ``line`` from the web server access logs."""
    return repartition_if_needed(read_table(spark, data_dir, "access_log"))
