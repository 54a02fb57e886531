"""Input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from millrace.sources import filesystem

_MESSAGE_FIELDS = (
    "partition_no int, msg_offset bigint, arrived_at timestamp_ntz, msg_key string"
)

# The columns that the jobs read from each table. Timestamps are in UTC.
TABLE_SCHEMAS = {
    "access_log": "file_path string, line_no bigint, line string",
    "blog_posts": (
        "post_id string, user_id string, posted_at timestamp_ntz, title string, content string,"
        " tags array<string>, embedding array<float>, sentiment string"
    ),
    "documents": "doc_id bigint, text string",
    "event_topic": f"{_MESSAGE_FIELDS}, payload string",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
        " props string"
    ),
    "file_snapshots": (
        "snapshot_name string, file_path string, size_bytes bigint, replication int,"
        " modified_at timestamp_ntz, checksum string"
    ),
    "filing_files": "file_path string, kind string, content string",
    "framed_topic": f"{_MESSAGE_FIELDS}, payload binary",
    "landing_lines": "folder string, file_path string, line_no bigint, line string",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,"
        " l_quantity double, l_extendedprice double, l_discount double, l_tax double,"
        " l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
        " o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "part": "p_partkey bigint, p_name string, p_brand string, p_retailprice double",
    "row_writes": (
        "write_id bigint, target string, op string, written_at timestamp_ntz, user_id string,"
        " group_id bigint, set_columns array<string>, username string, email string, age int,"
        " group_name string, delta bigint, ttl_seconds int"
    ),
    "schema_versions": "schema_id bigint, subject string, version_no int, definition string",
    "shop_topics": f"topic string, {_MESSAGE_FIELDS}, payload string",
    "stock_prices": "ticker string, variable_name string, trade_date date, value double",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int",
    "user_profiles": (
        "user_id string, username string, email string, age int, country string,"
        " hobbies array<string>, tags array<string>, metadata map<string,string>,"
        " addr struct<street string, city string, zip int>,"
        " phones array<struct<kind string, digits string>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a stream, starting with all existing data."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, a glob pattern or a single file path."""
    if filesystem.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        directory, _, file_name = path.rpartition("/")
        path = f"{directory or '.'}/{{{filesystem.escape_glob(file_name)}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def row_location_hash() -> Column:
    """Return a hash of a Parquet row's file path and row index.

    The hash distinguishes exact duplicates so they can be distributed across tasks. Unlike a
    random salt, it is deterministic across task retries.
    """
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def with_row_location_hash(df: DataFrame) -> DataFrame:
    """Add :func:`row_location_hash` as ``_address`` to a DataFrame read from Parquet."""
    return df.withColumn("_address", row_location_hash())
