"""Batch jobs on raw Parquet events: star schema, compaction, daily partitions and user journeys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    first,
    month,
    raise_error,
    to_date,
    when,
    year,
)

from millrace.functions.keys import surrogate_key
from millrace.operators.joins import lookup_join
from millrace.operators.layout import CompactionResult, compact, write_sized
from millrace.operators.ordering import first_per_key, with_next
from millrace.operators.statistics import analyze, analyze_partition
from millrace.plans.concurrency import run_concurrently
from millrace.plans.slices import asc
from millrace.sources.catalog import (
    append_to_table,
    register_external_table,
    create_scratch_database,
)
from millrace.sources.connectors import Connector
from millrace.sources.formats import overwrite_partitions, write_dataset
from millrace.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    row_location_hash,
    table_path,
    with_row_location_hash,
)
from millrace.workspace import create_scratch_directory

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value"]
FACTS = "fact_events"
# Maps each dimension table to its (surrogate key, natural key) columns.
DIMENSIONS = {
    "dim_user": ("user_key", "user_id"),
    "dim_event_type": ("type_key", "event_type"),
}
_DATE_PARTS = {"year": year, "month": month, "day": dayofmonth}


def date_parts(names: Sequence[str]) -> list[Column]:
    """Extract the named date parts of ``ts`` as partition columns."""
    return [_DATE_PARTS[name]("ts").alias(name) for name in names]


def build_star_schema(
    spark: SparkSession, source: str, output_dir: str, database: str
) -> None:
    """Rebuild the dimension tables and the day-partitioned ``fact_events`` from raw Parquet.

    Surrogate keys are hashes of the natural keys, so they need no dimension lookup and are
    stable across runs. A hash collision, unlikely below billions of members, fails the build.
    """
    events = spark.read.schema(TABLE_SCHEMAS["events"]).parquet(source)
    keys = {
        key: surrogate_key(col(column)).alias(key)
        for key, column in DIMENSIONS.values()
    }

    def build_dimension(table: str) -> None:
        (key, column), path = DIMENSIONS[table], f"{output_dir}/{table}"
        collision_error = raise_error(f"Two values of {column} have the same key")
        member = (
            when(count("*") > 1, collision_error).otherwise(first(column)).alias(column)
        )
        members = events.select(keys[key], column).distinct().groupBy(key).agg(member)
        write_dataset(members, path, mode="overwrite")
        register_external_table(spark, f"{database}.{table}", path, members.schema)

    def build_facts() -> None:
        partition_cols = list(_DATE_PARTS)
        path = f"{output_dir}/{FACTS}"
        facts = events.select(
            "event_id", "ts", *keys.values(), "value", *date_parts(partition_cols)
        )
        written = write_sized(
            facts, path, partition_cols, spread_by=row_location_hash()
        )
        register_external_table(
            spark, f"{database}.{FACTS}", path, written.schema, partition_cols
        )

    run_concurrently(
        spark, [build_facts, *(partial(build_dimension, table) for table in DIMENSIONS)]
    )
    analyze(spark, *(f"{database}.{table}" for table in (FACTS, *DIMENSIONS)))


def read_star_schema(spark: SparkSession, database: str) -> DataFrame:
    """Read the fact table and join it to both dimension tables."""
    df = spark.table(f"{database}.{FACTS}")
    for table, (key, _) in DIMENSIONS.items():
        df = lookup_join(df, spark.table(f"{database}.{table}"), key)
    return df.select(
        *EVENT_COLUMNS, *_DATE_PARTS, *(key for key, _ in DIMENSIONS.values())
    )


def compact_events(spark: SparkSession, source: str, target: str) -> CompactionResult:
    """Compact small event files, partitioning the output by year and month."""
    return compact(spark, source, target, date_parts(["year", "month"]))


def _rebalance_by_date(events: DataFrame) -> DataFrame:
    """Add the event date as ``dt`` and rebalance on it to avoid writing many small files."""
    return events.withColumn("dt", to_date("ts").cast("string")).hint("rebalance", "dt")


def publish_daily_table(events: DataFrame, path: str, table: str) -> DataFrame:
    """Write ``events`` to ``path`` partitioned by day and register the external ``table``."""
    rebalanced = _rebalance_by_date(events)
    write_dataset(rebalanced, path, partition_by=["dt"])
    return register_external_table(
        events.sparkSession, table, path, rebalanced.schema, ["dt"]
    )


def overwrite_daily_partitions(events: DataFrame, path: str, table: str) -> DataFrame:
    """Overwrite the daily partitions present in ``events``, leaving all others unchanged."""
    rebalanced = _rebalance_by_date(events)
    overwrite_partitions(rebalanced, path, ["dt"])
    return register_external_table(
        events.sparkSession, table, path, rebalanced.schema, ["dt"]
    )


def append_and_analyze_events(
    events: DataFrame, table: str, day: str | None = None
) -> None:
    """Append ``events`` to a catalog table partitioned by ``dt`` and compute its statistics.

    If ``day`` is given (e.g. ``2025-03-01``), only that partition is appended to and analyzed.
    """
    rebalanced = _rebalance_by_date(events)
    partition_spec = {"dt": day} if day else {}
    append_to_table(
        rebalanced.filter(col("dt") == day) if day else rebalanced, table, ["dt"]
    )
    analyze_partition(events.sparkSession, table, **partition_spec)


def events_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the raw events and return the denormalized rows."""
    database = create_scratch_database(spark, "star")
    output_dir = create_scratch_directory(spark, "star")
    build_star_schema(spark, table_path(data_dir, "events"), output_dir, database)
    return read_star_schema(spark, database)


def partitioned_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per day after overwriting the latest daily partition."""
    events = read_table(spark, data_dir, "events")
    path = f"{create_scratch_directory(spark, 'daily_events')}/events"
    table = f"{create_scratch_database(spark, 'lake')}.events"
    publish_daily_table(events, path, table)

    latest_day = events.agg(to_date(F.max("ts")).cast("timestamp_ntz")).scalar()
    table_df = overwrite_daily_partitions(
        events.filter(col("ts") >= latest_day), path, table
    )
    return table_df.groupBy("dt").agg(
        count("*").alias("n_events"), count_distinct("user_id").alias("n_users")
    )


def connector_copy(
    spark: SparkSession, data_dir: str, target: Connector | None = None
) -> DataFrame:
    """Copy the events to ``target`` (ORC in scratch space by default) and read them back."""
    target = target or Connector(
        "orc", f"{create_scratch_directory(spark, 'connector')}/events"
    )
    target.write(Connector("parquet", table_path(data_dir, "events")).read(spark))
    return target.read(spark)


def first_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest event record. Null user IDs are treated as a single user."""
    events = read_table(spark, data_dir, "events")
    sort_keys = [asc("ts"), asc("event_id"), asc("event_type"), asc("value")]
    first_events = first_per_key(events, ["user_id"], sort_keys)
    return first_events.select("user_id", "event_id", "ts", "event_type", "value")


def next_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the timestamp and type of the same user's next event."""
    events = read_table(spark, data_dir, "events").select(
        "user_id", "event_id", "ts", "event_type"
    )
    valid = with_row_location_hash(events).filter(
        col("user_id").isNotNull() & col("ts").isNotNull()
    )
    sort_keys = [asc("ts"), asc("event_id"), asc("event_type"), asc("_address")]
    lead_columns = {"next_ts": "ts", "next_event_type": "event_type"}
    return with_next(valid, ["user_id"], sort_keys, lead_columns).drop("_address")
