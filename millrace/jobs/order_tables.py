"""Jobs for large order tables: joins, data layout, sorting, statistics and schema evolution."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.expressions import holds
from millrace.functions.times import utc_literal
from millrace.operators.edits import alter_columns
from millrace.operators.joins import colocated_join, lookup_join, salted_join
from millrace.operators.layout import estimate_bucket_count, cluster, write_bucketed
from millrace.operators.ordering import with_row_number
from millrace.operators.statistics import analyze, read_column_statistics
from millrace.plans.concurrency import run_concurrently
from millrace.plans.slices import asc, desc
from millrace.sources.catalog import register_external_table, create_scratch_database
from millrace.sources.tables import (
    read_table,
    row_location_hash,
    table_path,
    with_row_location_hash,
)
from millrace.sources.versioned import create_scratch_table
from millrace.workspace import create_scratch_directory

LINE_COLUMNS = ["l_orderkey", "l_linenumber", "l_extendedprice"]
ORDER_LINE_COLUMNS = [*LINE_COLUMNS, "o_custkey", "o_orderdate"]


def _rename_order_join_key(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed("o_orderkey", "l_orderkey")


def small_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to suppliers, without shuffling the lines if the supplier table is small."""
    lines = read_table(spark, data_dir, "lineitem").select(
        *LINE_COLUMNS, col("l_suppkey").alias("s_suppkey")
    )
    suppliers = read_table(spark, data_dir, "supplier").select(
        "s_suppkey", "s_name", "s_nationkey"
    )
    return lookup_join(lines, suppliers, "s_suppkey").select(
        *LINE_COLUMNS, *suppliers.columns
    )


def large_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to orders with a salted shuffle join, which suits one-off joins."""
    orders = _rename_order_join_key(read_table(spark, data_dir, "orders"))
    lines = with_row_location_hash(
        read_table(spark, data_dir, "lineitem").select(LINE_COLUMNS)
    )
    return salted_join(lines, orders, "l_orderkey", may_broadcast=False).select(
        ORDER_LINE_COLUMNS
    )


def bucketed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket order lines and orders by order key and join them. Later joins can reuse the tables."""
    database = create_scratch_database(spark, "bucketed")
    lines = read_table(spark, data_dir, "lineitem")
    orders = read_table(spark, data_dir, "orders")
    num_buckets = estimate_bucket_count(lines)
    write_tasks = [
        partial(
            write_bucketed,
            lines,
            f"{database}.lines",
            "l_orderkey",
            num_buckets,
            row_location_hash(),
        ),
        partial(
            write_bucketed, orders, f"{database}.orders", "o_orderkey", num_buckets
        ),
    ]
    lines, orders = run_concurrently(spark, write_tasks)
    return colocated_join(lines, _rename_order_join_key(orders), "l_orderkey").select(
        ORDER_LINE_COLUMNS
    )


def clustered_layout(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("l_shipdate", "l_quantity"),
) -> DataFrame:
    """Cluster order lines by ``columns`` and return those shipped in 1997 with 10 to 12 units."""
    path = f"{create_scratch_directory(spark, 'clustered')}/lineitem"
    filtered = cluster(spark, table_path(data_dir, "lineitem"), path, columns).filter(
        (col("l_shipdate") >= utc_literal(datetime(1997, 1, 1)))
        & (col("l_shipdate") < utc_literal(datetime(1998, 1, 1)))
        & col("l_quantity").isin(10.0, 11.0, 12.0)
    )
    return filtered.select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        "l_shipdate",
    )


def total_order_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all orders by priority, then descending price, avoiding a single-partition sort."""
    columns = ["o_orderkey", "o_orderpriority", "o_totalprice"]
    sort_keys = [asc("o_orderpriority"), desc("o_totalprice"), asc("o_orderkey")]
    orders = read_table(spark, data_dir, "orders").select(columns)
    return with_row_number(orders, [], sort_keys, "position").select(
        "position", *columns
    )


def table_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the orders as an external table, analyze it and return its column statistics."""
    table = f"{create_scratch_database(spark, 'statistics')}.orders"
    schema = read_table(spark, data_dir, "orders").schema
    register_external_table(spark, table, table_path(data_dir, "orders"), schema)
    analyze(spark, table)
    return read_column_statistics(spark, table)


def table_schema_change(
    spark: SparkSession, data_dir: str, cutover_date: datetime = datetime(1998, 1, 1)
) -> DataFrame:
    """Build an order table whose schema evolves at ``cutover_date``.

    The change adds ``o_orderpriority`` and converts ``o_custkey`` to a string.
    """
    orders = read_table(spark, data_dir, "orders")
    is_before_cutover = holds(col("o_orderdate") < utc_literal(cutover_date))
    table = create_scratch_table(spark, "orders")
    table.publish(
        orders.filter(is_before_cutover).select(
            "o_orderkey", "o_custkey", "o_totalprice"
        )
    )
    table.edit(alter_columns, {"o_custkey": "string", "o_orderpriority": "string"})
    table.insert(orders.filter(~is_before_cutover).select(table.read().columns))
    return table.read()
