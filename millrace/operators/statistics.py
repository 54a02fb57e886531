"""Compute and read the table and column statistics stored in the catalog for the optimizer."""

import re
from datetime import datetime, timezone
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from millrace.plans.concurrency import run_concurrently
from millrace.session import overridden
from millrace.sources.catalog import get_partition_columns, sql_name, sql_string_literal
from millrace.sources.literals import create_literal_dataframe

# The relative standard deviation of the approximate distinct counts.
DISTINCT_COUNT_ERROR = 0.035

# The catalog's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_ANALYZABLE_TYPES = (NumericType, StringType, BinaryType, BooleanType, *_TIME_TYPES)
_REPORT_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, min_value double,"
    " max_value double, distinct_count bigint"
)


def analyze(spark: SparkSession, *tables: str) -> None:
    """Compute catalog statistics for ``tables`` and their scalar columns, in one scan per table."""

    def build_analyze_sql(table: str) -> str:
        columns = ", ".join(
            sql_name(field.name) for field in _scalar_fields(spark, table)
        )
        return (
            f"ANALYZE TABLE {sql_name(table)} COMPUTE STATISTICS FOR COLUMNS {columns}"
        )

    with overridden(
        spark, {"spark.sql.statistics.ndv.maxError": str(DISTINCT_COUNT_ERROR)}
    ):
        run_concurrently(
            spark, [partial(spark.sql, build_analyze_sql(table)) for table in tables]
        )


def analyze_partition(
    spark: SparkSession, table: str, /, **partition_values: object
) -> None:
    """Record row counts and sizes for partitions matching ``partition_values`` (default: all).

    No other partition is read or updated. Spark cannot select a null partition explicitly; it is
    analyzed whenever its column is omitted from ``partition_values``.
    """
    if None in partition_values.values():
        raise ValueError(
            "A null partition cannot be named: leave its column out instead"
        )
    unspecified_cols = [
        sql_name(key)
        for key in get_partition_columns(spark, table)
        if key not in partition_values
    ]
    partition_spec = ", ".join(
        [*_build_equality_predicates(partition_values), *unspecified_cols]
    )
    spark.sql(
        f"ANALYZE TABLE {sql_name(table)} PARTITION ({partition_spec}) COMPUTE STATISTICS"
    )


def read_partition_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Return each partition's values as strings, with its catalog ``row_count`` and ``size_bytes``.

    The table is not scanned. Statistics are null where :func:`analyze_partition` has not run.
    """
    partition_cols = get_partition_columns(spark, table)
    quoted_table = sql_name(table)

    def describe_partition(partition_path: str) -> tuple:
        raw_values = [
            unquote(part.partition("=")[2]) for part in partition_path.split("/")
        ]
        partition_spec = ", ".join(
            _build_equality_predicates(
                dict(zip(partition_cols, raw_values, strict=True))
            )
        )
        stats_text = _describe(
            spark, f"{quoted_table} PARTITION ({partition_spec})"
        ).get("Partition Statistics", "")
        stats = {
            unit: int(number) for number, unit in re.findall(r"(\d+) (\w+)", stats_text)
        }
        partition_values = (
            None if value == _NULL_PARTITION else value for value in raw_values
        )
        return *partition_values, stats.get("rows"), stats.get("bytes")

    partitions = spark.sql(f"SHOW PARTITIONS {quoted_table}").collect()
    rows = run_concurrently(
        spark,
        [
            partial(describe_partition, partition_path)
            for (partition_path,) in partitions
        ],
    )
    column_defs = [f"{sql_name(key)} string" for key in partition_cols]
    return create_literal_dataframe(
        spark, rows, ", ".join([*column_defs, "row_count bigint, size_bytes bigint"])
    )


def read_column_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Return the statistics from :func:`analyze`, one row per column, without scanning the table.

    ``min_value`` and ``max_value`` hold the value for numeric types, epoch seconds for dates and
    timestamps, and null for other types. Only ``distinct_count`` is an estimate.
    """
    stats_text = _describe(spark, sql_name(table)).get("Statistics", "")
    if not stats_text.endswith(" rows"):
        raise LookupError(f"{table} has not been analyzed")
    rows = []
    for field in _scalar_fields(spark, table):
        column_stats = _describe(spark, f"{sql_name(table)} {sql_name(field.name)}")
        rows.append(
            (
                field.name,
                int(stats_text.split()[-2]),
                int(column_stats["num_nulls"]),
                _as_number(column_stats["min"], field.dataType),
                _as_number(column_stats["max"], field.dataType),
                int(column_stats["distinct_count"]),
            )
        )
    return create_literal_dataframe(spark, rows, _REPORT_SCHEMA)


def _build_equality_predicates(values: dict[str, object]) -> list[str]:
    return [
        f"{sql_name(key)} = {sql_string_literal(str(value))}"
        for key, value in values.items()
    ]


def _scalar_fields(spark: SparkSession, table: str) -> list[StructField]:
    schema = spark.table(table).schema
    return [field for field in schema if isinstance(field.dataType, _ANALYZABLE_TYPES)]


def _describe(spark: SparkSession, target: str) -> dict[str, str]:
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {target}").collect()
    }


def _as_number(text: str, data_type: DataType) -> float | None:
    if text == "NULL":
        return None
    if isinstance(data_type, _TIME_TYPES):
        parsed_time = datetime.fromisoformat(text.replace(" +", "+").replace(" -", "-"))
        return parsed_time.replace(
            tzinfo=parsed_time.tzinfo or timezone.utc
        ).timestamp()
    return float(text) if isinstance(data_type, NumericType) else None
