"""Incremental migration of tables between catalog databases."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from millrace.plans.concurrency import run_concurrently
from millrace.session import overridden
from millrace.sources.catalog import (
    create_database,
    create_table,
    get_partition_columns,
    sql_name,
)
from millrace.sources.formats import LOSSLESS_OPTIONS
from millrace.sources.literals import create_literal_dataframe
from millrace.workspace import materialize

REPORT_SCHEMA = "table_name string, partition string, action string, row_count bigint"

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

log = logging.getLogger(__name__)


def migrate_database(
    spark: SparkSession, source: str, pattern: str, target: str
) -> DataFrame:
    """Sync the tables in ``source`` whose names match ``pattern`` to ``target``.

    In the pattern, ``*`` is a wildcard and ``|`` separates alternatives. Views are skipped.
    Missing tables are created as Parquet with the source's schema and partitioning; a mismatch in
    an existing table raises an error. Partitions are compared by checksum to detect any change.
    Changed partitions are fully overwritten and verified, so an interrupted run is safe to retry.
    Partitions that exist only in the target are logged and kept.

    Returns a report with one row per source partition, identified by a JSON object of its values.
    ``action`` is ``created``, ``replaced`` or ``skipped``. An unpartitioned table is reported as
    the partition ``{}``.
    """
    if source.lower() == target.lower():
        raise ValueError(f"{source} cannot be migrated to itself")
    tables = spark.catalog.listTables(source, pattern)
    table_names = [
        table.name for table in tables if table.tableType in ("MANAGED", "EXTERNAL")
    ]
    create_database(spark, target)
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        migrations = [
            partial(_migrate_table, spark, source, target, name) for name in table_names
        ]
        reports = run_concurrently(spark, migrations)
    return reduce(
        DataFrame.unionByName,
        reports,
        create_literal_dataframe(spark, [], REPORT_SCHEMA),
    )


def compute_partition_checksums(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Return each ``partition`` with its ``content`` checksum: a row count and sum of row hashes.

    The sum is order-independent but sensitive to duplicates. Each task shuffles only one row per
    table partition.
    """
    row_hash = xxhash64(
        *(expr for field in df.schema for expr in _build_hash_inputs(field))
    )
    digest = F.sum(row_hash.cast("decimal(28,0)")).alias("digest")
    checksum = struct(count("*").alias("row_count"), digest).alias("content")
    return df.groupBy(_partition_name(partition_by).alias("partition")).agg(checksum)


def _migrate_table(
    spark: SparkSession, source: str, target: str, name: str
) -> DataFrame:
    source_table = f"{source}.{name}"
    target_table = f"{target}.{name}"
    source_df = _read_current_rows(spark, source_table)
    partition_cols = get_partition_columns(spark, source_table)
    create_table(spark, target_table, source_df.schema, partition_by=partition_cols)
    target_df = _read_current_rows(spark, target_table)
    if (target_df.dtypes, get_partition_columns(spark, target_table)) != (
        source_df.dtypes,
        partition_cols,
    ):
        raise ValueError(
            f"{target_table} exists with other columns or partitioning than {source_table}"
        )

    target_checksums = compute_partition_checksums(
        target_df, partition_cols
    ).withColumnRenamed("content", "found")
    comparison = materialize(
        compute_partition_checksums(source_df, partition_cols).join(
            target_checksums, "partition", "full"
        ),
        "plan",
    )
    if target_only_count := comparison.filter(isnull("content")).count():
        log.warning(
            "%s keeps %d partitions that %s does not have",
            target_table,
            target_only_count,
            source_table,
        )
    action = (
        when(isnull("found"), "created")
        .when(col("found") != col("content"), "replaced")
        .otherwise("skipped")
    )
    plan = comparison.filter(isnotnull("content")).withColumn("action", action)
    _copy_and_verify_partitions(
        source_df,
        target_table,
        partition_cols,
        plan.filter("action != 'skipped'").select("partition", "content"),
    )
    return plan.select(
        lit(name).alias("table_name"), "partition", "action", "content.row_count"
    )


def _copy_and_verify_partitions(
    source_df: DataFrame, table: str, partition_cols: Sequence[str], expected: DataFrame
) -> None:
    """Copy the ``expected`` partitions without a shuffle, then verify their checksums."""
    # The list is bounded by the catalog's partition count. Literals enable pruning on both scans.
    if not (
        partition_names := [
            row.partition for row in expected.select("partition").collect()
        ]
    ):
        return
    partition_filter = _partition_name(partition_cols).isin(partition_names)
    source_df.filter(partition_filter).write.insertInto(sql_name(table), overwrite=True)
    actual = compute_partition_checksums(
        _read_current_rows(source_df.sparkSession, table).filter(partition_filter),
        partition_cols,
    )
    if mismatch := expected.join(actual, ["partition", "content"], "anti").first():
        raise RuntimeError(
            f"Partition {mismatch.partition} of {table} differs from its source"
        )


def _read_current_rows(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(sql_name(table))
    return spark.table(sql_name(table))


def _partition_name(partition_cols: Sequence[str]) -> Column:
    return (
        _as_json(struct(*map(sql_name, partition_cols)))
        if partition_cols
        else lit("{}")
    )


def _build_hash_inputs(field: StructField) -> tuple[Column, Column]:
    """Return a null flag and a hashable value for ``field``.

    ``xxhash64`` skips nulls and rejects maps, so nulls are flagged and nested values are
    serialized as JSON.
    """
    value = col("`" + field.name.replace("`", "``") + "`")
    return value.isNull(), (
        _as_json(value) if isinstance(field.dataType, _NESTED_TYPES) else value
    )


def _as_json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false", **LOSSLESS_OPTIONS["json"]})
