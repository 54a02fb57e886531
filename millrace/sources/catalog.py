"""Manage databases and tables in the session catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources import filesystem
from millrace.workspace import create_scratch_directory, unique_name


def sql_name(name: str) -> str:
    """Quote a simple or dot-qualified identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_parquet_table(path: str) -> str:
    """Return a SQL reference to the Parquet files at ``path`` without registering a table."""
    return "parquet.`" + path.replace("`", "``") + "`"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database ``name`` if it does not exist, and return its name."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sql_name(name)}{_location_clause(spark, location)}"
    )
    return name


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database in a scratch directory."""
    return create_database(
        spark, unique_name(f"millrace_{label}"), create_scratch_directory(spark, label)
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create the Parquet table ``name`` if missing, as an external table if ``location`` is set."""
    schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    statement = (
        f"CREATE TABLE IF NOT EXISTS {sql_name(name)} ({schema_ddl}) USING parquet"
    )
    if partition_by:
        statement += f" PARTITIONED BY ({', '.join(map(sql_name, partition_by))})"
    spark.sql(statement + _location_clause(spark, location))


def append_to_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table ``name`` by column name, creating the table if needed."""
    create_table(df.sparkSession, name, df.schema, partition_by=partition_by)
    df.write.saveAsTable(name, "parquet", "append", list(partition_by) or None)


def get_partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the partition columns of ``table``, outermost first."""
    return [
        col.name
        for col in spark.catalog.listColumns(sql_name(table))
        if col.isPartition
    ]


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register the Parquet files at ``path`` as the external table ``name`` and return it.

    No data is copied, and dropping the table keeps the files. Call again after the directory
    changes to discover new files and partitions.
    """
    create_table(spark, name, schema, path, partition_by)
    if partition_by:
        spark.sql(f"REPAIR TABLE {sql_name(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def describe_tables(spark: SparkSession, database: str) -> dict[str, dict[str, str]]:
    """Return the column names and types of each table and view in ``database``."""
    tables = spark.sql(f"SHOW TABLES IN {sql_name(database)}").collect()
    return {
        table.tableName: dict(spark.table(f"{database}.{table.tableName}").dtypes)
        for table in tables
        if not table.isTemporary
    }


def _location_clause(spark: SparkSession, location: str | None) -> str:
    """Build a ``LOCATION`` clause, qualifying the path so it is not relative to the warehouse."""
    return (
        f" LOCATION {sql_string_literal(filesystem.qualify_path(spark, location))}"
        if location
        else ""
    )
