"""CLI commands for file-based batch jobs. The CLI displays any DataFrame a command returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import (
    all_queries,
    companies,
    event_lake,
    file_listings,
    filings,
    flat_files,
    invoices,
    product_views,
    retail,
    web_logs,
    window_history,
    word_counts,
)
from millrace.jobs.current_orders import CurrentOrders
from millrace.operators import layout, migration, statistics
from millrace.operators.loading import BulkLoad, IncrementalTable, OnError, validate
from millrace.sources.catalog import append_to_table, create_database
from millrace.sources.connectors import Connector
from millrace.sources.formats import store, write_dataset
from millrace.sources.listing import list_file_metadata
from millrace.sources.relational import Database
from millrace.sources.text import (
    read_lines,
    read_numbered_lines,
    read_whole_files,
    materialize_as_text,
)
from millrace.streaming.topics import open_topic
from millrace.streaming.windows import Windows


def parse_key_values(pairs: Sequence[str]) -> dict[str, str]:
    """Parse ``KEY=VALUE`` arguments into a dict."""
    return dict(pair.split("=", 1) for pair in pairs)


def list_queries(spark: SparkSession) -> None:
    """Print the name and summary of every query that runs on a directory of Parquet tables."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query, show the result, and optionally write it to Parquet."""
    if name not in (queries := all_queries()):
        raise SystemExit(f"There is no query {name!r}; list-queries names them all.")
    result_df = queries[name](spark, data_dir)
    return store(result_df, output) if output else result_df


def word_count(
    spark: SparkSession, source: str, output: str, ignore_case: bool = False
) -> None:
    """Count words in text files and write the counts as TSV."""
    word_counts.write_word_counts(
        read_lines(spark, source), "line", output, ignore_case
    )


def json_word_count(
    spark: SparkSession, source: str, output: str, field: str = "title"
) -> None:
    """Count words in one field of newline-delimited JSON and write the counts as TSV."""
    word_counts.write_json_word_counts(spark, source, field, output)


def inverted_index(
    spark: SparkSession, source: str, output: str, segments: bool = False
) -> None:
    """Build an inverted index from Parquet with doc_id and text columns, and write it as text."""
    postings = word_counts.build_posting_segments(spark.read.parquet(source))
    materialize_as_text(
        postings if segments else word_counts.merge_posting_segments(postings), output
    )


def max_temperatures(spark: SparkSession, source: str, output: str) -> None:
    """Compute the maximum temperature per year from year,month,day,temp lines."""
    flat_files.write_yearly_maxima(read_lines(spark, source), output)


def top_patents(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Show the top k patents by claim count from patent_id,claims lines."""
    return flat_files.top_patents(read_lines(spark, source), k)


def join_grades(spark: SparkSession, students: str, grades: str, output: str) -> None:
    """Join id,name lines with id,grade lines on id, and write id,name,grade lines."""
    flat_files.write_graded_students(
        read_lines(spark, students), read_lines(spark, grades), output
    )


def web_errors(
    spark: SparkSession, source: str, output: str, table: str = "web_errors"
) -> None:
    """Count error responses per client in access logs, write Parquet and register it as a table."""
    web_logs.publish_error_counts(read_lines(spark, source), output, table)


def web_requests(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count requests per client in access logs and write the counts to Parquet."""
    return web_logs.write_request_counts(read_lines(spark, source), output)


def sales_totals(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert sales CSV to Parquet and show the total per product."""
    return retail.sales_per_product(read_numbered_lines(spark, source), output)


def raw_sales_totals(spark: SparkSession, source: str, output: str) -> None:
    """Sum raw sales lines per product, write the totals as TSV, and count invalid lines."""
    retail.write_raw_totals(read_lines(spark, source), output)


def high_value_sales(
    spark: SparkSession,
    source: str,
    output: str,
    above: float = retail.HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Write all sales and the high-value subset to Parquet, and show the two joined."""
    return retail.flag_high_value_sales(
        read_numbered_lines(spark, source), output, above
    )


def validate_sales(
    spark: SparkSession,
    stage: str,
    output: str,
    pattern: str = retail.COMPLETED_FILE_PATTERN,
) -> DataFrame:
    """Validate staged sales files without loading them, and write the rejected lines."""
    return store(
        validate(read_numbered_lines(spark, stage), retail.SALES, pattern), output
    )


def load_sales(
    spark: SparkSession,
    stage: str,
    table: str,
    on_error: str = OnError.ABORT.value,
    pattern: str = retail.COMPLETED_FILE_PATTERN,
) -> DataFrame:
    """Append staged sales files to a table. On an invalid line: continue, skip_file or abort."""
    bulk_load = BulkLoad.prepare(
        read_numbered_lines(spark, stage), retail.SALES, pattern
    )
    bulk_load.into(table, OnError(on_error))
    return bulk_load.file_report()


def load_new_sales(
    spark: SparkSession,
    stage: str,
    table: str,
    pattern: str = retail.COMPLETED_FILE_PATTERN,
) -> None:
    """Incrementally append new staged sales files to a path-based table. Safe to schedule."""
    IncrementalTable(spark, table, retail.SALES).load_folder(stage, pattern)


def invoice_summary(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Aggregate high-value invoice lines by country and write the summary to Parquet."""
    return invoices.write_country_summary(read_numbered_lines(spark, source), output)


def load_invoices(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Append invoice CSV to a table and show countries ranked by high-value revenue."""
    append_to_table(
        invoices.INVOICES.records(read_numbered_lines(spark, source)), table
    )
    return invoices.rank_countries(spark, table)


def load_companies(spark: SparkSession, stage: str, table: str, rejects: str) -> None:
    """Append staged company CSV to a table, skipping invalid lines."""
    companies.load_companies(read_numbered_lines(spark, stage), table, rejects)


def load_filings(spark: SparkSession, source: str, kind: str, output: str) -> DataFrame:
    """Load the elements of plain or zipped JSON array files. The kind is index or attributes."""
    return filings.load_filings(read_whole_files(spark, source), kind, output)


def roll_up_views(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Roll up the count-views table to totals per product, overwriting the output."""
    return product_views.roll_up_views(
        product_views.view_table(spark, table).read(), output
    )


def star_schema(spark: SparkSession, source: str, output: str, database: str) -> None:
    """Build a partitioned fact table and its dimension tables from raw events in Parquet."""
    event_lake.build_star_schema(
        spark, source, output, create_database(spark, database)
    )


def compact(
    spark: SparkSession,
    source: str,
    output: str,
    partition_by: Sequence[str] = (),
    megabytes: int = 128,
) -> None:
    """Compact Parquet files to a target file size, writing them to a new path."""
    layout.compact(spark, source, output, partition_by, megabytes * 1024**2)


def cluster(
    spark: SparkSession, source: str, output: str, columns: Sequence[str]
) -> None:
    """Cluster Parquet data by the given columns so a filter on any of them skips most files."""
    layout.cluster(spark, source, output, columns)


def inventory(
    spark: SparkSession, source: str, output: str, replication: int = 1
) -> DataFrame:
    """Report file count, total bytes and small-file count for every directory under a path."""
    return store(
        file_listings.directory_usage(list_file_metadata(spark, source, replication)),
        output,
    )


def verify_copy(spark: SparkSession, source: str, copy: str, output: str) -> DataFrame:
    """Compare a copied directory with its source by file size and checksum."""
    listings = (
        list_file_metadata(spark, path, checksums=True) for path in (source, copy)
    )
    return store(file_listings.verify_copy(*listings), output)


def import_table(
    spark: SparkSession,
    jdbc_url: str,
    table: str,
    split_by: str,
    output: str,
    connections: int = 8,
) -> None:
    """Import a JDBC table into Parquet, using parallel reads partitioned by a numeric column."""
    write_dataset(
        Database(jdbc_url, connections=connections).read(spark, table, split_by), output
    )


def copy_table(
    spark: SparkSession,
    from_format: str,
    from_options: Sequence[str],
    to_format: str,
    to_options: Sequence[str],
    mode: str = "errorifexists",
) -> None:
    """Copy data between any two Spark data sources. Pass options, including path, as KEY=VALUE."""
    df = Connector(from_format, options=parse_key_values(from_options)).read(spark)
    Connector(to_format, options=parse_key_values(to_options)).write(df, mode)


def migrate_database(
    spark: SparkSession,
    source: str,
    target: str,
    tables: str = "*",
    location: str | None = None,
) -> DataFrame:
    """Copy and verify the new and changed partitions of a database's matching tables."""
    create_database(spark, target, location)
    return migration.migrate_database(spark, source, tables, target)


def analyze_partitions(
    spark: SparkSession, table: str, partition: Sequence[str] = ()
) -> DataFrame:
    """Update row and byte counts for KEY=VALUE partitions (default: all), then show all stats."""
    statistics.analyze_partition(spark, table, **parse_key_values(partition))
    return statistics.read_partition_statistics(spark, table)


def correct_counts(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    topic: str = "events",
    window: str = "5 minutes",
    watermark: str = "10 minutes",
) -> DataFrame:
    """Reconcile date-partitioned window counts at a path with a topic, and save the corrections."""
    messages = open_topic(source, topic).read(spark)
    windows = Windows(window, watermark=watermark)
    return store(
        window_history.correct_counts(messages, table, windows), output, mode="append"
    )


def show_current_orders(spark: SparkSession, table: str) -> DataFrame:
    """Show the totals that current-orders maintains at a path, even while it is running."""
    return CurrentOrders(spark, table).read()


COMMANDS = (
    list_queries,
    query,
    word_count,
    json_word_count,
    inverted_index,
    max_temperatures,
    top_patents,
    join_grades,
    web_errors,
    web_requests,
    sales_totals,
    raw_sales_totals,
    high_value_sales,
    validate_sales,
    load_sales,
    load_new_sales,
    invoice_summary,
    load_invoices,
    load_companies,
    load_filings,
    roll_up_views,
    star_schema,
    compact,
    cluster,
    inventory,
    verify_copy,
    import_table,
    copy_table,
    migrate_database,
    analyze_partitions,
    correct_counts,
    show_current_orders,
)
