"""Revenue per country from high-value invoice lines in quoted CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from millrace.functions.money import money_total, money_total_sql
from millrace.jobs.inputs import read_landing_lines
from millrace.operators.ordering import with_row_number
from millrace.plans.slices import asc, desc
from millrace.sources.catalog import append_to_table, create_scratch_database, sql_name
from millrace.sources.delimited import Dialect, RecordFormat
from millrace.sources.formats import store
from millrace.workspace import materialize, create_scratch_directory

INVOICES = RecordFormat(
    Dialect(quote='"', header_lines=1),
    {
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "bigint",
        "amount": "double",
        "country": "string",
    },
)
# Minimum amount (inclusive) for an invoice line to count as high value.
HIGH_VALUE_THRESHOLD = 1000

log = logging.getLogger(__name__)


def write_country_summary(
    lines: DataFrame, output_path: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Overwrite ``output_path`` with a per-country summary of lines with ``amount >= threshold``.

    The metrics are ``kept_lines``, ``avg_amount`` and ``total_sales`` (sum of quantity * amount).
    """
    high_value_lines = INVOICES.records(lines).filter(col("amount") >= threshold)
    summary = high_value_lines.groupBy("country").agg(
        count("*").alias("kept_lines"),
        avg("amount").alias("avg_amount"),
        money_total("quantity * amount").alias("total_sales"),
    )
    stored = store(summary, output_path, mode="overwrite")
    log.info("Kept %d invoice lines", stored.agg(F.sum("kept_lines")).first()[0] or 0)
    return stored


def rank_countries(
    spark: SparkSession, table: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Rank countries by the total amount of their invoice lines with ``amount >= threshold``."""
    country_totals = spark.sql(
        f"""
        SELECT country, count(*) AS total_transactions, {money_total_sql("amount")} AS total_amount
        FROM {sql_name(table)}
        WHERE amount >= :threshold
        GROUP BY country
        """,
        {"threshold": threshold},
    )
    # Country is a free-text column, so the number of rows to rank is unbounded.
    sort_keys = [desc("total_amount"), asc("country")]
    ranked = with_row_number(
        materialize(country_totals, "turnover"), [], sort_keys, "position"
    )
    return ranked.select(col("position").cast("int"), *country_totals.columns)


def invoice_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-country summary of high-value invoice lines."""
    lines = read_landing_lines(spark, data_dir, "invoices")
    summary = write_country_summary(
        lines, f"{create_scratch_directory(spark, 'invoices')}/summary"
    )
    return summary.drop("kept_lines")


def invoice_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the invoice lines to a new catalog table and rank its countries."""
    table = f"{create_scratch_database(spark, 'invoices')}.invoice_lines"
    append_to_table(
        INVOICES.records(read_landing_lines(spark, data_dir, "invoices")), table
    )
    return rank_countries(spark, table)
