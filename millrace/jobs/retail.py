"""Retail sales from CSV files: totals per product, high-value sales and bulk loads."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    format_string,
    get,
    lit,
    size,
    split,
    when,
)

from millrace.functions.money import money_total, money_total_sql
from millrace.functions.parsing import parse_as
from millrace.functions.text import strip
from millrace.jobs.inputs import read_landing_lines
from millrace.operators.edits import concatenate
from millrace.operators.joins import many_to_many_join
from millrace.operators.loading import BulkLoad, LoadAborted, OnError, validate
from millrace.plans.barrier import evaluate_once
from millrace.plans.concurrency import run_concurrently
from millrace.sources.catalog import create_scratch_database, sql_name
from millrace.sources.delimited import (
    Dialect,
    RecordFormat,
    declare_text_table,
    is_good,
    is_rejected,
)
from millrace.sources.formats import store, write_dataset
from millrace.sources.tables import with_row_location_hash
from millrace.sources.text import materialize_as_text
from millrace.workspace import materialize, create_scratch_directory

SALES = RecordFormat(
    Dialect(header_lines=1),
    {
        "sales_id": "bigint",
        "transaction_date": "string",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "sales_amount": "double",
        "store_id": "bigint",
    },
)
# Uploads in progress end in .csv.tmp and must not be loaded.
COMPLETED_FILE_PATTERN = r".*\.csv"
# A sale is high-value if its amount is strictly greater than this threshold.
HIGH_VALUE_THRESHOLD = 50

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResultWithCounters:
    """A job's result DataFrame and its named input line counters."""

    rows: DataFrame
    counters: dict[str, int]


def write_sales(lines: DataFrame, output_path: str) -> ResultWithCounters:
    """Overwrite ``output_path`` with parsed sales, counting ``rejected`` lines in the same pass."""
    observation = Observation()
    parsed = SALES.parse(lines).observe(
        observation, count_if(is_rejected()).alias("rejected")
    )
    sales = store(
        parsed.filter(is_good()).select(*SALES.fields), output_path, mode="overwrite"
    )
    log.info("Rejected %(rejected)d sales lines", observation.get)
    return ResultWithCounters(sales, observation.get)


def sales_per_product(lines: DataFrame, output_path: str) -> DataFrame:
    """Write sales to Parquet, register the ``retail_sales`` temp view, and sum by product."""
    write_sales(lines, output_path).rows.createOrReplaceTempView("retail_sales")
    return lines.sparkSession.sql(f"""
        SELECT product_id, {money_total_sql("sales_amount")} AS total_sales
        FROM retail_sales
        GROUP BY product_id
        """)


def write_raw_totals(lines: DataFrame, output_path: str) -> ResultWithCounters:
    """Sum amount (field 6) by product (field 4) and write TSV, without validating other fields.

    The counters are ``read``, ``blank``, ``too_short`` and ``bad_amount``. They are computed in the
    same aggregation as the totals, so unlike accumulators they stay exact when tasks are retried.
    """
    fields = col("_fields")
    parsed = evaluate_once(lines, "_fields", split(strip(col("line")), ",", 7))
    parsed = parsed.withColumn("amount", parse_as(get(fields, 5), "double"))
    reject_reason = (
        when(fields == lit([""]), "blank")
        .when(size(fields) < 6, "too_short")
        .when(col("amount").isNull(), "bad_amount")
    )
    product_id = when(col("amount").isNotNull(), get(fields, 3))
    grouped = parsed.groupBy(
        reject_reason.alias("fault"), product_id.alias("product_id")
    )
    totals = grouped.agg(
        money_total("amount").alias("total"), count("*").alias("lines")
    )
    totals = materialize(totals, "sums")

    counts_by_reason = dict(totals.groupBy("fault").sum("lines").collect())
    counters = {
        name: counts_by_reason.get(name, 0)
        for name in ("blank", "too_short", "bad_amount")
    }
    counters = {"read": sum(counts_by_reason.values()), **counters}
    log.info("Sales lines: %s", counters)

    formatted_total = format_string("%.2f", "total").alias("total_sales")
    stored = materialize_as_text(
        totals.filter(col("fault").isNull()).select("product_id", formatted_total),
        output_path,
    )
    return ResultWithCounters(
        stored.withColumn("total_sales", col("total_sales").cast("double")), counters
    )


def flag_high_value_sales(
    lines: DataFrame, output_dir: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Write all sales and those above ``threshold`` to ``output_dir``, then join on ``sales_id``.

    The join key is not unique, so a flagged sale appears once for every sale that shares its ID.
    """
    sales = write_sales(lines, f"{output_dir}/sales").rows
    flagged = sales.filter(col("sales_amount") > threshold).withColumn(
        "high_value", lit(True)
    )
    flagged = store(flagged, f"{output_dir}/high_value", mode="overwrite")
    columns = ["sales_id", "sales_amount", "high_value"]
    join_inputs = with_row_location_hash(
        flagged.select(columns)
    ), with_row_location_hash(sales.select("sales_id"))
    return many_to_many_join(*join_inputs, "sales_id").select(columns)


def retail_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per product over the lines that conform to the sales schema."""
    output_path = f"{create_scratch_directory(spark, 'retail')}/sales"
    return sales_per_product(read_landing_lines(spark, data_dir, "retail"), output_path)


def retail_sales_by_product_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per product directly from the raw lines, without schema validation."""
    output_path = f"{create_scratch_directory(spark, 'retail')}/totals"
    return write_raw_totals(
        read_landing_lines(spark, data_dir, "retail"), output_path
    ).rows


def retail_high_value_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales with an amount above 50 and join them back to the full sales data."""
    lines = read_landing_lines(spark, data_dir, "retail")
    return flag_high_value_sales(lines, create_scratch_directory(spark, "retail"))


def retail_text_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for sales amounts from an external table over the text files."""
    text_path = f"{create_scratch_directory(spark, 'retail')}/text"
    lines = read_landing_lines(spark, data_dir, "retail")
    write_dataset(
        lines.filter(~SALES.dialect.skips()).select("line"), text_path, "text"
    )
    table = f"{create_scratch_database(spark, 'retail')}.sales"
    declare_text_table(spark, table, text_path, SALES.fields)
    return spark.sql(f"""
        SELECT count(*) AS row_count, count(sales_amount) AS amount_count,
               sum(sales_amount) AS total_amount, avg(sales_amount) AS avg_amount,
               min(sales_amount) AS min_amount, max(sales_amount) AS max_amount
        FROM {sql_name(table)}
        """)


def retail_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate completed sales files and return the lines a load would reject, with reasons."""
    return validate(
        read_landing_lines(spark, data_dir, "retail"), SALES, COMPLETED_FILE_PATTERN
    )


def retail_load_error_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales files into one table per error policy and report counts per policy and file."""
    database = create_scratch_database(spark, "retail")
    bulk_load = BulkLoad.prepare(
        read_landing_lines(spark, data_dir, "retail"), SALES, COMPLETED_FILE_PATTERN
    )

    def load_with_policy(policy: OnError) -> DataFrame:
        table = f"{database}.sales_{policy}"
        try:
            bulk_load.into(table, policy, provenance=True)
        except LoadAborted as error:
            log.warning("Nothing was loaded into %s because of %s", table, error)
        return spark.table(table).select(lit(policy.value).alias("policy"), "file_path")

    load_results = run_concurrently(
        spark, [partial(load_with_policy, policy) for policy in OnError]
    )
    join_keys = ["policy", "file_path"]
    counts = (
        concatenate(load_results)
        .groupBy(join_keys)
        .agg(count("*").alias("rows_loaded"))
    )
    file_report = bulk_load.file_report().withColumn(
        "policy", explode(lit([p.value for p in OnError]))
    )
    return file_report.join(counts, join_keys, "left").fillna({"rows_loaded": 0})
