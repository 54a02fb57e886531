"""Load master data for listed companies and compute their daily stock returns."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, try_divide

from millrace.functions.parsing import JSON_WITH_TEXT
from millrace.jobs.inputs import read_landing_lines
from millrace.operators.loading import BulkLoad, OnError, path_matches
from millrace.operators.ordering import top_per_key, top_rows
from millrace.plans.slices import asc, desc
from millrace.sources.catalog import create_scratch_database
from millrace.sources.delimited import Dialect, RecordFormat
from millrace.sources.formats import store, write_dataset
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_directory

# CSV dialect and null markers used in the data vendor's company files.
VENDOR_CSV = Dialect(
    quote='"', header_lines=1, null_words=("NULL", "null", ""), tolerant=True
)
COMPANIES = RecordFormat(
    VENDOR_CSV,
    {
        "company_id": "string",
        "company_name": "string",
        "security_id": "string",
        "primary_ticker": "string",
        "security_name": "string",
        "asset_class": "string",
        "primary_exchange_code": "string",
        "primary_exchange_name": "string",
        "security_status": "string",
        "global_tickers": JSON_WITH_TEXT,
        "exchange_code": JSON_WITH_TEXT,
        "quote_id": JSON_WITH_TEXT,
    },
)
COMPANY_FILE_PATTERN = ".*csv.*"
# The variable_name value that identifies closing prices in the price table.
CLOSE_VARIABLE = "Post-Market Close"

log = logging.getLogger(__name__)


def load_companies(staged_lines: DataFrame, table: str, rejects_path: str) -> int:
    """Append staged company records to ``table`` and rejected lines to ``rejects_path``."""
    load = BulkLoad.prepare(staged_lines, COMPANIES, COMPANY_FILE_PATTERN)
    write_dataset(load.rejected_lines(), rejects_path, mode="append")
    log.info(
        "Rejected %d company lines; see %s", load.rejected_lines().count(), rejects_path
    )
    return load.into(table, OnError.CONTINUE)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute the close, previous close and daily return per ticker and trading day.

    Quotes are first deduplicated to the day's highest close, so each window partition has at
    most one row per day, regardless of how many quotes the ticker has.
    """
    closes = (
        prices.filter(col("variable_name") == CLOSE_VARIABLE)
        .groupBy("ticker", "trade_date")
        .agg(F.max("value").alias("close_price"))
    )
    prev_close = lag("close_price").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    daily_return = try_divide(col("close_price") - col("prev_close"), col("prev_close"))
    return closes.withColumn("prev_close", prev_close).withColumn(
        "daily_return", daily_return
    )


def latest_returns(
    prices: DataFrame, companies: DataFrame, name_pattern: str, k: int
) -> DataFrame:
    """Return the first ``k`` daily returns of matching companies, by ticker then latest date."""
    matching = companies.filter(col("company_name").like(name_pattern))
    names = matching.select(
        col("primary_ticker").alias("ticker"), "company_name"
    ).distinct()
    # Prune before the join: only a ticker's first k names and latest k days can be in the report.
    names = top_per_key(names, ["ticker"], [asc("company_name")], k).drop("position")
    prices = prices.join(names, "ticker", "semi")
    returns = top_per_key(daily_returns(prices), ["ticker"], [desc("trade_date")], k)
    sort_keys = [asc("ticker"), desc("trade_date"), asc("company_name")]
    report = top_rows(names.join(returns.drop("position"), "ticker"), sort_keys, k)
    return report.withColumnRenamed("ticker", "primary_ticker")


def company_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the company table, with semi-structured columns as raw JSON text."""
    table = f"{create_scratch_database(spark, 'companies')}.companies"
    rejects_path = f"{create_scratch_directory(spark, 'companies')}/rejects"
    load_companies(
        read_landing_lines(spark, data_dir, "companies"), table, rejects_path
    )
    json_columns = [
        name for name, dtype in COMPANIES.fields.items() if dtype == JSON_WITH_TEXT
    ]
    return spark.table(table).withColumns(
        {name: col(name)["text"] for name in json_columns}
    )


def distinct_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table with duplicate rows removed."""
    prices = read_table(spark, data_dir, "stock_prices")
    return prices.select("ticker", "variable_name", "trade_date", "value").distinct()


def stock_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns over the full history of every ticker."""
    return daily_returns(read_table(spark, data_dir, "stock_prices"))


def stock_returns_report(
    spark: SparkSession, data_dir: str, name_pattern: str = "%Foods%", k: int = 20
) -> DataFrame:
    """Export the latest returns of companies matching a LIKE pattern to CSV and read them back."""
    lines = read_landing_lines(spark, data_dir, "companies").filter(
        path_matches(COMPANY_FILE_PATTERN)
    )
    prices = read_table(spark, data_dir, "stock_prices")
    report = latest_returns(prices, COMPANIES.records(lines), name_pattern, k)
    return store(report, f"{create_scratch_directory(spark, 'returns')}/report", "csv")
