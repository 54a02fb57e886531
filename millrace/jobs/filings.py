"""Load raw company filings from JSON array files and expose them through typed views."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col

from millrace.functions.json_values import json_field, json_number
from millrace.functions.parsing import parse_as
from millrace.functions.times import parse_instant, to_utc
from millrace.plans.sizing import repartition_if_needed
from millrace.sources.formats import store
from millrace.sources.json_arrays import (
    element_field,
    get_array_elements,
    parse_array_files,
    get_skipped_files,
)
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_directory

# The tag under which a filing reports revenue.
REVENUE_TAG = "Revenues"
# JSON keys whose values are extracted as text, by file kind.
TEXT_KEYS = {"index": ("CIK", "COMPANY_NAME", "ADSH"), "attributes": ("CIK", "TAG")}

log = logging.getLogger(__name__)


def _element_field(key: str) -> Column:
    return json_field(col("element"), key)


def index_view(raw: DataFrame) -> DataFrame:
    """Parse raw filing headers into typed columns. Missing or invalid values become null."""
    accepted_at = parse_instant(_element_field("TIMESTAMP_ACCEPTED"), lenient=True)
    return raw.select(
        "file_path",
        "element_no",
        element_field("CIK").alias("cik"),
        element_field("COMPANY_NAME").alias("company_name"),
        element_field("ADSH").alias("adsh"),
        to_utc(accepted_at).alias("timestamp_accepted"),
    )


def attributes_view(raw: DataFrame) -> DataFrame:
    """Parse raw attributes into typed metrics. Values may be JSON numbers or numeric strings."""
    numeric_value = json_number(json_field(col("element"), "VALUE", "variant"))
    return raw.select(
        "file_path",
        "element_no",
        element_field("CIK").alias("cik"),
        element_field("TAG").alias("tag"),
        coalesce(numeric_value, parse_as(_element_field("VALUE"), "double")).alias(
            "value"
        ),
        parse_as(_element_field("PERIOD_END_DATE"), "date").alias("period_end_date"),
    )


TYPED_VIEWS = {"index": index_view, "attributes": attributes_view}


def load_filings(files: DataFrame, kind: str, output_path: str) -> DataFrame:
    """Write the raw array elements of ``files`` to ``output_path`` and return their typed view.

    Registers the temp views ``filing_<kind>``, ``filing_<kind>_raw`` for keys that the typed
    view omits, and ``filing_<kind>_skipped`` for files that are not a JSON array.
    """
    loaded = store(parse_array_files(files, TEXT_KEYS[kind]), output_path)
    skipped = get_skipped_files(loaded)
    skipped.createOrReplaceTempView(f"filing_{kind}_skipped")
    log.info("Skipped %d files; see the view filing_%s_skipped", skipped.count(), kind)
    get_array_elements(loaded).createOrReplaceTempView(f"filing_{kind}_raw")
    TYPED_VIEWS[kind](get_array_elements(loaded)).createOrReplaceTempView(
        f"filing_{kind}"
    )
    return files.sparkSession.table(f"filing_{kind}")


def average_metric_per_company(
    index: DataFrame, attributes: DataFrame, tag: str
) -> DataFrame:
    """Compute each company's ``average`` for ``tag``, with one row per name it has filed under.

    Both sides are aggregated first to avoid a many-to-many join between a company's metrics
    and its filings.
    """
    metrics = attributes.filter(col("tag") == tag)
    averages = metrics.groupBy("cik").agg(avg("value").alias("average"))
    return index.select("cik", "company_name").distinct().join(averages, "cik")


def _files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "filing_files").filter(col("kind") == kind)
    )


def filings_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the filing headers and return their typed view."""
    output_path = f"{create_scratch_directory(spark, 'filings')}/index"
    return load_filings(_files(spark, data_dir, "index"), "index", output_path)


def filings_attributes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reported metrics and return their typed view."""
    output_path = f"{create_scratch_directory(spark, 'filings')}/attributes"
    return load_filings(
        _files(spark, data_dir, "attributes"), "attributes", output_path
    )


def filings_average_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average reported revenue per company."""
    index, attributes = (
        build_view(
            get_array_elements(
                parse_array_files(_files(spark, data_dir, kind), TEXT_KEYS[kind])
            )
        )
        for kind, build_view in TYPED_VIEWS.items()
    )
    revenues = average_metric_per_company(index, attributes, REVENUE_TAG)
    return revenues.withColumnRenamed("average", "avg_revenue")
