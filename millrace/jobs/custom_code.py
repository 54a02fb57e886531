"""Examples of running custom Python functions with ``millrace.operators.user_code``."""

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit

from millrace.functions.text import ASCII_WHITE_SPACE, WORD_PATTERN
from millrace.jobs.inputs import access_log
from millrace.operators.user_code import (
    TaggedOutputs,
    flat_map_rows,
    map_reduce,
    make_pandas_udf,
    make_scalar_udf,
)
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_directory

ADDRESS_TYPE = "struct<local_part string, domain string>"
TRAFFIC_TYPE = "struct<requests bigint, total_bytes bigint, max_bytes bigint>"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STATUS_AND_SIZE = re.compile(r'" ([0-9]{3}) (?:([0-9]{1,15})(?: |\Z))?')


def split_email(email: str | None) -> tuple[str | None, str | None]:
    """Split an email at the first ``@`` into its local part and ASCII-lowercased domain."""
    local_part, separator, domain = (
        (email or "").strip(ASCII_WHITE_SPACE).partition("@")
    )
    return (local_part, domain.translate(_ASCII_LOWER)) if separator else (None, None)


def split_emails(emails: pd.Series) -> pd.DataFrame:
    """Split a batch of emails; the vectorized version of :func:`split_email`."""
    stripped = emails.fillna("").str.strip(ASCII_WHITE_SPACE)
    parts = stripped.str.extract(r"(?s)\A(?P<local_part>[^@]*)@(?P<domain>.*)").astype(
        "string"
    )
    return parts.assign(domain=parts["domain"].str.translate(_ASCII_LOWER))


def tag_words(title: str | None) -> Iterator[tuple[str, int, str]]:
    """Yield ``(tag, position, word)`` for each word in a title, tagged ``number`` or ``word``."""
    for position, word in enumerate(re.findall(WORD_PATTERN, title or ""), start=1):
        yield "number" if word.isascii() and word.isdigit() else "word", position, word


def traffic_by_status(lines: Iterator[str]) -> Iterator[tuple[int, dict]]:
    """Map each parsable log line to its HTTP status and the request's traffic metrics."""
    for line in lines:
        if match := _STATUS_AND_SIZE.search(line):
            size = int(match[2] or 0)
            yield int(match[1]), {"requests": 1, "total_bytes": size, "max_bytes": size}


def add_traffic(status: int, parts: Iterator[dict]) -> dict:
    """Merge partial traffic aggregates. Used as both the combiner and the reducer."""
    requests = total_bytes = max_bytes = 0
    for part in parts:
        requests += part["requests"]
        total_bytes += part["total_bytes"]
        max_bytes = max(max_bytes, part["max_bytes"])
    return {"requests": requests, "total_bytes": total_bytes, "max_bytes": max_bytes}


def custom_row_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each profile's email with both a scalar UDF and a pandas UDF in a single scan."""
    parts_by_mode = create_map(
        lit("row"),
        make_scalar_udf(split_email, ADDRESS_TYPE)("email"),
        lit("batch"),
        make_pandas_udf(split_emails, ADDRESS_TYPE)("email"),
    )
    profiles = read_table(spark, data_dir, "user_profiles")
    exploded = profiles.select("user_id", explode(parts_by_mode).alias("mode", "parts"))
    return exploded.select("mode", "user_id", "parts.*")


def custom_tagged_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize post titles, write numbers and words to separate outputs, and return all rows."""
    posts = read_table(spark, data_dir, "blog_posts")
    words = flat_map_rows(
        posts, ["post_id"], ["title"], tag_words, "position int, word string"
    )
    outputs = TaggedOutputs.store(
        words, f"{create_scratch_directory(spark, 'title_words')}/words"
    )
    return outputs.rows.select("post_id", "position", "tag", "word")


def custom_mapper_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes per HTTP status with MapReduce over the access log."""
    traffic = map_reduce(
        access_log(spark, data_dir),
        traffic_by_status,
        add_traffic,
        combiner=add_traffic,
        key_type="int",
        value_type=TRAFFIC_TYPE,
    )
    return traffic.select(col("key").alias("status"), "result.*")
