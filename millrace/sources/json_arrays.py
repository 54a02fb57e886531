"""Parse files containing a single JSON array into one semi-structured row per element."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    forall,
    posexplode_outer,
    size,
    when,
)

from millrace.functions.expressions import all_conditions, holds
from millrace.functions.json_values import (
    element_texts,
    field_text,
    json_field,
    json_type,
    parse_json,
)
from millrace.plans.barrier import evaluate_once


def parse_array_files(files_df: DataFrame, text_keys: Sequence[str] = ()) -> DataFrame:
    """Explode whole files into ``file_path``, zero-based ``element_no`` and variant ``element``.

    A file whose ``content`` is not exactly one valid JSON array produces a single row with a null
    ``element_no``, so one pass yields both the data and the list of skipped files.

    Variant parsing sorts keys and normalizes ``1.50`` to ``1.5``. In files where that could affect
    any of ``text_keys``, each element's raw JSON is kept in ``as_written`` for :func:`element_field`.
    """

    def has_only_string_or_null_fields(element: Column) -> Column:
        field_types = (
            json_type(json_field(element, key, "variant")) for key in text_keys
        )
        return all_conditions(
            ~holds(~field_type.isin("STRING", "VOID")) for field_type in field_types
        )

    content = col("content")
    parsed_df = evaluate_once(
        files_df, "element", parse_json(content, "array<variant>")
    )
    is_null_or_nonempty = col("element").isNull() | (size("element") > 0)
    raw_elements = when(
        ~forall("element", has_only_string_or_null_fields), element_texts(content)
    )
    parsed_df = parsed_df.filter(is_null_or_nonempty).withColumn(
        "as_written", coalesce(raw_elements, array())
    )
    exploded = posexplode_outer(arrays_zip("element", "as_written")).alias(
        "element_no", "_both"
    )
    return parsed_df.select("file_path", exploded).select(
        "file_path", "element_no", "_both.*"
    )


def element_field(key: str) -> Column:
    """Extract ``key`` from each element, returning strings unquoted and other values as JSON."""
    value = json_field(col("element"), key)
    raw_json = col("as_written")
    return when(raw_json.isNull(), value).when(
        value.isNotNull(), field_text(raw_json, key)
    )


def get_array_elements(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_array_files` to rows that are array elements."""
    return parsed_df.filter(col("element_no").isNotNull())


def get_skipped_files(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file that :func:`parse_array_files` could not parse."""
    return parsed_df.filter(col("element_no").isNull()).select("file_path")
