"""Strict conversion of text to typed values.

Spark's casts also accept padding, exponents and literals such as ``NaN``, which in input files
usually indicate corrupt data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import struct, when

from millrace.functions.expressions import bind_once
from millrace.functions.json_values import compact_json, parse_json

# Variants sort keys and normalise 1.50 to 1.5, so this type also stores the original JSON text.
JSON_WITH_TEXT = "struct<value variant, text string>"

# Validation regex for each data type.
_TYPE_PATTERNS = {
    "int": r"^-?[0-9]+\z",
    "bigint": r"^-?[0-9]+\z",
    "double": r"^-?[0-9]+(?:\.[0-9]+)?\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def _get_type_pattern(data_type: str) -> str:
    if data_type.startswith("decimal"):
        return _TYPE_PATTERNS["double"]
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(f"Text cannot be read as {data_type}")
    return _TYPE_PATTERNS[data_type]


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid input.

    Supported types are string, int, bigint, double, decimal, date, variant and ``JSON_WITH_TEXT``.
    """
    if data_type == "string":
        return text
    if data_type == "variant":
        return parse_json(text, "variant")
    if data_type == JSON_WITH_TEXT:
        fields = parse_json(text, "variant").alias("value"), compact_json(text).alias(
            "text"
        )
        return bind_once(
            struct(*fields), lambda json: when(json["value"].isNotNull(), json)
        )
    return when(text.rlike(_get_type_pattern(data_type)), text.try_cast(data_type))


def parse_as_sql(text: str, data_type: str) -> str:
    """Build the SQL equivalent of :func:`parse_as` for scalar types, for use in views."""
    if data_type == "string":
        return text
    return f"CASE WHEN {text} RLIKE r'{_get_type_pattern(data_type)}' THEN try_cast({text} AS {data_type}) END"
