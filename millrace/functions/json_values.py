"""Strict JSON parsing and typed accessors that distinguish ``5`` from ``"5"``."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.expressions import bind_once

NUMERIC_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")

_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one valid JSON value of ``data_type``, or return null.

    Spark's parsers stop after the first value and ignore trailing content. Wrapping the text in
    an envelope object forces them to consume all of it. The envelope key is randomly generated
    for each plan, so the input cannot close or reopen the envelope.

    For duplicate keys, the last value wins. Variants need a session setting for this, so this
    function enables ``spark.sql.variant.allowDuplicateKeys`` on the active session.

    A ``string`` field receives the content of a JSON string, or the JSON text of any other value.
    Declare numbers as ``variant`` and read them with :func:`json_number` or :func:`json_integer`,
    so that a type mismatch nulls only the affected field.
    """
    SparkSession.active().conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    envelope_key = f"s{uuid.uuid4().hex[-12:]}"
    envelope = from_json(
        concat(
            lit(f'{{"{envelope_key}":{{"":['), text, lit(f'],"{envelope_key}":null}}}}')
        ),
        f"{envelope_key} map<string, array<{data_type}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        keys = map_keys(parsed[envelope_key])
        values = get(map_values(parsed[envelope_key]), 0)
        is_valid = (
            parsed["fault"].isNull()
            & (get(keys, 1) == envelope_key)
            & (size(values) == 1)
        )
        return when(is_valid, get(values, 0))

    return bind_once(envelope, unwrap_envelope)


def quote_numbers(text: Column, prefix: str = "") -> Column:
    """Quote the numbers in valid JSON so that ``1.50`` is not parsed as ``1.5``."""
    skip_pattern = rf'(?:[^"\d-]++|{_JSON_STRING_PATTERN})*+'
    return regexp_replace(text, rf"\G({skip_pattern})([\d.eE+-]+)", f'$1"{prefix}$2"')


def compact_json(text: Column) -> Column:
    """Remove whitespace between the tokens of valid JSON, leaving everything else unchanged."""
    return regexp_replace(text, rf"({_JSON_STRING_PATTERN})|\s++", "$1")


def element_texts(json_array: Column) -> Column:
    """Extract a valid JSON array's elements as text, preserving key order and number formatting."""
    marker = uuid.uuid4().hex
    elements = from_json(quote_numbers(json_array, marker), "array<string>")
    return transform(elements, lambda text: _unquote_numbers(text, marker))


def field_text(json_object: Column, key: str) -> Column:
    """Extract a valid JSON object's ``key`` as text, preserving key order and number formatting."""
    marker = uuid.uuid4().hex
    parsed = from_json(
        quote_numbers(json_object, marker), StructType().add(key, "string")
    )
    return _unquote_numbers(parsed[key], marker)


def _unquote_numbers(text: Column, marker: str) -> Column:
    return regexp_replace(text, rf'"?{marker}([\d.eE+-]+)"?', "$1")


def json_type(value: Column) -> Column:
    """Return a variant's type name without precision or scale, or ``VOID`` for a JSON null."""
    return substring_index(schema_of_variant(value), "(", 1)


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    return when(json_type(value).isin(*NUMERIC_TYPES), value.try_cast("double"))


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Cast a variant to ``data_type`` if it is an in-range JSON integer, otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def json_field(value: Column, key: str, data_type: str = "string") -> Column:
    """Return a variant's top-level ``key`` (case-sensitive), or null if it has no such field."""
    return try_variant_get(value, f'$["{key}"]', data_type)
