"""Flatten arrays, sets, maps and structs into key-value rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)


def as_set(elements: Column) -> Column:
    """Return the distinct non-null elements of an array in ascending order."""
    return sort_array(array_distinct(array_compact(elements)))


def _entry(key: Column, value: Column) -> Column:
    return struct(key.cast("string").alias("key"), value.cast("string").alias("value"))


def list_entries(elements: Column) -> Column:
    """Convert each array element to an entry with a null key, preserving order."""
    return transform(elements, lambda element: _entry(lit(None), element))


def pair_entries(records: Column, key_field: str, value_field: str) -> Column:
    """Convert each struct in an array to an entry using ``key_field`` and ``value_field``."""
    return transform(
        records, lambda record: _entry(record[key_field], record[value_field])
    )


def map_entries(mapping: Column) -> Column:
    """Return the entries of a map, sorted by key."""
    return pair_entries(sort_array(F.map_entries(mapping)), "key", "value")


def record_entries(record: Column, fields: Sequence[str]) -> Column:
    """Return an entry for each of ``fields``, keyed by field name, or null for a null struct."""
    entries = array(*(_entry(lit(name), record[name]) for name in fields))
    return when(record.isNotNull(), entries)


def flatten_entries(
    df: DataFrame, keys: Sequence[str], sources: Mapping[str, Column]
) -> DataFrame:
    """Explode each of ``sources`` into one row per entry, in a single scan with no shuffle.

    Returns ``keys``, ``source``, ``position`` (1-based), ``entry_key`` and ``entry_value``.
    """
    entries_by_source = map_from_arrays(lit(list(sources)), array(*sources.values()))
    return (
        df.select(*keys, explode(entries_by_source).alias("source", "_entries"))
        .select(*keys, "source", posexplode("_entries").alias("_index", "_entry"))
        .select(
            *keys,
            "source",
            (col("_index") + 1).alias("position"),
            col("_entry.key").alias("entry_key"),
            col("_entry.value").alias("entry_value"),
        )
    )
