"""Keys derived from data: hash buckets, surrogate keys and time-based UUIDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType, VariantType

from millrace.functions.times import to_instant, to_utc

_TIME_UUID_PATTERN = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
# Microseconds from the version 1 UUID epoch, 1582-10-15 (RFC 9562), to the Unix epoch.
_UUID_EPOCH_MICROS = 12_219_292_800_000_000


def key_bucket(key: Column, num_buckets: int) -> Column:
    """Hash ``key`` to a deterministic bucket from 0 to ``num_buckets - 1``. Null is a valid key."""
    if num_buckets < 1:
        raise ValueError("There must be at least one bucket")
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def row_hash(schema: StructType) -> Column:
    """Hash a row's scalar columns, for partitioning that is deterministic across task retries."""
    scalar_columns = [
        field.name
        for field in schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return xxhash64(lit(0), *scalar_columns)


def held_out(key: Column, fraction: float) -> Column:
    """Flag about ``fraction`` of keys as a holdout set, stable across runs and partitionings."""
    return key_bucket(key, 10_000) < round(fraction * 10_000)


def surrogate_key(natural_key: Column) -> Column:
    """Return a deterministic, non-null 64-bit surrogate key that requires no lookup."""
    return xxhash64(natural_key.isNull(), natural_key)


def time_id(utc_time: Column, discriminator: Column) -> Column:
    """Build a version 1 UUID from a UTC timestamp, hashing ``discriminator`` for the other bits."""
    ticks = (unix_micros(to_instant(utc_time)) + _UUID_EPOCH_MICROS) * 10
    time_hex, hash_hex = (
        lpad(F.hex(number), 16, "0") for number in (ticks, xxhash64(discriminator))
    )
    groups = [
        time_hex.substr(9, 8),
        time_hex.substr(5, 4),
        concat(lit("1"), time_hex.substr(2, 3)),
        concat(lit("8"), hash_hex.substr(2, 3)),
        hash_hex.substr(5, 12),
    ]
    return when(ticks >= 0, lower(concat_ws("-", *groups)))


def time_of_id(time_uuid: Column) -> Column:
    """Extract the UTC timestamp from a version 1 UUID, or return null for any other string.

    These UUIDs start with the low bits of the timestamp, so their strings do not sort
    chronologically. Sort by the extracted timestamp instead.
    """
    time_hex = concat(
        time_uuid.substr(16, 3), time_uuid.substr(10, 4), time_uuid.substr(1, 8)
    )
    ticks = when(
        time_uuid.rlike(_TIME_UUID_PATTERN), conv(time_hex, 16, 10).cast("bigint")
    )
    micros = call_function("div", ticks, lit(10)) - _UUID_EPOCH_MICROS
    return to_utc(timestamp_micros(micros))
