"""Skew-resistant equi-joins.

Each returns exactly the same rows as a plain join on a key with the same name on both sides.
Salts are derived from row values, so give exact duplicates a distinguishing column, for example
with ``millrace.sources.tables.with_row_location_hash``.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from millrace.functions.keys import row_hash
from millrace.plans.sizing import measure_size_bytes, sample_of, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 128 * 1024**2
_MAX_LOGGED_KEYS = 20
_SALTS_PER_TASK = 4
_SAMPLE_ROWS_PER_SALT = 200
# A key with fewer sampled rows cannot be reliably classed as hot, however small the table is.
_MIN_HOT_SAMPLE_ROWS = 25

log = logging.getLogger(__name__)


def estimate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Sample ``df`` for non-null keys that exceed a quarter of an average shuffle partition.

    Each key has its estimated ``share`` of the rows and its salt count in ``pieces``. The
    threshold allows fewer than four hot keys per shuffle task, so the result is collected into
    a local DataFrame that is safe to broadcast and identical on every use.
    """
    spark = df.sparkSession
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(spark)
    total_rows = df.count()
    sample_rows = max(1, min(total_rows, total_salts * _SAMPLE_ROWS_PER_SALT))
    share = col("_sampled") / sample_rows
    hot = (
        sample_of(df.select(key), total_rows, sample_rows)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("_sampled"))
        .filter((share > 1 / total_salts) & (col("_sampled") >= _MIN_HOT_SAMPLE_ROWS))
        .select(
            key,
            share.alias("share"),
            ceil(share * total_salts).cast("int").alias("pieces"),
        )
    )
    hot_arrow = hot.toArrow()
    top_keys = hot_arrow.sort_by([("share", "descending")])[
        :_MAX_LOGGED_KEYS
    ].to_pylist()
    log.info("%d values of %s are hot: %s", len(hot_arrow), key, top_keys)
    return spark.createDataFrame(hot_arrow, hot.schema)


def count_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Report hot keys like :func:`estimate_hot_keys`, but with exact counts and including null."""
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    share = col("share")
    shares = df.groupBy(key).agg((count("*") / max(df.count(), 1)).alias("share"))
    return shares.filter(share > 1 / total_salts).withColumn(
        "pieces", ceil(share * total_salts).cast("int")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner or left join two large inputs, salting hot keys to distribute them across tasks.

    A hot key's ``left`` rows are salted by a hash of their values, so task retries are
    deterministic. Only hot keys' ``right`` rows are replicated across salts. ``hot`` defaults to
    :func:`estimate_hot_keys` of ``left``. If ``may_broadcast`` is false, both sides are shuffled
    regardless of their file sizes.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how!r}")
    hot = estimate_hot_keys(left, key) if hot is None else hot
    join_keys = [key]
    if how == "left" or not hot.isEmpty():
        left = _assign_salt(left, key, hot, "_piece")
        right = _replicate_across_salts(right, key, hot, "_piece")
        join_keys.append("_piece")
    return left.join(
        right if may_broadcast else right.hint("merge"), join_keys, how
    ).drop("_piece")


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two inputs whose join key may be skewed on either side or both.

    Each side is salted independently and replicated across the other's salts, so each task
    handles a few salt pairs. Both inputs are read more than once, so they should be
    materialized tables.
    """
    left_hot = estimate_hot_keys(left, key)
    right_hot = estimate_hot_keys(right, key)
    if left_hot.isEmpty() and right_hot.isEmpty():
        return left.join(right, key)
    salted_left = _replicate_across_salts(
        _assign_salt(left, key, left_hot, "_row"), key, right_hot, "_column"
    )
    salted_right = _replicate_across_salts(
        _assign_salt(right, key, right_hot, "_column"), key, left_hot, "_row"
    )
    # The output can be far larger than the input, so input size must not set the partition count.
    join_keys = [key, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    joined = salted_left.repartition(num_partitions, *join_keys).join(
        salted_right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_column")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    history: DataFrame | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Enrich batch or streaming ``facts`` with the columns of ``dimension``.

    If its measured size is within ``broadcast_limit``, the dimension is broadcast to avoid
    shuffling the facts; otherwise the join is salted. Hot keys are estimated from ``history``,
    any batch with a key distribution like that of the facts. It is required to salt a stream,
    and it avoids computing derived facts twice.
    """
    if measure_size_bytes(dimension) <= broadcast_limit:
        return facts.join(broadcast(dimension), key, how)
    if history is None and facts.isStreaming:
        raise ValueError(
            "The dimension is too large to broadcast: pass the stream's history"
        )
    hot = estimate_hot_keys(facts if history is None else history, key)
    return salted_join(facts, dimension, key, how, hot, may_broadcast=False)


def colocated_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables with identical bucketing on ``key``, without a shuffle.

    One task reads each bucket, so any hot keys in ``left`` are excluded from the bucketed join
    and joined separately by :func:`lookup_join`.
    """
    hot = estimate_hot_keys(left, key)
    if hot.isEmpty():
        return left.join(right.hint("merge"), key)
    hot_keys = broadcast(hot.select(key))
    hot_joined = lookup_join(
        left.join(hot_keys, key, "semi"), right.join(hot_keys, key, "semi"), key
    )
    return (
        left.join(hot_keys, key, "anti")
        .join(right.hint("merge"), key)
        .unionByName(hot_joined)
    )


def _with_salt_count(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    # Safe to broadcast: there are at most four hot keys per shuffle task.
    salt_counts = broadcast(hot.select(key, col("pieces").alias("_pieces")))
    return df.join(salt_counts, key, "left").fillna({"_pieces": 1})


def _assign_salt(df: DataFrame, key: str, hot: DataFrame, salt_col: str) -> DataFrame:
    """Assign each row one of its key's salts. Null keys never match, so they can take any salt."""
    hash_value = row_hash(df.schema)
    salt = when(col(key).isNull(), hash_value).otherwise(pmod(hash_value, "_pieces"))
    return _with_salt_count(df, key, hot).withColumn(salt_col, salt).drop("_pieces")


def _replicate_across_salts(
    df: DataFrame, key: str, hot: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt of its key."""
    exploded_salts = explode(sequence(lit(0), col("_pieces").cast("bigint") - 1))
    return (
        _with_salt_count(df, key, hot)
        .withColumn(salt_col, exploded_salts)
        .drop("_pieces")
    )
