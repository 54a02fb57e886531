"""Row numbers, ranks, lead/lag and top-k for groups of any size.

``with_row_number``, ``with_ranks``, ``with_next`` and ``with_previous`` match the corresponding
window functions and shuffle the rows once, without requiring a task to hold a whole group. Each
task processes one slice (a range partition of the sort order) and needs only one summary row per
slice from the others. With no ``keys``, the whole table is one group.

These four functions scan their input more than once, so it must be deterministic. Pass expensive
or non-deterministic input through ``millrace.workspace.materialize`` first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    lead,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    when,
)

from millrace.plans.slices import (
    RangePartitioner,
    SortKey,
    asc,
    plan_range_partitions,
    to_sort_columns,
)

_SLICE_COLUMN = "_slice"
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_rows(df: DataFrame, order_by: Sequence[SortKey], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, with a 1-based ``position`` as the first column.

    Each task keeps a heap of ``k`` rows, and only the final ``k`` rows are numbered.
    """
    sort_columns = to_sort_columns(order_by)
    position = row_number().over(Window.orderBy(*sort_columns))
    return df.orderBy(*sort_columns).limit(k).select(position.alias("position"), "*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SortKey], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key by ``order_by``, with a 1-based ``position``.

    For small ``k``, Spark applies a group limit before the shuffle, so a hot key sends ``k`` rows
    per task. For larger ``k``, the rows are numbered using range partitioning.
    """
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*keys).orderBy(*to_sort_columns(order_by))
        numbered_df = df.withColumn("position", row_number().over(window))
    else:
        numbered_df = with_row_number(df, keys, order_by, "position")
    top_k_df = numbered_df.filter(col("position") <= k)
    return top_k_df.withColumn("position", col("position").cast("int"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SortKey]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. ``dropDuplicates`` keeps an arbitrary row."""
    window = Window.partitionBy(*keys).orderBy(*to_sort_columns(order_by))
    numbered_df = df.withColumn("_place", row_number().over(window))
    return numbered_df.filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``sequence_cols``. Also supports streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*sequence_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    output_col: str,
    slice_count: int | None = None,
) -> DataFrame:
    """Add ``output_col``, a 1-based, 64-bit row number within each key, sorted by ``order_by``.

    The result is globally sorted across partitions by ``keys`` (nulls first), then ``order_by``.
    Writing it produces an ordered sequence of sorted files without another shuffle.
    """
    sliced_df, partitioner = _assign_slices(df, keys, order_by, slice_count)
    counts_df = (
        _filter_boundary_key_rows(sliced_df, partitioner, keys)
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(count("*").alias("_size"))
    )
    offsets_df = counts_df.select(
        _SLICE_COLUMN, F.sum("_size").over(_running_window(keys)).alias("rows")
    )
    local_row_number = row_number().over(_slice_window(keys, order_by))
    numbered_df = _with_carryover(
        _repartition_by_slice(sliced_df, partitioner).withColumn(
            output_col, local_row_number
        ),
        offsets_df,
        partitioner,
        keys,
    )
    return numbered_df.withColumn(
        output_col, col(output_col) + _get_carryover("rows")
    ).drop(_SLICE_COLUMN, "_carry")


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    tie_break: Sequence[SortKey],
    slice_count: int | None = None,
) -> DataFrame:
    """Add 64-bit ``row_number``, ``rank`` and ``dense_rank`` columns within each key.

    Rows tied on ``order_by`` form a peer group and share both ranks. ``tie_break`` determines
    their row numbers and allows even a single large peer group to be split across tasks.
    """
    sliced_df, partitioner = _assign_slices(
        df, keys, [*order_by, *tie_break], slice_count
    )
    rank_cols = [key.name for key in order_by]
    ends_in_slice = ~partitioner.starts_with(col(_SLICE_COLUMN) + 1, rank_cols)
    slice_stats_df = (
        _filter_boundary_key_rows(sliced_df, partitioner, keys)
        .groupBy(*keys, _SLICE_COLUMN, *rank_cols)
        .agg(count("*").alias("_size"))
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(
            F.sum("_size").alias("_rows"),
            count_if(ends_in_slice).alias("_closed_tiers"),
            F.sum(when(ends_in_slice, 0).otherwise(col("_size"))).alias(
                "_open_tier_rows"
            ),
        )
        .withColumn("_rows", F.sum("_rows").over(_running_window(keys)))
    )
    last_peer_group_end = when(
        col("_closed_tiers") > 0, col("_rows") - col("_open_tier_rows")
    )
    offsets_df = slice_stats_df.select(
        _SLICE_COLUMN,
        col("_rows").alias("rows"),
        F.sum("_closed_tiers").over(_running_window(keys)).alias("closed_tiers"),
        F.max(last_peer_group_end).over(_running_window(keys)).alias("closed_rows"),
    )

    local_ranks_df = _repartition_by_slice(sliced_df, partitioner).withColumns(
        {
            "row_number": row_number().over(
                _slice_window(keys, [*order_by, *tie_break])
            ),
            "rank": rank().over(_slice_window(keys, order_by)),
            "dense_rank": dense_rank().over(_slice_window(keys, order_by)),
        }
    )
    # Only the first peer group in a slice can have started in an earlier slice.
    rank_offset = when(col("rank") == 1, _get_carryover("closed_rows")).otherwise(
        _get_carryover("rows")
    )
    ranked_df = _with_carryover(
        local_ranks_df, offsets_df, partitioner, keys
    ).withColumns(
        {
            "row_number": col("row_number") + _get_carryover("rows"),
            "rank": col("rank") + rank_offset,
            "dense_rank": col("dense_rank") + _get_carryover("closed_tiers"),
        }
    )
    return ranked_df.drop(_SLICE_COLUMN, "_carry")


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    columns: Mapping[str, str],
    slice_count: int | None = None,
) -> DataFrame:
    """Add values from the key's next row by ``order_by`` (lead), or null on its last row.

    ``columns`` maps each output column to its source column. The row after the end of a slice is
    the next range boundary, so no second pass is needed to find it.
    """
    sort_names = {*keys, *(key.name for key in order_by)}
    order_by = [
        *order_by,
        *(asc(name) for name in columns.values() if name not in sort_names),
    ]
    sliced_df, partitioner = _assign_slices(df, keys, order_by, slice_count)
    window = _slice_window(keys, order_by)
    next_slice = col(_SLICE_COLUMN) + 1
    crosses_boundary = lead(lit(1)).over(window).isNull() & partitioner.starts_with(
        next_slice, keys
    )
    lead_columns = {
        output_col: when(
            crosses_boundary, partitioner.first_row(next_slice)[source_col]
        ).otherwise(lead(source_col).over(window))
        for output_col, source_col in columns.items()
    }
    return (
        _repartition_by_slice(sliced_df, partitioner)
        .withColumns(lead_columns)
        .drop(_SLICE_COLUMN)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    columns: Mapping[str, str],
    slice_count: int | None = None,
) -> DataFrame:
    """Add values from the key's previous row by ``order_by`` (lag), or null on its first row."""
    return with_next(
        df, keys, [key.reversed() for key in order_by], columns, slice_count
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    slice_count: int | None,
) -> tuple[DataFrame, RangePartitioner]:
    partitioner = plan_range_partitions(
        df, [*(asc(key, nulls_first=True) for key in keys), *order_by], slice_count
    )
    return partitioner.assign(df, _SLICE_COLUMN), partitioner


def _repartition_by_slice(df: DataFrame, partitioner: RangePartitioner) -> DataFrame:
    return df.repartitionById(partitioner.count, _SLICE_COLUMN)


def _slice_window(keys: Sequence[str], order_by: Sequence[SortKey]) -> WindowSpec:
    return Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*to_sort_columns(order_by))


def _running_window(keys: Sequence[str]) -> WindowSpec:
    """Return a cumulative window over summary rows, of which there is at most one per slice."""
    return Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)


def _filter_boundary_key_rows(
    df: DataFrame, partitioner: RangePartitioner, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key continues into the next slice. Each slice has at most one such key."""
    return df.filter(partitioner.starts_with(col(_SLICE_COLUMN) + 1, keys))


def _with_carryover(
    df: DataFrame,
    offsets_df: DataFrame,
    partitioner: RangePartitioner,
    keys: Sequence[str],
) -> DataFrame:
    """Join each slice's running totals, as ``_carry``, to the same key in the next slice."""
    totals = struct(*offsets_df.drop(_SLICE_COLUMN).columns)
    # Safe to broadcast: one row per slice, so fewer than MAX_RANGES rows in total.
    carryover_df = broadcast(
        offsets_df.select(
            (col(_SLICE_COLUMN) + 1).alias(_SLICE_COLUMN), totals.alias("_carry")
        )
    )
    is_boundary_key = partitioner.starts_with(col(_SLICE_COLUMN), keys)
    return df.join(carryover_df, _SLICE_COLUMN, "left").withColumn(
        "_carry", when(is_boundary_key, col("_carry"))
    )


def _get_carryover(name: str) -> Column:
    return coalesce(col("_carry")[name], lit(0))
