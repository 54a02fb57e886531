"""Deterministically partition a sort order into ranges of roughly equal size.

A window function sends all rows of a key to one task. Range partitioning (by key, then by the
sort columns) spreads a hot key over as many tasks as its size requires. Unlike the partition ID
after ``repartitionByRange``, a row's range ID is a pure function of its values, so it is stable
across passes and task retries and needs no checkpointing.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from millrace.functions.expressions import all_conditions
from millrace.plans.barrier import evaluate_once
from millrace.plans.sizing import sample_of

ROWS_PER_RANGE = 4_000_000
MAX_RANGES = 20_000
_SAMPLE_ROWS_PER_RANGE = 50


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order. Nulls sort last unless ``nulls_first`` is set."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        """Return this key as a sort expression for ``orderBy``."""
        column = col(self.name)
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()

    def reversed(self) -> "SortKey":
        """Return a key with the opposite direction and null ordering."""
        return SortKey(self.name, not self.descending, not self.nulls_first)

    def sorts_after(self, other: Column) -> Column:
        """Return whether the current row sorts after ``other``, assuming their values differ."""
        value = col(self.name)
        is_after = value < other if self.descending else value > other
        return coalesce(
            is_after, value.isNotNull() if self.nulls_first else value.isNull()
        )


def asc(name: str, nulls_first: bool = False) -> SortKey:
    """Create an ascending sort key."""
    return SortKey(name, False, nulls_first)


def desc(name: str, nulls_first: bool = False) -> SortKey:
    """Create a descending sort key. NaN is greater than any number."""
    return SortKey(name, True, nulls_first)


def to_sort_columns(order: Sequence[SortKey]) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [key.column() for key in order]


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns rows to ``count`` contiguous ranges of ``order``, numbered from 0.

    ``cuts`` is a constant array of range boundaries, which are distinct rows from the data.
    Boundary ``i`` is the inclusive lower bound of range ``i + 1``.
    """

    order: Sequence[SortKey]
    cuts: Column
    count: int

    def assign(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's range ID as ``name``, using a binary search unrolled into generated code."""
        range_id = lit(0)
        is_at_or_after = self._reaches(col("_cut"))
        for bit in reversed(range((self.count - 1).bit_length())):
            df = df.withColumn(name, range_id)
            candidate = col(name) + (1 << bit)
            df = df.withColumn("_cut", self.first_row(candidate))
            range_id = when(is_at_or_after, candidate).otherwise(col(name))
        return evaluate_once(df, name, range_id).drop("_cut")

    def first_row(self, range_id: Column) -> Column:
        """Return the lower bound of a range, or null for range 0 and IDs beyond the last range."""
        return get(self.cuts, range_id - 1)

    def starts_with(self, range_id: Column, col_names: Sequence[str]) -> Column:
        """Return whether the lower bound of a range matches the current row on ``col_names``."""
        boundary = self.first_row(range_id)
        return boundary.isNotNull() & all_conditions(
            col(name).eqNullSafe(boundary[name]) for name in col_names
        )

    def _reaches(self, boundary: Column) -> Column:
        is_at_or_after = lit(True)
        for key in reversed(self.order):
            is_equal = col(key.name).eqNullSafe(boundary[key.name])
            is_at_or_after = when(is_equal, is_at_or_after).otherwise(
                key.sorts_after(boundary[key.name])
            )
        return boundary.isNotNull() & is_at_or_after


def plan_range_partitions(
    df: DataFrame,
    order: Sequence[SortKey],
    num_ranges: int | None = None,
    total_rows: int | None = None,
) -> RangePartitioner:
    """Compute up to ``num_ranges`` ranges by sampling ``df``, which must be deterministic.

    Defaults to one range per core, or more if ranges would exceed ``ROWS_PER_RANGE``. The
    sample has a fixed number of rows per range, regardless of input size.
    """
    total_rows = df.count() if total_rows is None else total_rows
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        num_ranges or max(parallelism, math.ceil(total_rows / ROWS_PER_RANGE)),
        MAX_RANGES,
    )
    sample_size = min(total_rows, max(num_ranges * _SAMPLE_ROWS_PER_RANGE, 2_000))
    stride = max(1, math.ceil(sample_size / num_ranges))

    keys_df = df.select(*dict.fromkeys(key.name for key in order))
    boundaries_df = (
        sample_of(keys_df, total_rows, sample_size)
        .repartition(1)
        .sortWithinPartitions(*to_sort_columns(order))
        .withColumn("_place", monotonically_increasing_id())
        .filter(
            (col("_place") % stride == 0)
            & col("_place").between(1, stride * (num_ranges - 1))
        )
        .groupBy(*keys_df.columns)
        .agg(F.min("_place").alias("_place"))
        .select("_place", struct(*keys_df.columns).alias("cut"))
    )
    boundaries = boundaries_df.toArrow().sort_by("_place")["cut"].combine_chunks()
    # A scalar subquery stores the array once. A literal would be copied at every reference.
    subquery_df = df.sparkSession.createDataFrame(
        pa.table({"cuts": pa.ListArray.from_arrays([0, len(boundaries)], boundaries)}),
        StructType().add("cuts", ArrayType(keys_df.schema)),
    )
    return RangePartitioner(tuple(order), subquery_df.scalar(), len(boundaries) + 1)
