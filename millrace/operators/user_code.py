"""Apply user-defined Python functions to DataFrames when no built-in function covers the logic.

Rows are sent to Python in Arrow batches and every step is streamed, so neither a partition nor
the values of a single key have to fit in memory.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pandas_udf, udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.formats import store

Mapper = Callable[[Iterator[str]], Iterable[tuple[Any, Any]]]
Reducer = Callable[[Any, Iterator[Any]], Any]

_OUTPUT_BATCH_ROWS = 10_000
_COMBINE_AFTER_VALUES = 100_000


def make_scalar_udf(
    func: Callable[[Any], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow-optimized UDF that calls ``func`` on each value (``None`` for null)."""
    return udf(func, result_type, useArrow=True)


def make_pandas_udf(
    func: Callable[[pd.Series], pd.Series | pd.DataFrame], result_type: str
) -> Callable[[Column], Column]:
    """Create a pandas UDF that calls ``func`` on each batch of values as a Series.

    ``func`` must return a Series of the same length, or a pandas DataFrame for a struct type.
    """

    def wrapper(values: pd.Series) -> pd.Series:
        return func(values)

    return pandas_udf(wrapper, result_type)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, producing rows that match ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = iter(func(rows))
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def flat_map_rows(
    df: DataFrame,
    keep: Sequence[str],
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each input row to zero or more tagged rows.

    ``func`` takes the values of ``input_cols`` and yields tuples of a tag followed by the
    fields of ``schema``. The result contains the ``keep`` columns, ``tag`` and those fields.
    """
    num_keep_cols = len(keep)

    def expand_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            for result in func(*row[num_keep_cols:]):
                yield (*row[:num_keep_cols], *result)

    input_exprs = [col(name).alias(f"_input_{i}") for i, name in enumerate(input_cols)]
    prefix_ddl = df.select(*keep, lit("").alias("tag")).schema.toNullable().toDDL()
    return map_partitions(
        df.select(*keep, *input_exprs), expand_rows, f"{prefix_ddl}, {schema}"
    )


@dataclass(frozen=True)
class TaggedOutputs:
    """Multiple outputs stored as one dataset partitioned by tag."""

    rows: DataFrame

    @classmethod
    def store(cls, tagged_df: DataFrame, path: str) -> "TaggedOutputs":
        """Write ``tagged_df`` to ``path``, computing it once for all outputs."""
        return cls(store(tagged_df, path, partition_by=["tag"]))

    def __getitem__(self, tag: str) -> DataFrame:
        """Return the rows for ``tag``, scanning only its partition."""
        return self.rows.where(col("tag") == tag).drop("tag")


def reduce_by_key(
    pairs: DataFrame,
    reducer: Reducer,
    result_type: str,
    combiner: Reducer | None = None,
) -> DataFrame:
    """Reduce the ``value`` column of ``pairs`` by scalar ``key``, returning ``key`` and ``result``.

    ``reducer`` aggregates an iterator over one key's values; structs are passed as dicts.
    ``combiner`` pre-aggregates a subset of them into a single value before the shuffle and may
    run any number of times. With a combiner, a hot key shuffles about one row per partition.
    Without one, all of its values stream through a single reducer.
    """

    def reduce_partition(sorted_pairs: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_pairs, itemgetter(0)):
            yield key, reducer(key, map(itemgetter(1), group))

    pairs = pairs.select("key", "value")
    if combiner:
        pairs = map_partitions(
            pairs, partial(_combine_pairs, combiner=combiner), pairs.schema.toDDL()
        )
    sorted_df = pairs.repartition("key").sortWithinPartitions("key")
    return map_partitions(
        sorted_df, reduce_partition, f"key {pairs.dtypes[0][1]}, result {result_type}"
    )


def map_reduce(
    lines_df: DataFrame,
    mapper: Mapper,
    reducer: Reducer,
    *,
    key_type: str,
    value_type: str,
    result_type: str | None = None,
    combiner: Reducer | None = None,
) -> DataFrame:
    """Map the ``line`` column to key-value pairs and aggregate them with :func:`reduce_by_key`.

    ``mapper`` consumes all lines of a partition. ``combiner``, if given, runs on the mapper's
    output before it leaves the Python worker.
    """

    def apply_mapper(rows: Iterator[tuple]) -> Iterable[tuple]:
        pairs = mapper(line for (line,) in rows)
        return _combine_pairs(pairs, combiner) if combiner else pairs

    pairs = map_partitions(
        lines_df.select("line"), apply_mapper, f"key {key_type}, value {value_type}"
    )
    return reduce_by_key(pairs, reducer, result_type or value_type)


def _combine_pairs(pairs: Iterable[tuple], combiner: Reducer) -> Iterator[tuple]:
    """Combine values by key in chunks, flushing the buffer at its key limit to bound memory."""
    pairs, buffer = iter(pairs), defaultdict(list)
    while chunk := list(islice(pairs, _COMBINE_AFTER_VALUES)):
        for key, value in chunk:
            buffer[key].append(value)
        for key, values in buffer.items():
            if len(values) > 1:
                buffer[key] = [combiner(key, iter(values))]
        if len(buffer) >= _COMBINE_AFTER_VALUES:
            yield from ((key, values[0]) for key, values in buffer.items())
            buffer.clear()
    yield from ((key, values[0]) for key, values in buffer.items())
