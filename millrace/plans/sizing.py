"""Estimate DataFrame sizes and choose partition counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_REPARTITION_CONF_PREFIX = "spark.millrace.spread"
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes. No job is triggered."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` in a single pass.

    File sizes give no upper bound: a column of repeated strings may expand 1000x when decoded.
    """
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        row_bytes += coalesce(_variable_length_bytes(field), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _variable_length_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return octet_length(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        # The shortest JSON element, a digit and a comma, takes eight bytes in memory.
        return octet_length(to_json(field.name)).cast("bigint") * 4
    return lit(0)


def sample_of(df: DataFrame, total_rows: int, sample_size: int) -> DataFrame:
    """Sample approximately ``sample_size`` of the ``total_rows`` in ``df`` for job planning."""
    if total_rows <= sample_size:
        return df
    return df.sample(fraction=sample_size / total_rows, seed=1)


def file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def should_repartition(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is in the configured range for repartitioning.

    A Parquet row group is scanned by a single task, so sessions that process small single files
    can set a size range with ``spark.millrace.spread.minBytes`` and ``maxBytes``.
    """
    conf = df.sparkSession.conf
    min_bytes, max_bytes = (
        int(conf.get(f"{_REPARTITION_CONF_PREFIX}.{bound}Bytes", "0"))
        for bound in ("min", "max")
    )
    return max_bytes > 0 and min_bytes < estimate_size_bytes(df) <= max_bytes


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if :func:`should_repartition`, so costly per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if should_repartition(df) else df
