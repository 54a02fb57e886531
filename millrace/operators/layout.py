"""Table file layout: sizing, compaction, clustering, bucketing and sorting."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod

from millrace.functions.expressions import all_conditions
from millrace.functions.keys import key_bucket, row_hash
from millrace.operators.ordering import with_row_number
from millrace.plans.sizing import estimate_size_bytes, file_count, sample_of
from millrace.plans.slices import SortKey, asc, plan_range_partitions
from millrace.session import overridden, get_unset_settings
from millrace.sources import filesystem
from millrace.sources.formats import store, write_dataset
from millrace.sources.tables import row_location_hash, with_row_location_hash
from millrace.workspace import create_scratch_directory

TARGET_FILE_BYTES = 128 * 1024**2
MAX_PARTITIONS = 250_000

# Sizes are estimates, so a partition is split only when it is clearly over the target.
_SIZE_TOLERANCE = 1.15
_MIN_SIZING_ROWS = 1_000
_MIN_CLUSTER_RANGES = 5
# Spark sorts a task's rows by partition before writing, unless concurrent writers are enabled.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """The compacted rows, with the file counts before and after compaction."""

    rows: DataFrame
    files_before: int
    files_after: int


def write_sized(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    target_bytes: int = TARGET_FILE_BYTES,
    spread_by: Column | None = None,
) -> DataFrame:
    """Overwrite ``path`` with Parquet files of about ``target_bytes``; return the stored rows.

    A partition within the target size is written as one file. A larger one uses one task per
    file, with rows distributed by the numeric ``spread_by`` (a row hash by default). Each task
    streams rows to its file, so memory use does not grow with their uncompressed size.
    """
    rows_per_file = _estimate_rows_per_file(frame, target_bytes)
    repartitioned = _repartition_by_file_size(
        frame, partition_by, rows_per_file, spread_by
    )
    spark = frame.sparkSession
    with overridden(spark, get_unset_settings(spark, _UNSORTED_WRITE_CONF)):
        return store(repartitioned, path, mode="overwrite", partition_by=partition_by)


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Sequence[str | Column] = (),
    target_bytes: int = TARGET_FILE_BYTES,
) -> CompactionResult:
    """Compact the Parquet files at ``source`` into files of about ``target_bytes`` at ``target``.

    ``partition_by`` accepts column names or aliased expressions. The source is not modified, and
    a rerun overwrites the target.
    """
    source_df = _read_for_rewrite(spark, source, target)
    partition_cols = source_df.select(*partition_by).columns
    derived_cols = {
        name: expr
        for name, expr in zip(partition_cols, partition_by)
        if isinstance(expr, Column)
    }
    compacted = write_sized(
        source_df.withColumns(derived_cols),
        target,
        partition_cols,
        target_bytes,
        row_location_hash(),
    )
    result = CompactionResult(compacted, file_count(source_df), file_count(compacted))
    log.info("Compacted %d files into %d", result.files_before, result.files_after)
    return result


def cluster(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite ``source`` to ``target`` so that each file covers a narrow range of all ``columns``.

    Each column is range-partitioned by quantile, and a file holds rows from one cell of the
    resulting grid, so Parquet statistics let a filter on any of the columns skip most files. An
    oversized cell, caused by skew or correlated columns, is split into several files.
    """
    source_df = _read_for_rewrite(spark, source, target)
    total_rows = source_df.count()
    rows_per_file = _estimate_rows_per_file(source_df, target_bytes)
    exponent = 1 / len(columns)
    num_ranges = max(
        _MIN_CLUSTER_RANGES, math.ceil((total_rows / rows_per_file) ** exponent)
    )
    num_ranges = min(num_ranges, math.floor(MAX_PARTITIONS**exponent))

    range_cols = [f"_range_{index}" for index in range(len(columns))]
    binned = with_row_location_hash(source_df)
    for name, range_col in zip(columns, range_cols):
        binned = plan_range_partitions(
            source_df, [asc(name)], num_ranges, total_rows
        ).assign(binned, range_col)
    repartitioned = _repartition_by_file_size(
        binned, range_cols, rows_per_file, col("_address")
    )
    return store(
        repartitioned.select(source_df.columns).sortWithinPartitions(*columns), target
    )


def write_bucketed(
    frame: DataFrame,
    table: str,
    key: str,
    buckets: int,
    spread_by: Column | None = None,
) -> DataFrame:
    """Save ``frame`` as the new table ``table``, bucketed and sorted by ``key``, and return it.

    Each bucket is normally one file. Skewed buckets are split across writers by ``spread_by``.
    """
    bucketed = frame.withColumn("_bucket", pmod(F.hash(key), lit(buckets)))
    rows_per_file = max(1.0, frame.count() / buckets)
    repartitioned = _repartition_by_file_size(
        bucketed, ["_bucket"], rows_per_file, spread_by
    ).drop("_bucket")
    repartitioned.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
        table, format="parquet"
    )
    return frame.sparkSession.table(table)


def estimate_bucket_count(frame: DataFrame) -> int:
    """Return a bucket count of one per GiB and at least one per core, capped at Spark's limit."""
    spark = frame.sparkSession
    target_buckets = max(
        spark.sparkContext.defaultParallelism, estimate_size_bytes(frame) // 1024**3
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_sorted_outputs(
    frame: DataFrame, path: str, key: str, order_by: Sequence[SortKey], num_outputs: int
) -> DataFrame:
    """Write ``num_outputs`` partitions bucketed by ``key``, sorted by ``key`` then ``order_by``.

    ``output_no`` is ``key_bucket(key, num_outputs)``, and ``key_position`` is the row number
    within each key, in stored order. Each output spans files ordered by name, so the sort uses
    all tasks even when there are few outputs. Returns the stored rows.
    """
    bucketed = frame.withColumn("output_no", key_bucket(col(key), num_outputs))
    numbered = with_row_number(bucketed, ["output_no", key], order_by, "key_position")
    sorted_df = numbered.sortWithinPartitions("output_no", key, "key_position")
    return store(sorted_df, path, partition_by=["output_no"])


def _read_for_rewrite(spark: SparkSession, source: str, target: str) -> DataFrame:
    if filesystem.paths_overlap(spark, source, target):
        raise ValueError("A rewrite must go outside the folder that it reads")
    # Without mergeSchema, the schema is inferred from one file and columns added later are lost.
    return spark.read.parquet(source, mergeSchema=True)


def _estimate_rows_per_file(frame: DataFrame, target_bytes: int) -> float:
    """Estimate rows per file by writing a sample of about a quarter of ``target_bytes``.

    Returns infinity if all rows comfortably fit in one file.
    """
    estimated_bytes = estimate_size_bytes(frame)
    if estimated_bytes <= target_bytes / 2:
        return math.inf
    spark = frame.sparkSession
    total_rows = frame.count()
    path = f"{create_scratch_directory(spark, 'sizing')}/sample"
    target_sample_rows = max(
        _MIN_SIZING_ROWS, total_rows * target_bytes // (4 * estimated_bytes)
    )
    write_dataset(sample_of(frame, total_rows, target_sample_rows).repartition(1), path)
    sampled_rows = spark.read.parquet(path).count()
    return max(1.0, sampled_rows * target_bytes / filesystem.stored_bytes(spark, path))


def _repartition_by_file_size(
    frame: DataFrame,
    group_cols: Sequence[str],
    rows_per_file: float,
    spread_by: Column | None,
) -> DataFrame:
    """Repartition so that each task holds about ``rows_per_file`` rows of a single group."""
    counts = frame.groupBy(*group_cols).agg(count("*").alias("_rows"))
    group_sizes = counts.limit(MAX_PARTITIONS + 1).toArrow()
    if len(group_sizes) > MAX_PARTITIONS:
        raise ValueError(
            f"{list(group_cols)} would make over {MAX_PARTITIONS} partitions"
        )

    size_ratios = group_sizes["_rows"].to_numpy() / rows_per_file
    files_per_group = np.where(
        size_ratios > _SIZE_TOLERANCE, np.ceil(size_ratios), 1
    ).astype(np.int32)
    group_values = {f"_group_{name}": group_sizes[name] for name in group_cols}
    plan = frame.sparkSession.createDataFrame(
        pa.table(
            {
                **group_values,
                "_files": files_per_group,
                "_first": np.cumsum(files_per_group, dtype=np.int32) - files_per_group,
            }
        )
    )

    join_condition = all_conditions(
        col(name).eqNullSafe(col(f"_group_{name}")) for name in group_cols
    )
    salted = frame.withColumn(
        "_spread", row_hash(frame.schema) if spread_by is None else spread_by
    )
    if group_cols:
        # Safe to broadcast: the plan has one row per group, and the group count was checked above.
        salted = salted.join(broadcast(plan), join_condition, "left")
    else:
        salted = salted.withColumns(
            {"_files": lit(int(files_per_group[0])), "_first": lit(0)}
        )
    partition_id = (col("_first") + pmod("_spread", "_files")).cast("int")
    return salted.repartitionById(
        max(1, int(files_per_group.sum())), partition_id
    ).select(frame.columns)
