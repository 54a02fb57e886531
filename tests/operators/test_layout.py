"""Tests for file layout operators, verified by inspecting the output files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, repeat, when, xxhash64

from millrace.functions.keys import key_bucket
from millrace.operators import layout
from millrace.plans.slices import asc
from tests.support import assert_rows, finished_stages, collect_rows


def test_compaction_merges_small_partitions_to_one_file_each_and_splits_large_ones(
    spark, tmp_path
):
    part = when(col("id") < 50, "small").when(col("id") >= 100, "large")
    df = (
        spark.range(30_000)
        .select(md5(col("id").cast("string")), part)
        .toDF("text", "part")
    )
    source = str(tmp_path / "source")
    target = tmp_path / "target"
    target_size = 200_000
    df.repartition(20).write.parquet(source)

    for _ in range(2):
        result = layout.compact(spark, source, str(target), ["part"], target_size)
    assert_rows(result.rows, collect_rows(spark.read.parquet(source)))
    sizes = [file.stat().st_size for file in target.glob("part=large/*.parquet")]
    assert len(sizes) > 3 and all(
        0.7 * target_size < size < 1.2 * target_size for size in sizes
    )
    assert (result.files_before, result.files_after) == (20, len(sizes) + 2)


def test_compaction_does_not_buffer_entire_file_in_memory(spark, tmp_path):
    num_rows = 100_000
    width = 2_000
    source = str(tmp_path / "source")
    df = spark.range(num_rows).withColumns(
        {"text": repeat(lit("x"), width), "part": lit(1)}
    )
    df.write.parquet(source)

    with finished_stages(spark) as stages:
        result = layout.compact(spark, source, str(tmp_path / "target"), ["part"])
    assert (result.files_after, result.rows.count()) == (1, num_rows)
    [write_stage] = [stage for stage in stages if stage.outputRecords() == num_rows]
    assert (
        write_stage.peakExecutionMemory() + write_stage.memoryBytesSpilled()
        < num_rows * width / 10
    )


def test_compaction_merges_schemas_across_files(spark, frame, tmp_path):
    for df in (frame("id int, old int", (1, 1)), frame("id int, new int", (2, 2))):
        df.write.parquet(str(tmp_path / "source"), mode="append")
    result = layout.compact(spark, str(tmp_path / "source"), str(tmp_path / "source2"))
    assert_rows(result.rows.select("id", "old", "new"), [(1, 1, None), (2, None, 2)])
    assert result.files_after == 1


@pytest.mark.parametrize("target", ["data", "data/inside", "."])
def test_compaction_rejects_target_overlapping_source(spark, tmp_path, target):
    with pytest.raises(ValueError, match="outside the folder"):
        layout.compact(spark, f"file://{tmp_path}/data", str(tmp_path / target))


def test_clustered_files_have_narrow_min_max_ranges_in_every_column(spark, tmp_path):
    df = spark.range(20_000).select("id", (col("id") * 7919 % 1_000).alias("size"))
    df.write.parquet(str(tmp_path / "source"))
    output_df = layout.cluster(
        spark, str(tmp_path / "source"), str(tmp_path / "out"), ["id", "size"]
    )
    assert_rows(output_df, collect_rows(df))
    for file in (tmp_path / "out").glob("*.parquet"):
        ids, sizes = pq.read_table(file).to_pydict().values()
        assert max(ids) - min(ids) < 20_000 / 4 and max(sizes) - min(sizes) < 1_000 / 4


def test_each_output_is_sorted_across_its_files(spark, tmp_path):
    key = when(col("id") % 2 == 0, "hot").when(
        col("id") % 9 > 0, F.hex(col("id") % 101)
    )
    df = spark.range(5_000).select(key.alias("key"), xxhash64("id").alias("time"))
    output_df = layout.write_sorted_outputs(
        df, f"{tmp_path}/out", "key", [asc("time")], 3
    )
    assert (
        output_df.filter(col("output_no") == key_bucket(col("key"), 3)).count() == 5_000
    )

    for output_no in range(3):
        files = sorted(tmp_path.glob(f"out/output_no={output_no}/*.parquet"))
        rows = [
            row for file in files for row in collect_rows(pq.ParquetFile(file).read())
        ]
        assert rows == sorted(
            rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
        )
        for (key, _, position), (next_key, _, next_position) in zip(rows, rows[1:]):
            assert next_position == (position + 1 if next_key == key else 1)
