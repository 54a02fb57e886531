"""Tests for partition-level statistics."""

import pytest

from millrace.operators.statistics import analyze_partition, read_partition_statistics
from millrace.sources.catalog import append_to_table, create_table
from tests.support import assert_rows, collect_rows

SCHEMA = "n int, dt string"


def test_analyzing_one_partition_leaves_other_statistics_unchanged(
    spark, frame, database
):
    table = f"{database}.days"
    append_to_table(frame(SCHEMA, (1, "a/b"), (2, "a/b"), (3, None)), table, ["dt"])
    analyze_partition(spark, table)
    initial_stats = collect_rows(read_partition_statistics(spark, table))

    append_to_table(frame(SCHEMA, (4, "a/b"), (5, "new"), (6, "unseen")), table, ["dt"])
    analyze_partition(spark, table, dt="new")
    updated_stats_df = read_partition_statistics(spark, table)
    assert set(initial_stats) < set(collect_rows(updated_stats_df))
    assert_rows(
        updated_stats_df.selectExpr("dt", "row_count", "size_bytes > 0"),
        [("a/b", 2, True), (None, 1, True), ("new", 1, True), ("unseen", None, None)],
    )


def test_table_without_partitions_has_no_statistics(spark, database):
    table = f"{database}.days"
    create_table(spark, table, SCHEMA, partition_by=["dt"])
    analyze_partition(spark, table)
    assert_rows(read_partition_statistics(spark, table), [])
    with pytest.raises(ValueError, match="null partition"):
        analyze_partition(spark, table, dt=None)
