"""Tests for catalog database migration."""

import pytest
from pyspark.sql import DataFrameWriter

from millrace.operators.migration import migrate_database, compute_partition_checksums
from millrace.sources.catalog import (
    append_to_table,
    create_table,
    create_scratch_database,
)
from tests.support import assert_rows, collect_rows

SCHEMA = "a int, b int, region string, year int"
ODD = '{"region":"a/b=c","year":1}'
NAMELESS = '{"region":null,"year":2}'


@pytest.fixture
def target(spark):
    return create_scratch_database(spark, "target")


def test_only_changed_partitions_are_transferred(spark, frame, database, target):
    source_table = f"{database}.sales"
    target_table = f"{target}.sales"
    unchanged_rows = [(1, 1, "a/b=c", 1)] * 2
    append_to_table(
        frame(SCHEMA, *unchanged_rows, (None, 7, None, 2)),
        source_table,
        ["region", "year"],
    )
    report_df = migrate_database(spark, database, "*", target)
    assert_rows(
        report_df, [("sales", ODD, "created", 2), ("sales", NAMELESS, "created", 1)]
    )
    unchanged_files = {
        file for file in spark.table(target_table).inputFiles() if "year=1" in file
    }

    # Keep the row count the same and only move the value to an adjacent column.
    updated_rows = [*unchanged_rows, (7, None, None, 2)]
    frame(SCHEMA, *updated_rows).write.insertInto(source_table, overwrite=True)
    report_df = migrate_database(spark, database, "*", target)
    assert_rows(
        report_df, [("sales", ODD, "skipped", 2), ("sales", NAMELESS, "replaced", 1)]
    )
    assert_rows(spark.table(target_table), updated_rows)
    assert unchanged_files and unchanged_files < set(
        spark.table(target_table).inputFiles()
    )
    assert_rows(
        migrate_database(spark, database, "*", target).select("action"),
        [("skipped",)] * 2,
    )


def test_migrates_unpartitioned_and_empty_tables_matching_pattern(
    spark, frame, database, target
):
    append_to_table(
        frame("tags map<string,int>", {"a": 1}, None), f"{database}.keep_tags"
    )
    create_table(spark, f"{database}.keep_empty", SCHEMA, partition_by=["year"])
    create_table(spark, f"{database}.other", SCHEMA)
    spark.sql(f"CREATE VIEW {database}.keep_view AS SELECT 1 AS one")
    # Simulate a partially completed migration.
    append_to_table(frame("tags map<string,int>", None), f"{target}.keep_tags")

    report_df = migrate_database(spark, database, "keep_*", target)
    assert_rows(report_df, [("keep_tags", "{}", "replaced", 2)])
    copied = [
        table.name
        for table in spark.catalog.listTables(target)
        if not table.isTemporary
    ]
    assert sorted(copied) == ["keep_empty", "keep_tags"]


def test_rejects_target_with_different_partitioning(spark, database, target):
    create_table(spark, f"{database}.sales", SCHEMA, partition_by=["year"])
    create_table(spark, f"{target}.sales", SCHEMA)
    with pytest.raises(ValueError, match="other columns or partitioning"):
        migrate_database(spark, database, "*", target)


def test_lost_write_fails_verification(spark, frame, database, target, monkeypatch):
    append_to_table(frame("a int", 1), f"{database}.numbers")
    monkeypatch.setattr(DataFrameWriter, "insertInto", lambda *_, **__: None)
    with pytest.raises(RuntimeError, match="differs from its source"):
        migrate_database(spark, database, "*", target)


def test_checksums_ignore_row_order_but_not_duplicates(frame):
    def compute_checksums(*values):
        return collect_rows(compute_partition_checksums(frame("a int", *values), []))

    assert (
        compute_checksums(1, 1, 2)
        == compute_checksums(2, 1, 1)
        != compute_checksums(3, 3, 2)
    )
