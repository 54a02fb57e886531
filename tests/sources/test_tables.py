"""Tests for relational tables, versioned tables and scratch directories."""

import pytest
from pyspark.sql.functions import spark_partition_id

from millrace import workspace
from millrace.session import overridden
from millrace.sources import relational
from millrace.sources.relational import Database, LookupTable, get_session_database
from tests.support import assert_rows

COUNTS_SCHEMA = "kind string, place string, count bigint"


@pytest.fixture
def lookup(spark):
    return LookupTable(
        get_session_database(spark), workspace.unique_name("counts"), ["kind", "place"]
    )


def test_upsert_replaces_rows_by_key_including_null_keys(spark, frame, lookup):
    lookup.upsert(
        frame(
            COUNTS_SCHEMA,
            ("a", None, 1),
            (None, "a", 2),
            ("null", "a", 3),
            ("a ", None, 4),
        )
    )
    for _ in range(2):
        lookup.upsert(frame(COUNTS_SCHEMA, ("a", None, 10), ("x" * 40_000, "", 5)))
    assert_rows(
        lookup.read(spark),
        [
            ("a", None, 10),
            (None, "a", 2),
            ("null", "a", 3),
            ("a ", None, 4),
            ("x" * 40_000, "", 5),
        ],
    )


def test_upsert_tolerates_duplicate_writes_from_task_retry(
    spark, frame, lookup, monkeypatch
):
    original_write = Database.write
    pending_faults = [True]

    def write_with_duplicates(database, df, table, mode, **options):
        original_write(database, df, table, mode, **options)
        if table.endswith("_staging") and pending_faults and pending_faults.pop():
            original_write(database, df, table, "append")

    monkeypatch.setattr(Database, "write", write_with_duplicates)
    lookup.upsert(frame(COUNTS_SCHEMA, ("a", "b", 1)))
    with pytest.raises(ValueError, match="repeat a value"):
        lookup.upsert(frame(COUNTS_SCHEMA, ("a", "b", 2), ("a", "b", 3)))
    assert_rows(lookup.read(spark), [("a", "b", 1)])


def test_partitioned_jdbc_read_returns_each_row_once(spark, frame):
    database = get_session_database(spark)
    table = workspace.unique_name("people")
    rows = [(None, "no id"), *((n, f"person {n}") for n in range(-20, 20))]
    database.write(frame("id bigint, name string", *rows), table)
    imported_df = database.read(spark, table, "id")
    assert (
        imported_df.select(spark_partition_id()).distinct().count()
        == database.connections
    )
    assert_rows(imported_df, rows)


def test_scratch_directories_are_unique_and_under_shared_directory(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    first_dir, second_dir = (
        workspace.create_scratch_directory(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(f"{shared_dir}/")


def test_local_fallbacks_are_disabled_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.millrace.never.set")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        workspace.create_scratch_directory(spark, "test")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        get_session_database(spark)
    with overridden(
        spark, {relational.URL_SETTING: "jdbc:postgresql://db.example/shop"}
    ):
        assert get_session_database(spark).url == "jdbc:postgresql://db.example/shop"
