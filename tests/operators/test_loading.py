"""Tests for bulk and incremental loads of real files, some with deliberately malformed lines."""

import pytest

from millrace.operators.loading import (
    BulkLoad,
    IncrementalTable,
    LoadAborted,
    OnError,
    validate,
)
from millrace.sources.delimited import Dialect, RecordFormat
from millrace.sources.text import read_numbered_lines
from tests.support import assert_rows, write_files

ID_NAME_FORMAT = RecordFormat(Dialect(header_lines=1), {"id": "int", "name": "string"})
FILES = {
    "a.csv": "id,name\n1,one\n2,two\n",
    "b [1].csv": "id,name\n3,three\nfour,4\n",
    "c.csv.tmp": "id,name\nhalf writ",
}
COMPLETED_FILE_PATTERN = r".*\.csv"


def test_bulk_load_applies_each_on_error_policy(spark, tmp_path, database):
    lines_df = read_numbered_lines(spark, write_files(tmp_path, FILES))
    assert_rows(
        validate(lines_df, ID_NAME_FORMAT, COMPLETED_FILE_PATTERN).drop("file_path"),
        [(3, "four,4", "bad_value", "id")],
    )

    load = BulkLoad.prepare(lines_df, ID_NAME_FORMAT, COMPLETED_FILE_PATTERN)
    table = f"{database}.pairs"
    assert load.into(table, OnError.SKIP_FILE) == 2
    with pytest.raises(LoadAborted, match=r"b \[1\].csv, line 3: bad_value"):
        load.into(table, OnError.ABORT)
    assert_rows(spark.table(table), [(1, "one"), (2, "two")])

    spark.sql(f"TRUNCATE TABLE {table}")
    assert load.into(table, OnError.CONTINUE) == 3
    assert_rows(spark.table(table), [(1, "one"), (2, "two"), (3, "three")])
    assert (
        BulkLoad.prepare(lines_df, ID_NAME_FORMAT, r".*a\.csv").into(
            table, OnError.ABORT
        )
        == 2
    )


def test_incremental_load_ingests_files_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    staging_dir = write_files(tmp_path / "stage", {"a.csv": FILES["a.csv"]})
    table = IncrementalTable(spark, str(tmp_path / "table"), ID_NAME_FORMAT)
    table.load_folder(staging_dir, COMPLETED_FILE_PATTERN)

    def simulate_failure(*_):
        raise OSError("made-up power cut")

    write_files(tmp_path / "stage", FILES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RecordFormat, "records", simulate_failure)
        table.load_folder(staging_dir, COMPLETED_FILE_PATTERN)
    write_files(
        tmp_path / "table/rows/commit_no=1", {"part-0.parquet": "left half written"}
    )
    assert table.read().count() == 2

    write_files(tmp_path / "stage", {"d.csv": "id,name\n1,one"})
    for _ in range(2):
        table.load_folder(staging_dir, COMPLETED_FILE_PATTERN)
        assert_rows(
            table.read().select("line_no", "id"), [(2, 1), (3, 2), (2, 3), (2, 1)]
        )
