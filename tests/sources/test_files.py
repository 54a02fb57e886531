"""Tests for reading and writing files on disk. Malformed input is synthetic."""

import hashlib
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import to_json

from millrace.session import overridden
from millrace.sources.connectors import Connector, ObjectStore
from millrace.sources.delimited import Dialect, RecordFormat, declare_text_table
from millrace.sources.formats import read_csv, store
from millrace.sources.json_arrays import (
    get_array_elements,
    parse_array_files,
    get_skipped_files,
)
from millrace.sources.listing import list_file_metadata
from millrace.sources.text import (
    read_numbered_lines,
    read_whole_files,
    materialize_as_text,
)
from tests.support import assert_rows, collect_rows, read_sorted_lines, write_files

EDGE_CASE_TEXT = st.none() | st.text(',"\\\n\r\t #\0\ufeffNé🙂', max_size=4)


@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXT, st.datetimes(), EDGE_CASE_TEXT),
        min_size=80,
        max_size=99,
    )
)
def test_all_formats_round_trip_losslessly(frame, tmp_path, rows):
    rows = [*rows, (None, None, None), ("", datetime(2025, 3, 30, 2, 30, 0, 1), "\r\n")]
    df = frame("a string, t timestamp_ntz, b string", *rows).coalesce(2)
    for file_format in ("parquet", "orc", "json", "csv"):
        assert_rows(
            store(df, str(tmp_path / file_format), file_format, "overwrite"), rows
        )


def test_overwrite_rejects_paths_that_are_not_previous_outputs(frame, tmp_path):
    df = frame("n int", 1)
    write_files(tmp_path, {"notes.txt": "keep me"})
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            store(df, str(path), mode="overwrite")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_csv_supports_explicit_inferred_and_string_schemas(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": 'id,note\n1,"say ""hi"""\n'})
    assert collect_rows(read_csv(spark, path)) == [("1", 'say "hi"')]
    assert read_csv(spark, path, infer=True).dtypes == [
        ("id", "int"),
        ("note", "string"),
    ]
    assert collect_rows(read_csv(spark, path, "id double, note string")) == [
        (1.0, 'say "hi"')
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "long 100%+é.txt": "".join(f"{n}\r\n" for n in range(1, 3_001)),
        "short.gz": "1\n2",
    }
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_numbered_lines(spark, write_files(tmp_path, files))
    assert_rows(
        lines_df,
        [
            (f"file:{tmp_path}/{name}", int(line), line)
            for name, content in files.items()
            for line in content.split()
        ],
    )


def test_text_output_is_unquoted_and_round_trips(frame, tmp_path):
    rows = [('a\t"b"\\', 1), ("", None), ("\r", 2)]
    assert_rows(
        materialize_as_text(frame("word string, n bigint", *rows), f"{tmp_path}/out"),
        rows,
    )
    assert 'a\t"b"\\\t1' in read_sorted_lines(tmp_path)


def test_parses_custom_delimiter_quote_and_null_marker(frame):
    dialect = Dialect(delimiter="|", quote="'", null_words=("-",))
    lines_df = frame("line string", "1|'a|''b'", "-|", "2|'open", "3|a'b'", "4", "x|y")
    parsed_df = RecordFormat(dialect, {"id": "int", "text": "string"}).parse(lines_df)
    assert collect_rows(parsed_df.select("reason", "column_name")) == [
        (None, None),
        (None, None),
        ("bad_quoting", None),
        ("bad_quoting", None),
        ("field_count", None),
        ("bad_value", "id"),
    ]
    assert collect_rows(parsed_df.select("id", "text"))[:2] == [(1, "a|'b"), (None, "")]


def test_text_table_applies_schema_on_read(spark, tmp_path, database):
    path = write_files(tmp_path, {"a": "1;x;extra\n\n  \nbad\n"})
    table = f"{database}.items"
    declare_text_table(spark, table, path, {"id": "int", "name": "string"}, ";")
    assert_rows(spark.table(table), [(1, "x"), (None, None)])


def test_explodes_gzipped_json_arrays_and_reports_malformed_files(spark, tmp_path):
    files = {
        "good.json.gz": '[\n{"a": 1},\nnull]',
        "none.json": "[]",
        "cut.json.gz": '[{"a": 1},',
    }
    parsed_df = parse_array_files(read_whole_files(spark, write_files(tmp_path, files)))
    elements_df = get_array_elements(parsed_df).select("element_no", to_json("element"))
    assert_rows(elements_df, [(0, '{"a":1}'), (1, "null")])
    assert_rows(get_skipped_files(parsed_df), [(f"file:{tmp_path}/cut.json.gz",)])


def test_listing_is_recursive_and_includes_empty_and_hidden_files(spark, tmp_path):
    files = {"a b/deep/é.txt": "text", "a b/_SUCCESS": "", ".hidden": "x"}
    listing_df = list_file_metadata(
        spark, write_files(tmp_path / "the root", files), checksums=True
    )
    assert_rows(
        listing_df.select("file_path", "size_bytes", "checksum"),
        [
            (f"/{name}", len(text), hashlib.sha256(text.encode()).hexdigest())
            for name, text in files.items()
        ],
    )


def test_connector_forwards_options_and_redacts_secrets(spark, frame, tmp_path):
    # These are dummy credentials.
    object_store = ObjectStore(
        "http://store.example:9000", "made-up-id", "made-up-secret"
    )
    assert object_store.options()["fs.s3a.connection.ssl.enabled"] == "false"
    connector = Connector("csv", str(tmp_path / "out"), {"sep": ";"}, object_store)
    assert "made-up" not in repr(connector)

    connector.write(frame("a string, b string", ("x", "y")))
    assert read_sorted_lines(tmp_path / "out") == ["x;y"]
    assert_rows(connector.read(spark), [("x", "y")])
    with pytest.raises(ValueError, match="both"):
        ObjectStore("https://store.example", access_key="made-up-id")
