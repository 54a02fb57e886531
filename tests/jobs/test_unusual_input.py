"""Edge-case input that must not be dropped or altered. Malformed payloads are synthetic."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.functions.json_values import json_field, parse_json
from millrace.functions.money import money_total
from millrace.jobs import ingestion, order_tables, posts, profiles, word_counts
from millrace.jobs.companies import COMPANIES
from millrace.jobs.filings import load_filings
from millrace.jobs.shop_orders import paid_orders
from millrace.operators.loading import IncrementalTable
from millrace.operators.neighbors import VectorIndex
from millrace.operators.similarity import SIMILARITY_METRICS, nearest_rows
from millrace.operators.statistics import analyze_partition
from millrace.plans.explain import get_plan_nodes
from millrace.sources.connectors import ObjectStore
from millrace.sources.delimited import Dialect, RecordFormat, declare_text_table
from millrace.sources.listing import open_filesystem
from millrace.sources.relational import LookupTable, get_session_database
from millrace.sources.text import materialize_as_text
from millrace.streaming.runs import await_queries
from millrace.streaming.topics import FolderTopic
from tests.support import BASE_TIME, Inbox, assert_rows, collect_rows, write_files


def test_parse_json_allows_duplicate_keys_but_rejects_trailing_content(frame):
    valid_json = '{"v":{"k":1,"k":2}}'
    suffixes = [
        '],"closed":true} junk',
        '],"x":[',
        ']},"x":{"":[',
        "]}}",
        ",{}",
        " junk",
    ]
    df = frame("text string", valid_json, *(valid_json + suffix for suffix in suffixes))
    values = df.select(
        json_field(parse_json(col("text"), "struct<v variant>")["v"], "k")
    )
    assert collect_rows(values) == [("2",), *[(None,)] * len(suffixes)]


def test_numeric_ids_are_compared_as_raw_text(spark, inbox):
    ids = ["1.50", "1.5", "1e999", "-0", "7"]
    inbox.deliver(
        *(f'{{"a\\"1":[true,2],"id":{raw_id}}}' for raw_id in [*ids, '"1.0"'])
    )
    result = ingestion.filter_messages_with_id(
        FolderTopic(inbox.path, "events").read(spark)
    )
    assert_rows(result.select("id"), [(raw_id,) for raw_id in [*ids, "1.0"]])


def test_company_json_preserves_key_order_and_number_format(frame):
    raw_json = ['{"b": 1, "a": 2}', "[1.50,\t1e2]", r'[" a \" b\\", "\u00e9 "]']
    line = "," * 9 + ",".join('"' + text.replace('"', '""') + '"' for text in raw_json)
    records = COMPANIES.records(frame("line_no bigint, line string", (2, line)))
    texts = records.select("global_tickers.text", "exchange_code.text", "quote_id.text")
    assert tuple(texts.first()) == (
        '{"b":1,"a":2}',
        "[1.50,1e2]",
        r'[" a \" b\\","\u00e9 "]',
    )
    assert collect_rows(
        records.select(json_field(col("global_tickers.value"), "a"))
    ) == [("2",)]


def test_non_string_filing_keys_preserve_raw_text(frame, tmp_path):
    record = '{"CIK": 1.50, "COMPANY_NAME": {"b": [1e2], "a": "x 1"}, "ADSH": "7", "adsh": 1}'
    content = rf'[{record}, "{{\"CIK\": 1}}", null, 5, {{"CIK": "01"}}]'
    files = frame(
        "file_path string, content string", ("a", content), ("b", '[{"CIK": "02"}]')
    )
    index = load_filings(files, "index", f"{tmp_path}/index").select(
        "cik", "company_name", "adsh"
    )
    other_rows = [(cik, None, None) for cik in (None, None, None, "01", "02")]
    assert_rows(index, [("1.50", '{"b":[1e2],"a":"x 1"}', "7"), *other_rows])


def test_longer_watermark_tolerates_lagging_partition(spark, run, tmp_path):
    orders, payments = inboxes = Inbox(tmp_path / "orders"), Inbox(
        tmp_path / "payments"
    )
    orders.deliver('{"price": 5}', key="1", at=BASE_TIME)
    for inbox in inboxes:
        inbox.deliver("{}", key=inbox.path, at=BASE_TIME + timedelta(hours=5))
    streams = [
        FolderTopic(inbox.path, inbox.folder.name).stream(spark, run)
        for inbox in inboxes
    ]
    joined = paid_orders(*streams, watermark="6 hours").select("price", "amount")
    await_queries([run.to_files(joined, f"{tmp_path}/out")])
    payments.deliver('{"amount": 4}', key="1", at=BASE_TIME + timedelta(minutes=1))
    await_queries([run.to_files(joined, f"{tmp_path}/out")])
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(5.0, 4.0)])


def test_money_total_preserves_cent_precision_with_large_amounts(frame):
    amounts = frame(
        "key int, amount double", (1, 1e15), (1, 0.01), (1, -1e15), (2, 1e30), (2, 1.0)
    )
    assert_rows(
        amounts.groupBy("key").agg(money_total("amount")), [(1, 0.01), (2, 1e30)]
    )


def test_relational_table_stores_infinity_as_null(spark, frame):
    table = LookupTable(get_session_database(spark), "infinite_totals", ["name"])
    table.upsert(frame("name string, total double", ("a", float("inf")), ("b", 1.5)))
    assert_rows(table.read(spark), [("a", None), ("b", 1.5)])


def test_text_round_trip_preserves_leading_byte_order_mark(frame, database, tmp_path):
    rows = [("\ufeffa", 1), ("\ufeffb", 1)]
    lines = frame("line string, count bigint", *rows).coalesce(1)
    assert_rows(materialize_as_text(lines, f"{tmp_path}/text"), rows)
    assert_rows(
        word_counts.count_first_words(lines, f"{database}.t", f"{tmp_path}/table"), rows
    )


def test_text_table_skips_header_of_each_file(spark, database, tmp_path):
    files = write_files(
        tmp_path, {"a.csv": 'name,n\n"x,1\n\ny,two\n', "b.csv": "name,n\nz,3\n"}
    )
    declare_text_table(
        spark, f"{database}.t", files, {"name": "string", "n": "int"}, header=True
    )
    assert_rows(spark.table(f"{database}.t"), [('"x', 1), ("y", None), ("z", 3)])


def test_file_backlog_is_loaded_in_bounded_batches(spark, tmp_path):
    files = write_files(tmp_path / "in", {f"{n}.csv": f"{n}\n" for n in range(3)})
    record_format = RecordFormat(Dialect(), {"n": "int"})
    table = IncrementalTable(spark, f"{tmp_path}/t", record_format, files_per_claim=2)
    table.load_folder(files)
    assert_rows(table.read().select("n"), [(0,), (1,), (2,)])
    assert len(list(tmp_path.glob("t/files/*"))) == 2


def test_unset_masking_secret_is_generated_once(spark):
    secret = profiles.masking_secret(spark)
    assert len(secret) == 64 and profiles.masking_secret(spark) == secret


def test_listing_uses_configured_object_store(monkeypatch):
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict)
    # Dummy credentials.
    settings, path = open_filesystem(
        "s3a://lake/a b/", ObjectStore("http://store:9000", "id", "key")
    )
    assert path == "lake/a b"
    assert list(settings.values()) == ["http://store:9000", "id", "key", False]


def test_analyze_partition_computes_stats_for_target_partition_only(
    spark, frame, database
):
    table = f"{database}.daily"
    df = frame("n int, dt string", (1, "a"), (2, "a"), (3, "b"))
    df.write.saveAsTable(table, partitionBy="dt")
    analyze_partition(spark, table, dt="a")
    details = [
        spark.sql(f"DESCRIBE EXTENDED {table} PARTITION (dt = '{dt}')") for dt in "ab"
    ]
    assert "2 rows" in str(details[0].collect()) and " rows" not in str(
        details[1].collect()
    )


def test_vector_index_matches_exact_search_for_out_of_distribution_queries(
    frame, tmp_path
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 5))[rng.integers(12, size=900)] + rng.normal(
        0, 0.2, (900, 5)
    )
    df = frame("id int, vector array<float>", *enumerate([[0.0] * 5, *points.tolist()]))
    index = VectorIndex.build(df, "id", "vector", 5, str(tmp_path))
    for query in (rng.random(5).tolist(), [0.01] * 5):
        for metric in SIMILARITY_METRICS:
            exact = nearest_rows(df, "id", "vector", 5, query, metric)
            assert_rows(index.search(query, metric=metric), collect_rows(exact))


def test_plans_shuffle_large_joins_and_scan_vectors_once(spark, data_dir):
    assert "SortMergeJoin" in get_plan_nodes(
        order_tables.large_table_join(spark, data_dir)
    )
    assert get_plan_nodes(posts.vector_top_k(spark, data_dir)).count("Scan") == 1
