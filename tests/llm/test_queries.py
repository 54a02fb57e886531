"""Test the corpus queries and pipeline on the test datasets."""

import hashlib
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from millrace.llm import queries, queries_sql
from millrace.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.llm.test_near_duplicates import brute_force_duplicate_classes
from tests.llm.test_substrings import expected_retained_words
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.mark.parametrize(
    ("query", "sql", "stated_columns"),
    [
        (queries.embedding_neighbors, queries_sql.HIGHEST_INNER_PRODUCTS, 4),
        (queries.document_quality, queries_sql.BASE_QUALITY_METRICS, 7),
        (queries.repeated_passages, queries_sql.WORD_COUNTS_AFTER_DEDUP, 4),
    ],
    ids=["neighbors", "quality", "passages"],
)
def test_query_matches_reference_sql(spark, small, query, sql, stated_columns):
    result = query(spark, small)
    assert_matches_sql(result.select(result.columns[:stated_columns]), sql, small)


def test_quality_rules_agree_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    kept_by_id = dict(
        queries.document_quality(spark, data_dir).select("doc_id", "kept").collect()
    )
    labels = read_column_by_id(data_dir, "labels", "quality")
    confusion = Counter((label, kept_by_id[doc_id]) for doc_id, label in labels.items())
    assert confusion[1, True] > 0.95 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] > 0.9 * (confusion[0, True] + confusion[0, False])


def test_toxicity_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert len(rows) == 10_000 and all(0 <= row.score <= 1 for row in rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )


def test_each_document_is_in_one_shard_within_size_limit(spark, data_root):
    rows = queries.document_shards(spark, str(data_root / "sf0.1")).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.n_bytes
    assert sorted(row.doc_id for row in rows) == list(range(10_000)) and len(sizes) > 1
    assert all(
        row.shard_bytes == sizes[row.shard] <= queries.SHARD_BYTES for row in rows
    )


def test_token_digests_match_sentencepiece(spark, small, library):
    expected = []
    for doc_id, text in read_column_by_id(small, "documents", "text").items():
        ids = library.encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_rows(queries.token_round_trip(spark, small), expected)


def test_source_mix_approximates_targets_that_sum_to_corpus_size(spark, small):
    mixed = queries.source_mix(spark, small)
    sources = mixed.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("size")
    )
    _, sizes, targets, sampled, max_sizes = zip(*sources.collect())
    assert sum(targets) == pytest.approx(sum(sizes))
    assert all(
        abs(actual - target) <= max_size / 2
        for actual, target, max_size in zip(sampled, targets, max_sizes)
    )
    assert mixed.filter("taken > 3 * size OR taken_by_half_mix > taken").isEmpty()


def test_each_stage_transforms_previous_stage_output(spark, frame, small, library):
    docs = queries.read_table(spark, small, "documents")
    edge_cases = [
        (9000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = docs.union(frame(docs.schema, *edge_cases, edge_cases[3])).withColumn(
        "row", lit("own")
    )
    stage_inputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_inputs.append(docs.collect())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row"]
        docs = materialize(stage(spark, docs, small), name)
    raw, non_toxic, deduped, trimmed, mixed = (
        {r.doc_id: r.text for r in rows} for rows in stage_inputs
    )

    labels = read_column_by_id(small, "labels", "toxic")
    dropped = Counter(labels.get(doc_id) for doc_id in raw.keys() - non_toxic.keys())
    assert dropped[1] > dropped[0]
    assert sorted(r.doc_id for r in stage_inputs[2]) == sorted(
        {*brute_force_duplicate_classes(non_toxic).values()}
    )
    retained = {
        i: w
        for i, w in expected_retained_words(deduped, 20).items()
        if w or not split_words(deduped[i])
    }
    assert {doc_id: split_words(text) for doc_id, text in trimmed.items()} == retained
    assert all(row.n_chars in (None, len(row.text or "")) for row in stage_inputs[3])
    assert mixed.items() < trimmed.items() and max(
        Counter(stage_inputs[4]).values()
    ) in (2, 3)
    encoded = [(row.doc_id, library.encode(row.text or "")) for row in stage_inputs[4]]
    assert_rows(docs.select("doc_id", "ids"), encoded)


def test_pipeline_runs_on_empty_tables(spark, small, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{small}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
