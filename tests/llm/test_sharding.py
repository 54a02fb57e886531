"""Tests for extendible hashing: shard size limits, minimal splits and stability as data grows."""

from collections import Counter

from millrace.llm.sharding import plan_directory, write_shards
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, uses_python_workers
from tests.support import assert_rows


def make_sized_docs(ids: range) -> list[tuple]:
    return [(i, "é" * (i * 7 % 40)) for i in ids]


def assert_minimal_sharding(rows: list, max_bytes: int) -> None:
    sizes = Counter()
    for row in rows:
        for shift in range(row.shard.bit_length()):
            sizes[row.shard >> shift] += len((row.text or "").encode())
    shards = {row.shard for row in rows}
    for shard in shards:
        distinct_docs = {(row.doc_id, row.text) for row in rows if row.shard == shard}
        assert sizes[shard] <= max_bytes or len(distinct_docs) == 1
        assert shard == 1 or sizes[shard >> 1] > max_bytes
        assert not any(shard >> shift in shards for shift in range(1, 64))


def test_writes_all_rows_to_size_limited_shards(frame, tmp_path):
    hot_key_rows = [(5, f"version {i} of one id") for i in range(100)]
    rows = [
        *make_sized_docs(range(10, 200)),
        *hot_key_rows,
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        *[(9, "twin")] * 2,
    ]
    rows = [(*row, "own", "replaced") for row in rows]
    docs = frame(f"{DOCS_SCHEMA}, address string, shard string", *rows)

    stored, shards = write_shards(docs, str(tmp_path), max_bytes=600)

    assert_rows(stored.drop("shard"), [row[:3] for row in rows])
    assert_minimal_sharding(stored.collect(), 600)
    assert_rows(
        shards.select("shard", "n_docs"), stored.groupBy("shard").count().collect()
    )
    assert_rows(
        shards.filter("oversized").select("shard_bytes", "n_docs"), [(5_000, 1)]
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == shards.count()


def test_adding_rows_only_splits_existing_shards(frame):
    def assign_shards(ids: range) -> dict[int, int]:
        docs = frame(DOCS_SCHEMA, *make_sized_docs(ids))
        assigned = plan_directory(docs, 1_000).assign(docs)
        assert not uses_python_workers(assigned)
        return {row.doc_id: row.shard for row in assigned.collect()}

    before = assign_shards(range(200))
    after = assign_shards(range(300))
    assert len(set(before.values())) < len(set(after.values()))
    assert all(bin(after[i]).startswith(bin(shard)) for i, shard in before.items())


def test_empty_input_produces_no_shards(frame, tmp_path):
    assert all(
        df.isEmpty() for df in write_shards(frame(DOCS_SCHEMA), str(tmp_path), 100)
    )
