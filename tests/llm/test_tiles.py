"""Tests for splitting buckets of similar texts into tiles for pairwise comparison."""

from millrace.llm.near_duplicates import _assign_tiles
from tests.support import assert_rows

MEMBERS_SCHEMA = (
    "doc_id bigint, class_id bigint, signature array<bigint>, shingles array<bigint>,"
    " shared double, total double"
)


def test_docs_outside_largest_class_are_self_joined_only_if_they_span_multiple_classes(
    frame,
):
    members = [(1, 1, 7), (2, 2, 7), (3, 3, 8), (4, 4, 8), (5, 5, 8)]
    rows = [
        (doc_id, class_id, [key], [0], 1.0, 1.0) for doc_id, class_id, key in members
    ]
    tiles = _assign_tiles(
        frame(MEMBERS_SCHEMA, *rows), block_shingles=1_000, keep=lambda df: df
    )
    largest_class_tile_rows = [(key, 0, 1, doc_id) for doc_id, _, key in members]
    assert_rows(
        tiles.select("key", "first_block", "second_block", "doc_id"),
        [*largest_class_tile_rows, (8, 0, 0, 3), (8, 0, 0, 4)],
    )
