"""Tests for the Voronoi top-k join, using brute-force search as the reference."""

import math

import numpy as np
import pytest

from millrace.llm.top_k import TilingConfig, assign_tiles, top_inner_products
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
SMALL_TILES = TilingConfig(max_pivots=40, tile_queries=10, tile_candidates=60)


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return rows


def clustered(count: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=count)]
    return list(enumerate((points + rng.integers(-20, 20, points.shape)).tolist()))


def scattered(count: int) -> list[tuple]:
    """Generate vectors with varied norms and many tied scores.

    A third are duplicates, and edge cases are placed at indices used as queries.
    """
    points = np.random.default_rng(1).integers(-3, 4, (count, 3)).tolist()
    points[::3] = [[1, 2, 2]] * len(points[::3])
    points[5], points[10], points[20], points[25] = (
        [0, 0, 0],
        [],
        [4],
        [2**30, 2**30 + 1, 1],
    )
    return list(enumerate(points))


@pytest.mark.parametrize(
    "points", [clustered(800), scattered(400)], ids=["clustered", "scattered"]
)
def test_top_k_matches_brute_force(frame, points):
    input_dfs = frame(VECTORS_SCHEMA, *points[::5]), frame(VECTORS_SCHEMA, *points)
    result_df = top_inner_products(*input_dfs, k=7, tiling=SMALL_TILES)
    assert_rows(result_df, brute_force_top_k(points[::5], points, 7))


def test_clustered_candidates_are_replicated_to_few_query_groups(frame):
    points = clustered(800)
    _, candidates_df = assign_tiles(
        frame(VECTORS_SCHEMA, *points[::5]),
        frame(VECTORS_SCHEMA, *points),
        7,
        SMALL_TILES,
    )
    num_groups = len(points[::5]) / SMALL_TILES.tile_queries
    assert candidates_df.count() < len(points) * num_groups / 4


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(frame):
    valid = [(1, [1.0, 0.5], "a"), (1, [1.0, 0.5], "a"), (2, [-2.0, 1.0], None)]
    invalid = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf]),
        (None, [9.0]),
    ]
    df = frame(
        "vec_id int, vector array<float>, cell string",
        *valid,
        *((*row, "b") for row in invalid)
    )
    result_df = top_inner_products(df, df, k=5, exclude_own_id=False)
    assert_rows(
        result_df, [(1, 1, 1, 1.25), (1, 2, 2, -1.5), (2, 1, 2, 5.0), (2, 2, 1, -1.5)]
    )


def test_empty_queries_or_candidates_return_empty_result(frame):
    non_empty_df = frame(VECTORS_SCHEMA, (1, [1]))
    empty_df = frame(VECTORS_SCHEMA)
    assert top_inner_products(non_empty_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, non_empty_df, 3).isEmpty()


def test_raises_when_scores_overflow_int64(frame):
    df = frame(VECTORS_SCHEMA, (1, [2**40]), (2, [2**40]))
    with pytest.raises(OverflowError):
        top_inner_products(df, df, 1)
