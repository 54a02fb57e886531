"""Exact top-k search by inner product, using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Inner product search is reduced to nearest neighbor search on the unit sphere (Bachrach et al.,
2014): queries are normalized, and candidates are divided by their maximum norm and given an extra
component that brings them to unit length. Both are partitioned into Voronoi cells around a set of
pivots. Per-cell statistics bound the distance from a cell's pivot to any top-k result of its
queries. Nearby cells are grouped, only the candidates within those bounds are replicated to each
group, and each group is processed in tiles.

Pruning is most effective on clustered vectors. On unclustered vectors every group needs every
candidate, and the join degrades to a blocked matrix multiplication.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    explode,
    forall,
    inline,
    lit,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType, LongType

from millrace.llm.arrays import (
    ArrowColumn,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
    to_numpy,
)
from millrace.llm.fingerprints import mix64
from millrace.operators.ordering import top_per_key
from millrace.plans.slices import asc, desc
from millrace.sources.literals import create_literal_dataframe
from millrace.workspace import materialize

# Margin added to every bound, well above the rounding error of distances on the unit sphere.
_BOUND_TOLERANCE = 1e-6
_QUERIES_PER_PIVOT = 4
_MAX_MATRIX_ENTRIES = 2_000_000


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the join. They do not affect the result.

    Only the pivots and their summaries are collected to the driver, so ``max_pivots`` bounds the
    collected size. Each tile is held in memory by one task and has roughly ``tile_queries``
    queries and ``tile_candidates`` candidates.
    """

    max_pivots: int = 2048
    tile_queries: int = 4096
    tile_candidates: int = 8192


@dataclass(frozen=True)
class _PivotSpace:
    """The mapping of vectors onto the unit sphere, and the pivots on that sphere."""

    dimensions: int
    longest: float
    pivots: np.ndarray

    def distances(self, vectors: ArrowColumn, are_queries: bool) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions + 1).astype(np.float64)
        if are_queries:
            return _pairwise_distances(_normalize(points), self.pivots)
        points /= self.longest or 1
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return _pairwise_distances(points, self.pivots)

    def blocks(self, num_rows: int) -> list[slice]:
        return _split_row_blocks(num_rows, len(self.pivots))


@dataclass(frozen=True)
class _CellSummary:
    """Per-cell statistics: row count, radius and the smallest few distances to the pivot."""

    counts: np.ndarray
    radii: np.ndarray
    nearest: np.ndarray


@dataclass(frozen=True)
class _RoutingPlan:
    """The assignment of query and candidate vectors to tiles.

    Cell ``i`` covers a contiguous range of query positions starting at ``first_place[i]``, and
    every ``group_size`` positions form a group, so small cells share a group and a skewed cell is
    split across several. The top-k results for cell ``i`` lie within ``reach[i]`` of its pivot.
    Tile ids for group ``g`` start at ``first_tile[g]``.
    """

    space: _PivotSpace
    group_size: int
    first_place: np.ndarray
    reach: np.ndarray
    first_tile: np.ndarray

    def of_queries(self, ids: pa.Array, cells: pa.Array) -> pa.Array:
        groups = (
            _hash_to_range(to_numpy(ids), self.first_place, to_numpy(cells))
            // self.group_size
        )
        tile_counts = np.diff(self.first_tile)[groups]
        return to_lists(
            concat_ranges(self.first_tile[groups], tile_counts),
            lengths_to_offsets(tile_counts),
        )

    def of_candidates(self, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        parts = []
        for block in self.space.blocks(len(ids)):
            within_bound = (
                self.space.distances(vectors[block], are_queries=False) <= self.reach
            )
            group_mask = _any_in_group(within_bound, self.first_place, self.group_size)
            row_idx, group_idx = np.nonzero(group_mask)
            tiles = _hash_to_range(
                to_numpy(ids[block])[row_idx], self.first_tile, group_idx
            )
            parts.append(to_lists(tiles, lengths_to_offsets(group_mask.sum(axis=1))))
        return pa.concat_arrays(parts)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. Ranks start at 1, and
    ties are broken by ascending id. Scores are exact 64-bit integers if both inputs hold integer
    vectors, and doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids are resolved by keeping the greatest vector.
    """
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "bigint" if is_integral else "double"
    tiled_queries, tiled_candidates = assign_tiles(
        _select_valid_vectors(queries, element_type),
        _select_valid_vectors(candidates, element_type),
        k,
        tiling,
    )
    compute_top_k = partial(_compute_tile_top_k, k, exclude_own_id)
    tile_results = (
        tiled_queries.groupBy("tile")
        .cogroup(tiled_candidates.groupBy("tile"))
        .applyInArrow(
            lambda left, right: compute_top_k(left, right),
            f"query_id bigint, vec_id bigint, score {element_type}",
        )
    )
    ranked = top_per_key(tile_results, ["query_id"], [desc("score"), asc("vec_id")], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _select_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast(f"array<{element_type}>")
    )


def assign_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, tiling: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return both inputs as ``tile``, ``vec_id`` and ``vector``, with one row per assigned tile."""
    (query_count, query_dims, max_query_norm), (
        candidate_count,
        candidate_dims,
        max_candidate_norm,
    ) = (_compute_vector_stats(df) for df in (queries, candidates))
    vector_type = queries.schema["vector"].dataType
    if not query_count or not candidate_count:
        schema = f"tile bigint, vec_id bigint, vector {vector_type.simpleString()}"
        return tuple(
            create_literal_dataframe(queries.sparkSession, [], schema) for _ in range(2)
        )
    if (
        vector_type.elementType == LongType()
        and max_query_norm * max_candidate_norm >= 2**63
    ):
        raise OverflowError("Inner products of these vectors may not fit in 64 bits")

    dimensions = max(query_dims, candidate_dims)
    sampled_queries = queries.orderBy(xxhash64("vec_id")).limit(
        tiling.max_pivots * _QUERIES_PER_PIVOT
    )
    sample = _normalize(
        _to_matrix(sampled_queries.toArrow()["vector"], dimensions + 1).astype(
            np.float64
        )
    )
    pivots = _sample_farthest_points(
        sample, math.ceil(len(sample) / _QUERIES_PER_PIVOT)
    )
    space = _PivotSpace(
        dimensions, max_candidate_norm, _order_by_nearest_neighbor(pivots)
    )

    queries, candidates = _assign_cells(queries, space, True), _assign_cells(
        candidates, space, False
    )
    # Use k + 1 because a query's self-match may be excluded.
    plan = _plan_routing(
        space,
        _summarize_cells(queries, space, 0),
        _summarize_cells(candidates, space, k + 1),
        tiling,
    )

    def explode_tiles(df: DataFrame, route_fn: Callable, routing_col: str) -> DataFrame:
        tiles_udf = arrow_udf(
            lambda ids, values: route_fn(ids, values), "array<bigint>"
        )
        return df.select(
            explode(tiles_udf("vec_id", routing_col)).alias("tile"), "vec_id", "vector"
        )

    return (
        explode_tiles(queries, plan.of_queries, "cell"),
        explode_tiles(candidates, plan.of_candidates, "vector"),
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""

    def add_square(acc: Column, x: Column) -> Column:
        return acc + x.cast("double") * x

    norm = sqrt(aggregate("vector", lit(0.0), add_square))
    return vectors.agg(count("*"), F.max(size("vector")), F.max(norm)).first()


def _assign_cells(
    vectors: DataFrame, space: _PivotSpace, are_queries: bool
) -> DataFrame:
    """Deduplicate by id, add the nearest pivot's ``cell`` and ``distance``, and materialize."""

    @arrow_udf("cell bigint, distance double")
    def find_nearest_pivot(values: pa.Array) -> pa.Array:
        parts = []
        for block in space.blocks(len(values)):
            distances = space.distances(values[block], are_queries)
            nearest = [distances.argmin(axis=1), distances.min(axis=1)]
            parts.append(pa.StructArray.from_arrays(nearest, ["cell", "distance"]))
        return pa.concat_arrays(parts)

    deduplicated = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize(
        deduplicated.select("*", inline(array(find_nearest_pivot("vector")))), "cells"
    )


def _summarize_cells(
    assignments: DataFrame, space: _PivotSpace, num_nearest: int
) -> _CellSummary:
    num_cells = len(space.pivots)
    summary = _CellSummary(
        np.zeros(num_cells, int),
        np.zeros(num_cells),
        np.full((num_cells, num_nearest), np.inf),
    )
    cell_stats = (
        assignments.groupBy("cell").agg(count("*"), F.max("distance")).toArrow()
    )
    cell, summary.counts[cell], summary.radii[cell] = map(to_numpy, cell_stats.columns)
    if num_nearest:
        nearest = assignments.select("cell", "distance")
        nearest = top_per_key(
            nearest, ["cell"], [asc("distance")], num_nearest
        ).toArrow()
        cell, distance, position = map(to_numpy, nearest.columns)
        summary.nearest[cell, position - 1] = distance
    return summary


def _plan_routing(
    space: _PivotSpace,
    queries: _CellSummary,
    candidates: _CellSummary,
    tiling: TilingConfig,
) -> _RoutingPlan:
    """Derive distance bounds from the triangle inequality and allocate tiles to each group."""
    pivot_distances = _pairwise_distances(space.pivots, space.pivots)
    kth = candidates.nearest.shape[1] - 1
    knn_bounds = [
        np.partition(row[:, None] + candidates.nearest, kth, None)[kth]
        for row in pivot_distances
    ]
    # A query is within its cell's radius of the pivot, so its top-k results are within that radius
    # plus ``knn_bounds`` of the query, and within twice the radius plus ``knn_bounds`` of the pivot.
    search_radii = np.where(
        queries.counts > 0, knn_bounds + 2 * queries.radii + _BOUND_TOLERANCE, -np.inf
    )

    cell_offsets = lengths_to_offsets(queries.counts)
    within_bound = pivot_distances - candidates.radii[:, None] <= search_radii
    max_candidates = candidates.counts @ _any_in_group(
        within_bound, cell_offsets, tiling.tile_queries
    )
    tile_counts = np.maximum(-(-max_candidates // tiling.tile_candidates), 1)
    return _RoutingPlan(
        space,
        tiling.tile_queries,
        cell_offsets,
        search_radii,
        lengths_to_offsets(tile_counts),
    )


def _any_in_group(
    cell_mask: np.ndarray, cell_offsets: np.ndarray, group_size: int
) -> np.ndarray:
    """Reduce a mask with one column per cell to one column per group, using logical OR."""
    group_starts = np.arange(0, cell_offsets[-1], group_size)
    start_cells = np.searchsorted(cell_offsets, group_starts, "right") - 1
    end_cells = np.searchsorted(
        cell_offsets, np.minimum(group_starts + group_size, cell_offsets[-1])
    )
    prefix_sums = np.pad(cell_mask, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int32)
    return prefix_sums[:, end_cells] > prefix_sums[:, start_cells]


def _hash_to_range(
    ids: np.ndarray, offsets: np.ndarray, range_idx: np.ndarray
) -> np.ndarray:
    """Hash each id into ``[offsets[i], offsets[i + 1])``, where ``i`` is its ``range_idx`` entry."""
    hashes = (mix64(ids.view(np.uint64)) >> 1).view(np.int64)
    return offsets[range_idx] + hashes % np.diff(offsets)[range_idx]


def _compute_tile_top_k(
    k: int, exclude_own_id: bool, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = to_numpy(queries["vec_id"])
    candidate_ids = to_numpy(candidates["vec_id"])
    vector_columns = queries["vector"], candidates["vector"]
    width = max(
        np.diff(from_lists(column)[1]).max(initial=0) for column in vector_columns
    )
    left, right = (_to_matrix(column, width) for column in vector_columns)
    score_dtype = left.dtype
    # Doubles multiply much faster than integers and remain exact as long as no sum exceeds 2^53.
    if (
        math.prod(float(np.abs(matrix).max(initial=0)) for matrix in (left, right))
        * width
        < 2**53
    ):
        left, right = left.astype(np.float64), right.astype(np.float64)

    parts = [(query_ids[:0], candidate_ids[:0], np.empty(0, score_dtype))]
    for block in (
        _split_row_blocks(len(query_ids), len(candidate_ids))
        if len(candidate_ids)
        else []
    ):
        scores = left[block] @ right.T
        row_idx, col_idx = _top_k_indices(
            scores, min(k + exclude_own_id, len(candidate_ids))
        )
        parts.append(
            (
                query_ids[block][row_idx],
                candidate_ids[col_idx],
                scores[row_idx, col_idx].astype(score_dtype),
            )
        )
    query_id, vec_id, score = map(np.concatenate, zip(*parts))
    top_k = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return top_k.filter(query_id != vec_id) if exclude_own_id else top_k


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores, breaking ties by lowest column."""
    kth_scores = np.partition(scores, -k, axis=1)[:, -k, None]
    row_idx, col_idx = np.nonzero(scores >= kth_scores)
    order = np.lexsort((-scores[row_idx, col_idx], row_idx))
    selected = order[concat_ranges(0, np.bincount(row_idx)) < k]
    return row_idx[selected], col_idx[selected]


def _split_row_blocks(num_rows: int, num_columns: int) -> list[slice]:
    block_size = max(_MAX_MATRIX_ENTRIES // num_columns, 1)
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]


def _to_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _normalize(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _sample_farthest_points(points: np.ndarray, max_points: int) -> np.ndarray:
    """Select up to ``max_points`` points by farthest-point sampling, which keeps cell radii small."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < max_points and min_distances.max() > _BOUND_TOLERANCE:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return points[selected]


def _order_by_nearest_neighbor(pivots: np.ndarray) -> np.ndarray:
    """Order ``pivots`` by greedy nearest neighbor traversal so that nearby cells share a group."""
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]
