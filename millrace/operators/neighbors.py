"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Vectors are clustered into cells around k-means centroids (Jegou, Douze and Schmid, 2011). Each
vector is indexed in its nearest cell and, as a query, probes its nearest few. The required probe
count depends on the data, so it is calibrated against exact results for a sample.

The cell count grows with the square root of the row count, and training runs as Spark jobs. Only
the centroids, whose size is checked, and a few hundred calibration queries reach the driver.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    xxhash64,
    zip_with,
)

from millrace.functions import vectors
from millrace.operators.ordering import top_per_key
from millrace.operators.similarity import validate_query_vector, nearest_rows
from millrace.plans.sizing import sample_of, get_shuffle_partitions
from millrace.plans.slices import asc, desc
from millrace.sources.formats import store, write_dataset
from millrace.sources.literals import create_literal_dataframe
from millrace.workspace import materialize

# Every task holds all centroids. This is enough for 600 billion 20-dimensional vectors.
MAX_CENTRE_BYTES = 512 * 1024**2
MAX_STORED_PER_GROUP = 50_000
MAX_QUERIES_PER_GROUP = 50_000

_CELL_SCHEMA = "cell int, centre array<double>, probes int"
# Zero vectors cannot be normalized, so they go in a dedicated cell that every search reads.
_ZERO_CELL = -1
# Exceeds the floating-point error in an angle or a score.
_BOUND_TOLERANCE = 1e-6
_MAX_TASKS = 200_000
_SAMPLE_ROWS_PER_CELL = 16
_TRAINING_PASSES = 6
_TRIAL_QUERIES = 300
_SCORES_PER_BATCH = 1 << 20

log = logging.getLogger(__name__)


def _to_unit_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of same-dimension vectors to a matrix of L2-normalized rows."""
    values = pa.chunked_array(column).combine_chunks().flatten()
    matrix = values.to_numpy().astype(np.float64).reshape(len(column), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the ``k`` most similar candidates for each query."""
    k = min(k, len(candidates))
    batch_size = max(1, _SCORES_PER_BATCH // len(candidates))
    top_indices = np.empty((len(queries), k), np.int32)
    top_scores = np.empty((len(queries), k))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        rows = np.arange(len(scores))
        for rank in range(k):
            best_idx = scores.argmax(axis=1)
            top_indices[start + rows, rank], top_scores[start + rows, rank] = (
                best_idx,
                scores[rows, best_idx],
            )
            scores[rows, best_idx] = -np.inf
    return top_indices, top_scores


@dataclass(frozen=True)
class Cells:
    """A coarse quantizer that assigns vectors to the nearest unit centroid in ``centres``."""

    centres: np.ndarray

    @classmethod
    def train(cls, sample_df: DataFrame, num_cells: int) -> "Cells":
        """Run spherical k-means on the ``vector`` column of a deduplicated sample."""
        seeds = (
            sample_df.select("vector")
            .orderBy(xxhash64("vector"))
            .limit(num_cells)
            .toArrow()
        )
        cells = cls(np.unique(_to_unit_matrix(seeds["vector"]), axis=0))
        norm = sqrt(_dot_product("vector", "vector")).alias("length")
        for _ in range(_TRAINING_PASSES):
            nearest_cell = cells.nearest(col("vector"), 1)[0].alias("cell")
            totals_df = (
                sample_df.select(nearest_cell, norm, "vector")
                .select("cell", "length", posexplode("vector").alias("axis", "value"))
                .groupBy("cell", "axis")
                .agg(F.sum(col("value") / col("length")))
            )
            cell_ids, axes, totals = (
                column.to_numpy() for column in totals_df.toArrow().columns
            )
            sums = cells.centres * 1e-9
            sums[cell_ids, axes] += totals
            cells = cls(sums / np.linalg.norm(sums, axis=1, keepdims=True))
        return cells

    def nearest(self, vector: Column, num_cells: int) -> Column:
        """Return the IDs of the ``num_cells`` cells nearest to ``vector``, nearest first."""
        centroids = self.centres

        @arrow_udf("array<int>")
        def nearest_cells(batch: pa.Array) -> pa.Array:
            cell_ids = _find_top_k(_to_unit_matrix(batch), centroids, num_cells)[0]
            offsets = np.arange(len(cell_ids) + 1, dtype=np.int32) * cell_ids.shape[1]
            return pa.ListArray.from_arrays(offsets, cell_ids.ravel())

        return nearest_cells(vector)

    def loads(self, sample_df: DataFrame, num_probes: int) -> np.ndarray:
        """Count each cell's distinct sample vectors and its queries, weighted by ``copies``."""
        probed_cells = posexplode(self.nearest(col("vector"), num_probes)).alias(
            "depth", "cell"
        )
        by_cell = sample_df.select("copies", probed_cells).groupBy("cell")
        counts = by_cell.agg(count_if(col("depth") == 0), F.sum("copies")).toArrow()
        cell_ids, *cell_counts = (column.to_numpy() for column in counts.columns)
        loads = np.zeros((2, len(self.centres)))
        loads[:, cell_ids] = cell_counts
        return loads


@dataclass(frozen=True)
class SearchPlan:
    """The trained cells, probe count and training sample for a table of vectors."""

    cells: Cells
    probes: int
    sample: DataFrame
    total_rows: int

    @classmethod
    def fit(
        cls, rows: DataFrame, total_rows: int, dimensions: int, k: int, recall: float
    ) -> "SearchPlan":
        """Fit a plan that reaches the target ``recall`` on ``rows`` (``id``, ``vector``)."""
        # A probe shuffles a row, which costs as much as a few thousand comparisons.
        sqrt_rows = math.sqrt(total_rows)
        num_cells = math.ceil(
            max(sqrt_rows / 4, min(total_rows / 2_000, 4 * sqrt_rows))
        )
        if num_cells * dimensions * 8 > MAX_CENTRE_BYTES:
            raise ValueError(
                f"{num_cells} centres of {dimensions} values are too large to share"
            )
        raw_sample_df = sample_of(
            rows, total_rows, max(num_cells * _SAMPLE_ROWS_PER_CELL, _TRIAL_QUERIES)
        )
        sample_df = materialize(
            raw_sample_df.groupBy("vector").agg(count("*").alias("copies")), "sample"
        )
        cells = Cells.train(sample_df, num_cells)

        calibration_queries = (
            sample_df.orderBy(xxhash64("vector").desc()).limit(_TRIAL_QUERIES).toArrow()
        )
        num_probes = _estimate_probe_count(rows, cells, calibration_queries, k, recall)
        log.info("Searching %d of %d cells per vector", num_probes, len(cells.centres))
        return cls(cells, num_probes, sample_df, total_rows)

    def group_counts(self) -> pa.Table:
        """Estimate salt buckets per cell: ``blocks`` for indexed rows, ``chunks`` for queries."""
        loads = self.cells.loads(self.sample, self.probes)
        sample_size = loads[1].sum() / self.probes
        indexed_counts, query_counts = loads * self.total_rows / sample_size
        return pa.table(
            {
                "cell": np.arange(len(indexed_counts), dtype=np.int32),
                "blocks": (indexed_counts // MAX_STORED_PER_GROUP + 1).astype(np.int64),
                "chunks": (query_counts // MAX_QUERIES_PER_GROUP + 1).astype(np.int64),
            }
        )


def select_searchable_vectors(
    df: DataFrame, key: str, vector: str, dimensions: int
) -> DataFrame:
    """Select ``id`` and ``vector`` for rows with a valid, non-zero vector."""
    is_searchable = vectors.is_valid_vector(
        col(vector), dimensions
    ) & vectors.is_nonzero_vector(col(vector))
    return df.filter(is_searchable).select(
        col(key).alias("id"), col(vector).alias("vector")
    )


def find_all_neighbors(
    df: DataFrame,
    key: str,
    vector: str,
    dimensions: int,
    k: int = 3,
    recall: float = 0.97,
) -> DataFrame:
    """Find up to ``k`` nearest other rows for each row, with approximately the given ``recall``.

    Returns the unique ``key``, ``neighbor_id``, ``position`` and the exact cosine ``score``.
    Every row is a query, but at most ``k + 1`` rows with the same vector are indexed, as no result
    needs more. Cells that are still skewed are salted into groups of bounded size.
    """
    vectors_df = select_searchable_vectors(df, key, vector, dimensions)
    id_type = vectors_df.schema["id"].dataType.simpleString()
    match_schema = f"id {id_type}, neighbor_id {id_type}, score double"
    if total_rows := vectors_df.count():
        plan = SearchPlan.fit(vectors_df, total_rows, dimensions, k, recall)
        matches_df = _search_probed_groups(vectors_df, plan, k, match_schema)
    else:
        matches_df = create_literal_dataframe(df.sparkSession, [], match_schema)
    neighbors_df = matches_df.filter(col("id") != col("neighbor_id"))
    top_k_df = top_per_key(neighbors_df, ["id"], [desc("score"), asc("neighbor_id")], k)
    return top_k_df.select(col("id").alias(key), "neighbor_id", "position", "score")


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored at ``path``, sorted by cell so that searches can prune most cells.

    Each cell records its vectors' maximum angle from the centroid and their range of norms. These
    bound the cell's scores, and a search reads every cell that could improve its current results.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        vector: str,
        dimensions: int,
        path: str,
        k: int = 3,
        recall: float = 0.99,
    ) -> "VectorIndex":
        """Write an index to ``path``, tuned for top-``k`` queries distributed like the input."""
        spark = df.sparkSession
        vectors_df = select_searchable_vectors(df, key, vector, dimensions)
        if not (total_rows := vectors_df.count()):
            raise ValueError("There are no usable vectors to index")
        plan = SearchPlan.fit(vectors_df, total_rows, dimensions, k, recall)
        assigned_df = vectors_df.withColumn(
            "cell", plan.cells.nearest(col("vector"), 1)[0]
        )
        valid_df = df.filter(vectors.is_valid_vector(col(vector), dimensions))
        zero_vectors_df = valid_df.filter(~vectors.is_nonzero_vector(col(vector)))
        assigned_df = assigned_df.union(
            zero_vectors_df.select(key, vector, lit(_ZERO_CELL))
        )
        sorted_df = assigned_df.repartitionByRange("cell", "id").sortWithinPartitions(
            "cell"
        )
        indexed_df = store(sorted_df, f"{path}/vectors")

        centroids = [
            (i, centroid, plan.probes)
            for i, centroid in enumerate(plan.cells.centres.tolist())
        ]
        centroids = broadcast(create_literal_dataframe(spark, centroids, _CELL_SCHEMA))
        norm = sqrt(_dot_product("vector", "vector"))
        cell_bounds = (
            F.min(_dot_product("vector", "centre") / norm).alias("least_cosine"),
            F.min(norm).alias("shortest"),
            F.max(norm).alias("longest"),
        )
        cells_df = (
            indexed_df.join(centroids, "cell")
            .groupBy("cell")
            .agg(*cell_bounds)
            .join(centroids, "cell")
        )
        write_dataset(cells_df, f"{path}/cells")
        return cls(spark, path)

    def candidates(
        self, query: Sequence[float], k: int = 3, metric: str = "cosine"
    ) -> DataFrame:
        """Return rows from the best-scoring cells and any that could improve their top ``k``."""
        cells = self.spark.read.parquet(f"{self.path}/cells").toArrow()
        validate_query_vector(query, len(cells["centre"][0]))
        indexed_df = self.spark.read.parquet(f"{self.path}/vectors")
        cell_ids = cells["cell"].to_numpy()

        def read_cells(selection: np.ndarray) -> DataFrame:
            return indexed_df.filter(
                col("cell").isin([_ZERO_CELL, *cell_ids[selection].tolist()])
            )

        centroid_scores = _compute_score_upper_bounds(cells, query, metric, radii=0)
        probe_indices = np.argsort(-centroid_scores)[: cells["probes"][0].as_py()]
        top_k_df = nearest_rows(
            read_cells(probe_indices), "id", "vector", len(query), query, metric, k
        )
        scores = [
            -row.score if metric == "euclidean" else row.score
            for row in top_k_df.collect()
        ]
        threshold = min(scores) if len(scores) == k else -math.inf
        radii = (
            np.arccos(cells["least_cosine"].to_numpy().clip(-1, 1)) + _BOUND_TOLERANCE
        )
        upper_bounds = _compute_score_upper_bounds(cells, query, metric, radii)
        return read_cells(
            upper_bounds >= threshold - _BOUND_TOLERANCE * (1 + abs(threshold))
        )

    def search(
        self, query: Sequence[float], k: int = 3, metric: str = "cosine"
    ) -> DataFrame:
        """Return ``position``, ``id`` and ``score`` for the ``k`` nearest rows by ``metric``."""
        candidates_df = self.candidates(query, k, metric)
        return nearest_rows(candidates_df, "id", "vector", len(query), query, metric, k)


def _dot_product(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _compute_score_upper_bounds(
    cells: pa.Table, query: Sequence[float], metric: str, radii: np.ndarray | float
) -> np.ndarray:
    """Bound the score within the angular ``radii`` of each centroid. Distances are negated."""
    query_norm = np.linalg.norm(query)
    angles = np.arccos(
        (_to_unit_matrix(cells["centre"]) @ query / (query_norm or 1)).clip(-1, 1)
    )
    cosines = np.cos(np.maximum(angles - radii, 0))
    min_norms = cells["shortest"].to_numpy()
    max_norms = cells["longest"].to_numpy()
    if metric == "dot_product":
        return query_norm * cosines * np.where(cosines > 0, max_norms, min_norms)
    if metric == "euclidean":
        closest_norms = (query_norm * cosines).clip(min_norms, max_norms)
        return -np.sqrt(
            (query_norm - closest_norms) ** 2
            + 2 * query_norm * closest_norms * (1 - cosines)
        )
    return cosines


def _search_probed_groups(
    rows: DataFrame, plan: SearchPlan, k: int, schema: str
) -> DataFrame:
    """Return each row's top ``k + 1`` matches in every group it probes, including self-matches."""
    spark = rows.sparkSession
    # One small row per cell, so MAX_CENTRE_BYTES also bounds this broadcast.
    group_counts_df = broadcast(spark.createDataFrame(plan.group_counts()))
    # Fix the partition count: the work per byte is too high to coalesce partitions by size.
    num_partitions = max(
        get_shuffle_partitions(spark),
        plan.total_rows * plan.probes // MAX_QUERIES_PER_GROUP,
    )
    num_partitions = min(num_partitions, _MAX_TASKS)

    def group_by_salted_cell(
        df: DataFrame, num_cells: int, salt_col: str, replica_col: str
    ) -> GroupedData:
        # Both sides share a lineage, so the cogroup needs aliases to disambiguate their columns.
        assigned_df = df.withColumn(
            "cell", explode(plan.cells.nearest(col("vector"), num_cells))
        )
        salted_df = assigned_df.join(group_counts_df, "cell").select(
            *(col(name).alias(name) for name in assigned_df.columns),
            pmod(xxhash64("id"), f"{salt_col}s").alias(salt_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
        )
        group_keys = ["cell", "block", "chunk"]
        return salted_df.repartition(num_partitions, *group_keys).groupBy(*group_keys)

    def search_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        indices = np.empty((0, 0), np.int32)
        scores = np.empty(0)
        if len(queries) and len(candidates):
            unit_matrices = _to_unit_matrix(queries["vector"]), _to_unit_matrix(
                candidates["vector"]
            )
            indices, scores = _find_top_k(*unit_matrices, k + 1)
        return pa.table(
            {
                "id": queries["id"].take(
                    np.arange(len(indices)).repeat(indices.shape[1])
                ),
                "neighbor_id": candidates["id"].take(indices.ravel()),
                "score": scores.ravel(),
            }
        )

    indexed_df = top_per_key(rows, ["vector"], [asc("id")], k + 1).select(
        "id", "vector"
    )
    query_groups = group_by_salted_cell(
        rows, plan.probes, salt_col="chunk", replica_col="block"
    )
    indexed_groups = group_by_salted_cell(
        indexed_df, 1, salt_col="block", replica_col="chunk"
    )
    return query_groups.cogroup(indexed_groups).applyInArrow(search_group, schema)


def _estimate_probe_count(
    rows: DataFrame, cells: Cells, calibration_queries: pa.Table, k: int, recall: float
) -> int:
    """Estimate the minimum probe count that reaches ``recall`` on ``calibration_queries``."""
    queries = _to_unit_matrix(calibration_queries["vector"])
    centroids = cells.centres

    def find_exact_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_vectors = np.empty((0, queries.shape[1]))
        for batch in batches:
            candidates = np.vstack([top_vectors, _to_unit_matrix(batch["vector"])])
            top_vectors = candidates[
                np.unique(_find_top_k(queries, candidates, k + 1)[0])
            ]
        if len(top_vectors):
            indices, scores = _find_top_k(queries, top_vectors, k + 1)
            cell_ids = _find_top_k(top_vectors, centroids, 1)[0][indices.ravel(), 0]
            query_ids = np.arange(len(indices)).repeat(indices.shape[1])
            yield pa.record_batch(
                {"trial": query_ids, "cell": cell_ids, "score": scores.ravel()}
            )

    schema = "trial bigint, cell int, score double"
    matches_df = rows.select("vector").mapInArrow(find_exact_matches, schema)
    # Drop each query's top match, which is the query itself.
    ground_truth = (
        top_per_key(matches_df, ["trial"], [desc("score")], k + 1)
        .filter("position > 1")
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    required_probes = []
    for query_id, cell_id in zip(
        ground_truth["trial"].to_numpy(), ground_truth["cell"].to_numpy()
    ):
        similarities = centroids @ queries[query_id]
        required_probes.append((similarities >= similarities[cell_id]).sum())
    # The queries come from the training sample, which inflates recall; add a probe to compensate.
    return min(
        int(np.quantile(required_probes, recall, method="higher")) + 1, len(centroids)
    )
