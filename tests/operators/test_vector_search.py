"""Tests for vector search against a brute-force NumPy baseline."""

import numpy as np
import pytest
from pyspark.sql.functions import array, randn

from millrace.operators import neighbors
from millrace.operators.similarity import nearest_rows
from tests.support import neighbor_recall, collect_rows

SCHEMA = "id string, v array<float>"


def matrix_to_vectors(matrix) -> dict[str, list[float]]:
    return {
        f"v{i}": row for i, row in enumerate(np.asarray(matrix, np.float32).tolist())
    }


def test_neighbor_recall_on_unclustered_vectors(frame):
    vectors = matrix_to_vectors(np.random.default_rng(0).normal(size=(3_000, 12)))
    neighbors_df = neighbors.find_all_neighbors(
        frame(SCHEMA, *vectors.items()), "id", "v", 12
    )
    assert neighbor_recall(neighbors_df, vectors) >= 0.93


def test_splitting_duplicates_and_skewed_cells_preserves_recall(frame, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_STORED_PER_GROUP", 60)
    monkeypatch.setattr(neighbors, "MAX_QUERIES_PER_GROUP", 150)
    rng = np.random.default_rng(1)
    scaled_copies = np.outer(rng.uniform(0.5, 2, 500), [1, 2, 3, 4])
    vectors = matrix_to_vectors(np.vstack([rng.normal(size=(1_000, 4)), scaled_copies]))
    invalid_rows = [("null", None), ("zero", [0.0] * 4), ("short", [1.0])]
    neighbors_df = neighbors.find_all_neighbors(
        frame(SCHEMA, *vectors.items(), *invalid_rows), "id", "v", 4
    )
    assert neighbor_recall(neighbors_df, vectors) >= 0.95


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_pairs_when_fewer_than_k_neighbors_exist(frame, count):
    df = frame(SCHEMA, *matrix_to_vectors([[1, 0], [-1, 0], [0, 1]][:count]).items())
    assert neighbors.find_all_neighbors(df, "id", "v", 2).count() == count * max(
        count - 1, 0
    )


def test_nearest_rows_uses_requested_metric(frame):
    df = frame(
        SCHEMA,
        ("near", [0.1, 0.2, 0.3]),
        ("long", [0.4, 0.5, 0.6]),
        ("zero", [0.0] * 3),
    )
    for metric, expected_id in {
        "cosine": "long",
        "dot_product": "long",
        "euclidean": "near",
    }.items():
        nearest_df = nearest_rows(df, "id", "v", 3, [0.2, 0.3, 0.4], metric, k=1)
        assert collect_rows(nearest_df.select("id")) == [(expected_id,)]
    with pytest.raises(ValueError, match="5 values, not 3"):
        nearest_rows(df, "id", "v", 3, [1.0] * 5)


def test_persisted_index_prunes_cells_and_matches_exact_search(spark, frame, tmp_path):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 8)).repeat(100, axis=0) + rng.normal(
        0, 0.1, (4_000, 8)
    )
    df = frame(SCHEMA, *matrix_to_vectors(matrix).items())
    neighbors.VectorIndex.build(df, "id", "v", 8, str(tmp_path))

    index = neighbors.VectorIndex(spark, str(tmp_path))
    for query in (matrix[[5, 2_500]] + 0.05).tolist():
        assert index.candidates(query).count() < 4_000 / 2
        assert collect_rows(index.search(query, 3)) == collect_rows(
            nearest_rows(df, "id", "v", 8, query)
        )


def test_training_scales_to_tens_of_thousands_of_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_TRAINING_PASSES", 1)
    sample_df = spark.range(24_000).select(
        array(*map(randn, (10, 20, 30))).alias("vector")
    )
    centroids = neighbors.Cells.train(sample_df, 20_000).centres
    assert centroids.shape == (20_000, 3) and np.allclose(
        np.linalg.norm(centroids, axis=1), 1
    )


def test_rejects_centroids_too_large_to_broadcast(frame):
    with pytest.raises(ValueError, match="4000000 centres"):
        neighbors.SearchPlan.fit(
            frame("id int, vector array<float>"), 10**12, 768, 3, 0.9
        )
