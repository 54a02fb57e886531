"""Exact k-nearest-neighbour search for a query vector."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from millrace.functions import vectors
from millrace.operators.ordering import top_per_key, top_rows
from millrace.plans.slices import asc, desc

# Maps each metric to its scoring function and the sort direction that ranks nearest rows first.
SIMILARITY_METRICS = {
    "cosine": (vectors.cosine_similarity, desc),
    "dot_product": (vectors.dot_product, desc),
    "euclidean": (vectors.euclidean_distance, asc),
}


def validate_query_vector(query: Sequence[float], dimensions: int) -> None:
    """Raise ``ValueError`` unless the query vector consists of ``dimensions`` finite values."""
    if len(query) != dimensions:
        raise ValueError(f"The query vector has {len(query)} values, not {dimensions}")
    if not all(map(math.isfinite, query)):
        raise ValueError("The query vector must be finite")


def nearest_rows(
    df: DataFrame,
    key: str,
    vector: str,
    dimensions: int,
    query: Sequence[float],
    metric: str = "cosine",
    k: int = 3,
) -> DataFrame:
    """Return ``position``, ``key`` and raw ``score`` for the ``k`` nearest rows.

    Runs in one scan, with each task keeping its top ``k``. Ties are broken by ascending key.
    Invalid vectors are excluded, as are zero vectors for the cosine metric.
    """
    validate_query_vector(query, dimensions)
    score = _score(col(vector), query, metric).alias("score")
    valid_df = df.filter(vectors.is_valid_vector(col(vector), dimensions))
    scored_df = valid_df.filter(_is_metric_defined(col(vector), query, metric)).select(
        key, score
    )
    return top_rows(scored_df, [SIMILARITY_METRICS[metric][1]("score"), asc(key)], k)


def nearest_by_metric(
    df: DataFrame,
    key: str,
    vector: str,
    dimensions: int,
    query: Sequence[float],
    metrics: Sequence[str],
    k: int = 3,
) -> DataFrame:
    """Compute :func:`nearest_rows` per metric in one scan, with ``metric`` as the first column."""
    validate_query_vector(query, dimensions)

    def build_score_struct(metric: str) -> Column:
        score = _score(col(vector), query, metric)
        return struct(
            lit(metric).alias("metric"),
            when(_is_metric_defined(col(vector), query, metric), score).alias("score"),
            lit(-1 if SIMILARITY_METRICS[metric][1] is desc else 1).alias("_sign"),
        )

    valid_df = df.filter(vectors.is_valid_vector(col(vector), dimensions))
    scored_df = valid_df.select(
        key, inline(array(*map(build_score_struct, metrics)))
    ).dropna(subset="score")
    scored_df = scored_df.withColumn("_distance", col("_sign") * col("score"))
    top_k_df = top_per_key(scored_df, ["metric"], [asc("_distance"), asc(key)], k)
    return top_k_df.select("metric", "position", key, "score")


def _score(vector: Column, query: Sequence[float], metric: str) -> Column:
    if metric not in SIMILARITY_METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}: use one of {list(SIMILARITY_METRICS)}"
        )
    return SIMILARITY_METRICS[metric][0](vector, query)


def _is_metric_defined(vector: Column, query: Sequence[float], metric: str) -> Column:
    return (
        vectors.is_nonzero_vector(vector) & lit(any(query))
        if metric == "cosine"
        else lit(True)
    )
