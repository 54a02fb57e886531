"""K-means clustering of vectors."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.functions.vectors import is_valid_vector

# Initialisation samples candidate centres and may miss a rare vector. More steps reduce that risk.
_SEEDING_STEPS = (2, 8, 32)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusteringResult:
    """The rows with their ``cluster`` assignments, and the cluster centres."""

    rows: DataFrame
    centres: list[list[float]]


def k_means(
    df: DataFrame, vector_col: str, dimensions: int, k: int, seed: int
) -> ClusteringResult:
    """Run Euclidean k-means on rows with a valid vector, to convergence or the iteration limit."""
    valid_df = df.filter(is_valid_vector(col(vector_col), dimensions))
    if valid_df.isEmpty():
        return ClusteringResult(valid_df.withColumn("cluster", lit(0)), [])

    features_df = valid_df.withColumn(
        "_point", array_to_vector(col(vector_col).cast("array<double>"))
    )
    estimator = KMeans(
        k=k,
        seed=seed,
        maxIter=100,
        tol=1e-6,
        featuresCol="_point",
        predictionCol="cluster",
    )
    for init_steps in _SEEDING_STEPS:
        model = estimator.setInitSteps(init_steps).fit(features_df)
        if all(model.summary.clusterSizes) or model.summary.trainingCost == 0:
            break
    if model.summary.numIter >= estimator.getMaxIter():
        log.warning(
            "The clusters had not settled after %d steps", estimator.getMaxIter()
        )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    return ClusteringResult(model.transform(features_df).drop("_point"), centres)
