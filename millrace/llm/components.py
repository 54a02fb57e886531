"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from millrace.workspace import Materializer


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. Each iteration assigns every node its smallest neighbour as
    parent, shortcuts it to its grandparent and rewires all other edges to the parents of their
    endpoints (Liu and Tarjan, 2019). The number of iterations is roughly logarithmic. Adjacency
    lists are never collected, and both sides of each join are materialized, so Spark can split
    partitions skewed by high-degree nodes.
    """
    node = col("node")
    root = col("root")
    parent = col("parent")
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = materializer(edges.select(*endpoints).filter(node != root).distinct())
    while True:
        parents = materializer(edges.groupBy("node").agg(F.min("root").alias("parent")))
        new_root = coalesce("above", root)
        new_node = when(root == parent, node).otherwise(parent)
        edges = materializer(
            edges.join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .groupBy(
                greatest(new_node, new_root).alias("node"),
                least(new_node, new_root).alias("root"),
            )
            .agg(bool_or((root != parent) | (new_root != root)).alias("moved"))
        )
        converged = edges.filter("moved").isEmpty()
        edges = edges.filter(node != root).drop("moved")
        if converged:
            return edges
