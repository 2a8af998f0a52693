"""Connected components of a graph given as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.spreading import LookupTable
from tickloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given undirected edges (``node``, ``root``).

    The minimum node itself has no row. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so even a long chain converges in few
    iterations. The edges of a high-degree node are distributed across many tasks.
    """
    node, root = F.col("node"), F.col("root")
    edges = edges.filter(node != root).select(
        F.greatest(node, root).alias("node"), F.least(node, root).alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        min_roots = LookupTable(
            edges.groupBy("node").agg(F.min(root)).toDF("root", "least"), ["root"]
        )
        edges = materialize(
            min_roots.join(edges, "left")
            .select(node, F.coalesce("least", root).alias("root"))
            .distinct()
        )

        min_roots = LookupTable(
            edges.groupBy("node").agg(F.min(root).alias("least")), ["node"]
        )
        relinked_node = F.when(root == F.col("least"), node).otherwise(root)
        edges = materialize(
            min_roots.join(edges)
            .select(relinked_node.alias("node"), F.col("least").alias("root"))
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("points") * F.count("*")).alias("links"))
        .filter("links > 1")
        .isEmpty()
    )


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum node within one task, to reduce the edges before a shuffle."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels
