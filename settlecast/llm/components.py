"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from settlecast.llm.joins import skew_join_groups
from settlecast.sources.scratch import materialize, new_scratch_path
from settlecast.sources.tables import save_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's minimum node.

    ``edges`` has two columns of any orderable type. Each iteration reconnects a node's neighbours
    to the smallest of them, until every component is a star. The iteration count is logarithmic in
    the component size, the edge count never increases, and high-degree nodes are salted.
    """
    edges = _orient_edges(edges)
    while True:
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        nodes = _min_neighbours(symmetric_edges)
        if nodes.where((col("lowest") < col("node")) & (col("n_rows") > 1)).isEmpty():
            return edges.toDF("node", "root")

        reversed_edges = edges.toDF("neighbour", "node")
        large_star = skew_join_groups(reversed_edges, nodes, "node", ["neighbour"])
        edges = _orient_edges(large_star.select("neighbour", least("node", "lowest")))

        nodes = _min_neighbours(edges)
        small_star = skew_join_groups(edges, nodes, "node", ["neighbour"]).select(
            "neighbour", "lowest"
        )
        edges = _orient_edges(small_star.union(nodes.select("node", "lowest")))


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component, for a graph that fits in one task."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the higher to the lower node, deduplicate, and save to a scratch table.

    A checkpoint would preserve Spark's size estimate. Every join squares that estimate, and after
    a dozen iterations query planning takes minutes.
    """
    endpoints = edges.toDF("one", "other").where(col("one") != col("other"))
    oriented = endpoints.select(greatest("one", "other"), least("one", "other"))
    distinct = oriented.toDF("node", "neighbour").distinct()
    return save_table(distinct, new_scratch_path(edges.sparkSession))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    aggs = F.min("neighbour").alias("lowest"), count("*").alias("n_rows")
    return materialize(edges.groupBy("node").agg(*aggs))
