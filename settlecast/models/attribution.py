"""Per-feature contributions to a tree model's score, relative to a background set of markets.

A node's value is the mean leaf value of the background markets that pass through it. Each split on
a decision path changes that value, and the change is attributed to the split feature.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, element_at, lit, posexplode

from settlecast.models.tasks import as_list_array, iter_matrix_blocks
from settlecast.models.tree_tables import TreeEnsemble

_LEAF_VISITS_SCHEMA = "node long, visits long"


def count_node_visits(
    trees: TreeEnsemble, markets: DataFrame, features: Column
) -> np.ndarray:
    """Count the markets reaching each node. Tasks count leaf visits; the driver rolls them up."""
    nodes = trees.arrays

    def count_leaf_visits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        visits = np.zeros(len(nodes.leaf), np.int64)
        for batch in batches:
            for block in iter_matrix_blocks(batch["values"], trees.rows_per_block):
                *_, leaf_ids = nodes.walk(block)
                np.add.at(visits, leaf_ids.ravel(), 1)
        yield pa.record_batch(
            {"node": np.flatnonzero(visits), "visits": visits[visits > 0]}
        )

    visits_df = markets.select(features.alias("values")).mapInArrow(
        count_leaf_visits, _LEAF_VISITS_SCHEMA
    )
    leaf_ids, visits = visits_df.groupBy("node").sum("visits").toArrow().columns
    counts = np.zeros(len(nodes.leaf), np.int64)
    split_ids = np.flatnonzero(np.isnan(nodes.leaf))
    counts[leaf_ids.to_numpy()] = visits.to_numpy()
    for _ in range(nodes.depth):
        counts[split_ids] = counts[nodes.below_above_missing[split_ids, :2]].sum(axis=1)
    return counts


def compute_node_values(trees: TreeEnsemble, background: DataFrame) -> np.ndarray:
    """Compute each node's value. Unvisited split nodes use the mean of their two children.

    Tasks pre-aggregate visits per node, so the model size bounds the data shuffled and collected.
    """
    nodes = trees.arrays
    n_nodes = len(nodes.leaf)

    def aggregate_node_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        visits, leaf_sums = np.zeros((2, n_nodes))
        for batch in batches:
            for block in iter_matrix_blocks(batch["values"], trees.rows_per_block):
                paths = list(nodes.walk(block))
                for level in paths[:-1]:
                    np.add.at(visits, level.ravel(), 1.0)
                    np.add.at(leaf_sums, level.ravel(), nodes.leaf[paths[-1]].ravel())
        seen = np.flatnonzero(visits)
        yield pa.record_batch(
            {"node": seen, "visits": visits[seen], "leaves": leaf_sums[seen]}
        )

    means = (
        background.select(trees.inputs().alias("values"))
        .mapInArrow(aggregate_node_stats, "node long, visits double, leaves double")
        .groupBy("node")
        .agg((F.sum("leaves") / F.sum("visits")).alias("mean"))
        .toArrow()
    )
    node_values = np.full(n_nodes, np.nan)
    node_values[means["node"].to_numpy()] = means["mean"].to_numpy()
    node_values = np.where(np.isnan(nodes.leaf), node_values, nodes.leaf)
    unvisited = np.flatnonzero(np.isnan(node_values))
    for _ in range(nodes.depth):
        node_values[unvisited] = node_values[
            nodes.below_above_missing[unvisited, :2]
        ].mean(axis=1)
    return node_values


def contributions_column(trees: TreeEnsemble, node_values: np.ndarray) -> Column:
    """Return an array column of per-feature contributions, followed by the margin."""
    nodes = trees.arrays

    def explain(block: np.ndarray) -> np.ndarray:
        paths = np.stack(list(nodes.walk(block)))
        flat_idx = (
            block.shape[1] * np.arange(len(block))[:, np.newaxis]
            + nodes.feature[paths[:-1]]
        )
        contribs = np.bincount(
            flat_idx.ravel(), np.diff(node_values[paths], axis=0).ravel(), block.size
        )
        return np.column_stack(
            [contribs.reshape(block.shape), nodes.leaf[paths[-1]].sum(axis=1)]
        )

    @arrow_udf("array<double>")
    def contributions_udf(rows: pa.Array) -> pa.Array:
        return as_list_array(
            np.vstack(
                list(map(explain, iter_matrix_blocks(rows, trees.rows_per_block)))
            )
        )

    return contributions_udf(trees.inputs())


def tree_contributions(
    trees: TreeEnsemble, background: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return a row per market and feature; ``base_margin`` plus contributions equals ``margin``."""
    node_values = compute_node_values(trees, background)
    position = col("position")
    contribs = col("parts")
    return (
        markets.withColumn("parts", contributions_column(trees, node_values))
        .select(
            "ticker",
            contribs,
            posexplode(trees.inputs()).alias("position", "feature_value"),
        )
        .select(
            "ticker",
            lit(list(trees.feature_names))[position].alias("feature"),
            "feature_value",
            contribs[position].alias("contribution"),
            lit(float(node_values[trees.arrays.roots].sum())).alias("base_margin"),
            element_at(contribs, -1).alias("margin"),
        )
    )
