"""A portable format for boosted trees: a table with one row per tree and its nodes in an array.

The root comes first. A split node has a ``feature``, a ``threshold`` and the child positions for
values ``below`` the threshold, at or ``above`` it, or ``missing``. A leaf node has only its
``leaf`` value. Summing the leaf reached in each tree gives the log odds of YES.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode

from settlecast.errors import MalformedInputError
from settlecast.models.tasks import map_matrix
from settlecast.sources import schemas
from settlecast.sources.storage import require_safe_to_overwrite

# About 100 MB as arrays, enough for 1,000 full trees of depth 10.
MAX_NODES = 2_500_000
TRAVERSALS_PER_BLOCK = 32_000


@dataclass(frozen=True)
class _NodeArrays:
    """All trees' nodes in flat arrays. Leaves point to themselves, so traversals have equal length."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below_above_missing: np.ndarray
    leaf: np.ndarray
    depth: int

    def walk(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's current node in each tree, level by level from the roots."""
        nodes = np.tile(self.roots, (len(matrix), 1))
        row_offsets = matrix.shape[1] * np.arange(len(matrix))[:, np.newaxis]
        yield nodes
        for _ in range(self.depth):
            values = matrix.take(row_offsets + self.feature.take(nodes))
            branch = np.where(np.isnan(values), 2, values >= self.threshold.take(nodes))
            nodes = self.below_above_missing.take(3 * nodes + branch)
            yield nodes

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values across all trees."""
        *_, leaves = self.walk(matrix)
        return self.leaf.take(leaves).sum(axis=1)


@dataclass(frozen=True)
class TreeEnsemble:
    """An in-memory tree table, checked for size and ready to send to scoring tasks."""

    feature_names: Sequence[str]
    arrays: _NodeArrays

    @classmethod
    def from_table(
        cls, trees_df: DataFrame, feature_names: Sequence[str]
    ) -> "TreeEnsemble":
        """Load an ensemble from a tree table. Splits must use only ``feature_names``."""
        exploded_df = trees_df.select(
            "tree_id", posexplode("nodes").alias("position", "node")
        )
        nodes = collect_nodes(exploded_df.select("tree_id", "position", "node.*"))
        return cls.from_nodes(nodes, feature_names)

    @classmethod
    def from_nodes(
        cls, nodes: pa.Table, feature_names: Sequence[str]
    ) -> "TreeEnsemble":
        """Build an ensemble from one row per node, sorted by ``tree_id`` and ``position``."""
        return cls(feature_names, _build_node_arrays(nodes.to_pandas(), feature_names))

    @property
    def rows_per_block(self) -> int:
        """The number of rows to score at once so that traversal stays in the CPU cache."""
        return max(1, TRAVERSALS_PER_BLOCK // max(1, len(self.arrays.roots)))

    def inputs(self) -> Column:
        """Assemble the feature columns into a single array column."""
        return array(*self.feature_names).cast("array<double>")

    def margin(self, features: Column | None = None) -> Column:
        """Compute the log odds for an array column of features, by default ``inputs()``."""
        features = self.inputs() if features is None else features.cast("array<double>")
        return map_matrix(self.arrays.margins, features, self.rows_per_block)


def collect_nodes(nodes_df: DataFrame) -> pa.Table:
    """Collect nodes sorted by ``tree_id`` and ``position``; raise if they exceed ``MAX_NODES``."""
    collected = nodes_df.limit(MAX_NODES + 1).toArrow()
    if len(collected) > MAX_NODES:
        raise MalformedInputError(f"expected at most {MAX_NODES:,} tree nodes")
    return collected.sort_by([("tree_id", "ascending"), ("position", "ascending")])


def write_trees_json(trees_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the trees as JSON Lines, one tree per line."""
    require_safe_to_overwrite(trees_df.sparkSession, path)
    trees_df.write.json(str(path), mode="overwrite")


def read_trees_json(spark: SparkSession, path: str) -> DataFrame:
    """Read trees written by ``write_trees_json``."""
    return spark.read.json(str(path), schema=schemas.MODEL_TREES, mode="FAILFAST")


def _build_node_arrays(
    nodes: pd.DataFrame, feature_names: Sequence[str]
) -> _NodeArrays:
    is_split = nodes["leaf"].isna().to_numpy()
    feature_indices = pd.Index(feature_names).get_indexer(nodes["feature"])
    if unknown := set(nodes["feature"][is_split & (feature_indices < 0)]):
        raise MalformedInputError(f"the trees split on unknown features: {unknown}")

    position = nodes["position"].to_numpy()[:, np.newaxis]
    tree_size = (
        nodes.groupby("tree_id")["position"].transform("size").to_numpy()[:, np.newaxis]
    )
    child_positions = nodes[["below", "above", "missing"]].to_numpy(np.float64)
    if not ((position < child_positions) & (child_positions < tree_size))[
        is_split
    ].all():
        raise MalformedInputError(
            "a split leads to something other than a later node of its tree"
        )
    offsets = np.where(is_split[:, np.newaxis], child_positions - position, 0).astype(
        np.int64
    )
    children = np.ascontiguousarray(np.arange(len(nodes))[:, np.newaxis] + offsets)

    roots = np.flatnonzero(position == 0)
    depth, frontier = 0, roots
    while is_split[frontier].any():
        depth = depth + 1
        frontier = np.unique(children[frontier])
    return _NodeArrays(
        roots,
        np.maximum(feature_indices, 0),
        nodes["threshold"].to_numpy(np.float64),
        children,
        nodes["leaf"].to_numpy(np.float64),
        depth,
    )
