"""Scoring, inspection and export of fitted gradient-boosted trees."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

from settlecast.errors import MissingInputError
from settlecast.functions.arithmetic import sigmoid
from settlecast.models.tree_tables import TreeEnsemble, collect_nodes
from settlecast.models.trees.bins import Bins
from settlecast.sources import schemas, storage
from settlecast.sources.tables import load_table, save_table

_FEATURE_NAMES_FILE = "_FEATURE_NAMES"


@dataclass(frozen=True)
class BoostedModel:
    """Boosted trees stored as one row per node, ordered by ``tree_id`` and then by level.

    Each node has its ``position``, the tree table fields, its split ``gain``, and the ``grad`` and
    ``hess`` of the markets that its tree was trained on.
    """

    nodes: pa.Table
    feature_names: Sequence[str]

    @classmethod
    def of_binned(
        cls, nodes: pa.Table, bins: Bins, feature_names: Sequence[str]
    ) -> "BoostedModel":
        """Build a model by converting splits on bin indices to thresholds on named features."""
        feature, last_bin, child = (
            nodes[name].to_numpy() for name in ("feature", "last_bin", "child")
        )
        threshold = bins.upper_bounds(feature, last_bin)
        is_leaf = child == nodes["position"]
        split_columns = {
            "feature": np.array(feature_names, object)[feature],
            "threshold": threshold,
            "below": child,
            "above": child + 1,
            # Nulls are imputed as 0 during training, so missing values take the same branch as 0.
            "missing": child + (threshold <= 0),
            "gain": nodes["gain"].to_numpy(),
        }
        columns = {
            name: nodes[name] for name in ("tree_id", "position", "grad", "hess")
        }
        columns |= {
            name: pa.array(values, mask=is_leaf)
            for name, values in split_columns.items()
        }
        columns["feature"] = columns["feature"].cast(pa.string())
        columns["leaf"] = pa.array(nodes["leaf"].to_numpy(), mask=~is_leaf)
        return cls(pa.table(columns).combine_chunks(), feature_names)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a model written by ``save``."""
        names_json = storage.read_text_file(
            spark, storage.child(path, _FEATURE_NAMES_FILE)
        )
        if not names_json:
            raise MissingInputError(f"no completely saved boosted trees at {path}")
        return cls(collect_nodes(load_table(spark, path)), json.loads(names_json))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with the node table and a sidecar file of ordered feature names."""
        save_table(spark.createDataFrame(self.nodes).coalesce(1), path)
        names_json = json.dumps(list(self.feature_names))
        storage.write_text_file(
            spark, storage.child(path, _FEATURE_NAMES_FILE), names_json
        )

    @cached_property
    def ensemble(self) -> TreeEnsemble:
        """The trees as a ``TreeEnsemble``, ready for scoring."""
        return TreeEnsemble.from_nodes(self.nodes, self.feature_names)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prob`` column with the predicted probability of YES."""
        margin = self.ensemble.margin(vector_to_array(col("features")))
        return df.withColumn("prob", sigmoid(margin))

    def feature_weights(self) -> list[float]:
        """Return each feature's importance as its fraction of the total split gain."""
        gains = (
            self.nodes.select(["feature", "gain"])
            .to_pandas()
            .groupby("feature")["gain"]
            .sum()
        )
        return (
            gains.reindex(self.feature_names, fill_value=0.0) / (gains.sum() or 1.0)
        ).tolist()

    def node_numbers(self) -> np.ndarray:
        """Return each node's heap index: roots are 1, and ``k`` has children ``2k`` and ``2k + 1``."""
        arrays = self.ensemble.arrays
        heap_indices = np.ones(len(self.nodes), np.int64)
        split_nodes = np.flatnonzero(np.isnan(arrays.leaf))
        for _ in range(arrays.depth):
            children = arrays.below_above_missing[split_nodes, :2]
            heap_indices[children] = 2 * heap_indices[split_nodes, np.newaxis] + [0, 1]
        return heap_indices

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Export one row per tree, in the portable format used by batch and live scoring."""
        indexed_node = struct(
            "position", struct(*schemas.TREE_NODE.names).alias("node")
        )
        by_tree = spark.createDataFrame(self.nodes).groupBy("tree_id")
        return by_tree.agg(
            sort_array(collect_list(indexed_node))["node"].alias("nodes")
        )
