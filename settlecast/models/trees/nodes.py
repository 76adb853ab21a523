"""Decision trees over binned features, stored as flat arrays and grown level by level."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from settlecast.models.trees.bins import MAX_BINS

# After this many levels, it is worth filtering out the rows that have already reached a leaf.
LEVELS_PER_PASS = 8


def pieces(length: int, chunk_size: int) -> list[slice]:
    """Return slices that cover ``length`` elements in chunks of ``chunk_size`` (at least 1)."""
    chunk_size = max(chunk_size, 1)
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]


class Splits(NamedTuple):
    """The best split for each node in a set, with the sums over its left and right rows."""

    node: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def take(self, indices: np.ndarray) -> "Splits":
        """Select the splits at ``indices``."""
        return Splits(*[column[indices] for column in self])


@dataclass
class NodeSplits:
    """Node ``k`` routes bins <= ``last_bin[k]`` to ``child[k]`` and the rest to ``child[k] + 1``.

    A leaf routes all bins to itself.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    child: np.ndarray

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes of each level, starting from the root at index 0."""
        level = np.zeros(1, np.int64)
        while len(level := level[self.child[level] != level]):
            yield level
            level = np.concatenate([self.child[level], self.child[level] + 1])

    def descend(
        self, codes: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the next node for the given rows of ``codes``, starting from ``nodes``."""
        bins = codes.take(row_indices * codes.shape[1] + self.feature.take(nodes))
        return self.child.take(nodes) + (bins > self.last_bin.take(nodes))

    def descend_by(
        self,
        n_levels: int,
        codes: np.ndarray,
        row_indices: np.ndarray,
        nodes: np.ndarray,
    ) -> np.ndarray:
        """Return each row's node after descending ``n_levels``, stopping early at a leaf."""
        for _ in range(min(n_levels, LEVELS_PER_PASS)):
            nodes = self.descend(codes, row_indices, nodes)
        active = np.arange(len(nodes))
        active_nodes = nodes
        for depth in range(LEVELS_PER_PASS, n_levels, LEVELS_PER_PASS):
            (keep,) = (self.child.take(active_nodes) != active_nodes).nonzero()
            active = active.take(keep)
            row_indices = row_indices.take(keep)
            active_nodes = active_nodes.take(keep)
            for _ in range(min(n_levels - depth, LEVELS_PER_PASS)):
                active_nodes = self.descend(codes, row_indices, active_nodes)
            nodes[active] = active_nodes
        return nodes


@dataclass
class Nodes(NodeSplits):
    """``NodeSplits`` with the gain of each split and the sums over each node's rows."""

    gain: np.ndarray
    sums: np.ndarray

    @classmethod
    def leaves(cls, sums: np.ndarray, first_id: int = 0) -> "Nodes":
        """Create leaf nodes with consecutive IDs starting at ``first_id``."""
        node_ids = np.arange(first_id, first_id + len(sums))
        zeros = np.zeros(len(sums), np.int64)
        return cls(zeros, zeros + (MAX_BINS - 1), node_ids, np.zeros(len(sums)), sums)

    def split(self, splits: Splits) -> np.ndarray:
        """Split leaves in place and return one row of (left, right) child IDs per split."""
        first_id, parents = len(self.child), splits.node
        children = np.arange(first_id, first_id + 2 * len(parents)).reshape(-1, 2)
        self.feature[parents], self.last_bin[parents] = splits.feature, splits.last_bin
        self.child[parents], self.gain[parents] = children[:, 0], splits.gain
        sums = np.empty((children.size, *self.sums.shape[1:]), self.sums.dtype)
        sums[0::2], sums[1::2] = splits.left, splits.right
        for name, new_values in vars(Nodes.leaves(sums, first_id)).items():
            setattr(self, name, np.concatenate([getattr(self, name), new_values]))
        return children

    def places_of(self, node_ids: np.ndarray) -> np.ndarray:
        """Return each node's index in ``node_ids``, or -1 if it is absent."""
        indices = np.full(len(self.child), -1)
        indices[node_ids] = np.arange(len(node_ids))
        return indices
