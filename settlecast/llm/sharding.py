"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

Assignment starts at the root. At each level, every child is scored as ``ln(u) / weight``, with
``u`` hashed from the document id and the child's name, and the highest score is selected, as in
CRUSH straw buckets (Weil et al., 2006). A child is selected in proportion to its weight, the sum of
its shards' weights. Its score does not depend on its siblings, so when weights change, documents
only move into or out of the subtrees that changed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    elt,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from settlecast.errors import InvalidSettingError
from settlecast.session import get_shuffle_partitions

LEVELS = ("region", "rack", "number")

# The slice offset table is broadcast. Its size depends on this and the shard count, not the data.
SLICES_PER_PARTITION = 8


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf of the shard tree. Rack names are scoped to their region."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of uniquely numbered shards. A shard with weight 0 receives no documents."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not weights or min(weights) < 0 or max(weights) == 0:
            raise InvalidSettingError(
                "no shard weight may be negative, and one must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise InvalidSettingError("two shards have the same number")

    @classmethod
    def even(
        cls, n_regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        per_region = racks_per_region * shards_per_rack
        return cls(
            [
                Shard(
                    f"region{number // per_region}",
                    f"rack{number // shards_per_rack}",
                    number,
                )
                for number in range(n_regions * per_region)
            ]
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a tree with one extra shard in its own region, so rows only move to that shard.

        Adding it to an existing rack would increase the rack and region weights, which would also
        move rows to their other shards.
        """
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            [*self.shards, Shard(f"annex{number}", "rack0", number, weight)]
        )

    def shard_of(self, key: Column) -> Column:
        """Return each key's shard number, determined only by its string value and the tree."""
        active_shards = sorted(shard for shard in self.shards if shard.weight > 0)
        return _select_shard(xxhash64(key.cast("string")), active_shards, LEVELS)


def assign_shards(
    docs: DataFrame, tree: ShardTree, shuffle_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard``, derived from ``doc_id``, and ``slot``, the zero-based row index in the shard.

    Rows with the same id, including null, share a shard. Slots are ordered by a hash of the
    ``shuffle_by`` columns, giving a deterministic shuffled read order. Rows that tie on those
    columns get adjacent slots, ordered by text; include the text column if ids repeat heavily.

    To avoid sorting a whole shard in one task, the leading hash bits split each shard into slices.
    Rows are numbered within their slice and offset by the total size of the preceding slices.
    """
    slices_per_shard = (
        SLICES_PER_PARTITION
        * get_shuffle_partitions(docs.sparkSession)
        // len(tree.shards)
    )
    slice_bits = (slices_per_shard + 1).bit_length()
    sort_key = xxhash64(lit("slot"), *shuffle_by)
    assigned = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        tree.shard_of(col("doc_id")).alias("shard"),
        shiftright(sort_key, 64 - slice_bits).alias("slice"),
        sort_key.alias("turn"),
    )

    slice_sizes = assigned.groupBy("shard", "slice").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - col(
        "count"
    )
    slice_offsets = broadcast(
        slice_sizes.select("shard", "slice", offset.alias("offset"))
    )

    tiebreakers = [f"row.{name}" for name in ("doc_id", "text") if name in docs.columns]
    slice_window = Window.partitionBy("shard", "slice").orderBy("turn", *tiebreakers)
    slot = col("offset") + row_number().over(slice_window) - 1
    joined = assigned.join(slice_offsets, ["shard", "slice"])
    return joined.select("row.*", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sorted_docs = assign_shards(docs, tree).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _select_shard(
    key_hash: Column, shards: Sequence[Shard], levels: Sequence[str]
) -> Column:
    """Select a shard recursively, evaluating only one root-to-leaf path per row."""
    if len(shards) == 1:
        return lit(shards[0].number)
    level, *lower_levels = levels
    children = {
        name: list(subtree)
        for name, subtree in groupby(shards, lambda s: getattr(s, level))
    }
    scores = [
        log(_hash_to_uniform(key_hash, f"{level}/{name}"))
        / sum(shard.weight for shard in subtree)
        for name, subtree in children.items()
    ]
    best_child = array_max(
        array(*(struct(score, lit(n)) for n, score in enumerate(scores, 1)))
    )
    branches = [
        _select_shard(key_hash, subtree, lower_levels).cast("string")
        for subtree in children.values()
    ]
    return elt(best_child["col2"], *branches).cast("int")


def _hash_to_uniform(key_hash: Column, name: str) -> Column:
    """Hash the key and name to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(key_hash, lit(name)), 12) + 0.5) / 2**52
