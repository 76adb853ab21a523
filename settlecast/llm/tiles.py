"""LSH candidate generation: bucket texts by signature band, then split into size-bounded tiles.

A tile is a set of ``(tile, side, band, node)`` rows. If ``side`` is 0, all its texts are compared
pairwise. Otherwise, texts on side -1 are compared with those on side 1. Pairs that collide in a
band before ``band`` are handled by another tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    substring,
    when,
    xxhash64,
)

from settlecast.llm.joins import skew_join_groups, approx_semi_join
from settlecast.llm.minhash import Similarity
from settlecast.sources.scratch import materialize

# Approximate limits on the number of texts and shingles in each block of a bucket.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 400_000


def bucket_members(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of buckets with multiple texts, with the bucket size and ``n_blocks``."""
    band_bytes = 2 * similarity.band_size
    bands = explode(sequence(lit(0), lit(similarity.n_bands - 1)))
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    entries = texts.withColumn("band", bands).select(
        xxhash64("band", band_values).alias("bucket"), "band", "node", "n_shingles"
    )
    aggs = count("*").alias("n_rows"), _required_blocks(lit(True)).alias("n_blocks")
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(*aggs).where(col("n_rows") > 1)
    )
    candidates = approx_semi_join(
        entries, col("bucket"), shared_buckets.select("bucket")
    )
    return skew_join_groups(candidates, shared_buckets, "bucket", ["node"])


def is_oversized_bucket(n_blocks: int = 1) -> Column:
    """Return whether a member's bucket has more texts than fit in ``n_blocks`` blocks."""
    return col("n_rows") > n_blocks * BLOCK_TEXTS


def all_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare every pair of members in a bucket exactly once."""
    return _pair_blocks(members, _assign_block("n_blocks"), col("n_blocks"))


def leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare members only with their bucket's leader (its smallest ``node``)."""
    leaders = members.groupBy("bucket", "band", "n_blocks").agg(
        F.min("node").alias("node")
    )
    block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    leader_side = leaders.select("bucket", block_ids, lit(-1), "band", "node")
    member_side = members.select(
        "bucket", _assign_block("n_blocks"), lit(1), "band", "node"
    )
    combined = leader_side.union(member_side).toDF(
        "bucket", "block", "side", "band", "node"
    )
    return combined.select(
        xxhash64("bucket", "block").alias("tile"), "side", "band", "node"
    )


def remaining_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Like ``all_tiles``, but skip pairs that ``roots`` already puts in the leader's component."""
    with_roots = members.join(roots.hint("merge"), "node", "left")
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "node")))
    leaders = with_roots.groupBy("bucket", "n_rows").agg(
        min_by("root", "node").alias("leading")
    )
    joined = skew_join_groups(
        with_roots.drop("n_rows"), materialize(leaders), "bucket", ["node"]
    )

    # Blocks outside the leader's component come first, and only they are paired with every block.
    is_connected = col("root") == col("leading")
    n_open = col("n_open")
    aggs = _required_blocks(~is_connected).alias("n_open"), _required_blocks(
        is_connected
    ).alias("n_led")
    unresolved = (
        joined.groupBy("bucket", "n_rows", "leading").agg(*aggs).where(n_open > 0)
    )
    return _pair_blocks(
        skew_join_groups(
            with_roots.drop("n_rows"), materialize(unresolved), "bucket", ["node"]
        ),
        own=when(is_connected, n_open + _assign_block("n_led")).otherwise(
            _assign_block("n_open")
        ),
        n_met=when(is_connected, n_open).otherwise(n_open + col("n_led")),
    )


def _required_blocks(counts: Column) -> Column:
    """Return an aggregate for the number of blocks needed by members where ``counts`` is true."""
    n_texts = count_if(counts)
    n_shingles = F.sum(when(counts, col("n_shingles")))
    return least(
        ceil(greatest(n_texts / BLOCK_TEXTS, n_shingles / BLOCK_SHINGLES)), n_texts
    )


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), n_blocks_col)


def _pair_blocks(members: DataFrame, own: Column, n_met: Column) -> DataFrame:
    """Assign members to tiles pairing their block, ``own``, with each of the first ``n_met``."""
    other_block = explode(sequence(lit(0), n_met - 1))
    paired = members.select(
        "bucket", "band", "node", own.alias("own"), other_block.alias("other")
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    side = signum(col("own") - col("other")).cast("int")
    return paired.select(tile.alias("tile"), side.alias("side"), "band", "node")
