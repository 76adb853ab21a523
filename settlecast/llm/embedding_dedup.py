"""Detect near-duplicate embeddings within each label using a cosine similarity threshold.

1. Exact duplicates are collapsed into one vector. Each label's vectors are hash-partitioned into
   blocks of bounded size, however large the label is, and each pair of blocks forms a *tile*.
2. Only 8-bit codes are shuffled to the tiles. Their dot products and per-vector error bounds prune
   nearly all pairs, and each tile emits only the candidate vectors that may have a match in it.
3. Candidates are joined to their full-precision vectors and the remaining pairs verified exactly.

There are no false negatives or false positives. Pairs are never materialized as rows: a tile emits
each vector once, with its link count and one vector that it is connected to. The number of dot
products is quadratic in a label's distinct vectors, so labels should be clusters of at most a few
million.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from settlecast.errors import InvalidSettingError
from settlecast.functions.arithmetic import total
from settlecast.llm.components import connected_components, local_roots
from settlecast.llm.joins import skew_join_groups, approx_semi_join
from settlecast.llm.quantised import Panel, Quantised, rescale_vectors
from settlecast.llm.tasks import replace_with_computed_columns
from settlecast.models.passes import Columns, map_groups
from settlecast.models.tasks import as_byte_matrix, as_byte_rows, as_matrix
from settlecast.session import get_shuffle_partitions
from settlecast.sources.scratch import materialize, new_scratch_path
from settlecast.sources.tables import save_table

MIN_COSINE = 0.93

# Approximate upper bounds on the vectors and the total vector elements per block.
BLOCK_VECTORS = 16_384
BLOCK_COMPONENTS = 2**23

# Minimum block size when blocks are shrunk so that every task gets a tile.
MIN_BLOCK_VECTORS = 128

# At or above this fraction of candidate pairs, one matrix product is cheaper than gathering pairs.
DENSITY_THRESHOLD = 1 / 64

_TILE_KEYS = ("group_id", "low_block", "high_block")


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if they have the same non-null label, the same dimension, and a
    double-precision cosine similarity of at least ``min_cosine``; exact duplicates are always
    linked. Vectors that are null, empty or zero, or have a null or non-finite element, never link.

    ``n_links`` counts the other directly linked rows, including duplicate rows. ``component_id`` is
    the minimum id in the connected component, and ``kept`` is true for rows with that id. Null ids
    sort last. Extra columns are ignored, and empty input gives empty output.
    """
    if not (-1 <= min_cosine <= 1 and block_vectors >= 1):
        raise InvalidSettingError(
            "a cosine lies from -1 to 1, and a block holds 1 vector or more"
        )
    distinct = _distinct_vectors(vectors)
    candidates = materialize(
        _filter_candidates(_build_tiles(distinct, block_vectors), min_cosine)
    )
    links = materialize(_verify_candidates(candidates, distinct, min_cosine))

    rows = vectors.select("vec_id", _vector_digest())
    joined = skew_join_groups(
        rows, _summarize_components(distinct, links), "digest", ["vec_id"], "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    """Return whether a row has a label and a finite, non-zero embedding.

    The NaN check evaluates to null for an array containing a null, which excludes it as well.
    """
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    is_bounded = (min_value > -math.inf) & (max_value < math.inf)
    is_finite = is_bounded & ~array_contains("embedding", math.nan)
    return col("label").isNotNull() & is_finite & ((min_value < 0) | (max_value > 0))


def _vector_digest() -> Column:
    """Hash label and embedding to 128 bits. Non-comparable rows get a digest that never matches."""
    hashes = [xxhash64(lit(seed), "label", "embedding") for seed in range(2)]
    first_hash = when(_is_comparable(), hashes[0]).otherwise(xxhash64("vec_id"))
    return struct(first_hash.alias("first"), hashes[1].alias("second")).alias("digest")


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate comparable vectors, giving each a ``node`` id, row count and minimum id."""
    group_key = struct("label", size("embedding").alias("width"))
    distinct = (
        vectors.where(_is_comparable())
        .groupBy(_vector_digest())
        .agg(
            count("*").alias("copies"),
            F.min("vec_id").alias("lowest_id"),
            first(group_key).alias("group"),
            first("embedding").alias("embedding"),
        )
    )
    with_node_ids = distinct.withColumn("node", monotonically_increasing_id())
    return save_table(with_node_ids, new_scratch_path(vectors.sparkSession))


def _build_tiles(distinct: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate each vector's quantised codes to every tile that includes its block."""
    aggs = count("*").alias("n_rows"), F.min("node").alias("group_id")
    groups = materialize(distinct.groupBy("group").agg(*aggs))
    schema = "codes binary, scale double, error double"
    embeddings = distinct.select("node", "group", "embedding")
    quantised = replace_with_computed_columns(
        embeddings, "embedding", schema, _quantise
    )

    (n_pairs,) = groups.agg(total(col("n_rows") ** 2 / 2)).first()
    balanced_size = math.sqrt(n_pairs / get_shuffle_partitions(distinct.sparkSession))
    block_size = min(max(balanced_size, MIN_BLOCK_VECTORS), block_vectors)
    blocks_per_vector = greatest(
        lit(1 / block_size), col("group.width") / BLOCK_COMPONENTS
    )
    n_blocks = ceil(col("n_rows") * blocks_per_vector)
    own_block = col("own")
    other_block = col("other")
    return (
        skew_join_groups(quantised, groups, "group", ["node"])
        .withColumn("own", pmod(xxhash64("node"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": least(own_block, other_block),
                "high_block": greatest(own_block, other_block),
            }
        )
        .select(
            *_TILE_KEYS,
            (own_block > other_block).alias("is_right"),
            "node",
            *Quantised._fields,
        )
    )


def _quantise(embeddings: pa.Array) -> list[pa.Array | np.ndarray]:
    dims = embeddings.value_lengths().to_numpy()
    rows_by_dim = [np.flatnonzero(dims == dim) for dim in np.unique(dims)]
    codes, *scales_and_errors = zip(
        *(Quantised.of(as_matrix(embeddings.take(rows))) for rows in rows_by_dim)
    )
    inverse_order = np.concatenate(rows_by_dim).argsort()
    code_bytes = pa.concat_arrays(map(as_byte_rows, codes))
    return [
        code_bytes.take(inverse_order),
        *(np.concatenate(parts)[inverse_order] for parts in scales_and_errors),
    ]


def _order_tile_sides(tile: pa.Table) -> tuple[pa.Table, int]:
    """Return the tile sorted left side first, and the left row count (0 if a side is missing)."""
    tile, n_right = (
        tile.sort_by("is_right").combine_chunks(),
        tile["is_right"].to_numpy().sum(),
    )
    is_right_missing = tile["low_block"][0] != tile["high_block"][0] and not n_right
    return tile, 0 if is_right_missing else len(tile) - n_right


def _filter_candidates(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Keep the vectors that may have a match in their tile, based on the quantised codes."""

    def filter_tile(tile: pa.Table) -> Columns:
        tile, n_left = _order_tile_sides(tile)
        codes = as_byte_matrix(tile["codes"].chunk(0)).view(np.int8)
        quantised = Quantised(codes, tile["scale"].to_numpy(), tile["error"].to_numpy())
        is_candidate = np.zeros(len(tile), bool)
        for panel in quantised.possible_pairs(n_left, min_cosine):
            is_candidate[panel.rows] = is_candidate[panel.columns] = True
        return dict(zip(tile.column_names, tile.filter(is_candidate).columns))

    return map_groups(
        tiles, _TILE_KEYS, filter_tile, tiles.drop(*Quantised._fields).schema.toDDL()
    )


def _verify_candidates(
    candidates: DataFrame, distinct: DataFrame, min_cosine: float
) -> DataFrame:
    """Verify candidates exactly; return a link count and ``hub`` per tile and linked vector."""

    def verify_tile(tile: pa.Table) -> Columns:
        tile, n_left = _order_tile_sides(tile)
        vectors = rescale_vectors(as_matrix(tile["embedding"].chunk(0)))
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for panel in Quantised.of(vectors).possible_pairs(n_left, min_cosine):
            links = _exact_links(panel, vectors, norms, min_cosine)
            n_links[panel.rows] += links @ copies[panel.columns]
            n_links[panel.columns] += copies[panel.rows] @ links
            row_roots = roots[panel.rows]
            col_roots = roots[panel.columns]
            row_idx, col_idx = (
                links & (row_roots[:, np.newaxis] != col_roots)
            ).nonzero()
            roots = (
                local_roots(len(tile), row_roots[row_idx], col_roots[col_idx])[roots]
                if len(row_idx)
                else roots
            )
        nodes = tile["node"].to_numpy()
        has_links = n_links > 0
        return {
            "node": nodes[has_links],
            "hub": nodes[roots[has_links]],
            "n_links": n_links[has_links],
        }

    candidate_vectors = approx_semi_join(
        distinct, col("node"), candidates.select("node")
    )
    with_embeddings = candidates.join(
        candidate_vectors.select("node", "copies", "embedding").hint("merge"), "node"
    )
    return map_groups(
        with_embeddings, _TILE_KEYS, verify_tile, "node long, hub long, n_links long"
    )


def _exact_links(
    panel: Panel, vectors: np.ndarray, norms: np.ndarray, min_cosine: float
) -> np.ndarray:
    rows, columns, is_candidate = panel
    if is_candidate.sum() >= DENSITY_THRESHOLD * is_candidate.size:
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        return is_candidate & (cosines >= min_cosine)
    left, right = (
        side[indices] for side, indices in zip((rows, columns), is_candidate.nonzero())
    )
    links = is_candidate.copy()
    cosines = np.vecdot(vectors[left], vectors[right]) / (norms[left] * norms[right])
    links[is_candidate] = cosines >= min_cosine
    return links


def _summarize_components(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` by digest, for vectors with a link or a duplicate."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_partners"))
    roots = connected_components(links.select("node", "hub"))
    members = materialize(
        distinct.drop("embedding", "group")
        .join(link_counts.hint("merge"), "node", "left")
        .join(roots.hint("merge"), "node", "left")
        .withColumn("n_links", col("copies") - 1 + zeroifnull("n_partners"))
        .withColumn("root", coalesce("root", "node"))
        .where(col("n_links") > 0)
    )
    aggs = count("*").alias("n_rows"), F.min("lowest_id").alias("component_id")
    components = materialize(members.groupBy("root").agg(*aggs))
    with_component_ids = skew_join_groups(members, components, "root", ["node"])
    n_rows = col("copies").alias("n_rows")
    return materialize(
        with_component_ids.select("digest", n_rows, "n_links", "component_id")
    )
