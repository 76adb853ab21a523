"""Similarity search within tiles: prune pairs by MinHash signature, then verify on the text."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from settlecast.llm.components import local_roots
from settlecast.llm.expressions import document_key
from settlecast.llm.joins import approx_semi_join
from settlecast.llm.minhash import Similarity
from settlecast.llm.tasks import (
    split_batches,
    sizes_to_offsets,
    slices_by_size,
    spans_to_indices,
    sanitize_text,
)
from settlecast.llm.words import find_run_starts
from settlecast.session import get_shuffle_partitions
from settlecast.sources.scratch import materialize

PAIRS_AT_ONCE = 500_000


def search_tiles(
    tiles: DataFrame, texts: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one row for each text and tile in which that text is linked to a similar one.

    ``hub`` is the root of the text's connected component within the tile, and ``n_linked_rows``
    counts the rows it is linked to there. Each link appears in ``links`` for only one endpoint.

    Signatures come from ``texts``, and texts with the same ``core`` value are not compared.
    Only texts that still have a candidate after pruning are read from ``docs``.
    """
    node_type = texts.schema["node"].dataType.simpleString()
    members = tiles.join(texts.hint("merge"), "node")
    candidates = materialize(
        _map_tiles(
            members.select(
                "signature", "tile", "side", "band", "node", "n_rows", "core"
            ),
            "side",
            lambda batch: _prune_candidates(batch, similarity),
            f"tile long, seat long, node {node_type}, n_rows long, partners array<int>",
        )
    )

    candidate_ids = candidates.select("node")
    keyed_docs = docs.select(
        document_key().alias("node"), sanitize_text().alias("text")
    )
    doc_texts = approx_semi_join(keyed_docs, col("node"), candidate_ids).dropDuplicates(
        ["node"]
    )
    return _map_tiles(
        candidates.join(doc_texts.hint("merge"), "node").select(
            "text", *candidates.columns
        ),
        "seat",
        lambda batch: _verify_candidates(batch, similarity),
        f"node {node_type}, hub {node_type}, n_linked_rows long, "
        f"links array<struct<other: {node_type}, jaccard: double>>",
    )


def filter_candidate_pairs(
    signatures: np.ndarray,
    bands: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep row pairs with enough matching signature values and no collision in an earlier band."""
    by_band = np.ascontiguousarray(signatures.T).reshape(
        similarity.n_bands, -1, len(signatures)
    )
    n_matches = np.zeros(len(first), np.int32)
    for band, (values, min_matches) in enumerate(
        zip(by_band, similarity.fewest_agreements())
    ):
        band_matches = sum(
            (row.take(first) == row.take(second) for row in values), np.int16(0)
        )
        n_matches += band_matches
        collided_earlier = (band_matches == similarity.band_size) & (
            band < bands.take(first)
        )
        keep_idx = np.flatnonzero((n_matches >= min_matches) & ~collided_earlier)
        first, second, n_matches = (
            first.take(keep_idx),
            second.take(keep_idx),
            n_matches.take(keep_idx),
        )
    return first, second


def _map_tiles(
    rows: DataFrame,
    order: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, as most are too small to justify a call each."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for block in split_batches(batches):
            block = pa.concat_batches([*pending, block])
            last_tile_start = find_run_starts(block["tile"].to_numpy())[-1]
            pending = [block[last_tile_start:]]
            if last_tile_start:
                yield func(block[:last_tile_start])
        yield from map(func, pending)

    # Tiles cost far more to process than their size suggests, so partitions must not be coalesced.
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", order).mapInArrow(
        map_batches, schema
    )


def _prune_candidates(tiles: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Return members with remaining candidates; ``partners`` holds offsets relative to ``seat``."""
    side, band, cores = (tiles[name].to_numpy() for name in ("side", "band", "core"))
    signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(len(tiles), -1)

    # Pair each row with rows ``begin:end`` of its tile: all later rows, or the opposite side.
    starts = find_run_starts(tiles["tile"].to_numpy())
    row_idx = np.arange(len(tiles))
    sizes = np.diff(starts, append=len(tiles))
    end = np.repeat(starts + sizes, sizes)
    right_start = np.repeat(starts + np.add.reduceat(side < 0, starts), sizes)
    begin = np.choose(side + 1, [right_start, row_idx + 1, end])
    n_pairs, pair_chunks = end - begin, []
    for chunk in slices_by_size(n_pairs, PAIRS_AT_ONCE):
        left = np.repeat(row_idx[chunk], n_pairs[chunk])
        right = spans_to_indices(begin[chunk], n_pairs[chunk])
        cores_differ = cores.take(left) != cores.take(right)
        pair_chunks.append(
            filter_candidate_pairs(
                signatures, band, left[cores_differ], right[cores_differ], similarity
            )
        )
    first, second = np.hstack(pair_chunks)

    is_candidate = np.bincount(np.append(first, second), minlength=len(tiles)) > 0
    positions = sizes_to_offsets(is_candidate)[:-1]
    n_partners = np.bincount(first, minlength=len(tiles))[is_candidate]
    relative_offsets = (positions[second] - positions[first]).astype(np.int32)
    candidates = tiles.filter(is_candidate)
    return pa.record_batch(
        {
            "tile": candidates["tile"],
            "seat": positions[is_candidate],
            "node": candidates["node"],
            "n_rows": candidates["n_rows"],
            "partners": pa.ListArray.from_arrays(
                sizes_to_offsets(n_partners), relative_offsets
            ),
        }
    )


def _verify_candidates(tiles: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    n_members = len(tiles)
    nodes = tiles["node"]
    n_rows = tiles["n_rows"].to_numpy()
    first = np.repeat(
        np.arange(n_members), pc.list_value_length(tiles["partners"]).to_numpy()
    )
    second = first + tiles["partners"].flatten().to_numpy()
    jaccard = _jaccard(*similarity.shingles(tiles["text"]), first, second)
    is_similar = jaccard >= similarity.threshold
    first = first[is_similar]
    second = second[is_similar]
    jaccard = jaccard[is_similar]

    src = np.append(first, second)
    dst = np.append(second, first)
    n_linked_rows = np.bincount(src, n_rows[dst], minlength=n_members).astype(np.int64)
    links = pa.StructArray.from_arrays(
        [nodes.take(second), jaccard], ["other", "jaccard"]
    )
    link_offsets = sizes_to_offsets(np.bincount(first, minlength=n_members))
    return pa.record_batch(
        {
            "node": nodes,
            "hub": nodes.take(local_roots(n_members, first, second)),
            "n_linked_rows": n_linked_rows,
            "links": pa.ListArray.from_arrays(link_offsets, links),
        }
    ).filter(n_linked_rows > 0)


def _jaccard(
    hashes: np.ndarray, sizes: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each text pair. Pairs must be sorted by ``first``."""
    codes, uniques = pd.factorize(hashes)
    sets = [
        pd.unique(text_codes)
        for text_codes in np.split(codes, sizes_to_offsets(sizes)[1:-1])
    ]
    set_sizes = np.array([len(shingles) for shingles in sets])
    in_first = np.zeros(len(uniques), bool)
    n_common = np.empty(len(first), np.int64)
    for pair_idx in np.split(np.arange(len(first)), find_run_starts(first))[1:]:
        shingles, partners = sets[first[pair_idx[0]]], second[pair_idx]
        in_first[shingles] = True
        is_common = in_first.take(
            np.concatenate([sets[partner] for partner in partners.tolist()])
        )
        n_common[pair_idx] = np.add.reduceat(
            is_common, sizes_to_offsets(set_sizes[partners])[:-1]
        )
        in_first[shingles] = False
    return n_common / (set_sizes[first] + set_sizes[second] - n_common)
