"""Self-join of documents on the Jaccard similarity of their word shingles.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Exact duplicates are collapsed into their first document. Texts whose MinHash signatures match in
   a band are assigned to the same bucket.
2. Their signatures are compared band by band, and a pair is pruned as soon as the posterior
   probability of reaching the threshold is below the tolerance.
3. The remaining pairs are verified on their full shingle sets, so there are no false positives.

Pairs are never materialized as Spark rows. A large bucket is split into blocks, and each pair of
blocks forms a *tile* of bounded size that one task processes. A pair counts only in its first
matching band, so it is verified once. Each tile emits one row per text, and the similarity classes
are the connected components of those rows.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    min_by,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from settlecast.llm import tiles
from settlecast.llm.components import connected_components
from settlecast.llm.expressions import document_key
from settlecast.llm.joins import skew_join_groups
from settlecast.llm.minhash import Similarity
from settlecast.llm.tasks import sanitize_text, with_computed_columns
from settlecast.llm.tile_search import search_tiles
from settlecast.sources.scratch import materialize

# Finding cores takes another pass over the texts, which costs more than tiling smaller buckets.
MIN_BLOCKS_FOR_CORE = 8


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links)`` for every row.

    ``n_links`` counts the other similar rows, including duplicate texts and duplicate rows. A class
    is a connected component of links, identified by its minimum id. Null, empty and blank texts
    never match. Large clusters of nearly identical texts are counted in bulk, but clusters of
    texts that barely meet the threshold take quadratic time.
    """
    texts = _distinct_texts(docs, similarity)
    links = materialize(_count_links(docs, texts, similarity))
    link_counts = links.groupBy("node").agg(
        F.sum("n_linked_rows").alias("n_linked_rows")
    )
    with_counts = _with_roots(texts, links).join(
        link_counts.hint("merge"), "node", "left"
    )
    n_links = col("n_rows") - 1 + zeroifnull("n_linked_rows")
    text_stats = with_counts.where(n_links > 0).select(
        "digest", "n_rows", "root", "n_linked_rows"
    )
    return _join_to_docs(docs, text_stats).select(
        "node.doc_id",
        coalesce("root", "node")["doc_id"].alias("class_id"),
        zeroifnull(n_links).alias("n_links"),
    )


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``(doc_id, other_id, jaccard)`` for similar, distinct texts, by their minimum ids."""
    texts = _distinct_texts(docs, similarity)
    members = tiles.bucket_members(texts, similarity)
    links = search_tiles(tiles.all_tiles(members), texts, docs, similarity)
    return links.select("node", inline("links")).select(
        least("node", "other")["doc_id"].alias("doc_id"),
        greatest("node", "other")["doc_id"].alias("other_id"),
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each class of ``similarity_classes``, unchanged.

    Only the links needed to connect the classes are computed, so a large cluster of near duplicates
    takes linear time. Among rows with the same id and text, the one whose other columns sort first
    as a string is kept. Rows without words are always kept.
    """
    members = _class_members(docs, similarity)
    duplicates = members.where(col("node") != col("root")).select("node").hint("merge")
    has_words = sanitize_text().rlike(r"[^\x20\x09-\x0D]")
    rows = docs.where(has_words).select(
        document_key().alias("node"), struct("*").alias("row")
    )
    first_row = min_by("row", col("row").dropFields("text").cast("string")).alias("row")
    deduplicated = (
        rows.groupBy("node").agg(first_row).join(duplicates, "node", "left_anti")
    )
    return deduplicated.select("row.*").union(docs.where(~has_words))


def find_prior_duplicates(
    docs: DataFrame, prior_docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the ``doc_id`` of documents that shared a class with a lower id in ``prior_docs``.

    ``prior_docs`` holds the texts before line removal. Removing shared lines reduces a near
    duplicate to its edited lines, which are no longer similar to anything. A row of ``prior_docs``
    counts only if the text with the same id in ``docs`` consists solely of some of its lines. This
    keeps one document per class, and null ids never count.
    """
    members = _class_members(prior_docs, similarity).dropna(subset="root").distinct()
    retained_members = members.join(
        _unchanged_nodes(docs, prior_docs).hint("merge"), "node", "left_semi"
    )
    doc_roots = materialize(retained_members.select("node.doc_id", "root"))
    aggs = count("*").alias("n_rows"), F.min("doc_id").alias("lowest")
    classes = materialize(doc_roots.groupBy("root").agg(*aggs))
    duplicates = skew_join_groups(doc_roots, classes, "root", ["doc_id"]).where(
        "doc_id <> lowest"
    )
    return materialize(duplicates.select("doc_id"))


def _unchanged_nodes(docs: DataFrame, prior_docs: DataFrame) -> DataFrame:
    line_hashes = transform(split(sanitize_text(), "\n"), lambda line: xxhash64(line))
    current = docs.groupBy("doc_id").agg(
        F.min(line_hashes).alias("now"), F.max(line_hashes).alias("other")
    )
    prior = prior_docs.select(
        "doc_id", document_key().alias("node"), line_hashes.alias("then")
    )
    joined = prior.join(current.where("now = other").hint("merge"), "doc_id")
    return joined.where(size(array_except("now", "then")) == 0).select("node")


def _class_members(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``node`` and class ``root``; the root is null for rows without words."""
    texts = _distinct_texts(docs, similarity)
    text_roots = _with_roots(texts, _connecting_links(docs, texts, similarity))
    return _join_to_docs(docs, text_roots.select("digest", "n_rows", "root"))


def _digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32)).alias("digest")


def _distinct_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the first document (``node``), row count and signature of each text that has words."""

    def compute_signatures(texts: pa.Array) -> list:
        hashes, sizes = similarity.shingles(texts)
        return [sizes, [row.tobytes() for row in similarity.signatures(hashes, sizes)]]

    keyed = docs.select(document_key().alias("node"), _digest(), "text")
    with_signatures = with_computed_columns(
        keyed, sanitize_text(), "n_shingles int, signature binary", compute_signatures
    )
    by_text = with_signatures.where(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "signature"
    )
    texts = by_text.agg(F.min("node").alias("node"), count("*").alias("n_rows"))
    return materialize(texts).withColumn("core", xxhash64("node"))


def _count_links(
    docs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, hub, n_linked_rows)``, counting each link of a text exactly once.

    Jaccard distance satisfies the triangle inequality, so all texts within half the maximum distance
    of an oversized bucket's first text are mutually similar. They form the bucket's *core* and need
    no pairwise comparison.
    """

    def search(tiles_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        return search_tiles(tiles_df, texts_df, docs, similarity)

    members = materialize(tiles.bucket_members(texts, similarity))
    oversized = members.where(tiles.is_oversized_bucket(MIN_BLOCKS_FOR_CORE))
    small_tiles = tiles.all_tiles(
        members.where(~tiles.is_oversized_bucket(MIN_BLOCKS_FOR_CORE))
    )
    if oversized.isEmpty():
        return search(small_tiles, texts).drop("links")

    leader_links = search(tiles.leader_tiles(oversized), texts).select(
        "node", inline("links")
    )
    core_links = leader_links.where(col("jaccard") > (1 + similarity.threshold) / 2)
    with_leaders = core_links.select(explode(array("node", "other")), "node").toDF(
        "node", "root"
    )
    cores = materialize(with_leaders.groupBy("node").agg(F.min("root").alias("root")))
    with_cores = materialize(texts.join(cores.hint("merge"), "node", "left"))
    core_members = with_cores.dropna(subset="root").select(
        "root", "node", col("n_rows").alias("own")
    )
    aggs = count("*").alias("n_rows"), F.sum("own").alias("all")
    core_sizes = materialize(core_members.groupBy("root").agg(*aggs))
    with_sizes = skew_join_groups(core_members, core_sizes, "root", ["node"])
    core_link_counts = with_sizes.select("node", "root", col("all") - col("own"))

    other_tiles = small_tiles.union(tiles.remaining_tiles(oversized, cores))
    with_core_ids = with_cores.withColumn("core", xxhash64(coalesce("root", "node")))
    return search(other_tiles, with_core_ids).drop("links").union(core_link_counts)


def _connecting_links(
    docs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough links to connect each class.

    Members of an oversized bucket are compared with its first text up front, and pairs connected by
    that step are skipped afterwards.
    """

    def search(tiles_df: DataFrame) -> DataFrame:
        return search_tiles(tiles_df, texts, docs, similarity).select("node", "hub")

    members = materialize(tiles.bucket_members(texts, similarity))
    oversized = members.where(tiles.is_oversized_bucket())
    small_tiles = tiles.all_tiles(members.where(~tiles.is_oversized_bucket()))
    if oversized.isEmpty():
        return search(small_tiles)
    roots = connected_components(search(tiles.leader_tiles(oversized)))
    return search(small_tiles.union(tiles.remaining_tiles(oversized, roots))).union(
        roots
    )


def _with_roots(texts: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links.select("node", "hub"))
    joined = texts.join(roots.hint("merge"), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _join_to_docs(docs: DataFrame, text_stats: DataFrame) -> DataFrame:
    """Left-join each row's ``node`` to ``text_stats`` on the text digest."""
    rows = docs.select(document_key().alias("node"), _digest())
    return skew_join_groups(rows, materialize(text_stats), "digest", ["node"], "left")
