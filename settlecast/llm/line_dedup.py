"""Corpus-wide removal of exact and near-duplicate lines.

Near duplicates are found with a partition-based edit distance join (Pass-Join; Li et al., 2011).
Each line is indexed by ``max_edits + 1`` disjoint segments, at least one of which must survive the
edits. Other lines probe the index only for similar lengths, using the few substrings that an intact
segment could have shifted to. Candidate pairs are verified with banded bit-parallel edit distance.

All logic uses DataFrame expressions. The index holds hashes of distinct lines, and only lines that
share a key with another are re-read. A very common segment produces an oversized (*crowded*)
bucket, which is handled in four steps without missing any matches:

1. Near duplicates of the bucket's earliest line are resolved by that single comparison.
2. The bucket's common prefix and suffix are stripped, and the remainder is segmented again.
3. Buckets that are still oversized are split by keys that depend on every character of a line.
4. Large buckets are tiled and semi-joined, so pairs are compared but never materialized. This step
   is quadratic in the number of lines that no split could separate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    bit_count,
    ceil,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from settlecast.errors import InvalidSettingError
from settlecast.llm.edit_distance import (
    MAX_EDITS,
    common_prefix_length,
    within_edit_distance,
)
from settlecast.llm.expressions import document_key, let, bit_mask
from settlecast.llm.joins import skew_join_groups, approx_semi_join
from settlecast.session import get_shuffle_partitions
from settlecast.sources.scratch import materialize

# Width of a length bin. Lines in the same bin use the same segment boundaries.
LENGTH_STEP = 16

# Approximate maximum number of lines on each side of a tile.
TILE_LINES = 256
_TILE_KEYS = ("key", "probe_block", "index_block")
_MEMBER_COLUMNS = ("place", "own", "indexed", "probes")


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_near_chars: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    A line is removed if it equals any earlier line, or if both have at least ``min_near_chars``
    code points and are within ``max_edits`` edits. Lines are split on line feeds and ordered by
    ``doc_id`` (nulls last), then by position. Blank lines are kept and not counted. Null texts stay
    null. Rows with the same id and text are treated as one document and get the same result.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_near_chars <= max_edits:
        raise InvalidSettingError(
            f"max_edits lies between 0 and {MAX_EDITS}, below min_near_chars"
        )
    lines = _explode_lines(docs)
    keyed = lines.withColumn(
        "keys", segment_keys(F.col("line"), max_edits, min_near_chars)
    )
    aggs = F.min("place").alias("place"), count("*").alias("n_rows")
    distinct = materialize(keyed.groupBy("digest", "keys").agg(*aggs))

    # Pick the occurrence to keep for each duplicated line. Near duplicates keep none.
    near_dups = _find_near_duplicates(docs, distinct, max_edits).withColumn(
        "is_near", lit(True)
    )
    flagged = distinct.drop("keys").join(
        near_dups.hint("shuffle_hash"), "place", "left"
    )
    keep_position = when(isnull("is_near"), F.col("place")).alias("stays")
    duplicates = flagged.where((F.col("n_rows") > 1) | F.col("is_near"))
    duplicates = materialize(duplicates.select("digest", "n_rows", keep_position))

    candidates = approx_semi_join(
        lines.drop("line"), F.col("digest"), duplicates.select("digest")
    )
    occurrences = skew_join_groups(candidates, duplicates, "digest", ["place"])
    removed = occurrences.where(~F.col("place").eqNullSafe(F.col("stays"))).select(
        "place.*"
    )
    return _remove_lines(
        docs, removed.groupBy("document").agg(collect_set("number").alias("gone"))
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_near_chars: int = 20
) -> DataFrame:
    """Deduplicate lines and drop documents that lose every line, preserving the input columns."""
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    has_lines_left = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines"))
    deduped = dedup_lines(packed, max_edits, min_near_chars).where(has_lines_left)
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def segment_keys(line: Column, max_edits: int, min_chars: int) -> Column:
    """Return a line's probe keys. The first ``max_edits + 1`` are also its index keys."""

    def keys_for_length(length: Column) -> Column:
        def length_bin(n_chars: Column) -> Column:
            return floor(greatest(n_chars - min_chars, lit(0)) / LENGTH_STEP).cast(
                "int"
            )

        def keys_for_bin(bin_id: Column) -> Column:
            return _probe_keys(
                bin_id, line, length, min_chars + bin_id * LENGTH_STEP, max_edits
            )

        nearby_bins = sequence(
            length_bin(length - max_edits), length_bin(length + max_edits)
        )
        bins = array_union(array(length_bin(length)), nearby_bins)
        return when(length >= min_chars, flatten(transform(bins, keys_for_bin)))

    return let(F.length(line), keys_for_length)


def char_class_keys(line: Column, max_edits: int) -> Column:
    """Return one hash per character class, computed over the line's characters in that class.

    An edit affects at most two classes, so near-duplicate lines match on at least one of the
    ``2 * max_edits + 1`` classes, regardless of where the edits occur.
    """
    n_classes = 2 * max_edits + 1

    def keys_for_codes(codes: Column) -> Column:
        def hash_class(class_id: Column) -> Column:
            return xxhash64(
                class_id, F.filter(codes, lambda code: code % n_classes == class_id)
            )

        return transform(sequence(lit(0), lit(n_classes - 1)), hash_class)

    return let(
        transform(F.split(line, ""), lambda character: F.ascii(character)),
        keys_for_codes,
    )


def _probe_keys(
    index: Column, line: Column, length: Column, min_length: Column, max_edits: int
) -> Column:
    """Return probe keys for an index of lines of at least ``min_length``, unshifted keys first.

    If a line is within ``max_edits`` of an indexed line, some segment ``i`` of the indexed line is
    intact, with at most ``i`` edits before it and ``max_edits - i`` after it. The first half of the
    segments is therefore anchored to the start of the line and the rest to the end, and each is
    probed within that many characters of its position.
    """
    n_segments = max_edits + 1
    max_shifts = [min(segment, max_edits - segment) for segment in range(n_segments)]
    probes = [
        (i, shift)
        for i, limit in enumerate(max_shifts)
        for shift in range(-limit, limit + 1)
    ]
    probes.sort(key=lambda probe: probe[1] != 0)
    size = (min_length / n_segments).cast("int")

    def hash_segment(segment: int, shift: int) -> Column:
        from_end = length - (n_segments - segment) * size
        start = segment * size if 2 * segment <= max_edits else from_end
        return xxhash64(index, lit(segment), substring(line, start + shift + 1, size))

    return array(*(hash_segment(segment, shift) for segment, shift in probes))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _has_content(line: Column) -> Column:
    return (F.ascii(line) > 32) | line.rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position (``place``) and a 128-bit ``digest``."""
    numbered = posexplode(_split_lines(F.col("text"))).alias("number", "line")
    # Compute the key in a separate select, or Spark would copy and hash the text for every line.
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", numbered
    )
    return lines.where(_has_content(F.col("line"))).select(
        struct("document", "number").alias("place"),
        struct(xxhash64("line"), xxhash64(lit(1), "line")).alias("digest"),
        "line",
    )


def _find_near_duplicates(
    docs: DataFrame, distinct: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first ``place`` of each distinct line that nearly duplicates an earlier one."""
    members = _bucket_members(docs, distinct, max_edits)
    is_oversized = F.col("n_rows") > TILE_LINES
    oversized = members.where(is_oversized)
    small = members.where(~is_oversized)
    if oversized.isEmpty():
        return _match_within_tiles(small, max_edits).distinct()
    matched = _match_earliest_in_bucket(oversized, max_edits)
    # Lines that already matched stay in the index but no longer probe it.
    flagged = oversized.join(
        matched.withColumn("settled", lit(True)).hint("merge"), "place", "left"
    )
    split = _split_by_middle(flagged.withColumn("probes", isnull("settled")), max_edits)
    buckets = small.unionByName(split.where(~is_oversized))
    oversized = split.where(is_oversized)
    if not oversized.isEmpty():
        buckets = buckets.unionByName(_split_by_char_classes(oversized, max_edits))
    return _match_within_tiles(buckets, max_edits).union(matched).distinct()


def _match_earliest_in_bucket(members: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of near duplicates of the earliest indexed line in each bucket."""
    by_bucket = members.where("indexed").groupBy("key", "n_rows")
    earliest = materialize(by_bucket.agg(F.min("own").alias("earlier")))
    pairs = skew_join_groups(
        members.select("key", "place", "own"), earliest, "key", ["place"]
    )
    return materialize(
        pairs.where(_is_near_duplicate(max_edits)).select("place").distinct()
    )


def _split_by_middle(crowded: DataFrame, max_edits: int) -> DataFrame:
    """Split each bucket by segments of the text between its common prefix and suffix.

    Stripping these preserves edit distance. A bucket is left unchanged if more than half of its
    shortest line remains.
    """
    line, shortest, prefix_len, suffix_len = map(
        F.col, ("own.line", "shortest", "start", "end")
    )
    min_max_aggs = [struct(F.min(col), F.max(col)) for col in (line, reverse(line))]
    bounds = crowded.groupBy("key", "n_rows").agg(F.min("own.length"), *min_max_aggs)
    bounds = bounds.toDF("key", "n_rows", "shortest", "forwards", "backwards")

    def affix_length(col_name: str) -> Column:
        lines = F.col(col_name).cast("struct<lowest: string, highest: string>")
        return common_prefix_length(lines.lowest, lines.highest)

    max_trim = shortest - (max_edits + 1)
    affixes = bounds.withColumn("start", least(affix_length("forwards"), max_trim))
    affixes = affixes.withColumn(
        "end", least(affix_length("backwards"), max_trim - prefix_len)
    )
    affixes = materialize(affixes.drop("forwards", "backwards"))

    length = F.col("own.length") - prefix_len - suffix_len
    min_length = shortest - prefix_len - suffix_len
    middle = substring(line, prefix_len + 1, length)
    middle_keys = _probe_keys(F.col("key"), middle, length, min_length, max_edits)
    keys = when(2 * min_length <= shortest, middle_keys).otherwise(array("key"))
    with_affixes = skew_join_groups(crowded.drop("n_rows"), affixes, "key", ["place"])
    entries = with_affixes.select(
        *_MEMBER_COLUMNS, posexplode(keys).alias("rank", "key")
    )
    indexed = F.col("indexed") & (F.col("rank") <= max_edits)
    return _filter_candidate_buckets(
        materialize(entries.withColumn("indexed", indexed).drop("rank"))
    )


def _split_by_char_classes(crowded: DataFrame, max_edits: int) -> DataFrame:
    keys = transform(
        char_class_keys(F.col("own.line"), max_edits), lambda key: xxhash64("key", key)
    )
    lines = materialize(crowded.select(*_MEMBER_COLUMNS, keys.alias("keys")))
    return _filter_candidate_buckets(
        lines.withColumn("key", explode("keys")).drop("keys")
    )


def _match_within_tiles(members: DataFrame, max_edits: int) -> DataFrame:
    """Find near duplicates per tile: one probe block and one index block from the same bucket."""
    probe = _tiled(members.where("probes"), "probe_block", "index_block").alias("probe")
    index = _tiled(members.where("indexed"), "index_block", "probe_block")
    index = index.select(*_TILE_KEYS, F.col("own").alias("earlier")).alias("index")
    same_tile = [
        F.col(f"probe.{name}") == F.col(f"index.{name}") for name in _TILE_KEYS
    ]
    matched = probe.join(
        index.hint("merge"), [*same_tile, _is_near_duplicate(max_edits)], "left_semi"
    )
    return matched.select("place")


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets that can form a probe/index pair, and add the bucket sizes."""
    sizes = entries.groupBy("key").agg(
        count("*").alias("n_rows"),
        count_if("probes").alias("n_probing"),
        count_if("indexed").alias("n_indexed"),
    )
    buckets = materialize(sizes.where("n_rows > 1 AND n_probing > 0 AND n_indexed > 0"))
    candidates = approx_semi_join(entries, F.col("key"), buckets.select("key"))
    return materialize(skew_join_groups(candidates, buckets, "key", ["place"]))


def _bucket_members(docs: DataFrame, distinct: DataFrame, max_edits: int) -> DataFrame:
    """Return the lines under each shared segment key, with their comparison fields in ``own``."""
    entries = distinct.select("place", posexplode("keys").alias("rank", "key"))
    role_flags = lit(True).alias("probes"), (F.col("rank") <= max_edits).alias(
        "indexed"
    )
    members = _filter_candidate_buckets(entries.select("place", "key", *role_flags))

    texts = docs.select("doc_id", "text")
    candidate_docs = approx_semi_join(
        texts, document_key(), members.select("place.document")
    )
    lines = approx_semi_join(
        _explode_lines(candidate_docs), F.col("place"), members.select("place")
    )
    sketch = F.length("line").alias("length"), _parity_signature(F.col("line")).alias(
        "parity"
    )
    line_struct = struct("place", "line", *sketch).alias("own")
    line_details = lines.select("place", "line").distinct().select("place", line_struct)
    return materialize(members.join(line_details.hint("merge"), "place"))


def _is_near_duplicate(max_edits: int) -> Column:
    """Check that the ``earlier`` line precedes ``own`` and is within ``max_edits`` of it."""
    current, earlier = F.col("own"), F.col("earlier")
    len_diff = F.abs(current["length"] - earlier["length"])
    bit_diff = bit_count(current.parity.bitwiseXOR(earlier.parity))
    is_candidate = (
        (len_diff <= max_edits)
        & (bit_diff + len_diff <= 2 * max_edits)
        & (earlier.place < current.place)
    )
    return when(
        is_candidate, within_edit_distance(earlier.line, current.line, max_edits)
    )


def _tiled(members: DataFrame, own: str, every: str) -> DataFrame:
    """Hash each line to one block in column ``own`` and replicate it to all blocks in ``every``."""
    n_blocks = {
        "probe_block": ceil(F.col("n_probing") / TILE_LINES),
        "index_block": ceil(F.col("n_indexed") / TILE_LINES),
    }
    assigned = members.withColumn(own, pmod(xxhash64("place"), n_blocks[own]))
    replicated = assigned.withColumn(
        every, explode(sequence(lit(0), n_blocks[every] - 1))
    )
    return replicated.repartition(
        get_shuffle_partitions(members.sparkSession), *_TILE_KEYS
    )


def _parity_signature(line: Column) -> Column:
    """Return a bitmask of which of 64 character classes occur an odd number of times.

    A substitution flips at most two bits and any other edit flips one, which rules out most pairs.
    """

    def flip_bit(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(bit_mask(F.ascii(character)))

    return aggregate(F.split(line, ""), lit(0).cast("long"), flip_bit)


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Rebuild each text without the lines whose numbers are listed in the ``gone`` column."""

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), F.size(lines) - 1), "gone")
        return array_join(transform(line_numbers, lambda number: lines[number]), "\n")

    rows = docs.drop("n_lines", "n_removed").select(
        document_key().alias("document"), struct("*").alias("row")
    )
    text = F.col("row.text")
    cleaned = when(isnull("gone"), text).otherwise(
        let(_split_lines(text), rebuild_text)
    )
    non_blank_lines = F.filter(_split_lines(text), _has_content)
    with_counts = rows.join(removals.hint("shuffle_hash"), "document", "left").select(
        F.col("row").withField("text", cleaned).alias("row"),
        zeroifnull(array_size(non_blank_lines)).cast("long").alias("n_lines"),
        zeroifnull(array_size("gone")).cast("long").alias("n_removed"),
    )
    return with_counts.select("row.*", "n_lines", "n_removed")
