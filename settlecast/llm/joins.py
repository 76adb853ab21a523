"""Join helpers for skewed keys and for pre-filtering highly selective joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from settlecast.functions.arithmetic import total
from settlecast.llm.expressions import bit_mask
from settlecast.session import get_shuffle_partitions

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**19

PARTS_PER_PARTITION = 4
MIN_PART_ROWS = 32


def approx_semi_join(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in the single-column ``keys_df``, allowing false positives.

    A single-hash Bloom filter avoids shuffling rows that a later exact join would drop. With tens
    of millions of keys it saturates and passes more rows, which does not affect the final result.
    """

    def word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), FILTER_WORDS)

    def mask(value: Column) -> Column:
        return bit_mask(xxhash64(value))

    by_word = keys_df.toDF("key").groupBy(word_index(col("key")).alias("filter_word"))
    bloom_filter = by_word.agg(bit_or(mask(col("key"))).alias("filter_bits"))
    is_set = (word_index(key) == col("filter_word")) & (
        col("filter_bits").bitwiseAND(mask(key)) != 0
    )
    return rows.join(broadcast(bloom_filter), is_set, "left_semi")


def skew_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups``, salting skewed keys. ``how`` must be inner or left.

    ``groups`` must be checkpointed and have one row per ``key``, with its row count in ``n_rows``.
    Rows in oversized groups are salted by a hash of ``salt_cols``. Only those groups are broadcast,
    and there are fewer of them than ``PARTS_PER_PARTITION`` times the shuffle partition count.
    """
    (n_rows,) = groups.agg(total(col("n_rows"))).first()
    n_parts = PARTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    n_salts = ceil(col("n_rows") / max(n_rows / n_parts, MIN_PART_ROWS)).cast("int")
    hot_keys = groups.where(n_salts > 1).select(key, n_salts.alias("parts"))
    salt = pmod(xxhash64(*salt_cols), coalesce("parts", lit(1))).cast("int")
    salted = rows.join(broadcast(hot_keys), key, "left").withColumn("salt", salt)
    replicated = groups.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop(
        "parts", "salt"
    )
