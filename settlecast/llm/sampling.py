"""Deterministic, size-bounded sampling for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, shiftrightunsigned, xxhash64

# Extra rows retained by the prefilter so that sampling variance does not leave a tiny sample short.
OVERSAMPLE_ROWS = 64


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the lowest hashes.

    The result does not depend on duplicates or partitioning. A prefilter retains about twice the
    requested number of distinct rows, which limits how many any task has to sort.
    """
    uniform_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53
    (n_distinct,) = df.agg(approx_count_distinct(uniform_hash)).first()
    candidates = df.where(uniform_hash * n_distinct < 2 * max_rows + OVERSAMPLE_ROWS)
    return candidates.distinct().orderBy(uniform_hash).limit(max_rows)
