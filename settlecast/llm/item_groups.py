"""Split benchmark items into groups that are small enough to broadcast."""

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64

from settlecast.functions.arithmetic import total
from settlecast.llm.tasks import sanitize_text


def iter_item_groups(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield groups of distinct ``(item_id, text)`` rows, checking each size before collecting."""
    pending = [benchmark.select("item_id", sanitize_text().alias("text")).distinct()]
    for seed in itertools.count():
        if not pending:
            return
        items = pending.pop()
        n_items, n_bytes = items.agg(
            count("*"), total(octet_length("text") + 16)
        ).first()
        if n_bytes > max_bytes and n_items > 1:
            n_buckets = math.ceil(1.25 * n_bytes / max_bytes)
            bucket = pmod(xxhash64(lit(seed), "item_id", "text"), n_buckets)
            pending += [
                items.where(bucket == bucket_id) for bucket_id in range(n_buckets)
            ]
        elif n_items:
            yield items.toArrow()
