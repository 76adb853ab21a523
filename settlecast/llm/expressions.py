"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    element_at,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

# Appending to an array copies it, so long arrays are built in chunks of this length.
RUN_LENGTH = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), body)[0]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit integer with only the bit at ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(position, 64).cast("int")
    )


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal that stays a single query plan node regardless of its length."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def cumulative_sum(array: Column) -> Column:
    """Return the running totals of a non-empty integer array."""

    def append_total(totals: Column, value: Column) -> Column:
        return concat(totals, F.array(element_at(totals, -1) + value))

    def accumulate_chunks(values: Column) -> Column:
        def append_chunk(totals: Column, start: Column) -> Column:
            last_total = F.slice(totals, -1, 1)
            chunk_totals = aggregate(
                F.slice(values, start, RUN_LENGTH), last_total, append_total
            )
            return concat(totals, F.slice(chunk_totals, 2, RUN_LENGTH))

        chunk_starts = sequence(lit(1), size(values), lit(RUN_LENGTH))
        return F.slice(
            aggregate(chunk_starts, F.array(lit(0)), append_chunk), 2, size(values)
        )

    return let(array, accumulate_chunks)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def document_key() -> Column:
    """Return a key that identifies a document and sorts by ascending id, with nulls last.

    Rows with the same id and text are treated as the same document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
