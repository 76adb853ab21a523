"""Banded bit-parallel edit distance as a column expression (Myers, 1999; Hyyrö, 2003).

An alignment with at most ``k`` edits stays within ``k`` diagonals of the main one. In each column
of the distance matrix, those ``2k + 1`` cells are encoded as two bit vectors, marking the positive
and negative vertical deltas. The band shifts down one row per character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bitwise_not,
    call_function,
    concat,
    get,
    getbit,
    greatest,
    lit,
    log2,
    octet_length,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
)

from settlecast.llm.expressions import let

# Gives the widest band that fits in a 32-bit integer with room for the carry.
MAX_EDITS = 14

# Strides start at this many characters and double, so pairs over the edit limit exit early.
INITIAL_STRIDE = 8


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance, in code points, is at most ``max_edits``."""
    band_width = 2 * max_edits + 1
    length_diff = F.length(left) - F.length(right)

    # The band starts ``max_edits`` rows above the matrix, where distances count down to zero. The
    # distance is tracked on the diagonal of the last cell, along which it never decreases.
    padded = concat(lit(" " * max_edits), left)
    padding_mask = 2**max_edits - 1
    initial_state = _state_struct(
        lit(2**band_width - 1 - padding_mask),
        lit(padding_mask),
        F.abs(length_diff),
        max_edits + length_diff,
    )

    def advance_if_within_limit(state: Column, next_state: Column) -> Column:
        return when(state.distance > max_edits, state).otherwise(next_state)

    def process_column(state: Column, matches: Column) -> Column:
        return advance_if_within_limit(state, _next_column(state, matches, band_width))

    def compute_distance(prefix_length: Column) -> Column:
        def process_stride(state: Column, size: Column) -> Column:
            pos = prefix_length + size - INITIAL_STRIDE + 1
            row_text = substring(padded, pos, size + band_width - 1)
            column_text = substring(right, pos, size)
            next_state = aggregate(
                _match_bitmasks(row_text, column_text, band_width),
                state,
                process_column,
            )
            return advance_if_within_limit(state, next_state)

        n_remaining = greatest(F.length(right) - prefix_length, lit(0))
        strides = _doubling_sequence(INITIAL_STRIDE, n_remaining + INITIAL_STRIDE)
        return aggregate(strides, initial_state, process_stride).distance

    return let(common_prefix_length(left, right), compute_distance) <= max_edits


def _match_bitmasks(row_text: Column, column_text: Column, band_width: int) -> Column:
    """Return, for each character of ``column_text``, a bitmask of the matching rows in its band."""

    def build_masks(chars: Column) -> Column:
        def build_mask(character: Column, pos: Column) -> Column:
            matches = (
                get(chars.rows, pos + row).eqNullSafe(character)
                for row in range(band_width)
            )
            return sum(
                shiftleft(flag.cast("int"), row) for row, flag in enumerate(matches)
            )

        return transform(chars.columns, build_mask)

    char_arrays = struct(
        _characters(row_text).alias("rows"), _characters(column_text).alias("columns")
    )
    return let(char_arrays, build_masks)


def _next_column(state: Column, matches: Column, band_width: int) -> Column:
    """Apply one recurrence step; ``diag_zero`` marks cells equal to their upper-left neighbour."""
    full_mask = 2**band_width - 1

    def update_state(diag_zero: Column) -> Column:
        h_pos = state.falls.bitwiseOR(bitwise_not(diag_zero.bitwiseOR(state.rises)))
        h_neg = diag_zero.bitwiseAND(state.rises)
        shifted = shiftright(diag_zero, 1)
        return _state_struct(
            h_neg.bitwiseOR(bitwise_not(shifted.bitwiseOR(h_pos))).bitwiseAND(
                full_mask
            ),
            shifted.bitwiseAND(h_pos),
            state.distance + 1 - getbit(diag_zero, state.diagonal),
            state.diagonal,
        )

    carry_bits = (matches.bitwiseAND(state.rises) + state.rises).bitwiseXOR(state.rises)
    return let(
        carry_bits.bitwiseOR(matches).bitwiseOR(state.falls).bitwiseAND(full_mask),
        update_state,
    )


def _state_struct(
    v_pos: Column, v_neg: Column, distance: Column, diagonal: Column
) -> Column:
    schema = "struct<rises: int, falls: int, distance: int, diagonal: int>"
    return struct(v_pos, v_neg, distance, diagonal).cast(schema)


def _characters(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _doubling_sequence(start: int, limit: Column) -> Column:
    """Return ``start``, ``2 * start``, ``4 * start``, ... up to ``limit`` (at least ``start``)."""
    exponents = sequence(lit(0), log2((limit + 0.5) / start).cast("int"))
    return transform(
        exponents, lambda power: call_function("shiftleft", lit(start), power)
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the common prefix length by binary search; the prefix does not affect edit distance."""

    def extend_prefix(length: Column, step: Column) -> Column:
        is_match = substring(left, length + 1, step) == substring(
            right, length + 1, step
        )
        return when(is_match, length + step).otherwise(length)

    return aggregate(
        reverse(_doubling_sequence(1, octet_length(left) + 1)), lit(0), extend_prefix
    )
