"""Uniform time grid over a market's duration, from ``open_time`` to ``close_time``.

The step width varies by market. All arithmetic uses integer microseconds, so a trade exactly on a
step boundary always falls in the later step.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    rint,
    timestamp_micros,
    try_multiply,
    unix_micros,
    when,
)

from settlecast.functions.arithmetic import integer_divide
from settlecast.functions.clock import MICROS_PER_SECOND, micros_between


def _market_duration_micros() -> Column:
    return micros_between("open_time", "close_time")


def step_index(timestamp: Column | str, n_steps: int) -> Column:
    """Return the zero-based step containing ``timestamp``, or null for a zero-duration market."""
    elapsed = micros_between("open_time", timestamp)
    duration = nullif(_market_duration_micros(), lit(0))
    long_index = integer_divide(try_multiply(elapsed, lit(n_steps)), duration)
    overflow_fallback = integer_divide(
        elapsed.cast("decimal(20, 0)") * n_steps, duration
    )
    return coalesce(long_index, overflow_fallback).cast("int")


def grid_time(step: Column | int, n_steps: int) -> Column:
    """Return a step's start time, with its offset from the open rounded half-even to seconds."""
    divisor = n_steps * MICROS_PER_SECOND
    duration = _market_duration_micros()
    remainder = pmod(duration, lit(2 * divisor))
    even_seconds = integer_divide(duration - remainder, divisor) * step
    # Splitting off an even number of seconds preserves half-even tie-breaking and leaves a
    # quotient small enough to round exactly in floating point.
    seconds = even_seconds + rint(remainder * step / divisor).cast("long")
    return timestamp_micros(unix_micros("open_time") + seconds * MICROS_PER_SECOND)


def final_grid_time(n_steps: int) -> Column:
    """Return the start time of the last step, which sequence models use as the close time."""
    return grid_time(n_steps - 1, n_steps)


def latest_grid_time(n_steps: int) -> Column:
    """Return the maximum step start time, which prefix models use as the close time.

    This differs from ``final_grid_time`` only when ``close_time`` precedes ``open_time``.
    """
    return when(_market_duration_micros() < 0, col("open_time")).otherwise(
        final_grid_time(n_steps)
    )
