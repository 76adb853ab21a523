"""Column expressions for ratios, binning and statistics computed from running sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    rint,
    sqrt,
    try_divide,
    when,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    """Return ``numerator / denominator``, or ``default`` on null input or division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def total(values: Column | str) -> Column:
    """Sum ``values`` across rows, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def clamp(value: Column, low: int, high: int) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def log1p_floored(value: Column) -> Column:
    """Return ``ln(1 + value)``, treating negative values as 0 and preserving nulls."""
    return when(value < 0, 0.0).otherwise(log1p(value))


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds ``margin`` to a probability; extreme margins saturate to 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def right_closed_bin(position: Column) -> Column:
    """Return the bin index of a position in bin widths: bin 0 is [0, 1], bin 1 is (1, 2], etc."""
    return greatest(ceil(position) - 1, lit(0)).cast("int")


def stddev_from_sums(n: Column, value_sum: Column, square_sum: Column) -> Column:
    """Compute the population standard deviation from the sum and sum of squares of ``n`` integers.

    Integer sums are exact, so the result is independent of the order in which partitions or
    batches are merged. Centring on the rounded mean avoids catastrophic cancellation.
    """
    rounded_mean = rint(try_divide(value_sum, n))
    centred_sum = value_sum - n * rounded_mean
    centred_square_sum = square_sum - rounded_mean * (value_sum + centred_sum)
    variance = try_divide(centred_square_sum, n) - try_divide(centred_sum, n) ** 2
    return sqrt(F.abs(variance))
