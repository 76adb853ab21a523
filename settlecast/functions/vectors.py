"""Column expressions for packing features into flat arrays or vectors and unpacking them."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, flatten, lit, sequence, transform

# Per-step features are price and volume; static features are duration and category.
STEP_WIDTH = 2
STATIC_WIDTH = 2


def nulls_as_zero(values: Column | str) -> Column:
    """Cast elements to double and fill nulls with 0, the training mean of a scaled feature."""
    return transform(values, lambda value: coalesce(value.cast("double"), lit(0.0)))


def feature_vector(values: Column | str) -> Column:
    """Convert a numeric array to an MLlib feature vector, filling nulls with 0."""
    return array_to_vector(nulls_as_zero(values))


def pack_sequence(seq: Column | str = "seq", static: Column | str = "static") -> Column:
    """Flatten the per-step features and append the static features."""
    return concat(flatten(seq), static)


def unpack_steps(packed: Column | str, n_steps: int) -> Column:
    """Extract the first ``n_steps`` steps of a packed array as an array of arrays."""
    starts = sequence(lit(1), lit(n_steps * STEP_WIDTH), lit(STEP_WIDTH))
    return transform(starts, lambda start: F.slice(packed, start, STEP_WIDTH))


def unpack_static(packed: Column | str) -> Column:
    """Extract the static features from the end of a packed array."""
    return F.slice(packed, -STATIC_WIDTH, STATIC_WIDTH)
