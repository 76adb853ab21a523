"""Standard scaling, category encoding and state persistence shared by the feature encoders."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    nullifzero,
    posexplode,
    stddev_pop,
    when,
)

from settlecast.errors import MalformedInputError
from settlecast.sources import schemas
from settlecast.sources.small import collect_small, create_small_df
from settlecast.sources.tables import load_table, save_table

MAX_CATEGORIES = 10_000
MAX_STATE_ROWS = 1_000_000


class ScalingParams(NamedTuple):
    """A feature's centring and scaling parameters; both are None if it had no non-null values."""

    center: float | None = None
    spread: float | None = None


@dataclass(frozen=True)
class Scaler:
    """Standardises named features using their mean and population standard deviation.

    Nulls are ignored during fitting and remain null. Constant features use a scale of 1, so
    differing test values keep their offset from the mean; MLlib's scaler would map them to 0.
    """

    scales: Mapping[str, ScalingParams]

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, Column]) -> "Scaler":
        """Fit on ``df`` in a single pass."""
        return cls.fit_each(df, features, lit(0), [0])[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        group_col: Column,
        groups: Sequence[Any],
    ) -> dict[Any, "Scaler"]:
        """Fit one scaler per ``group_col`` value listed in ``groups``, in a single pass."""
        values = array(*features.values()).cast("array<double>")
        is_constant = F.min("value") == F.max("value")
        stats_df = (
            df.where(group_col.isin(list(groups)))
            .select(
                group_col.alias("group"), posexplode(values).alias("position", "value")
            )
            .groupBy("group", "position")
            .agg(
                when(is_constant, F.min("value")).otherwise(avg("value")),
                when(is_constant, 1.0).otherwise(stddev_pop("value")),
            )
        )
        feature_names = list(features)
        scales = {key: dict.fromkeys(feature_names, ScalingParams()) for key in groups}
        for key, position, center, spread in stats_df.collect():
            scales[key][feature_names[position]] = ScalingParams(center, spread)
        return {key: cls(group_scales) for key, group_scales in scales.items()}

    def z(self, name: str, value: Column) -> Column:
        """Return the z-score of ``value`` using the parameters fitted for feature ``name``."""
        center, spread = self.scales[name]
        return lit(None).cast("double") if center is None else (value - center) / spread

    def items(self) -> Iterator[dict[str, Any]]:
        """Yield the fitted state, one record per feature."""
        return (
            {"item": name, **params._asdict()} for name, params in self.scales.items()
        )


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder that assigns zero-based category codes in code point order."""

    categories: tuple[str, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame) -> "CategoryCodes":
        """Fit on the distinct non-null values of ``category``."""
        categories_df = df.select("category").distinct()
        rows = collect_small(categories_df, MAX_CATEGORIES, "categories")
        return cls(tuple(sorted(name for (name,) in rows if name is not None)))

    def code(self) -> Column:
        """Return the ordinal code of ``category``, or null if it was not seen during fitting."""
        categories = lit(list(self.categories)).cast("array<string>")
        return (nullifzero(array_position(categories, col("category"))) - 1).cast("int")

    def dummies(self, drop_first: bool) -> dict[str, Column]:
        """One-hot encode ``category`` into columns named ``category_<value>``."""
        return {
            f"category_{category}": col("category").eqNullSafe(category).cast("double")
            for category in self.categories[int(drop_first) :]
        }

    def items(self) -> Iterator[dict[str, Any]]:
        """Yield the fitted state, one record per category."""
        return (
            {"item": name, "code": code} for code, name in enumerate(self.categories)
        )


Transformers = Mapping[str, Scaler | CategoryCodes]


def transformers_to_df(spark: SparkSession, transformers: Transformers) -> DataFrame:
    """Convert transformer state to a DataFrame with one row per transformer and item."""
    records = (
        {"transformer": name, **item}
        for name, transformer in transformers.items()
        for item in transformer.items()
    )
    return create_small_df(spark, records, schemas.TRANSFORMER_STATE)


def save_transformers(
    spark: SparkSession, transformers: Transformers, path: str
) -> None:
    """Save transformer state, overwriting the table at ``path``."""
    save_table(transformers_to_df(spark, transformers).coalesce(1), path)


def load_transformers(
    spark: SparkSession, path: str, required_prefix: str
) -> Transformers:
    """Load transformers keyed by name, requiring a scaler name starting with ``required_prefix``.

    Category encoders with no categories are absent from the result.
    """
    state_df = load_table(spark, path, schemas.TRANSFORMER_STATE)
    scales = defaultdict(dict)
    codes = defaultdict(dict)
    for row in collect_small(state_df, MAX_STATE_ROWS, "rows of transformer state"):
        if row.code is None:
            scales[row.transformer][row.item] = ScalingParams(row.center, row.spread)
        else:
            codes[row.transformer][row.item] = row.code
    if not any(name.startswith(required_prefix) for name in scales):
        raise MalformedInputError(
            f"the encoder at {path} was fitted for another kind of table"
        )
    return {
        **{name: Scaler(params) for name, params in scales.items()},
        **{
            name: CategoryCodes(tuple(sorted(mapping, key=mapping.get)))
            for name, mapping in codes.items()
        },
    }
