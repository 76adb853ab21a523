"""The nine standardised input features for models trained on the market summary."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from settlecast.features.transformers import (
    CategoryCodes,
    Scaler,
    Transformers,
    load_transformers,
    save_transformers,
)
from settlecast.functions.vectors import feature_vector
from settlecast.operators.markets import filter_split
from settlecast.settings import SUMMARY_FEATURES, TRAIN

TABULAR_INPUTS = (*SUMMARY_FEATURES, "category_code")
Z_COLUMNS = tuple(f"z_{name}" for name in TABULAR_INPUTS)


@dataclass(frozen=True)
class TabularEncoder:
    """Category codes fitted on both splits, and a scaler fitted on the training split only."""

    codes: CategoryCodes
    scaler: Scaler

    feature_names = TABULAR_INPUTS

    @classmethod
    def fit(cls, markets: DataFrame) -> "TabularEncoder":
        """Fit on market summary rows that have a ``split`` column."""
        codes = CategoryCodes.fit(markets)
        return cls(
            codes, Scaler.fit(filter_split(markets, TRAIN), _input_columns(codes))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularEncoder":
        """Load an encoder written by ``save``."""
        state = load_transformers(spark, path, "tabular_scaler")
        return cls(
            state.get("tabular_encoder", CategoryCodes()), state["tabular_scaler"]
        )

    @property
    def transformers(self) -> Transformers:
        """The fitted transformers, keyed by their saved names."""
        return {"tabular_scaler": self.scaler, "tabular_encoder": self.codes}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state as a table."""
        save_transformers(spark, self.transformers, path)

    def transform(self, markets: DataFrame) -> DataFrame:
        """Add a standardised ``z_`` column for each input feature."""
        inputs = _input_columns(self.codes).items()
        return markets.withColumns(
            {f"z_{name}": self.scaler.z(name, col) for name, col in inputs}
        )

    def examples(self, markets: DataFrame) -> DataFrame:
        """Assemble the standardised inputs into a ``features`` vector, filling nulls with 0."""
        return self.transform(markets).withColumn(
            "features", feature_vector(array(*Z_COLUMNS))
        )


def _input_columns(codes: CategoryCodes) -> dict[str, Column]:
    return dict(zip(TABULAR_INPUTS, [*map(F.col, SUMMARY_FEATURES), codes.code()]))
