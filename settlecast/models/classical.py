"""Class-weighted logistic regression, random forest and boosted trees.

Class weights are computed from each fit's training rows, so every cross-validation fit has its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from settlecast.models import newton
from settlecast.models.datasets import Fit, TrainingSet
from settlecast.models.trees import boosting, forests
from settlecast.models.trees.bins import BinnedSet
from settlecast.models.trees.boosted_model import BoostedModel
from settlecast.models.trees.forest_model import ForestModel
from settlecast.models.trees.gradients import BoostingSettings
from settlecast.models.trees.impurity import ForestSettings


@dataclass(frozen=True)
class LogisticModel:
    """Wrapper around a fitted MLlib logistic regression model."""

    fitted: LogisticRegressionModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob``, the probability of YES."""
        prob = vector_to_array(col("probability"))[1]
        return self.fitted.transform(df).select(*df.columns, prob.alias("prob"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` in MLlib format, overwriting any existing model."""
        self.fitted.write().session(spark).overwrite().save(str(path))

    def feature_weights(self) -> list[float]:
        """Return the coefficient of each feature."""
        return self.fitted.coefficients.toArray().tolist()


ClassicalModel = LogisticModel | ForestModel | BoostedModel


@dataclass(frozen=True)
class Logistic:
    """Logistic regression minimising ``0.5 * ||w||^2 + c * sum(weighted log losses)``.

    The intercept is not penalised. If ``balanced``, both classes have the same total weight.
    """

    c: float = 1.0
    balanced: bool = True
    max_iterations: int = 500
    tolerance: float = 1e-8

    name = "Logistic Regression"

    def to_convergence(self) -> "Logistic":
        """Return a copy that iterates until the coefficients converge, not just the scores."""
        return replace(self, max_iterations=5_000, tolerance=1e-14)

    def class_weights(self, train: TrainingSet) -> tuple[float, float]:
        """Return the (NO, YES) class weights, scaled so that row weights sum to the row count."""
        train.require_both_labels()
        if not self.balanced:
            return 1.0, 1.0
        return train.size / (2 * train.n_no), train.size / (2 * train.n_yes)

    def fit(self, train: TrainingSet) -> LogisticModel:
        """Fit on all rows of ``train``."""
        weight = lit(list(self.class_weights(train)))[col("label")].alias("weight")
        # MLlib divides the loss by the total weight.
        estimator = LogisticRegression(
            regParam=1 / (self.c * train.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol="weight",
        )
        return LogisticModel(
            estimator.fit(train.rows.select("label", "features", weight))
        )

    def load(self, spark: SparkSession, path: str) -> LogisticModel:
        """Load a saved logistic regression model."""
        return LogisticModel(
            LogisticRegressionModel.read().session(spark).load(str(path))
        )

    def shared_with(self, other: "Logistic", n_rows: int) -> "Logistic | None":
        """Return this learner if it equals ``other``; different regressions cannot share a fit."""
        return self if other == self else None

    @staticmethod
    def held_out_scores(train: TrainingSet, fits: Sequence[Fit]) -> DataFrame:
        """Fit and score all trials in a few shared passes; MLlib would need hundreds per fit."""
        problems = [
            newton.Problem(
                [
                    learner.c * weight
                    for weight in learner.class_weights(train.without_fold(fold))
                ],
                fold,
                learner.max_iterations,
                learner.tolerance,
            )
            for learner, fold, _ in fits
        ]
        return newton.held_out_scores(
            train, problems, [list(fit.serves) for fit in fits]
        )


@dataclass(frozen=True)
class Forest(ForestSettings):
    """A random forest with balanced class weights."""

    name = "Random Forest"
    held_out_scores = staticmethod(forests.held_out_scores)

    def fit(self, train: TrainingSet) -> ForestModel:
        """Fit on all rows of ``train``."""
        train.require_both_labels()
        return forests.grow_forest(self, train)

    def load(self, spark: SparkSession, path: str) -> ForestModel:
        """Load a saved random forest model."""
        return ForestModel.load(spark, path)

    def shared_with(self, other: "Forest", n_rows: int) -> "Forest | None":
        """Return a forest that can be truncated to either, if only tree count and depth differ."""
        if replace(other, n_trees=self.n_trees, max_depth=self.max_depth) != self:
            return None
        deeper = max(self, other, key=lambda forest: forest.depth)
        return replace(deeper, n_trees=max(self.n_trees, other.n_trees))


@dataclass(frozen=True)
class Boosted(BoostingSettings):
    """Gradient-boosted trees, with YES markets weighted by the NO-to-YES ratio."""

    name = "Boosted Trees"
    held_out_scores = staticmethod(boosting.held_out_scores)

    def fit(self, train: TrainingSet) -> BoostedModel:
        """Fit on all rows of ``train``."""
        train.require_both_labels()
        nodes = boosting.boosted_nodes(self, train)
        return BoostedModel.of_binned(
            nodes, BinnedSet.of(train).bins, train.feature_names
        )

    def load(self, spark: SparkSession, path: str) -> BoostedModel:
        """Load a saved boosted trees model."""
        return BoostedModel.load(spark, path)

    def shared_with(self, other: "Boosted", n_rows: int) -> "Boosted | None":
        """Return the larger ensemble if only tree count differs; the smaller is a prefix of it."""
        if replace(other, n_trees=self.n_trees) != self:
            return None
        return max(self, other, key=lambda learner: learner.n_trees)
