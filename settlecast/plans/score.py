"""Batch scoring jobs that apply a training job's saved model and encoder without refitting.

``trained`` is the training job's output folder, and ``model`` is the name of a model in it. The
output includes each market's category and a ``new_category`` flag for those unseen in training.
"""

from pyspark.sql import DataFrame, SparkSession

from settlecast.errors import MissingInputError
from settlecast.features.prefix import PrefixEncoder
from settlecast.features.sequences import SequenceEncoder
from settlecast.features.tabular import TabularEncoder
from settlecast.features.transformers import CategoryCodes
from settlecast.models.classical import Boosted, Forest, Logistic
from settlecast.models.datasets import Model
from settlecast.models.networks import Feedforward, SequenceNetwork
from settlecast.models.stored import predict
from settlecast.plans.saved import JobOutput, load_paths, load_prefixes, load_summary
from settlecast.settings import TRAJECTORY_CUTOFF
from settlecast.sources import schemas, storage
from settlecast.sources.tables import require_columns, save_table

_LEARNERS = (Logistic(), Forest(), Boosted(), Feedforward(), SequenceNetwork())


def score_summary(
    spark: SparkSession, summary: str, trained: str, model: str, output: str
) -> DataFrame:
    """Score a saved summary with a model trained on the tabular features."""
    artifacts = JobOutput(trained)
    classifier = load_model(spark, artifacts, model)
    encoder = TabularEncoder.load(spark, artifacts.encoder)
    require_columns(spark, summary, schemas.SUMMARY)
    examples = encoder.examples(load_summary(spark, summary))
    return _save_scores(classifier, encoder.codes, examples, output)


def score_prefixes(
    spark: SparkSession, trajectory: str, trained: str, model: str, output: str
) -> DataFrame:
    """Score a saved trajectory with a prefix model, at the step that it was trained on."""
    artifacts = JobOutput(trained)
    classifier = load_model(spark, artifacts, model)
    encoder = PrefixEncoder.load(spark, artifacts.encoder)
    require_columns(spark, trajectory, schemas.TRAJECTORY)
    prefixes_df = load_prefixes(
        spark, trajectory, list(encoder.scalers), TRAJECTORY_CUTOFF
    )
    return _save_scores(
        classifier, encoder.codes, encoder.examples(prefixes_df), output
    )


def score_sequences(
    spark: SparkSession, trajectory: str, trained: str, output: str
) -> DataFrame:
    """Score a saved trajectory with a sequence network, using its training sequence length."""
    artifacts = JobOutput(trained)
    classifier = load_model(spark, artifacts, SequenceNetwork.name)
    encoder = SequenceEncoder.load(spark, artifacts.encoder)
    require_columns(spark, trajectory, schemas.TRAJECTORY)
    paths_df = load_paths(spark, trajectory, TRAJECTORY_CUTOFF)
    return _save_scores(classifier, encoder.codes, encoder.examples(paths_df), output)


def load_model(spark: SparkSession, artifacts: JobOutput, name: str) -> Model:
    """Load a saved model by name, such as ``random_forest``."""
    path = artifacts.model(name)
    for learner in _LEARNERS:
        if artifacts.model(learner.name) == path and storage.exists(spark, path):
            return learner.load(spark, path)
    raise MissingInputError(f"there is no saved model at {path}")


def _save_scores(
    model: Model, codes: CategoryCodes, examples: DataFrame, output: str
) -> DataFrame:
    is_unseen = codes.code().isNull().alias("new_category")
    input_df = examples.select(
        "ticker", "label", "category", is_unseen, "last_yes_price", "features"
    )
    return save_table(predict(model, input_df), output)
