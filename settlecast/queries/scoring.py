"""Queries that score markets with the pretrained models included in the exports."""

from pyspark.sql import DataFrame, SparkSession

from settlecast.features.sequences import SequenceEncoder, steps_in
from settlecast.features.tabular import TabularEncoder
from settlecast.functions.outcomes import is_open
from settlecast.models import stored
from settlecast.models.networks import Feedforward, NetworkModel, SequenceNetwork
from settlecast.models.tree_tables import TreeEnsemble
from settlecast.operators.markets import filter_split
from settlecast.operators.stacking import union_with_key
from settlecast.operators.summary import market_features
from settlecast.queries.exports import Exports
from settlecast.settings import SUMMARY_FEATURES, TEST
from settlecast.sources.raw import MODEL_TREES, MODEL_WEIGHTS


def score_stored_network(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each summarised market's probability and class with the saved feedforward network."""
    data = Exports(spark, folder)
    network = _load_feedforward(data)
    markets = data.sides()
    predictions = stored.predict(network, TabularEncoder.fit(markets).examples(markets))
    return predictions.select("ticker", "split", "label", "prob", "prediction")


def score_stored_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each summarised market's probability and class with the exported tree model."""
    data = Exports(spark, folder)
    predictions = stored.predict_with_trees(_load_trees(data), data.summary())
    return predictions.select("ticker", "label", "prob", "prediction")


def score_stored_sequence_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict probability and class from the first 90% of each trajectory with the saved RNN."""
    data = Exports(spark, folder)
    network = NetworkModel.from_table(SequenceNetwork().net, data.table(MODEL_WEIGHTS))
    paths = data.market_paths()
    predictions = stored.predict(
        network, SequenceEncoder.fit(paths, steps_in(0.9)).examples(paths)
    )
    return predictions.select("ticker", "split", "label", "prob", "prediction")


def stored_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved feedforward network and the exported tree model on the test split."""
    data = Exports(spark, folder)
    network = _load_feedforward(data)
    trees = _load_trees(data)
    markets = data.sides()
    test = filter_split(markets, TEST)
    predictions = {
        "network": stored.predict(network, TabularEncoder.fit(markets).examples(test)),
        "trees": stored.predict_with_trees(trees, test),
    }
    return union_with_key(
        {name: stored.evaluate_predictions(df) for name, df in predictions.items()},
        "model",
    )


def model_market_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved linear model with each open market's price and report its top feature."""
    data = Exports(spark, folder)
    features = market_features(data.markets.where(is_open()), data.trades)
    return stored.linear_deltas(data.table(MODEL_WEIGHTS), features)


def _load_feedforward(data: Exports) -> NetworkModel:
    return NetworkModel.from_table(Feedforward().net, data.table(MODEL_WEIGHTS))


def _load_trees(data: Exports) -> TreeEnsemble:
    return TreeEnsemble.from_table(data.table(MODEL_TREES), SUMMARY_FEATURES)
