"""Synthetic training examples with a known signal."""

from dataclasses import replace

import numpy as np

from settlecast.functions.vectors import feature_vector
from settlecast.models.datasets import TrainingSet, assign_folds
from settlecast.models.passes import TASK_BYTES_SETTING
from settlecast.operators.folds import BY_TICKER
from settlecast.sources.scratch import new_scratch_path
from settlecast.sources.tables import save_table
from tests.support import frame


def make_classification_data(n_rows, n_features, seed=0):
    """Generate features and binary labels, about a quarter of which are YES.

    The first feature is the most predictive; the last is constant.
    """
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, n_features))
    features[:, -1] = 0.0
    scores = 2.5 * features[:, 0] - features[:, 1] + rng.logistic(size=n_rows)
    return features, (scores > 2.2).astype(int)


def make_examples_df(spark, features, labels):
    rows = [
        (f"{index:05d}", "train", label, row)
        for index, (row, label) in enumerate(zip(features.tolist(), labels.tolist()))
    ]
    df = frame(
        spark, "ticker string, split string, label int, values array<double>", *rows
    )
    return df.withColumn("features", feature_vector("values"))


def make_training_set(spark, features, labels, folded=False):
    examples = make_examples_df(spark, features, labels)
    names = [f"x{index}" for index in range(features.shape[1])]
    return TrainingSet.of(
        examples, names, assign_folds(examples, BY_TICKER) if folded else None
    )


def with_task_memory_limit(spark, train, task_bytes):
    """Reload the training set in a new session with a per-task memory limit of ``task_bytes``."""
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, task_bytes)
    saved_df = save_table(train.rows, path := new_scratch_path(spark))
    return replace(
        train, rows=session.read.schema(saved_df.schema).parquet(path).repartition(3)
    )


def predict_probabilities(spark, model, features):
    scored_df = model.score(
        make_examples_df(spark, features, np.zeros(len(features), int))
    )
    return np.array(
        [prob for _, prob in sorted(scored_df.select("ticker", "prob").collect())]
    )


def fit_reference_logistic(features, labels, c, balanced=True):
    """Fit an L2-regularised logistic regression with Newton's method.

    Return the coefficients followed by the intercept.
    """
    inputs = np.column_stack([features, np.ones(len(labels))])
    weights = c * (len(labels) / (2 * np.bincount(labels))[labels] if balanced else 1.0)
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    solution = np.zeros(inputs.shape[1])
    for _ in range(50):
        prob = 1 / (1 + np.exp(-inputs @ solution))
        gradient = inputs.T @ (weights * (prob - labels)) + penalty @ solution
        hessian = (inputs.T * weights * prob * (1 - prob)) @ inputs + penalty
        solution -= np.linalg.solve(hessian, gradient)
    return solution
