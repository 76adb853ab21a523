"""Market outcome classifiers: training, tuning, persistence and scoring.

A *learner* is a frozen dataclass of hyperparameters whose ``fit`` method returns a *model*. The
model's ``score`` method adds the probability of YES to any DataFrame with a ``features`` vector.
"""
