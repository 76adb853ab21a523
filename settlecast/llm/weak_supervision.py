"""Weak supervision: learn from noisy labeling functions that may abstain, without ground truth.

The label model follows Dawid and Skene (1979), with one accuracy per labeler. Its posteriors are
the soft targets of a logistic regression, which also uses features that the labelers do not.
"""

from dataclasses import dataclass

import numpy as np

YES, ABSTAIN, NO = 1, 0, -1

# Prior labeler accuracy and its strength as a pseudo-count of votes. Without a prior the model is
# unidentifiable: treating every labeler as wrong would explain the votes equally well.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20

# Clip each group's class prior so that labelers in agreement can still outweigh it.
MIN_CLASS_PRIOR = 0.1

MAX_ITERATIONS = 500
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Per-labeler accuracies (excluding abstentions) and per-group positive class priors."""

    accuracies: np.ndarray
    priors: np.ndarray

    @classmethod
    def fit(
        cls, groups: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_groups: int
    ) -> "LabelModel":
        """Fit by expectation-maximisation, weighting vote rows by their frequency in ``counts``."""
        model = cls(np.full(votes.shape[1], PRIOR_ACCURACY), np.full(n_groups, 0.5))
        n_votes = counts @ (votes != ABSTAIN)
        group_sizes = np.bincount(groups, counts, n_groups)
        for _ in range(MAX_ITERATIONS):
            expected_yes = counts * model.posterior(groups, votes)
            n_correct = expected_yes @ (votes == YES) + (counts - expected_yes) @ (
                votes == NO
            )
            accuracies = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
                n_votes + PRIOR_VOTES
            )
            priors = (np.bincount(groups, expected_yes, n_groups) + 1) / (
                group_sizes + 2
            )
            previous = model
            model = cls(accuracies, priors.clip(MIN_CLASS_PRIOR, 1 - MIN_CLASS_PRIOR))
            if np.abs(previous.accuracies - accuracies).max() < TOLERANCE:
                break
        return model

    def log_odds(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior log odds that each candidate is positive."""
        return _logit(self.priors)[groups] + votes @ _logit(self.accuracies)

    def posterior(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each candidate is positive."""
        return sigmoid(self.log_odds(groups, votes))


def fit_soft_logistic(
    feature_ids: np.ndarray, targets: np.ndarray, n_features: int, penalty: float = 0.3
) -> np.ndarray:
    """Fit L2-penalised logistic regression weights; each row lists its active feature indices.

    Uses Nesterov accelerated gradient descent, scaling steps by a bound on each weight's curvature.
    """
    flat_ids = feature_ids.ravel()
    width = feature_ids.shape[1]
    curvature = np.bincount(flat_ids, minlength=n_features) * width / 4 + penalty
    weights = lookahead = np.zeros(n_features)
    for step in range(MAX_ITERATIONS):
        errors = sigmoid(lookahead[feature_ids].sum(axis=1)) - targets
        gradient = (
            np.bincount(flat_ids, np.repeat(errors, width), n_features)
            + penalty * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
