"""Exact binomial tail probabilities."""

import numpy as np


def binomial_cdf(max_successes: int, n_trials: int, prob: float) -> np.ndarray:
    """Return P(X <= k) for k = 0, ..., ``max_successes``, given a success probability in (0, 1)."""
    successes = np.arange(min(max_successes, n_trials))
    log_pmf_ratios = np.log(
        (n_trials - successes) / (successes + 1) * prob / (1 - prob)
    )
    log_pmf = n_trials * np.log1p(-prob) + np.concatenate(
        [[0], np.cumsum(log_pmf_ratios)]
    )
    cdf = np.minimum(np.exp(np.logaddexp.accumulate(log_pmf)), 1)
    return np.pad(cdf, (0, max_successes + 1 - len(cdf)), constant_values=1)
