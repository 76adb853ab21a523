"""Histogram-based tree ensembles trained on binned features.

Spark computes each feature's quantiles and encodes every value as a one-byte bin index, once per
training set. A dataset that fits in one task is replicated to many tasks, each training a subset of
the trees. Larger datasets stay in blocks, whose histograms Spark aggregates level by level.

All randomness comes from hashing the seed, the tree and the market or node, and all sums are exact.
Training is therefore deterministic regardless of row order, partitioning or task retries.
"""
