"""Batch jobs. Each takes a SparkSession and paths, writes its outputs and returns its main result.

``python -m settlecast`` exposes every job as a CLI command.
"""
