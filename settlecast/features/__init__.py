"""Feature encoders that transform the training tables into model inputs.

Each encoder is fitted with aggregations, stores a few parameters per feature, is applied using
column arithmetic, and is saved as a Parquet table.
"""
