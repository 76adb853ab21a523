"""Streaming jobs that incrementally update tables as trade and market files arrive.

Late data is always accepted, so there are no watermarks. State is a fixed-size record per market,
or per market and step, never one per trade. A micro-batch reads only its tickers' buckets from the
state and lookup tables. Each job stores its checkpoint and tables under one output directory, and
resumes from there without losing or double-counting input.
"""
