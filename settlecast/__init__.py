"""Prediction-market analytics on Spark: from raw trades to tested outcome forecasts."""

__version__ = "0.1.0"
