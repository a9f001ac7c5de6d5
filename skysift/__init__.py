"""Prepare weather readings, train condition classifiers and evaluate predictions on Spark."""

__version__ = "0.1.0"
