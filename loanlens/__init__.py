"""Loan-default analytics on Spark: data quality, history features, models, scores and explanations."""

__version__ = "0.1.0"
