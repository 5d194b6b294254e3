"""Gradient-boosted tree models: storage format, training, scoring and explanation on Spark."""
